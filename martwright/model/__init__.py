"""Warehouse table definitions: columns, keys, partitioning and default rows."""
