"""Build and maintain a dimensional sales warehouse on Spark.

Incoming CSV files are merged into staging, resolved into normalised entities and published as
a star schema. Every load is atomic, logged and idempotent.
"""

from martwright.sources.tables import Export
from martwright.sources.warehouse import Warehouse

__all__ = ["Export", "Warehouse"]
