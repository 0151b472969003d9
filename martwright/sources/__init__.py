"""Storage access for reading and writing tables and source files."""
