"""End-to-end pipeline runs, from source files or staging tables to the star schema."""
