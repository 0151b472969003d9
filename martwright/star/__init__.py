"""The star layer: dimensions and the partitioned order fact table, loaded from the entities."""
