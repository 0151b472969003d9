"""The staging layer: merging incoming files and maintaining the staging tables."""
