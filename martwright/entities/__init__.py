"""Entity layer: resolves the staged rows of both feeds into nine normalised tables."""
