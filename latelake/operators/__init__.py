"""DataFrame -> DataFrame transforms of the lake."""
