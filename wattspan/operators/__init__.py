"""DataFrame transformations that process all meters at once."""
