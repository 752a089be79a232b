"""DataFrame transformations that process all leagues at once."""
