"""DataFrame -> DataFrame transformations. Nothing here writes."""
