"""DataFrame transformations. Each processes all months at once."""
