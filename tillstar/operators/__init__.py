"""DataFrame transformations, including feed cleaning and skew-safe joins and ordering."""
