"""DataFrame-to-DataFrame transformations that are independent of storage paths and never modify stored tables."""
