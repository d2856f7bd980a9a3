"""DataFrame transformations. They take and return DataFrames and are independent of storage paths."""
