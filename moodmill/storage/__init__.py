"""Storage layer: the store's Parquet tables and scratch space on shared storage."""
