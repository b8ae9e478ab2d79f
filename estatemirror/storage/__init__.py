"""Storage layer: transactional Parquet tables, a relational database and scratch space."""
