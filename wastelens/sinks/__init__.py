"""Writers: one named CSV file, a CSV directory, partitioned Parquet."""

__all__ = [
]
