"""Readers of the warehouse inputs and the Parquet warehouse itself."""
