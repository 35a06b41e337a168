"""Readers for landed files: trip Parquet, the zone lookup, landing notices and folder listings."""
