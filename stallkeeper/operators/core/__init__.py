"""Skew-resistant operators that keep partitions balanced when one key holds a large share of the rows."""
