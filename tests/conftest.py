"""Fixtures of all tests."""

from table_fixtures import compare, odd_dir, small_dir, spark

__all__ = ["compare", "odd_dir", "small_dir", "spark"]
