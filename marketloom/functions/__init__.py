"""Scalar Spark SQL expressions for text, numbers, dates, URLs, JSON and rule matching."""
