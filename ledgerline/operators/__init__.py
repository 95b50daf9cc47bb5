"""Reusable relational operators built from Spark's own primitives."""
