"""Composed models and reports; each ``*_job`` takes (spark, folder)."""
