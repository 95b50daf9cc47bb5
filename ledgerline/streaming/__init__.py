"""Streaming and incremental maintenance of gifts and reports."""
