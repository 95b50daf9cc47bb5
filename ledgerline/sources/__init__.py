"""Inputs, table discovery and result storage."""

from ledgerline.sources.relations import discover_tables
from ledgerline.sources.storage import (
    ensure_checkpoint_dir,
    publish_model,
    publish_table,
    publish_view,
    shared_dir,
    write_clustered,
)
from ledgerline.sources.tables import Inputs, read_table

__all__ = [
    "Inputs",
    "discover_tables",
    "ensure_checkpoint_dir",
    "publish_model",
    "publish_table",
    "publish_view",
    "read_table",
    "shared_dir",
    "write_clustered",
]
