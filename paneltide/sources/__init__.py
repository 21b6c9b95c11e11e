"""Sources (landed feed extracts) and sinks (tables, CSV, JSON Lines)."""

from paneltide.sources.feed import (
    apply_filters,
    observations,
    read_catalog,
    read_extracts,
    read_feed,
    read_observations,
    target_rows,
)
from paneltide.sources.sinks import read_csv, save_table, write_csv, write_json

__all__ = [
    "apply_filters",
    "observations",
    "read_catalog",
    "read_csv",
    "read_extracts",
    "read_feed",
    "read_observations",
    "save_table",
    "target_rows",
    "write_csv",
    "write_json",
]
