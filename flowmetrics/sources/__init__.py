"""Reading and writing the outside world: stored tables, the server registry,
live trackers and relational databases."""

from flowmetrics.sources.registry import (
    active_servers,
    customer_spellings,
    invalid_servers,
    project_worklist,
)
from flowmetrics.sources.tables import read_table, read_tables

__all__ = [
    "active_servers",
    "customer_spellings",
    "invalid_servers",
    "project_worklist",
    "read_table",
    "read_tables",
]
