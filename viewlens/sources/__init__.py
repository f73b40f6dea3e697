"""Readers for the raw input tables, with declared schemas."""

from viewlens.sources.tables import (
    CATALOG_SCHEMA,
    SESSIONS_SCHEMA,
    SUBSCRIBERS_SCHEMA,
    UPDATES_SCHEMA,
    describe_schemas,
    load_catalog,
    load_sessions,
    load_subscribers,
    load_updates,
    read_table,
    table_path,
)

__all__ = [
    "CATALOG_SCHEMA",
    "SESSIONS_SCHEMA",
    "SUBSCRIBERS_SCHEMA",
    "UPDATES_SCHEMA",
    "describe_schemas",
    "load_catalog",
    "load_sessions",
    "load_subscribers",
    "load_updates",
    "read_table",
    "table_path",
]
