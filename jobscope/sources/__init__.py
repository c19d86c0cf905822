"""Table schemas, catalog loading and table sinks."""

from jobscope.sources.catalog import (
    TABLE_NAMES,
    Catalog,
    SchemaMismatch,
    combine,
    load_catalog,
    read_table,
    tag_server,
)
from jobscope.sources.schemas import KEYS, SCHEMAS

__all__ = [
    "TABLE_NAMES",
    "KEYS",
    "SCHEMAS",
    "Catalog",
    "SchemaMismatch",
    "combine",
    "load_catalog",
    "read_table",
    "tag_server",
]
