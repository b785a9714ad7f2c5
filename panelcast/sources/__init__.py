"""Readers for the contract feed and its lookups, and the table sinks."""

from panelcast.sources.facts import (
    AGENCY_SCHEMA,
    BORROWER_SCHEMA,
    CONTRACT_COLUMNS,
    CONTRACT_SCHEMA,
    read_agencies,
    read_borrowers,
    read_contracts,
    table_path,
)
from panelcast.sources.storage import checkpoint_root, materialize, output_table, write_table

__all__ = [
    "AGENCY_SCHEMA",
    "BORROWER_SCHEMA",
    "CONTRACT_COLUMNS",
    "CONTRACT_SCHEMA",
    "checkpoint_root",
    "materialize",
    "output_table",
    "read_agencies",
    "read_borrowers",
    "read_contracts",
    "table_path",
    "write_table",
]
