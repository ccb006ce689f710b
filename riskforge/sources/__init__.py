"""Readers and writers with declared schemas."""

from riskforge.sources.tables import (
    SCORE_REQUEST_SCHEMA,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
    read_csv_table,
    read_score_requests,
    read_transactions,
    table_path,
    write_csv_table,
)

__all__ = [
    "SCORE_REQUEST_SCHEMA", "TRANSACTION_COLUMNS", "TRANSACTION_SCHEMA", "read_csv_table",
    "read_score_requests", "read_transactions", "table_path", "write_csv_table",
]
