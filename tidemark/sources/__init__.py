"""Table scans and the Parquet table store."""

from tidemark.sources.tables import (
    INPUT_SCHEMAS,
    StockInputs,
    read_stock_inputs,
    scan_batch,
    scan_table,
)
from tidemark.sources.store import FactStore, LogTable, Workspace, workspace_root

__all__ = [
    "INPUT_SCHEMAS",
    "FactStore",
    "LogTable",
    "StockInputs",
    "Workspace",
    "read_stock_inputs",
    "scan_batch",
    "scan_table",
    "workspace_root",
]
