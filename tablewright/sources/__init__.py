"""File ingestion into the warehouse: external tables, bulk loads and seeds."""

from tablewright.sources.copy import CopyInto, ErrorBudgetExceeded
from tablewright.sources.definitions import (
    CsvDialect,
    FileSource,
    PathColumn,
    SourceColumn,
)
from tablewright.sources.export import EXPORT_DIALECT, export_csv, restore_files
from tablewright.sources.external import scan, stage_external
from tablewright.sources.reading import list_files
from tablewright.sources.seeds import load_seed, load_sheet

__all__ = [
    "EXPORT_DIALECT",
    "CopyInto",
    "CsvDialect",
    "ErrorBudgetExceeded",
    "FileSource",
    "PathColumn",
    "SourceColumn",
    "export_csv",
    "list_files",
    "load_seed",
    "load_sheet",
    "restore_files",
    "scan",
    "stage_external",
]
