"""Sources and sinks: explicit schemas, table loading, request batches and result writing."""

from repsheet.sources.schemas import RAW_SCHEMAS, TEXT_DATE_COLUMNS
from repsheet.sources.tables import Tables, load_tables

__all__ = ["RAW_SCHEMAS", "TEXT_DATE_COLUMNS", "Tables", "load_tables"]
