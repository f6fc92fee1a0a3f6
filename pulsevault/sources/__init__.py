"""Sources: warehouse tables, landed CSV export files and the ingestion log."""

from pulsevault.sources.tables import read_table

__all__ = ["read_table"]
