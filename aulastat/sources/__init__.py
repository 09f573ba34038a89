"""CRM data sources: Parquet extracts, Parquet file streams, or the live database."""

from aulastat.sources.crm import Crm, InputError, Source, catalog_tables
from aulastat.sources.schemas import LATER_TABLES, REPORT_TABLES, SCHEMAS

__all__ = [
    "LATER_TABLES",
    "REPORT_TABLES",
    "SCHEMAS",
    "Crm",
    "InputError",
    "Source",
    "catalog_tables",
]
