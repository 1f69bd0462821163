"""Readers and writers for the price, city, product, crosswalk and profile tables."""

from citylens.sources.schemas import SCHEMAS, REPORT_SCHEMAS
from citylens.sources.tables import load_table, Tables
from citylens.sources.reports import write_report, read_report

__all__ = ["SCHEMAS", "REPORT_SCHEMAS", "load_table", "Tables", "write_report", "read_report"]
