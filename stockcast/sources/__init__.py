"""Readers and writers: raw tables in, reports and quarantine tables out."""

from stockcast.sources.tables import read_inventory, read_movements, read_products, read_table, read_tables
from stockcast.sources.reports import write_quarantine, write_report
from stockcast.sources.workbook import read_workbooks

__all__ = [
    "read_inventory",
    "read_movements",
    "read_products",
    "read_table",
    "read_tables",
    "read_workbooks",
    "write_quarantine",
    "write_report",
]
