"""CSV landing: the batch writer, and reading a landed folder back."""

from landfall.sinks.csv import LANDED_SCHEMA, csv_writer_options, read_landed, write_csv

__all__ = ["LANDED_SCHEMA", "csv_writer_options", "read_landed", "write_csv"]
