"""Scans and sinks: raw event tables in, feature and rule tables out."""

from ledgerlens.sources.raw import (conform, read_conformed, read_features, read_raw, read_raw_csv, read_table,
                                    table_path)
from ledgerlens.sources.sinks import register_table, write_csv, write_parquet

__all__ = ["conform", "read_conformed", "read_features", "read_raw", "read_raw_csv", "read_table", "table_path",
           "register_table", "write_csv", "write_parquet"]
