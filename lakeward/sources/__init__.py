"""Table sources and sinks: Parquet scans, CSV exchange, reports and partition-aware writes."""

from lakeward.sources.files import (
    SUPPORTED_FEED_FORMATS,
    read_csv,
    read_feed,
    read_first_available,
    read_parquet,
    read_table,
    replace_partitions,
    write_csv_report,
    write_json_report,
    write_partitioned,
    write_table,
)
from lakeward.sources.jdbc import write_jdbc

__all__ = [
    "SUPPORTED_FEED_FORMATS",
    "read_csv",
    "read_feed",
    "read_first_available",
    "read_parquet",
    "read_table",
    "replace_partitions",
    "write_csv_report",
    "write_jdbc",
    "write_json_report",
    "write_partitioned",
    "write_table",
]
