"""Explicit schemas of the raw feeds and a reader that applies them.

Raw feeds are stored one Parquet dataset per feed, named after the feed, below a data
folder. Reading with a declared schema keeps jobs from depending on inference and lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "city_transfers": "offset_id bigint, city string, ingest_ts timestamp, line string",
    "fraud_feed": "offset_id bigint, ingest_ts timestamp, line string",
    "sensor_sheet": ("line_no bigint, source_file string, date string, "
                     + ", ".join(f"sensor_{i} string" for i in range(1, 11))),
    "sensor_points": "offset_id bigint, line string",
    "gain_controls": "offset_id bigint, received_ts timestamp, line string",
    "ad_lines": "line_no bigint, line string",
    "event_feed": "seq bigint, source_id int, time_ms bigint, some_data string",
    "flight_lines": "line_no bigint, received_ts timestamp, line string",
    "model_changelog": ("change_id bigint, airport string, version bigint, "
                        "weights array<double>, written_ts timestamp"),
    "index_acks": ("ack_id bigint, batch_id bigint, doc_id string, status int, "
                   "error_type string, attempt int"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
