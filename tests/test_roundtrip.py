"""Outputs whose text format is open must parse back to the values they came from."""

import json
import math

from pyspark.sql import functions as F

from sluice.plans import points
from sluice.sources.points import ingest_points


def test_export_lines_parse_back(spark, data_root):
    d = f"{data_root}/odd"
    lines = points.export_point_lines(spark, d)
    reparsed = ingest_points(lines.select("offset_id", "line"))
    original = points.ingest_sensor_points(spark, d).filter(F.col("reject_reason").isNull())
    a = {r["offset_id"]: (r["ts"], r["key"], r["value"]) for r in original.collect()}
    b = {r["offset_id"]: (r["ts"], r["key"], r["value"]) for r in reparsed.collect()}
    assert a == b
