"""Time-series points as line-protocol text.

A point is ``measurement[,tag=value...] field=value[,field=value...] timestamp``. Tags
and fields are written in the given order; tag values and measurement names escape
commas, spaces and equals signs; string fields are quoted; nulls are left out, and a
point whose fields are all null is dropped, as the store would reject it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRECISION = {"s": "unix_seconds", "ms": "unix_millis", "us": "unix_micros"}


def _escape(col: Column) -> Column:
    return F.regexp_replace(col.cast("string"), r"([,= ])", r"\\$1")


def _field(name: str, col: Column, dtype: str) -> Column:
    if dtype == "string":
        text = F.concat(F.lit('"'), F.regexp_replace(col, r'(["\\\\])', r"\\$1"), F.lit('"'))
    elif dtype in ("int", "bigint", "smallint", "tinyint"):
        text = F.concat(col.cast("string"), F.lit("i"))
    else:
        text = col.cast("string")
    return F.when(col.isNotNull(), F.concat(F.lit(f"{name}="), text))


def line_protocol(df: DataFrame, measurement: Column | str, tags: list[str], fields: list[str],
                  ts: str, precision: str = "ms") -> DataFrame:
    """One ``line`` per row with at least one non-null field."""
    meas = F.col(measurement) if isinstance(measurement, str) else measurement
    types = dict(df.dtypes)
    tag_parts = [F.when(F.col(t).isNotNull(), F.concat(F.lit(f",{t}="), _escape(F.col(t))))
                 for t in tags]
    field_parts = F.concat_ws(",", *[_field(f, F.col(f), types[f]) for f in fields])
    stamp = getattr(F, PRECISION[precision])(F.col(ts)).cast("string")
    line = F.concat(_escape(meas), F.concat_ws("", *tag_parts), F.lit(" "), field_parts,
                    F.lit(" "), stamp)
    return df.filter(field_parts != "").select(line.alias("line"))
