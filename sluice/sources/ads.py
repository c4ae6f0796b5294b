"""Car ads as JSON lines, parsed into the fixed 18 string fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import select_once

# The fields of a car ad, in their published order.
AD_FIELDS = ["country", "uniqueId", "urlAnonymized", "make", "model", "year", "mileage",
             "price", "doors", "fuel", "carType", "transmission", "color", "region", "city",
             "date", "titleChunk", "contentChunk"]

# Fields that identify the same car across ads.
CAR_KEY = ["make", "model", "year", "doors", "fuel", "transmission", "color"]


def parse_ads(raw: DataFrame, line: str = "line", fields: list[str] | None = None) -> DataFrame:
    """Parse one JSON object per line into string fields.

    ``reject_reason`` is ``malformed`` when the line is not one complete JSON object,
    ``unknown_field`` when it has a key outside ``fields`` (exact case), ``type`` when a
    value is neither a string nor null. Accepted rows carry decoded strings (escapes
    resolved, no trimming), null when null or absent; rejected rows carry nulls.
    """
    fields = fields or AD_FIELDS
    text = F.col(line)
    staged = raw.withColumn("_json", F.expr(f"try_parse_json(`{line}`)"))
    parsed = F.col("_json")
    # The parser ignores what follows a value. Within brackets and braces, any such rest is an error.
    whole = ((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
             & F.expr(f"try_parse_json(concat('{{\"v\":', `{line}`, '}}'))").isNotNull())
    whole = F.coalesce(whole, F.lit(False))
    is_object = F.coalesce(F.expr("schema_of_variant(_json)").startswith("OBJECT<"), F.lit(False))
    keys = F.expr(f"json_object_keys(`{line}`)")
    allowed = F.array(*[F.lit(f) for f in fields])
    unknown = F.size(F.array_except(keys, allowed)) > 0
    bad_type = F.lit(False)
    for f in fields:
        t = F.expr(f"schema_of_variant(variant_get(_json, '$.{f}', 'variant'))")
        bad_type = bad_type | (t.isNotNull() & ~t.isin("STRING", "VOID"))
    reason = (F.when(text.isNull() | parsed.isNull() | ~whole | ~is_object, F.lit("malformed"))
              .when(unknown, F.lit("unknown_field"))
              .when(bad_type, F.lit("type")))
    staged = staged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return select_once(staged, [
        *[F.col(c) for c in raw.columns if c != line],
        *[F.when(ok, F.expr(f"variant_get(_json, '$.{f}', 'string')")).alias(f) for f in fields],
        F.col("reject_reason"),
    ])
