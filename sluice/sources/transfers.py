"""Ingest of transfer messages: city topics and the timed fraud topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import parse_int, parse_long, parse_rfc3339, select_once, token_count


def ingest_city_transfers(raw: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``"source target amount"`` messages, one output row per input row.

    Tokens are split at every single space with no trimming, so a double space or a
    trailing carriage return spoils a token. Source and target must be integer tokens
    other than -1 (``0042`` is account 42); a non-integer amount counts as 0; tokens
    after the third are ignored. ``reject_reason`` is ``fields`` (fewer than three
    tokens), ``account`` or null. Columns in ``keep`` are passed through.
    """
    staged = raw.withColumn("_tok", F.split(F.col(line), " ", -1))
    tokens = F.col("_tok")
    enough = token_count(tokens) >= 3
    staged = staged.withColumns({
        "source_token": F.when(enough, F.get(tokens, 0)),
        "target_token": F.when(enough, F.get(tokens, 1)),
        "amount": F.when(enough, F.coalesce(parse_long(F.get(tokens, 2)), F.lit(0).cast("bigint"))),
        "_enough": enough,
    })
    staged = staged.withColumns({"source": parse_long(F.col("source_token")),
                                 "target": parse_long(F.col("target_token"))})
    src, tgt = F.col("source"), F.col("target")
    bad_account = src.isNull() | tgt.isNull() | (src == -1) | (tgt == -1)
    reason = F.when(~F.col("_enough"), F.lit("fields")).when(bad_account, F.lit("account"))
    return select_once(staged, [F.col(c) for c in ("offset_id", "city", "ingest_ts", "source_token",
                                                   "target_token", "source", "target", "amount")]
                       + [reason.alias("reject_reason"), *[F.col(k) for k in keep]])


def valid_transfers(parsed: DataFrame) -> DataFrame:
    """Rows whose accounts are integers other than -1."""
    return parsed.filter(F.col("reject_reason").isNull())


def ingest_fraud_feed(raw: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``"ts;origin;target;amount"`` lines, marking the first field that fails.

    The time is an RFC 3339 instant converted to UTC; accounts and amount are 32-bit
    integers. Fields before the failing one keep their values, the failing one and
    all later ones are null. Fields after the fourth are ignored. Columns in ``keep``
    are passed through.
    """
    staged = raw.withColumn("_fields", F.split(F.col(line), ";", -1))
    fields = F.col("_fields")
    enough = token_count(fields) >= 4
    staged = staged.withColumns({
        "_ts": F.when(enough, parse_rfc3339(F.get(fields, 0))),
        "_origin": F.when(enough, parse_int(F.get(fields, 1))),
        "_target": F.when(enough, parse_int(F.get(fields, 2))),
        "_amount": F.when(enough, parse_int(F.get(fields, 3))),
        "_enough": enough,
    })
    reason = (F.when(~F.col("_enough"), F.lit("fields"))
              .when(F.col("_ts").isNull(), F.lit("ts"))
              .when(F.col("_origin").isNull(), F.lit("origin"))
              .when(F.col("_target").isNull(), F.lit("target"))
              .when(F.col("_amount").isNull(), F.lit("amount")))
    staged = staged.select("offset_id", "ingest_ts", F.col("_ts").alias("ts"),
                           F.col("_origin").alias("origin"), F.col("_target").alias("target"),
                           F.col("_amount").alias("amount"), reason.alias("reject_reason"), *keep)
    r = F.col("reject_reason")
    return select_once(staged, [
        F.col("offset_id"), F.col("ingest_ts"),
        F.when(r.isNull() | r.isin("origin", "target", "amount"), F.col("ts")).alias("ts"),
        F.when(r.isNull() | r.isin("target", "amount"), F.col("origin")).alias("origin"),
        F.when(r.isNull() | (r == "amount"), F.col("target")).alias("target"),
        F.when(r.isNull(), F.col("amount")).alias("amount"),
        r.alias("reject_reason"), *[F.col(k) for k in keep]])
