"""Changelog tables materialised as the current value per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(changelog: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """The newest row per ``key`` by ``order``; keys whose newest ``value`` is null are deleted.

    ``max_by`` runs as a partial aggregate, so a hot key is reduced on the map side.
    """
    others = [c for c in changelog.columns if c != key]
    newest = (changelog.groupBy(key)
              .agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_row")))
    return newest.select(key, "_row.*").filter(F.col(value).isNotNull())
