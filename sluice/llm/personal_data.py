"""Personal data in texts: fixed patterns, and identifiers learned from their context.

Four kinds have patterns of their own: mail addresses, IP addresses, card numbers and phone
numbers. They are the seeds of a bootstrapped search for identifiers that no pattern covers,
such as a mistyped card number or a phone number without its country code. Each occurrence
of a seed, and of any other number-like token, has a lexical pattern: the word before it.
Such a token may have spaces between groups of digits, and letters, as account numbers do.
Patterns and instances form a graph that is scored in turns. A pattern is as trustworthy as
the share of its occurrences whose instances are known; an instance as the best of its
patterns. Tokens behind patterns of high confidence are added to the result.

Secrets, such as access tokens, are seeds too: long strings of letters and digits that a text
assigns to a name in quotes. So other values of the same name are found in any form.

All positions are in code points, ends exclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
# Matches start at the first possible character, so long runs are read once only.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_ASSIGNED = r"[=:] {0,2}[\x22']"
_SECRET = (rf"(?<={_ASSIGNED})(?=[0-9_+/=-]*+[A-Za-z])(?=(?:[A-Za-z_+/=-]*+[0-9]){{4}})"
           r"[0-9A-Za-z_+/=-]{20,}+(?=[\x22'])")
_TOKEN = (r"(?:\((?=[0-9]++\)[ ./-]?[0-9])[0-9]++"  # an area code in brackets
          r"|(?<![0-9A-Za-z])(?=[A-Za-z]*+[0-9])(?:"
          r"[A-Z]{2}[0-9]{2}(?: (?:[A-Z]{4}(?= [A-Z]{0,3}[0-9])|[A-Z]{0,3}[0-9][0-9A-Z]{0,3}+(?![0-9A-Za-z])))++"  # IBAN
          r"|[0-9A-Za-z]++))"
          r"(?:[./()-]++[0-9A-Za-z]++|\)? \(?[0-9]++(?![A-Za-z]))*+")
LEAST_LENGTH = 6  # of a token
_NEEDS = {"email": "@", "phone": "+"}  # a text without this character has no match
_MARK, _OTHER = "\ufdd0", "\ufdd1"  # code points that Unicode keeps free for such use
_PART_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
ROUNDS = 3
CONFIDENCE = 0.8
LEAST_INSTANCES = 3
BROADCAST_ROWS = 1_000_000
_SPAN = "array<struct<start:int,stop:int,value:string,before:string>>"


def _matches(text: Column, pattern: str, needs: str | None = None) -> Column:
    """All leftmost matches that do not overlap, with the word before each."""
    marked = F.regexp_replace(text, f"({pattern})", f"{_MARK}$1{_MARK}")
    if needs:
        marked = F.when(F.contains(text, F.lit(needs)), marked).otherwise(F.lit(""))
    parts = F.split(marked, _MARK, -1)  # text and matches by turns
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("last"), F.lit(False).alias("inside"),
                     F.array().cast(_SPAN).alias("spans"))
    word = lambda gap: F.lower(F.regexp_extract(F.right(gap, F.lit(48)), r"(\p{L}+)[^\p{L}]*$", 1))
    return F.aggregate(parts, start, lambda done, part: F.struct(
        (done["at"] + F.length(part)).alias("at"), part.alias("last"), (~done["inside"]).alias("inside"),
        F.when(done["inside"], F.concat(done["spans"], F.array(F.struct(
            done["at"].alias("start"), (done["at"] + F.length(part)).alias("stop"), part.alias("value"),
            word(done["last"]).alias("before"))))).otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])


def _blanked(text: Column, spans: Column) -> Column:
    """The text with the characters of all spans replaced, so that nothing matches there again."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, lambda done, s: F.when(s["stop"] > done["at"], F.struct(
        s["stop"].alias("at"), F.concat(done["parts"], F.array(
            F.substr(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0))),
            F.repeat(F.lit(_OTHER), s["stop"] - F.greatest(s["start"], done["at"])))).alias("parts"))).otherwise(done),
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substr(text, done["at"] + 1, F.length(text))))
    ).otherwise(text)


def _luhn(value: Column) -> Column:
    digits = F.split(F.reverse(F.regexp_replace(value, "[ -]", "")), "")
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                        .otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(worth, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, spans: Column) -> Column:
    """The matches whose value passes the kind's own check."""
    checks = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: F.regexp_like(s["value"], F.lit(rf"^{_PART_255}(?:\.{_PART_255}){{3}}$")),
        "card": lambda s: _luhn(s["value"]),
        "phone": lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", "")).between(10, 15),
    }
    return F.filter(spans, checks[kind])


def _numbered(spans: Column, kind_no: int) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(kind_no).alias("kind_no"), s["stop"].alias("stop"),
        s["value"].alias("value"), s["before"].alias("before")))


def _learned_patterns(occurrences: DataFrame) -> DataFrame:
    """Confident patterns ``(before, kind)`` from occurrences ``(value, before, kind)``.

    ``kind`` is null for tokens that are no seeds.
    """
    edges = stored(occurrences.where("before <> ''").groupBy("value", "before", "kind")
                   .agg(F.count("*").alias("n")), "contexts")
    total = edges.groupBy("before").agg(F.sum("n").alias("total"))
    seeds = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    known = seeds
    for _ in range(ROUNDS):
        scored = edges.drop("kind").join(known, "value")
        patterns = stored(
            scored.groupBy("before", "kind")
            .agg(F.sum(F.col("n") * F.col("score")).alias("hits"), F.count("*").alias("values"))
            .where(F.col("values") >= LEAST_INSTANCES).join(total, "before")
            .select("before", "kind", (F.col("hits") / (F.col("total") + 1)).alias("confidence"))
            .where("confidence >= 0.5"), "patterns")
        found = (edges.where("kind is null").select("value", "before").join(patterns, "before")
                 .groupBy("value", "kind").agg(F.max("confidence").alias("score")))
        known = seeds.union(found.join(seeds.select("value"), "value", "left_anti"))
    return (patterns.where(F.col("confidence") >= CONFIDENCE)
            .groupBy("before").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind")))


def find_personal_data(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``base`` and ``spans``: arrays of ``start, kind_no, stop`` in order.

    ``base`` holds the matches of the four patterns. ``spans`` also holds secrets, which may cover
    such matches, and identifiers learned from context, which overlap nothing else. ``kind_no`` is
    a place in ``KINDS``. Null and empty texts have empty arrays. ``keep`` names the columns to
    return besides (all, unless given); columns of ``docs`` named ``base`` or ``spans`` are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("base", "spans")]
    whole = F.coalesce(F.col(text_column), F.lit(""))
    unmarked = F.when(F.contains(whole, F.lit(_MARK)), F.translate(whole, _MARK, _OTHER)).otherwise(whole)
    clean = docs.select(F.struct(*keep).alias("kept"), unmarked.alias("_clean"))
    found = clean.select("kept", "_clean", *[
        _valid(kind, _matches(F.col("_clean"), _PATTERNS[kind], _NEEDS.get(kind))).alias(f"_{kind}")
        for kind in PATTERN_KINDS],
        _matches(F.when(F.regexp_like("_clean", F.lit(_ASSIGNED)), F.col("_clean")).otherwise(F.lit("")), _SECRET)
        .alias("_secret"))
    seeds = reduce(F.concat, [_numbered(F.col(f"_{kind}"), n) for n, kind in enumerate(KINDS)])
    rows = stored(
        found.select("kept", "_clean", F.sort_array(seeds).alias("_seeds"))
        .select("kept", "_seeds", F.filter(_matches(_blanked(F.col("_clean"), F.col("_seeds")), _TOKEN),
                                          lambda t: F.length(t["value"]) >= LEAST_LENGTH).alias("_tokens"))
        .withColumn("_row", F.monotonically_increasing_id()), "personal-data")

    seen = rows.select(F.inline("_seeds")).select("value", "before", F.col("kind_no").alias("kind")).union(
        rows.select(F.inline("_tokens")).select("value", "before", F.lit(None).cast("int")))
    added = stored(rows.select("_row", F.inline("_tokens")).join(_learned_patterns(seen), "before")
                   .groupBy("_row").agg(F.collect_list(F.struct("start", F.col("kind").alias("kind_no"), "stop"))
                                        .alias("_added")), "added")
    if added.count() <= BROADCAST_ROWS:
        added = F.broadcast(added)
    known = F.transform("_seeds", lambda s: F.struct(s["start"], s["kind_no"], s["stop"]))
    return (rows.join(added, "_row", "left").withColumn("_known", known)
            .withColumn("base", F.filter("_known", lambda s: s["kind_no"] < len(PATTERN_KINDS)))
            .withColumn("spans", F.sort_array(F.when(F.col("_added").isNull(), F.col("_known"))
                                              .otherwise(F.concat("_known", "_added"))))
            .select("kept.*", "base", "spans"))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind_no"] == KINDS.index(kind))).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind_no"]), s["start"], s["stop"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlaps become one."""
    names = F.array(*map(F.lit, KINDS))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, lambda done, s: F.when(
        s["start"] >= done["at"], F.struct(s["stop"].alias("at"), F.concat(done["parts"], F.array(
            F.substr(text, done["at"] + 1, s["start"] - done["at"]),
            F.concat(F.lit("<"), F.get(names, s["kind_no"]), F.lit(">")))).alias("parts")))
        .otherwise(F.struct(F.greatest(done["at"], s["stop"]).alias("at"), done["parts"].alias("parts"))),
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substr(text, done["at"] + 1, F.length(text))))
    ).otherwise(text)
