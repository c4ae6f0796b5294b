"""Chat formatting in budgeted windows.

A conversation is cut into windows of whole turns that fit a token budget. Prefix sums of
the turns' tokens choose the cuts: the token line is divided into stretches, and the turns
that start in one stretch share a window. A stretch is half of what the budget leaves for
new turns, and longer turns stand alone, so only a single very long turn can overflow. Every
later window repeats the conversation's system turn and a limited history. The loss mask
covers the text of new assistant turns only, so each target counts once.

Turns are marked up as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. In
texts, a backslash is put into every ``<|`` (and one more into ``<\\|`` and so on), which can
be undone exactly; roles are percent-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.running import running_aggregates

START, END = "<|im_start|>", "<|im_end|>"
MARKUP_TOKENS = 4  # of a turn's marks, which tokenizers for chats know as special tokens, and its role
_CHUNK_TURNS = 1024  # turns of one conversation that are summed in one task


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def token_estimate(text: Column) -> Column:
    """About the most tokens that a byte-level tokenizer makes of prose: one for two letters, and
    more for characters of several bytes."""
    return (F.ceil(F.length(text) / 2) + F.octet_length(text) - F.length(text)).cast("long")


def _marked(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), escape(text), F.lit(END + "\n"))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256, tokens: Column | None = None) -> DataFrame:
    """Format ``turns (conv_id, turn, role, text)`` into windows of at most ``budget`` tokens.

    Returns ``conv_id, window, text, loss_spans, n_turns, n_repeated``; windows are numbered
    upwards with gaps. The first ``n_repeated`` turns of a window repeat earlier ones.
    ``loss_spans`` holds ``start`` and ``stop`` of each target in code points of ``text``.
    ``tokens`` counts a turn's text exactly, for example by a tokenizer; without it, counts are
    estimated from above. ``history`` limits the repeated tokens besides the system turn; a system turn of over a
    quarter of the budget is not repeated. A turn too long for the budget has its own window.

    Null texts and roles are empty. Turns are in order of ``turn``, nulls first; rows with equal
    numbers follow each other by role and text. Rows with a null ``conv_id`` are one
    conversation. Other columns are ignored; an empty table gives no windows.
    """
    rows = turns.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 62))).alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"),
                        (F.coalesce(token_estimate(F.col("text")) if tokens is None else tokens, F.lit(0)) + MARKUP_TOKENS)
                        .cast("long").alias("tokens"))
    rows = running_aggregates(
        rows, ["conv_id"], ["turn", "role", "content"],
        F.floor(F.col("turn") / _CHUNK_TURNS), sums={"upto": "tokens"}, position="place",
        key_first={"first_role": "role", "first_tokens": "tokens"})
    is_system = (F.col("first_role") == "system") & (F.col("first_tokens") <= budget // 4)
    begin = F.col("upto") - F.col("tokens")
    stretch = F.floor((budget - history - F.when(is_system, F.col("first_tokens")).otherwise(0)) / 2)
    # A turn longer than a stretch is the last to start in it, so it can be told apart by parity.
    slot = F.floor(begin / stretch)
    own = slot * 2 + (F.col("tokens") > stretch).cast("int")
    # Later windows that may open within the history's reach after this turn's start.
    reach = F.floor((begin + history) / stretch) * 2 + 1
    system_turn = is_system & (F.col("place") == 1)
    windows = F.when(system_turn | (reach <= own), F.array(own)).otherwise(F.sequence(own, reach))
    entry = F.struct("place", (F.col("window") == F.col("own")).alias("new"), "begin",
                     (F.col("role") == "assistant").alias("target"), "marked", "lead")
    spread = (rows.withColumn("begin", begin).withColumn("own", own)
              .withColumn("marked", _marked(F.col("role"), F.col("content")))
              .withColumn("lead", F.length(F.url_encode("role")) + len(START) + 1)
              .select("*", F.explode(windows).alias("window")))
    grouped = spread.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(entry)).alias("entries"),
        F.min(F.when(F.col("window") == F.col("own"), F.col("begin"))).alias("opens"))
    kept = (grouped.where("opens is not null")
            .withColumn("entries", F.filter("entries", lambda e: e["new"] | (F.col("opens") - e["begin"] <= history))))

    system = rows.where(system_turn).select(F.col("conv_id").alias("of"),
                                            _marked(F.col("role"), F.col("content")).alias("system"))
    kept = (kept.join(system, F.col("conv_id").eqNullSafe(F.col("of")), "left")
            .withColumn("system", F.when(F.col("opens") > 0, F.col("system"))))
    spans = F.aggregate(
        "entries",
        F.struct(F.coalesce(F.length("system"), F.lit(0)).alias("at"),
                 F.array().cast("array<struct<start:int,stop:int>>").alias("spans")),
        lambda done, e: F.struct(
            (done["at"] + F.length(e["marked"])).alias("at"),
            F.when(e["new"] & e["target"], F.concat(done["spans"], F.array(F.struct(
                (done["at"] + e["lead"]).alias("start"),
                (done["at"] + F.length(e["marked"]) - len(END) - 1).alias("stop")))))
            .otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    has_system = F.col("system").isNotNull().cast("int")
    return kept.select(
        "conv_id", "window",
        F.concat(F.coalesce("system", F.lit("")), F.array_join(F.transform("entries", lambda e: e["marked"]), ""))
        .alias("text"),
        spans.alias("loss_spans"), (F.size("entries") + has_system).alias("n_turns"),
        (F.size(F.filter("entries", lambda e: ~e["new"])) + has_system).alias("n_repeated"))


def read_turns(text: Column) -> Column:
    """All turns of a formatted text, as an array of ``role`` and ``text``."""
    parts = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30)
    return F.transform(parts, lambda part: F.struct(
        F.url_decode(F.substring_index(part, "\n", 1)).alias("role"),
        unescape(F.substring_index(F.substr(part, F.instr(part, "\n") + 1), END, 1)).alias("text")))


def read_targets(text: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped."""
    return F.transform(spans, lambda s: unescape(F.substr(text, s["start"] + 1, s["stop"] - s["start"])))
