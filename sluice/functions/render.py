"""Text renderings of alerts, predictions and export records, as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def running_alert_text(source_token: Column, target_token: Column, total: Column) -> Column:
    """``POTENTIAL MONEY LAUNDERING: s -> t totalling n now`` with a trailing space."""
    return F.concat(F.lit("POTENTIAL MONEY LAUNDERING: "), source_token, F.lit(" -> "),
                    target_token, F.lit(" totalling "), total.cast("string"), F.lit(" now "))


def window_alert_text(first_ts: Column, last_ts: Column, amount: Column,
                      transfers: Column) -> Column:
    """A header with epoch-millisecond times and the total, then one line per transfer."""
    lines = F.transform(transfers, lambda t: F.concat(
        F.lit("\nTransaction{timestamp="), F.unix_millis(t["ts"]).cast("string"),
        F.lit(", origin="), t["origin"].cast("string"),
        F.lit(", target='"), t["target"].cast("string"),
        F.lit("', amount="), t["amount"].cast("string"), F.lit("}")))
    return F.concat(F.lit("TransactionAggregate {startTimestamp="), F.unix_millis(first_ts).cast("string"),
                    F.lit(", endTimestamp="), F.unix_millis(last_ts).cast("string"),
                    F.lit(", totalAmount="), amount.cast("string"), F.lit(":"),
                    F.array_join(lines, ""), F.lit("}"))


def flight_prediction_text(month: Column, day: Column, number: Column, time: Column,
                           carrier: Column, delay: Column, airport: Column,
                           prediction: Column) -> Column:
    """``Flight{...} predicted to be on-time`` (or ``late``)."""
    def field(name, value, first=False):
        return [F.lit(("" if first else ", ") + f"{name}='"), value, F.lit("'")]
    parts = (field("month", month, True) + field("day", day) + field("flightNumber", number)
             + field("time", time) + field("airLine", carrier) + field("actualDelay", delay)
             + field("airport", airport))
    return F.concat(F.lit("Flight{"), *parts, F.lit("} predicted to be "), prediction)


def event_text(time_ms: Column, data: Column) -> Column:
    """``Event(time_ms, some_data)``."""
    return F.concat(F.lit("Event("), time_ms.cast("string"), F.lit(", "), data, F.lit(")"))


def point_line(ts: Column, key: Column, value: Column) -> Column:
    """``epoch_ms,key,value`` with the value's shortest round-trip decimal text."""
    return F.concat_ws(",", F.unix_millis(ts).cast("string"), key, value.cast("string"))
