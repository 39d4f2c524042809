"""Operators over raw message payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_payloads(messages: DataFrame, value: str = "value", order: str = "seq") -> DataFrame:
    """Payloads carried by more than one message (equal bytes), with the number of messages
    and the smallest message number."""
    copies = messages.groupBy(value).agg(F.count("*").alias("copies"), F.min(order).alias("first_seq"))
    return copies.where("copies > 1")
