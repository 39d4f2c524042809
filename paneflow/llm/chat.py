"""Format conversations as training examples, one for every assistant reply.

An example holds all turns up to a reply, and only that reply is trainable.  Turns look
like this, one after the other:

    [INST]user
    What is new?[/INST]Nothing much.</s>

An assistant's text stands bare before ``</s>``; any other role is named in its turn.  A
control string inside a text gets a backslash before its last character (one more, if it
has some), so only the template's own marks can be read as marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(</?s|\[/?INST)(\\*)([>\]])", r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(</?s|\[/?INST)\\(\\*)([>\]])", r"$1$2$3")


def reply_examples(
    rows: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Columns ``conversation``, ``example`` (from 1), ``text``, ``loss_start`` and
    ``loss_length`` (characters of ``text``), and ``last``.

    Turns are ordered by number, ties by role and text; repeated rows are repeated turns.
    Turns after the last reply come in a closing example without a trainable part, so each
    conversation's last example holds all of it.  A null role or text counts as empty, a
    null conversation is one of its own, other columns are ignored, and an empty table
    gives no examples.
    """
    fields = F.struct(
        F.col(turn).alias("turn"), *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    )
    talks = rows.groupBy(F.col(conversation).alias("conversation")).agg(F.sort_array(F.collect_list(fields)).alias("turns"))
    marked = F.transform("turns", lambda t: F.when(
        t["role"] == ASSISTANT, F.concat(escaped(t["text"]), F.lit(END))
    ).otherwise(F.concat(F.lit(OPEN), escaped(t["role"]), F.lit("\n"), escaped(t["text"]), F.lit(CLOSE))))
    count = F.size("turns")
    stops = F.filter(
        F.sequence(F.lit(1), count), lambda i: (i == count) | (F.element_at("turns", i)["role"] == ASSISTANT)
    )
    talks = talks.select(
        "conversation", marked.alias("marked"), count.alias("count"),
        F.transform("turns", lambda t: t["role"] == ASSISTANT).alias("replies"), stops.alias("stops"),
    )
    talks = talks.select("*", F.posexplode("stops").alias("at", "stop"))
    reply = F.element_at("marked", F.col("stop"))
    return talks.select(
        "conversation",
        (F.col("at") + 1).alias("example"),
        F.array_join(F.slice("marked", 1, F.col("stop")), "").alias("text"),
        F.when(F.element_at("replies", F.col("stop")), F.length(reply) - len(END)).otherwise(0).alias("loss_length"),
        F.length(reply).alias("reply_length"),
        (F.col("stop") == F.col("count")).alias("last"),
    ).select(
        "conversation", "example", "text",
        F.when(F.col("loss_length") > 0, F.length("text") - F.col("reply_length")).otherwise(0).alias("loss_start"),
        "loss_length", "last",
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text as an array of (role, text)."""
    parts = F.filter(F.split(text, r"(?<=\[/INST\]|</s>)"), lambda x: x != "")

    def turn(x: Column) -> Column:
        body = F.substring(x, F.lit(len(OPEN) + 1), F.length(x) - len(OPEN) - len(CLOSE))
        at = F.locate("\n", body)
        other = F.struct(
            unescaped(F.substring(body, F.lit(1), at - 1)).alias("role"),
            unescaped(F.substring(body, at + 1, F.length(body))).alias("text"),
        )
        reply = F.struct(
            F.lit(ASSISTANT).alias("role"), unescaped(F.substring(x, F.lit(1), F.length(x) - len(END))).alias("text")
        )
        return F.when(F.endswith(x, F.lit(CLOSE)), other).otherwise(reply)

    return F.transform(parts, turn)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts: number and
    digest of the turns, length and digest of the trainable text, and characters written."""
    turns = F.when(F.col("last"), read_turns(F.col("text")))
    loss = unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))
    parts = examples.select(
        "conversation", "example", turns.alias("turns"), loss.alias("loss"), F.length("text").cast("long").alias("chars")
    )
    talks = parts.groupBy(F.col("conversation").alias("conv_id")).agg(
        F.max("turns").alias("turns"),
        F.sort_array(F.collect_list(F.struct("example", "loss"))).alias("losses"),
        F.sum("chars").alias("formatted_chars"),
    )
    written = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    talks = talks.withColumn("loss", F.array_join(F.col("losses")["loss"], ""))
    return talks.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(written, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
