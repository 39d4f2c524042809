"""Streams that read a feed and publish their results as messages.

Each function takes a streaming DataFrame with the feed's ``value`` and returns the messages
of every output by name.  :func:`publish_all` runs them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paneflow.plans import game, retail
from paneflow.sources.sinks import as_messages
from paneflow.streaming import jobs
from paneflow.streaming.panes import labelled_panes


#: Outputs that are published again when late events change them.
UPDATED = {"profit"}


def retail_profit(messages: DataFrame, by_publish_time: bool = False, forget_after: str | None = None) -> dict[str, DataFrame]:
    """Profit per category and 20-second window, anew whenever sales change it.

    Every sale counts, however late.  With ``forget_after`` (such as ``7 days``) windows that
    old are closed and their memory is freed.  ``by_publish_time`` takes the time that the sender
    has set, or that of arrival without one, instead of the time in the message.
    """
    sales = retail.profit_sales(messages)
    if by_publish_time:
        sales = sales.withColumn("event_ts", F.coalesce("publish_ts", "arrival_ts"))
    if forget_after:
        sales = sales.withWatermark("event_ts", forget_after)
    return {"profit": as_messages(retail.windowed_profit(sales))}


def retail_profit_by_publish_time(messages: DataFrame) -> dict[str, DataFrame]:
    """Profit per category and 20-second window of the sender's time."""
    return retail_profit(messages, by_publish_time=True)


def retail_profit_panes(messages: DataFrame) -> dict[str, DataFrame]:
    """Profit per category and 20-second window in panes that say whether they are early, on time or late."""
    return {"panes": as_messages(labelled_panes(retail.profit_sales(messages)))}


def game_scores(messages: DataFrame) -> dict[str, DataFrame]:
    """Running battle counts after every tenth battle of a player and of a team."""
    battles = game.battles(messages)
    return {name: jobs.score_messages(battles, f"{name}_id", game.PANE_EVERY) for name in ("player", "team")}


def weapon_sessions(messages: DataFrame) -> dict[str, DataFrame]:
    """Mean battle points of each weapon session, once the watermark has passed it."""
    sessions = jobs.session_means(game.battles(messages))
    return {"sessions": as_messages(sessions, game.session_message(sessions))}


def publish_all(
    outputs: Mapping[str, DataFrame], target: str, checkpoint: str,
    fmt: str = "parquet", options: dict | None = None, trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start a query per output, each with its own checkpoint.

    An output goes to the folder ``target/name``, or with ``fmt`` ``kafka`` to the topic
    ``target-name``.
    """
    queries = []
    for name, messages in outputs.items():
        place = {"options": options, "target": f"{target}/{name}"}
        if fmt == "kafka":
            place = {"options": {**(options or {}), "topic": f"{target}-{name}"}}
        publish = jobs.publish_updates if name in UPDATED else jobs.publish
        queries.append(publish(messages, f"{checkpoint}/{name}", fmt, trigger=trigger, **place))
    return queries
