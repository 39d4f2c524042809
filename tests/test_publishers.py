"""Feeds published as messages, stopped and restarted between parts of the feed."""

import pytest
from pyspark.sql import functions as F

from paneflow.__main__ import PUBLISHERS, main, run_stream
from paneflow.plans import game, retail
from paneflow.sources.tables import read_table_stream
from paneflow.streaming import jobs, publishers
from tests.conftest import sf_dir


@pytest.mark.parametrize("name", sorted(PUBLISHERS))
def test_restarts_neither_lose_nor_repeat_messages(spark, scratch, name):
    feed = PUBLISHERS[name][0]
    rows = spark.read.parquet(f"{sf_dir('sf0.001')}/{feed}.parquet")
    half = rows.agg(F.percentile_approx("seq", 0.5)).first()[0]
    parts = [rows.where(F.col("seq") <= half), rows.where(F.col("seq") > half)]
    for part in parts:
        for run in ("once", "twice"):
            part.coalesce(1).write.mode("append").parquet(f"{scratch}/{run}/{feed}.parquet")
        run_stream(spark, name, f"{scratch}/twice", f"{scratch}/twice/out", f"{scratch}/twice/checkpoint")
    messages = PUBLISHERS[name][1](read_table_stream(spark, f"{scratch}/once", feed, max_files_per_trigger=1))
    jobs.wait(publishers.publish_all(messages, f"{scratch}/once/out", f"{scratch}/once/checkpoint"))
    for output in messages:
        once, twice = (
            sorted(bytes(r.value) for r in spark.read.parquet(f"{scratch}/{run}/out/{output}").collect()) for run in ("once", "twice")
        )
        assert once and once == twice


def test_jobs_write_all_their_outputs(spark, scratch):
    path = sf_dir("sf0.001")
    main(["store_messages_parsed", path, f"{scratch}/sales"])
    assert spark.read.parquet(f"{scratch}/sales/table").count() == retail.store_messages_parsed(spark, path).count()
    assert spark.read.parquet(f"{scratch}/sales/quarantine").count() == retail.store_message_rejects(spark, path).count() > 0
    main(["weapon_session_messages", path, f"{scratch}/sessions"])
    texts = spark.read.parquet(f"{scratch}/sessions/messages").select(F.col("value").cast("string"))
    assert texts.exceptAll(game.weapon_session_messages(spark, path).select("message")).isEmpty()
    assert texts.count() > 0
    for _ in range(2):
        main(["card_default_risk_model_eval", path, f"{scratch}/quality"])
    assert spark.read.parquet(f"{scratch}/quality").count() == 2
