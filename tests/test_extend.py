"""User extension points against built-in equivalents."""

import pandas as pd
from pyspark.sql import functions as F

from paneflow.functions.extend import WordsInRange, combine_per_key, mean_combiner
from paneflow.plans import game, text
from paneflow.sources.tables import read_table
from tests.conftest import sf_dir


def test_udtf_words_match_builtin_count(spark):
    docs = read_table(spark, sf_dir("sf0.001"), "documents")
    spark.udtf.register("words_in_range", WordsInRange)
    docs.createOrReplaceTempView("docs_for_udtf")
    got = spark.sql(
        "SELECT w.word, count(*) AS n FROM docs_for_udtf, LATERAL words_in_range(text, 3, upper => 10) w GROUP BY w.word"
    )
    want = text.count_words(docs).where(F.length("word").between(3, 10))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_combiner_mean_equals_avg(spark):
    b = game.battles(read_table(spark, sf_dir("sf0.001"), "game_messages")).repartition(5)
    got = {r.weapon: r.mean for r in combine_per_key(b, ["weapon"], "points", mean_combiner(), "mean").collect()}
    want = {r.weapon: r.avg_points for r in game.per_weapon(b).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_combiner_passes_partial_results_on_when_it_holds_many_keys(spark):
    rows = spark.range(0, 30_000, 1, 3).select(
        F.when(F.col("id") % 700 > 0, F.col("id") % 700).alias("k"),
        F.when(F.col("id") % 2 > 0, "odd").alias("side"), F.col("id").cast("double").alias("v"),
    )
    got = combine_per_key(rows, ["k", "side"], "v", mean_combiner(), "mean", held_keys=50)
    want = rows.groupBy("k", "side").agg(F.avg("v").alias("mean"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_a_scalar_function_of_the_user_serves_as_column_and_as_filter(spark):
    @F.pandas_udf("string")
    def initials(names: pd.Series) -> pd.Series:
        return names.str.findall(r"\b\w").str.join("")

    people = spark.createDataFrame([("ada lovelace",), ("grace hopper",), ("",), (None,)], "name string")
    assert [r[0] for r in people.select(initials("name")).collect()] == ["al", "gh", "", None]
    assert [r[0] for r in people.where(initials("name") == "gh").collect()] == ["grace hopper"]
