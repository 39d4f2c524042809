"""Word statistics over the text corpus (``documents.text``).

A word is a maximal run of the letters a-z after lower-casing; everything
else separates words.  Words are extracted per document by one regular
expression, exploded, and counted with a partial aggregation before the
shuffle, so the shuffle carries at most one row per distinct word per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneflow.functions.text import words
from paneflow.sources.tables import read_table


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    return (
        docs.select(F.explode(words(text)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_words(docs: DataFrame, k: int = 100, text: str = "text") -> DataFrame:
    """The ``k`` most frequent words, ranked 1..k by count (ties by word).

    Counts are exact, which satisfies any error bound; the top-k is taken
    per partition first and merged (``TakeOrderedAndProject``), so only k
    rows per task reach the final sort.
    """
    top = count_words(docs, text).orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "word", F.col("n").alias("n_approx")
    )


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word of the corpus."""
    return count_words(read_table(spark, base_dir, "documents"))


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred most frequent words of the corpus, ranked."""
    return top_words(read_table(spark, base_dir, "documents"))


WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM documents)
GROUP BY word
"""
