"""Turn raw documents into packed training sequences.

The stages drop toxic documents, those in no known language and near duplicates, mix the
sources to their target shares and pack the result.  Every stage reads what the one before
it wrote, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneflow.llm import curriculum, language, near_duplicates, packing, toxicity
from paneflow.session import new_run_dir, saved
from paneflow.sources.tables import read_table

#: Lead of a language over the next from which a text is clearly in it.
CLEAR = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learns from the labelled documents; a null text is kept, and all are without labels."""
    chain = toxicity.learn_chain(docs, read_table(spark, sf_dir, "labels"), toxicity.CATEGORIES)
    return docs.where(toxicity.scorer(spark, chain)("text")["toxic"] <= toxicity.THRESHOLD)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a letter go, and those clearly in another language than their label
    says.  Mixed documents stay, as do all if no document has a language to learn from."""
    parser = language.learn_from_documents(docs)
    if not parser.languages:
        return docs
    found = language.language_of(spark, parser)("text")
    fits = F.coalesce(found["lang_pred"] == F.col("lang"), F.lit(True)) | (found["score"] < CLEAR)
    return docs.where((found["lang_pred"] != language.UNKNOWN) & fits)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Columns ``row`` and ``document``.  Ids may repeat or be missing, so rows are told apart by
    keys of their own.  These are saved, as they would change if rows were read in another order."""
    return saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group stays: that with the smallest id, or any if none has an id."""
    rows = with_row_keys(docs)
    groups = near_duplicates.near_duplicate_groups(rows.select("row", "document.text"), "row")
    ids = rows.select(F.col("row").alias("id"), "document.doc_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "id"))["id"]
    kept = groups.join(ids, "id").groupBy("component_id").agg(first.alias("row"))
    return rows.join(kept, "row", "left_semi").select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A row for each time a document is read, in the order of training.

    Documents stay whole: the copy at the end of a source's target is read if at least half
    of it lies within.  Texts stay where they are until all positions are known.
    """
    rows = with_row_keys(docs)
    sizes = rows.select("row", "document.doc_id", "document.source", curriculum.word_count(F.col("document.text")).alias("words"))
    mixed = curriculum.mix_sources(sizes, F.col("words"))
    copies = mixed.select("document.row", "size", F.explode("copies").alias("copy")).where("copy.words * 2 >= size")
    return copies.join(rows, "row").orderBy("copy.position", "document.doc_id").select("document.*")


def in_written_order(docs: DataFrame) -> DataFrame:
    """The rows of files that Spark wrote, sorted as they were written.

    Reading deals files to tasks by size.  The numbers in a file's name are those of the
    task that wrote it and of the file within the task.
    """
    file = docs.metadataColumn("_metadata")
    number = lambda pattern: F.regexp_extract(file["file_name"], pattern, 1).try_cast("long")
    return docs.orderBy(number(r"^part-(\d+)"), number(r"-c(\d+)\."), file["file_name"], file["row_index"])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences are numbered in the order of training, in which ``docs`` were written."""
    return packing.pack_examples(in_written_order(docs), os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
