"""Session settings shared by all jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Dates and hours in every report are UTC.
UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so dates, hours and windows do not
    depend on the machine that runs the job."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints, stream state and intermediate tables.

    It is the ``spark.checkpoint.dir`` of the session.  Without that setting it lies in
    ``spark.sql.warehouse.dir``, which a cluster has on shared storage to write tables.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_working"
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return full_address(spark, folder).rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in the shared folder, so that neither later
    use nor a lost executor repeats the work behind it."""
    path = new_run_dir(df.sparkSession, "tables") + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` with its storage named, as Spark takes it: without a scheme it lies in the
    cluster's default storage, which other readers would take for the local disk."""
    storage, place = _storage(spark, path)
    return place.makeQualified(storage.getUri(), storage.getWorkingDirectory()).toString()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    path = f"{shared_dir(spark)}/paneflow-runs/{job}/{uuid.uuid4().hex}"
    storage, place = _storage(spark, path)
    storage.mkdirs(place)
    return path


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job has written itself and needs no more."""
    storage, place = _storage(spark, path)
    storage.delete(place, True)


def _storage(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place
