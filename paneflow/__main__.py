"""Run a job by name: ``python -m paneflow JOB INPUT_DIR OUTPUT_PATH``.

INPUT_DIR holds the raw tables as ``<table>.parquet``; the result is written
to OUTPUT_PATH with the job's sink (report lines, one folder per route, or a
Parquet table; cleansed tables are appended by ingestion day).  For those OUTPUT_PATH may also
be a catalog table, as in ``kitchen.orders``, which is created if missing.
``python -m paneflow --list`` lists the jobs.

Streams: ``python -m paneflow --stream NAME INPUT_DIR OUTPUT_PATH
CHECKPOINT`` runs ``relay`` (game feed), ``text_lines`` or
``device_locations`` (device feed) over what has arrived and stops, or publishes the messages
of ``retail_profit`` (or ``retail_profit_by_publish_time``, or ``retail_profit_panes`` for early,
on-time and late panes), ``game_scores`` or ``weapon_sessions``;
``landing`` lands all feeds of a broker in typed tables.  With
``--every SECONDS`` it keeps running with that trigger interval.  A rerun
with the same checkpoint continues where the last one stopped.  ``--format kafka --option
subscribe=TOPIC --option kafka.bootstrap.servers=HOSTS`` reads the feed from a broker instead
of INPUT_DIR, and ``--output-format`` and ``--output-option`` publish to one.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from paneflow.jobs import JOBS
from paneflow.plans.device import merge_latest_positions
from paneflow.plans.food import append_to_table
from paneflow.sources import sinks
from paneflow.sources.tables import read_message_stream, read_table_stream
from paneflow.streaming import jobs as streams
from paneflow.streaming import publishers
from paneflow.streaming.landing import land

# Streaming runners by name: the feed each one reads.
STREAMS = {"relay": "game_messages", "text_lines": "device_messages", "device_locations": "device_messages", "landing": ""}
PUBLISHERS = {
    "retail_profit": ("store_messages", publishers.retail_profit),
    "retail_profit_by_publish_time": ("store_messages", publishers.retail_profit_by_publish_time),
    "retail_profit_panes": ("store_messages", publishers.retail_profit_panes),
    "game_scores": ("game_messages", publishers.game_scores),
    "weapon_sessions": ("game_messages", publishers.weapon_sessions),
}


def run_stream(spark: SparkSession, name: str, input_dir: str, output: str, checkpoint: str,
               every: float | None = None, fmt: str | None = None, options: dict | None = None,
               output_format: str = "parquet", output_options: dict | None = None) -> None:
    trigger = {"processingTime": f"{every} seconds"} if every else {"availableNow": True}
    if name == "landing" and not fmt:
        raise ValueError("landing reads all feeds of a broker and needs --format")
    feed = PUBLISHERS[name][0] if name in PUBLISHERS else STREAMS[name]
    source = read_message_stream(spark, fmt, options or {}) if fmt else read_table_stream(spark, input_dir, feed)
    if name in PUBLISHERS:
        messages = PUBLISHERS[name][1](source)
        queries = publishers.publish_all(messages, output, checkpoint, output_format, output_options, trigger)
    elif name == "relay":
        queries = [streams.relay(source, output, checkpoint, trigger)]
    elif name == "landing":
        queries = [land(source, output, checkpoint, trigger)]
    elif name == "text_lines":
        queries = [streams.text_lines(source, output, checkpoint, trigger)]
    else:
        queries = [streams.device_locations(source, f"{output}/table", f"{output}/quarantine", checkpoint, trigger)]
    streams.wait(queries)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paneflow")
    parser.add_argument("job", nargs="?")
    parser.add_argument("input_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("checkpoint", nargs="?")
    parser.add_argument("--mode", default="errorifexists")
    parser.add_argument("--stream", action="store_true")
    parser.add_argument("--every", type=float, default=None)
    parser.add_argument("--format")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output-format", default="parquet")
    parser.add_argument("--output-option", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    if args.stream:
        if args.job not in {**STREAMS, **PUBLISHERS} or not (args.input_dir and args.output and args.checkpoint):
            parser.error(f"--stream NAME INPUT_DIR OUTPUT_PATH CHECKPOINT with NAME in {sorted({**STREAMS, **PUBLISHERS})}")
        spark = SparkSession.builder.appName(f"paneflow-stream-{args.job}").getOrCreate()
        options, output_options = (dict(o.split("=", 1) for o in x) for x in (args.option, args.output_option))
        run_stream(spark, args.job, args.input_dir, args.output, args.checkpoint, args.every,
                   args.format, options, args.output_format, output_options)
        return
    if args.list or not args.job:
        for name, job in sorted(JOBS.items()):
            print(f"{name:40s} {job.sink:12s} {job.doc}")
        return
    if not (args.input_dir and args.output):
        parser.error("JOB INPUT_DIR OUTPUT_PATH are required")
    spark = SparkSession.builder.appName(f"paneflow-{args.job}").getOrCreate()
    job = JOBS[args.job]
    df = (job.write or job.run)(spark, args.input_dir)
    if job.sink == "lines":
        sinks.write_report_lines(df, args.output, args.mode)
    elif job.sink == "routes":
        sinks.write_routes(df, args.output, mode=args.mode)
    elif job.sink == "daily_table" and "/" not in args.output:
        database, _, table = args.output.rpartition(".")
        append_to_table(df, table, database or None)
    elif job.sink == "positions":
        merge_latest_positions(spark, df, args.output)
    elif job.sink == "clean_and_rejects":
        sinks.write_clean_and_quarantine(df, "reason", f"{args.output}/table", f"{args.output}/quarantine", args.mode)
    elif job.sink == "daily_table":
        sinks.write_table(df, args.output, mode="append", partition_by=["ingest_date"])
    elif job.sink == "history":
        sinks.write_table(df, args.output, mode="append")
    elif job.sink == "messages":
        sinks.write_table(df, f"{args.output}/table", mode=args.mode)
        text = df["message"] if "message" in df.columns else None
        sinks.write_messages(sinks.as_messages(df, text), f"{args.output}/messages", mode=args.mode)
    elif job.rejects:
        sinks.write_table(df, f"{args.output}/table", mode=args.mode)
        sinks.write_table(job.rejects(spark, args.input_dir), f"{args.output}/quarantine", mode=args.mode)
    else:
        sinks.write_table(df, args.output, mode=args.mode)


if __name__ == "__main__":
    main()
