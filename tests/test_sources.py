"""Text-file sources and the command line, on files written here."""

import os

from pyspark.sql import types as T

from paneflow.__main__ import main
from paneflow.session import full_address, new_run_dir, remove_own
from paneflow.sources import text
from tests.conftest import sf_dir


def write(path, data: bytes):
    with open(path, "wb") as f:
        f.write(data)


def test_delimited_with_headers_crlf_and_bom(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    # Made-up export lines: a BOM, CRLF ends, a quoted field kept as written,
    # an unparsable number, a blank line and a second file with its own header.
    write(os.path.join(folder, "a.csv"), b'\xef\xbb\xbfid,name,amount\r\nE1, "Ana",10\r\nE2,Bo,x\r\n\r\nE3,,7\r\n')
    write(os.path.join(folder, "b.csv"), b"id,name,amount\nE4,Cy,1\n")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
                           T.StructField("amount", T.LongType())])
    rows = sorted(map(tuple, text.read_delimited(spark, folder, schema, skip_header=True).collect()))
    assert rows == [("E1", ' "Ana"', 10), ("E2", "Bo", None), ("E3", "", 7), ("E4", "Cy", 1)]
    no_header = text.read_delimited(spark, os.path.join(folder, "b.csv"), schema).collect()
    assert [tuple(r) for r in no_header] == [("id", "name", None), ("E4", "Cy", 1)]


def test_lookup_strips_trailing_white_space(spark, scratch):
    path = os.path.join(scratch, "ids.txt")
    write(path, b"E00000030\r\nE00000006 \r\n\r\nE00000030\n")
    assert sorted(r.emp_id for r in text.read_lookup(spark, path, "emp_id").collect()) == [
        "E00000006", "E00000030", "E00000030"]


def test_lines_keep_their_text(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    write(path, "King's café 2b\nsecond line\n".encode("utf-8"))
    assert [r.value for r in text.read_lines(spark, path).collect()] == ["King's café 2b", "second line"]


def test_command_line_writes_report_lines(spark, scratch):
    out = os.path.join(scratch, "report")
    main(["card_defaulters", sf_dir("sf0.001"), out])
    back = spark.read.json(out)
    assert set(back.columns) == {"customer_id", "name", "points"}
    assert back.count() > 0 and back.where("points <= 0").count() == 0


def test_command_line_stream_relay_reruns_without_repeats(spark, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    main(["--stream", "relay", sf_dir("sf0.001"), out, ckpt])
    main(["--stream", "relay", sf_dir("sf0.001"), out, ckpt])
    from paneflow.sources.tables import read_table

    want = sorted(bytes(r.value) for r in read_table(spark, sf_dir("sf0.001"), "game_messages").collect())
    assert sorted(bytes(r.value) for r in spark.read.parquet(out).collect()) == want


def test_a_folder_without_a_scheme_lies_in_the_default_storage(spark, scratch):
    assert full_address(spark, scratch) == f"file:{scratch}" == full_address(spark, f"file:{scratch}")
    assert full_address(spark, "somewhere").startswith("file:/")
    run = new_run_dir(spark, "test")
    assert run.startswith("file:/") and os.path.isdir(run.removeprefix("file:"))
    remove_own(spark, run)
    assert not os.path.exists(run.removeprefix("file:"))
