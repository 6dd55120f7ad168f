"""Files written by name, their inventory, and results that readers always find whole."""

import gzip
import hashlib
import json
import os
import zlib

import pytest
from pyspark.sql import functions as F

from pulsewatch.plans import landing
from pulsewatch.sources.landed import read_landed_lines, spread_lines
from pulsewatch.sources.writers import write_json_by_batch, write_line_files


def _lines(folder, name):
    data = open(os.path.join(folder, name), "rb").read()
    return (gzip.decompress(data) if name.endswith(".gz") else data).decode().split("\n")[:-1]


def test_files_hold_their_lines_in_order(spark, tmp_dir):
    rows = [(f"f{i % 3}.json.gz", i, f"line {i} é😀") for i in range(30_000)] + [("plain.txt", 2, "b"), ("plain.txt", 1, "")]
    lines = spark.createDataFrame(rows, "file_name string, n long, line string").repartition(7)
    names = spark.createDataFrame([("empty.gz",), ("f1.json.gz",), ("empty.gz",)], "file_name string")
    written = {r.file_name: r.lines for r in write_line_files(lines, tmp_dir, [F.col("n")], names).collect()}
    assert written == {"f0.json.gz": 10_000, "f1.json.gz": 10_000, "f2.json.gz": 10_000, "plain.txt": 2, "empty.gz": 0}
    assert sorted(os.listdir(tmp_dir)) == sorted(written)
    assert _lines(tmp_dir, "f2.json.gz") == [line for name, _, line in rows if name == "f2.json.gz"]
    assert _lines(tmp_dir, "plain.txt") == ["", "b"] and _lines(tmp_dir, "empty.gz") == []


def test_several_tasks_compress_one_file(spark, tmp_dir):
    lines = spark.range(200_000).select(F.lit("one.gz").alias("file_name"), "id", F.sha2(F.col("id").cast("string"), 256).alias("line"))
    write_line_files(lines, tmp_dir, ["id"]).collect()
    data, members = open(os.path.join(tmp_dir, "one.gz"), "rb").read(), 0
    while data:
        piece = zlib.decompressobj(31)
        piece.decompress(data)
        data, members = piece.unused_data, members + 1
    assert members > 1
    assert _lines(tmp_dir, "one.gz") == [hashlib.sha256(str(i).encode()).hexdigest() for i in range(200_000)]


def test_lines_of_one_compressed_file_reach_several_tasks(spark, tmp_dir):
    with gzip.open(os.path.join(tmp_dir, "one.gz"), "wt") as out:
        out.writelines(f"{i}\n" for i in range(1000))
    spread = spread_lines(read_landed_lines(spark, tmp_dir))
    assert spread.select(F.spark_partition_id()).distinct().count() > 1 and spread.count() == 1000


def test_a_failed_task_leaves_no_file(spark, tmp_dir):
    lines = spark.range(20_000).select(F.lit("x.txt").alias("file_name"), F.when(F.col("id") < 19_999, "a").otherwise(F.raise_error(F.lit("lost"))).alias("line"), "id")
    with pytest.raises(Exception, match="lost"):
        write_line_files(lines, tmp_dir, ["id"]).collect()
    assert os.listdir(tmp_dir) == []


def test_inventory_lists_empty_files(spark, tmp_dir):
    for name, text in {"a.json": "{}\n\nüü\n", "none.json": "", "b.json.gz": "x\n"}.items():
        data = text.encode()
        with open(os.path.join(tmp_dir, name), "wb") as out:
            out.write(gzip.compress(data) if name.endswith(".gz") else data)
    size = lambda name: os.path.getsize(os.path.join(tmp_dir, name))
    rows = {tuple(r) for r in landing.file_inventory(spark, tmp_dir).collect()}
    assert rows == {("a.json", 3, 2, 4, 6, size("a.json")), ("none.json", 0, 0, 0, 0, 0), ("b.json.gz", 1, 1, 1, 1, size("b.json.gz"))}


def test_unscorable_lines_are_kept_for_repair(spark, tmp_dir):
    # Made-up readings; some are damaged on purpose.
    good = json.dumps({"timestamp": "2025-03-02 10:00:00.5", "device_id": 7, "signal_1": 1.5, "signal_2": 0.1, "signal_3": 30})
    bad = ['{"timestamp": "junk",  "signal_1": 1.0, "signal_2": 1.0, "signal_3": 3}', "{broken é", good.replace("1.5", '"1.5"'), good.replace("30", "3000000000")]
    land, out = os.path.join(tmp_dir, "land"), os.path.join(tmp_dir, "out")
    os.makedirs(land)
    for name, lines in {"one.json.gz": [bad[1], good, "", bad[0], bad[1]], "two.json.gz": [good], "three.json.gz": bad[2:]}.items():
        with open(os.path.join(land, name), "wb") as file:
            file.write(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    for _ in range(2):
        rows = {r.file_name: (r.lines, r.text_bytes) for r in landing.reject_files_job(spark, land, out).collect()}
        size = lambda lines: (len(lines), sum(len(line.encode()) for line in lines))
        assert rows == {"one.json.gz": size([bad[1], bad[0], bad[1]]), "two.json.gz": (0, 0), "three.json.gz": size(bad[2:])}
        assert _lines(out, "one.json.gz") == [bad[1], bad[0], bad[1]]


def test_several_tasks_write_a_batch(spark, tmp_dir):
    write_json_by_batch(spark.range(1000).select(F.lit(1).alias("batch"), "id"), tmp_dir, "batch")
    files = [f for f in os.listdir(os.path.join(tmp_dir, "batch=1")) if f.endswith(".gz")]
    assert 1 <= len(files) <= 8 and spark.read.json(tmp_dir).count() == 1000


def test_running_totals_follow_the_table(spark, tmp_dir):
    scored, out, state = (os.path.join(tmp_dir, p) for p in ("scored", "totals", "state"))
    for n in (3, 4):
        spark.range(n).select(F.when(F.col("id") == 0, -1.0).otherwise(1.0).alias("prediction")).write.mode("append").parquet(scored)
        row = landing.running_totals(spark, scored, out, state).first()
    assert tuple(row) == (7, 2)


def test_text_of_lines_is_taken_from_memory_as_it_is():
    import pyarrow as pa

    from pulsewatch.sources.writers import _text

    lines = pa.array(["left out", "é", "", "two words", "left out too"])
    assert bytes(_text(lines[1:4])) == "é\n\ntwo words\n".encode()
