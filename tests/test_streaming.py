import gzip
import json
import os

from pyspark.sql import functions as F
from pulsewatch.plans import landing
from pulsewatch.streaming import files, monitors

GOOD = '{{"timestamp":"2025-03-01 10:{m:02d}:00.5","device_id":{d},"signal_1":{s1},"signal_2":{s2},"signal_3":{s3},"anomaly":1}}'


def _land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as out:
        out.write(gzip.compress("".join(l + "\n" for l in lines).encode()))


def _lines(k, n=20):
    """Made-up readings for the test."""
    return [GOOD.format(m=i % 60, d=k, s1=10.0 + i, s2=0.5 + i / 100, s3=200 + i) for i in range(n)]


def test_stream_equals_batch_and_restart_adds_nothing(spark, tmp_dir):
    land, out, ck = (os.path.join(tmp_dir, p) for p in ("landing", "out", "ck"))
    # An empty line, a drifting record and a truncated one, made up for the test.
    _land(land, "part-00000.json.gz", _lines(1) + ["", '{"device_id":"x","extra":1}', "{broken"])
    landing.stream_readings(spark, land, out, ck, max_files=1)
    _land(land, "part-00001.json.gz", _lines(2))
    landing.stream_readings(spark, land, out, ck, max_files=1)
    landing.stream_readings(spark, land, out, ck, max_files=1)
    streamed = sorted(map(tuple, spark.read.parquet(out).collect()), key=str)
    batch = sorted(map(tuple, landing.json_scan(spark, land).collect()), key=str)
    assert streamed == batch and len(batch) == 42


def test_schema_is_pinned_and_new_keys_are_rescued(spark, tmp_dir):
    land, state = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "state")
    _land(land, "part-00000.json.gz", _lines(1, 3))
    first = files.pinned_schema(spark, land, state)
    _land(land, "part-00001.json.gz", ['{"timestamp":"x","brand_new":[1,2],"signal_1":"n/a"}'])
    assert files.pinned_schema(spark, land, state) == first
    names = [f.name for f in first.fields]
    assert names == sorted(names[:-1]) + ["_rescued_data"]
    rows = [tuple(r) for r in files.schema_rows(spark, first).collect()]
    assert rows[0] == ("anomaly", "bigint", 1) and rows[-1] == ("_rescued_data", "string", len(rows))


def test_empty_totals(spark):
    schema = "prediction double"
    row = monitors.anomaly_totals(spark.createDataFrame([], schema)).first()
    assert (row.total_records, row.count_anomalies) == (0, None)


def test_json_sink_roundtrip(spark, tmp_dir):
    rows = [(i, i % 3, "2025-03-01 10:00:00.000001", 7, 1.5, None, 3, 1) for i in range(30)]
    df = spark.createDataFrame(rows, "row_id bigint, batch_id bigint, timestamp string, device_id bigint, "
                                     "signal_1 double, signal_2 double, signal_3 bigint, anomaly int")
    back = landing.json_sink(spark, df, tmp_dir)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    landing.json_sink(spark, df.where("batch_id = 0"), tmp_dir)
    assert spark.read.json(tmp_dir).count() == 10
    assert all(n.startswith(("batch_id=", "_", ".")) for n in os.listdir(tmp_dir))


def test_waiting_files_are_scored_side_by_side(spark, sf0001, tmp_dir):
    land, path, state = (os.path.join(tmp_dir, p) for p in ("landing", "table", "state"))
    for k in range(3):
        _land(land, f"part-0000{k}.json.gz", _lines(k))
    scored = landing.stream_scoring_to_table(spark, sf0001, land, "side_by_side_" + os.path.basename(tmp_dir).replace("-", "_"), path, state)
    assert scored.count() == 60
    assert [name for name in os.listdir(os.path.join(state, "checkpoint", "commits")) if name.isdigit()] == ["0"]
