"""Input that must be refused, and plans that must hold for large tables."""

import datetime as dt

from pyspark.sql import functions as F

from pulsewatch.functions.times import epoch_seconds, parse_reading_time
from pulsewatch.operators.iforest import fit_trees
from pulsewatch.operators.rescue import parse_json_lines


def test_only_whole_json_objects_are_parsed(spark):
    bad = ['{"a":1.5} trailing', '{"a":1}{"a":2}', "{'a':1}", '{"a":NaN}', '{"a":Infinity}', "[1]", "3", '{"a":1', '{"a":1},"b":{"c":2}']
    rows = spark.createDataFrame([(i, line) for i, line in enumerate([*bad, ' {"a": 2.5} '])], "i int, line string")
    parsed = {r.i: r for r in parse_json_lines(rows, [("a", "double")]).collect()}
    assert all(parsed[i].a is None and parsed[i]._rescued_data == line for i, line in enumerate(bad))
    assert parsed[len(bad)].a == 2.5 and parsed[len(bad)]._rescued_data is None


def test_times_match_to_the_last_character(spark):
    good = "2025-03-01 10:00:00.5"
    rows = spark.createDataFrame([(good,), (good + "\n",)], "t string").select(parse_reading_time("t").alias("t")).collect()
    assert rows[0].t is not None and rows[1].t is None


def test_distant_years_round_down(spark):
    late = spark.range(1).select(epoch_seconds(F.expr("timestamp'2300-01-01 00:00:00.999999'")).alias("s")).first().s
    assert late == int(dt.datetime(2300, 1, 1, tzinfo=dt.timezone.utc).timestamp())


def test_trees_draw_from_the_whole_table(spark):
    rows = spark.range(20_000).select(F.col("id"), F.col("id").cast("double").alias("x"))
    whole, psi = fit_trees(rows, ["x"], num_trees=20, sample_size=16, key=["id"])
    later, _ = fit_trees(rows, ["x"], first_tree=12, num_trees=8, sample_size=16, key=["id"])
    assert psi == 16
    nodes = sorted(map(tuple, whole.collect()), key=str)
    assert {n[4] for n in nodes if n[1] == 1} == {16} and len({n[0] for n in nodes}) == 20
    assert sorted(map(tuple, later.collect()), key=str) == [n for n in nodes if n[0] >= 12]
