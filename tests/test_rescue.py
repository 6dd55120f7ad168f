import json

from pulsewatch.operators.rescue import parse_json_lines, rescued_entries
from pulsewatch.sources.landed import READING_FIELDS


def _parse(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no bigint, line string")
    return {r.line_no: r for r in parse_json_lines(df, READING_FIELDS).collect()}


def test_fields_and_rescue(spark):
    # Made-up landed lines with drift: extra keys, wrong types, broken JSON.
    lines = [
        '{"timestamp":"2025-03-01 10:00:00.1","device_id":7,"signal_1":1.5,"signal_2":2,"signal_3":30,"anomaly":1}',
        '{"device_id":"42","signal_1":"n/a","signal_3":"1234.5","firmware":"v2","anomaly":-1}',
        '{"signal_3":12.5,"signal_2":null,"note":"café ​ 😀"}',
        '{"timestamp":"2025-03-01 10:00:00.1","device_id":7,',
        '[1, 2]',
        '{"Signal_1": 3.0, "signal_3": 4.0}',
    ]
    out = _parse(spark, lines)
    r = out[0]
    assert (r.device_id, r.signal_1, r.signal_2, r.signal_3, r.anomaly, r._rescued_data) == (7, 1.5, 2.0, 30, 1, None)
    r = out[1]
    assert r.device_id is None and r.signal_1 is None and r.signal_3 is None and r.anomaly == -1
    assert json.loads(r._rescued_data) == {"device_id": "42", "signal_1": "n/a", "signal_3": "1234.5", "firmware": "v2"}
    r = out[2]
    assert r.signal_3 is None and r.signal_2 is None
    assert json.loads(r._rescued_data) == {"signal_3": 12.5, "note": "café ​ 😀"}
    r = out[3]
    assert r.timestamp is None and r.device_id is None and r._rescued_data == lines[3]
    assert out[4]._rescued_data == "[1, 2]"
    r = out[5]
    assert r.signal_1 is None and r.signal_3 == 4
    assert json.loads(r._rescued_data) == {"Signal_1": 3.0}


def test_rescued_entries(spark):
    df = spark.createDataFrame([("a", '{"x":1,"signal_1":"bad"}'), ("b", "oops")], "file_name string, line string")
    got = sorted(tuple(r) for r in rescued_entries(df, READING_FIELDS).collect())
    assert got == [("a", "signal_1", '"bad"'), ("a", "x", "1"), ("b", "_line", "oops")]


def test_a_line_is_parsed_once_for_all_fields(spark):
    df = spark.createDataFrame([('{"device_id":7}',)], "line string")
    plan = parse_json_lines(df, READING_FIELDS, rescue_col=None)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
