"""Results of series and stream jobs, rebuilt independently from the stored tables."""

import json
import os
from collections import defaultdict

import numpy as np
import pytest
from pulsewatch.plans import forest, landing, series


@pytest.fixture(scope="module")
def windows(spark, sf0001):
    """Every window of ten as ``(series, start) -> (values, error)``, by NumPy alone."""
    layers = series.production_layers(spark, sf0001)
    points, found = defaultdict(list), {}
    for r in spark.read.parquet(f"{sf0001}/series_points.parquet").collect():
        points[r.series_id].append((r.pos, r.value))
    for key, given in points.items():
        given.sort()
        for i in range(len(given) - 9):
            values = [v for _, v in given[i : i + 10]]
            if None not in values:
                out = np.array(values)
                for w, b in layers:
                    out = np.maximum(w @ out + b, 0)
                found[key, given[i][0]] = (values, float(((out - values) ** 2).mean()), i == len(given) - 10)
    return found


def test_flagged_windows_are_located(spark, sf0001, windows):
    errors = defaultdict(list)
    for (key, pos), (values, error, last) in windows.items():
        if not last:
            errors[key].append((pos, values[0], error))
    expected = set()
    for key, rows in errors.items():
        every = np.array([e for *_, e in rows])
        if len(every) > 1:
            expected |= {(key, pos, value) for pos, value, e in rows if e > every.mean() + 2 * every.std(ddof=1)}
    assert {tuple(r) for r in series.locate_anomalies(spark, sf0001).collect()} == expected and expected


def test_latest_window_is_scored(spark, sf0001, windows):
    latest = {}
    for (key, pos), (_, error, last) in windows.items():
        if not last and pos > latest.get(key, (-1,))[0]:
            latest[key] = (pos, error)
    rows = {r.series_id: (r.pos, r.error) for r in series.score_latest_sequence(spark, sf0001).collect()}
    assert {k: p for k, (p, _) in rows.items()} == {k: p for k, (p, _) in latest.items()}
    assert [rows[k][1] for k in latest] == pytest.approx([e for _, e in latest.values()])


def test_device_series_hold_the_report(spark, sf001):
    report = defaultdict(list)
    for r in forest.production_anomaly_report(spark, sf001).collect():
        report[r.device_id].append((r.hour, r.anomaly_count))
    rows = forest.device_anomaly_series(spark, sf001).collect()
    assert {r.device_id: [tuple(p) for p in r.points] for r in rows} == {d: sorted(p) for d, p in report.items()}
    assert all(r.hours == len(r.points) for r in rows)


def _land(folder, name, steps):
    """Land made-up readings with these step counts."""
    os.makedirs(folder, exist_ok=True)
    lines = [json.dumps({"timestamp": "2025-03-02 10:00:00.5", "device_id": 7, "signal_1": s / 20, "signal_2": s / 2000, "signal_3": s, "anomaly": 1}) for s in steps]
    with open(os.path.join(folder, f".{name}"), "w") as out:
        out.write("".join(f"{line}\n" for line in lines))
    os.replace(os.path.join(folder, f".{name}"), os.path.join(folder, name))


def test_named_table_and_view_hold_each_row_once(spark, sf0001, tmp_dir):
    land, path, state = (os.path.join(tmp_dir, p) for p in ("land", "table", "state"))
    table = f"scored_{os.path.basename(tmp_dir).replace('-', '_').lower()}"
    for name, steps in (("a.json", [100, 200, 200]), ("b.json", [300])):
        _land(land, name, steps)
        landing.stream_scoring_to_table(spark, sf0001, land, table, path, state)
    rows = lambda df: sorted((r.file_name, r.signal_3) for r in df.collect())
    expected = [("a.json", 100), ("a.json", 200), ("a.json", 200), ("b.json", 300)]
    assert rows(spark.read.table(table)) == expected
    view = landing.view_of_stream(spark, path, os.path.join(tmp_dir, "view"), os.path.join(tmp_dir, "view-state"))
    assert rows(view) == expected
