"""Alerts raised on a stream, current verdicts, reasons of flags, and the autoencoder of devices."""

import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql.streaming import StreamingQuery
from pulsewatch.plans import series
from pulsewatch.plans.landing import stream_current_verdicts
from pulsewatch.plans.readings import labelled_readings
from pulsewatch.streaming import current

SCORED = "file_name string, device_id long, timestamp timestamp, prediction double"


def _scored_files(n_files=7):
    """Made-up verdicts: few devices, hours and times, so that repeats and late readings occur."""
    rng, start = np.random.default_rng(3), datetime(2025, 3, 1, tzinfo=timezone.utc)
    for k in range(n_files):
        rows = [
            (f"part-{k}", int(rng.integers(3)), start + timedelta(hours=int(rng.integers(4)), minutes=int(rng.integers(6))), float(rng.choice([-1, 1])))
            for _ in range(12)
        ]
        yield [*rows, (f"part-{k}", None, start, -1.0), (f"part-{k}", 1, None, -1.0), rows[0]]


def _expected_alerts(files):
    times, found = defaultdict(set), {}
    for rows in files:
        for _, device, time, prediction in rows:
            if prediction == -1 and device is not None and time is not None:
                times[device, time.replace(minute=0)].add(time)
        for key, seen in times.items():
            if len(seen) > 2:
                found.setdefault(key, (rows[0][0], len(seen)))
    return {(device, hour.timestamp(), *alert) for (device, hour), alert in found.items()}


def test_current_verdicts_parse_lines_on_all_cores(spark, sf0001, tmp_dir, monkeypatch):
    plans, wait = [], StreamingQuery.awaitTermination

    def wait_and_explain(query):
        wait(query)
        plans.append(query._jsq.explainInternal(False))

    monkeypatch.setattr(StreamingQuery, "awaitTermination", wait_and_explain)
    land, out, state = (os.path.join(tmp_dir, p) for p in ("landing", "out", "state"))
    os.makedirs(land)
    with open(f"{land}/a.json", "w") as file:  # made-up readings, one without an id
        file.write('{"reading_id":1,"device_id":7}\n{"device_id":7}\n')
    rows = stream_current_verdicts(spark, sf0001, land, out, state).collect()
    assert [tuple(r) for r in rows] == [(1, "a.json", 7, 1, None, None, None)]
    parsing, _, reading = plans[0].rpartition("Exchange")
    assert "from_json(" in parsing and "from_json(" not in reading


def test_device_windows_never_mix_devices(spark, sf0001, tmp_dir):
    found = series.device_autoencoder_job(spark, sf0001, tmp_dir).collect()
    readings = [r for r in labelled_readings(spark, sf0001).collect() if (r.signal_1 or 0) > 0 and (r.signal_2 or 0) > 0]
    places = defaultdict(list)
    for r in sorted(readings, key=lambda r: (r.timestamp or "", r.row_id)):
        places[r.device_id].append(r.row_id)
    for row in found:
        assert row.error > row.threshold
        assert {row.row_id, row.end_row_id} <= set(places[row.device_id])
