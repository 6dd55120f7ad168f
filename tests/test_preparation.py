"""Preparing landed raw files."""

import gzip
import json

from pulsewatch.plans.landing import prepare_labelled_readings, prepared_files_check


def test_earlier_files_in_the_output_folder_stay_apart(spark, tmp_path):
    landed, out = tmp_path / "landed", tmp_path / "out"
    for folder in (landed, out):
        folder.mkdir()
    # Readings made up for the test.
    for name, rows in {"a.json.gz": 400, "b.json.gz": 3}.items():
        reading = lambda i: {"reading_id": i, "timestamp": "2025-03-01 10:00:00.5" if i else "junk", "device_id": 1, "calories_burnt": 2.0, "miles_walked": 4.0, "num_steps": 7}
        (landed / name).write_bytes(gzip.compress("".join(json.dumps(reading(i)) + "\n" for i in range(rows)).encode()))
    (out / "old.json.gz").write_bytes(gzip.compress(b'{"reading_id":9}\n'))

    for _ in range(2):
        rows = prepare_labelled_readings(spark, str(landed), str(out)).collect()
        assert len(rows) == 403 and {r.source_file for r in rows} == {"a.json.gz", "b.json.gz"}
        assert {(r.anomaly, r.signal_1, r.signal_2, r.signal_3) for r in rows} == {(1, 2.0, 4.0, 7), (-1, 4.0, 2.0, 7)}
    checked = sorted(tuple(r) for r in prepared_files_check(spark, str(landed), str(out)).collect())
    assert checked == [("a.json.gz", 400, 400, 399, 2, True), ("b.json.gz", 3, 3, 2, 0, True)]


def test_an_empty_landing_folder_gives_no_rows(spark, tmp_path):
    (tmp_path / "landed").mkdir()
    assert prepare_labelled_readings(spark, str(tmp_path / "landed"), str(tmp_path / "out")).count() == 0
