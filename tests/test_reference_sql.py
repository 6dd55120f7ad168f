"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from pulsewatch.plans import forest, landing, readings, series

TABLES = ["device_readings", "landing_lines", "labelled_readings", "series_points", "spike_offsets",
          "model_versions", "stage_events"]

CASES = [
    (readings.parse_timestamp, readings.PARSED_READING_TIMES_SQL),
    (readings.epoch_seconds, readings.READING_EPOCH_SECONDS_SQL),
    (readings.dedupe_device_readings, readings.LATEST_READINGS_SQL),
    (readings.reading_validation_quarantine, readings.READING_QUARANTINE_SQL),
    (readings.late_reading_report, readings.LATE_READINGS_PER_FILE_SQL),
    (readings.hourly_device_anomalies, readings.LABELLED_ANOMALY_HOURS_SQL),
    (readings.per_batch_anomaly_rate, readings.BATCH_ANOMALY_RATE_SQL),
    (forest.current_model_stages, forest.CURRENT_MODEL_STAGES_SQL),
    (readings.feature_projection, readings.LABELLED_FEATURES_SQL),
    (forest.conform_to_signature, forest.SIGNATURE_FEATURES_SQL),
    (series.inject_spikes, series.SPIKED_POINTS_SQL),
    (series.sliding_sequences, series.SERIES_WINDOWS_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, scale, job, sql):
    root = os.path.join(data_dir, scale)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, root).collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in _duck(root, sql)), key=repr)
    assert got == want


def test_file_inventory_matches_sql(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "sf0.01")
    lines = spark.read.parquet(os.path.join(root, "landing_lines.parquet"))
    rows = sorted(lines.collect(), key=lambda r: (r.file_name, r.line_no))
    import gzip
    from itertools import groupby

    for name, group in groupby(rows, key=lambda r: r.file_name):
        with open(os.path.join(tmp_dir, name), "wb") as out:
            out.write(gzip.compress("".join(r.line + "\n" for r in group).encode()))
    got = sorted(tuple(r) for r in landing.file_inventory(spark, tmp_dir).select("file_name", "lines", "records", "max_line_bytes").collect())
    assert got == sorted(_duck(root, landing.LANDED_FILE_INVENTORY_SQL))
