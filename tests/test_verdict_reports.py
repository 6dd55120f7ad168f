"""Reports on the production forest's verdicts, rebuilt in pandas from the scored rows."""

import pandas as pd
import pytest

from pulsewatch.plans import forest


@pytest.fixture(scope="module")
def scored(spark, sf0001):
    labelled = spark.read.parquet(f"{sf0001}/labelled_readings.parquet").toPandas()
    return labelled.merge(forest.batch_score_production(spark, sf0001).toPandas(), on="row_id", validate="one_to_one")


def test_predictions_stand_beside_their_rows(spark, sf0001, scored):
    got = forest.attach_predictions(spark, sf0001).toPandas().sort_values("row_id", ignore_index=True)
    pd.testing.assert_frame_equal(got, scored.sort_values("row_id", ignore_index=True)[list(got.columns)])


def test_only_flagged_readings_are_kept(spark, sf0001, scored):
    got = forest.filter_anomalies(spark, sf0001).toPandas()
    assert sorted(got.row_id) == sorted(scored[scored.prediction == -1].row_id) and len(got)


def test_device_summary_counts_flags_and_labels(spark, sf0001, scored):
    got = {r.device_id: r for r in forest.device_anomaly_summary(spark, sf0001).collect()}
    assert set(got) == set(scored.device_id)
    for device, rows in scored.groupby("device_id"):
        flagged = rows[rows.prediction == -1]
        row = got[device]
        assert (row.readings, row.flagged, row.labelled) == (len(rows), len(flagged), (rows.anomaly == -1).sum())
        times = pd.to_datetime(flagged.timestamp)
        first, last = (times.min(), times.max()) if len(times) else (None, None)
        assert (row.first_flagged, row.last_flagged) == (first, last)
