import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsewatch.operators.registry import current_stages


def test_promotion_archives_previous_holder(spark):
    t = dt.datetime
    versions = spark.createDataFrame([("m", 1), ("m", 2), ("m", 3)], "model_name string, version bigint")
    events = spark.createDataFrame(
        [
            (1, "m", 1, " Production", t(2025, 1, 1)),
            (2, "m", 2, "STAGING", t(2025, 1, 2)),
            (3, "m", 2, "production ", t(2025, 1, 3)),
            (4, "m", 3, "Staging", t(2025, 1, 3)),
            (5, "m", 9, "Production", t(2025, 1, 4)),
        ],
        "event_id bigint, model_name string, version bigint, stage string, changed_at timestamp",
    )
    got = {r.version: (r.stage, r.changed_at) for r in current_stages(versions, events).collect()}
    assert got == {1: ("archived", t(2025, 1, 3)), 2: ("production", t(2025, 1, 3)), 3: ("staging", t(2025, 1, 3))}
    assert sum(1 for s, _ in got.values() if s == "production") == 1


def test_same_time_promotion_is_ordered_by_event_id(spark):
    t = dt.datetime
    versions = spark.createDataFrame([("a", 1), ("a", 2)], "model_name string, version bigint")
    events = spark.createDataFrame(
        [(10, "a", 2, "Production", t(2025, 2, 24)), (11, "a", 1, "Production", t(2025, 2, 24))],
        "event_id bigint, model_name string, version bigint, stage string, changed_at timestamp",
    )
    got = {r.version: r.stage for r in current_stages(versions, events).collect()}
    assert got == {1: "production", 2: "archived"}
