"""pulsewatch: anomaly detection on device readings and series, built on Apache Spark.

The package prepares and labels readings, trains and stores isolation forests
and windowed autoencoders, scores tables and arriving files with the same
code, and reports anomalies by device and hour.  Every step is a DataFrame or
Structured Streaming operator, so the same code runs on a laptop and on a
cluster.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value inside UDFs.

    Executors then need no copy of the package on their path; when it is
    installed there anyway, nothing changes.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
