"""Column functions: pure expressions that stay inside Spark's code generation."""

from pulsewatch.functions.times import epoch_seconds, hour_start, parse_reading_time

__all__ = ["epoch_seconds", "hour_start", "parse_reading_time"]
