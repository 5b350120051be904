"""Column-level helpers: all built from Spark SQL functions, evaluated in the JVM."""

from fleetlens.functions.timestamps import format_trip_time, parse_trip_time
from fleetlens.functions.bands import band_label, DISTANCE_BANDS, FARE_BANDS

__all__ = ["parse_trip_time", "format_trip_time", "band_label", "DISTANCE_BANDS", "FARE_BANDS"]
