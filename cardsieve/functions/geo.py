"""Validation and distance expressions for coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, nanvl, pi, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def is_latitude(degrees: Column) -> Column:
    return degrees.between(-90.0, 90.0)


def is_longitude(degrees: Column) -> Column:
    return degrees.between(-180.0, 180.0)


def is_valid_coordinate(lat_col: str, long_col: str) -> Column:
    """Check whether the named columns contain a valid latitude and longitude."""
    return is_latitude(col(lat_col)) & is_longitude(col(long_col))


def great_circle_km(
    lat_a: Column, long_a: Column, lat_b: Column, long_b: Column
) -> Column:
    """Return the haversine distance in km between two valid points, or null if any coordinate is null."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    half_chord = sqrt(
        haversine(lat_b - lat_a) + cos_lat_product * haversine(long_b - long_a)
    )
    # For antipodal points, rounding error can push the half chord above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(half_chord), pi() / 2)
