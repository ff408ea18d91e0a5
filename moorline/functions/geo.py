"""Geospatial expressions on a spherical Earth. Angles are in degrees and distances are in metres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def is_valid_position(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that both coordinates are non-null and in range. (0, 0) means no GPS fix and is invalid."""
    return F.expr(
        f"""({latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180
             AND ({latitude} != 0 OR {longitude} != 0)) IS TRUE"""
    )


def position(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Build the struct of ``latitude`` and ``longitude`` that ``distance_m`` expects."""
    return F.named_struct(F.lit("latitude"), latitude, F.lit("longitude"), longitude)


def distance_m(a: Column, b: Column) -> Column:
    """Compute the great-circle distance between two positions using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(b.latitude - a.latitude) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(b.longitude - a.longitude) / 2), 2)
    haversine = (
        lat_term
        + F.cos(F.radians(a.latitude)) * F.cos(F.radians(b.latitude)) * lon_term
    )
    # For antipodal points, rounding error can push the sum slightly above 1, where asin returns NaN.
    return F.nanvl(F.asin(F.sqrt(haversine)), F.pi() / 2) * (2 * EARTH_RADIUS_M)
