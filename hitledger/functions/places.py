"""Column expressions for geographic coordinates and IP addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(lat: Column, lng: Column) -> Column:
    """Return whether both coordinates are in range. Null and NaN inputs yield false rather than null."""
    return F.coalesce(lat.between(-90, 90) & lng.between(-180, 180), F.lit(False))


def floor_degrees(degrees: Column) -> Column:
    """Round a coordinate down to a whole degree."""
    return F.floor(degrees).try_cast("int")


def distance_km(
    from_lat: Column, from_lng: Column, to_lat: Column, to_lng: Column
) -> Column:
    """Compute the great-circle distance in kilometres using the haversine formula."""
    lat_term = F.sin(F.radians(to_lat - from_lat) / 2) ** 2
    lng_term = F.sin(F.radians(to_lng - from_lng) / 2) ** 2
    haversine = (
        lat_term + F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat)) * lng_term
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def ipv4_network(ip: Column) -> Column:
    """Return a dotted IPv4 address with its last octet set to 0, or null for any other input."""
    is_ipv4 = ip.rlike(r"\A\d{1,3}(?:\.\d{1,3}){3}\z")
    return F.when(is_ipv4, F.concat(F.substring_index(ip, ".", 3), F.lit(".0")))
