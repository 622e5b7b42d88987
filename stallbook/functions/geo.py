"""SQL expressions for geographic distances."""

from __future__ import annotations

EARTH_RADIUS_KM = 6371


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> str:
    """Return SQL for the haversine distance between points in degrees; null on any null input."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a})) "
        f"* cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    return f"{2 * EARTH_RADIUS_KM} * atan2(sqrt(abs({haversine})), sqrt(abs(1 - ({haversine}))))"
