"""Distances between sites on a flat metric grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distance_km(a: Column, b: Column) -> Column:
    """Straight line in kilometres between two structs with easting_m and northing_m; NULL if one is missing."""
    east, north = (a[c].cast("double") - b[c].cast("double") for c in ("easting_m", "northing_m"))
    return F.sqrt(east * east + north * north) / 1000


def span_km(sites: Column) -> Column:
    """The greatest distance between any two of an array of located sites; 0 for one, NULL for none.

    Every pair is compared, so the array should hold different sites of one
    group, of which there are as many as stations at most.
    """
    return F.array_max(F.transform(sites, lambda a: F.array_max(F.transform(sites, lambda b: distance_km(a, b)))))
