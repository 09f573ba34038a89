"""Look up a school's region, either from its address or from its reported enrolment."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulastat.operators.sizes import broadcast_if_small

ADDRESS_LEVELS = ("commune", "city", "region")


def with_address(df: DataFrame, place: DataFrame) -> DataFrame:
    """Add `commune`, `city` and `region`, with their ids, to rows that have a `place_id`.

    These are the place, its parent and its grandparent, regardless of their actual level. A null
    or unmatched key leaves that level and all higher levels null; no rows are dropped.
    """
    places = broadcast_if_small(place.select("place_id", "name", "parent_id"))
    join_keys = ["place_id", *(f"_{level}_parent" for level in ADDRESS_LEVELS)]
    for level, (join_key, parent_key) in zip(ADDRESS_LEVELS, pairwise(join_keys)):
        level_lookup = places.toDF(f"{level}_id", level, parent_key)
        df = df.join(level_lookup, F.col(join_key) == F.col(f"{level}_id"), "left")
    return df.drop(*join_keys[1:])


def with_reported_region(enrolment: DataFrame, place: DataFrame) -> DataFrame:
    """Keep the enrolment rows whose `region_id` is a known place and add its name as `region`."""
    regions = place.select(
        F.col("place_id").alias("region_id"), F.col("name").alias("region")
    )
    return enrolment.join(broadcast_if_small(regions), "region_id")
