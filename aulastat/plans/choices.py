"""Categories adopted per school and season, packed into bitmasks to reduce shuffle size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulastat.functions import bitsets
from aulastat.operators.adoptions import (
    category_bitmask_columns,
    index_category_names,
    join_categories_via_product,
)
from aulastat.operators.sizes import broadcast_if_small
from aulastat.plans import facts
from aulastat.session import shuffle_partitions
from aulastat.sources import Crm


def packed_choices(crm: Crm) -> DataFrame:
    """Return an `adopted` bitmask per `partner_id`, `season` and `word` of 64 category names.

    Adoptions are pre-aggregated per lead before the join to leads, and leads per school before
    the join to schools. Seasons can be compared with bitwise operations.
    """
    categories = _indexed_category_names(crm)
    bitmask_cols = category_bitmask_columns(categories)
    bitmask_aggs = [F.bit_or(name).alias(name) for name in bitmask_cols]
    adoptions = join_categories_via_product(
        crm["own_adoption"], crm["product"], categories
    ).withColumns(bitmask_cols)
    leads = (
        adoptions.groupBy("lead_id").agg(*bitmask_aggs).join(crm["crm_lead"], "lead_id")
    )
    return (
        leads.groupBy("partner_id", "season")
        .agg(*bitmask_aggs)
        .select(
            "partner_id",
            "season",
            F.posexplode(F.array(*bitmask_cols)).alias("word", "adopted"),
        )
        .where(F.col("adopted") != 0)
    )


def partition_choices_by_school(crm: Crm, packed: DataFrame | None = None) -> DataFrame:
    """Partition known schools' packed choices by `partner_id` so per-school steps need no shuffle."""
    packed = packed_choices(crm) if packed is None else packed
    # An explicit partition count stops Spark from coalescing partitions that grow when unpacked.
    by_school = packed.repartition(shuffle_partitions(crm.spark), "partner_id")
    return facts.filter_known_partners(crm, by_school)


def unpack_categories(
    crm: Crm, df: DataFrame, bitmask: Column | str = "adopted"
) -> DataFrame:
    """Expand each packed row into one row per `category` set in `bitmask`, with its `number`."""
    word = bitsets.word_index(F.col("number")).alias("word")
    categories = (
        _indexed_category_names(crm).select(word, "number", "category").distinct()
    )
    return df.join(broadcast_if_small(categories), "word").where(holds(bitmask))


def holds(bitmask: Column | str) -> Column:
    """Return whether the bit for an unpacked row's category is set in `bitmask`."""
    return bitsets.has_bit(bitmask, F.col("number"))


def _indexed_category_names(crm: Crm) -> DataFrame:
    return index_category_names(crm["category"].dropna(subset="name"))
