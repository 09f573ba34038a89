"""Join adoptions to categories and aggregate adoption flags per lead or partner and season."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulastat.functions import bitsets
from aulastat.functions.filters import Filters, matches_filters
from aulastat.functions.status import status_code
from aulastat.operators.sizes import broadcast_if_small, is_catalogue_sized

_NUMBERING_SHARDS = 64


def join_categories_via_product(
    adoptions: DataFrame, product: DataFrame, categories: DataFrame
) -> DataFrame:
    """Join `adoptions` to `categories`, looking up the `category_id` of each `product_id`."""
    products = broadcast_if_small(product.select("product_id", "category_id"))
    categorized = adoptions.join(products, "product_id")
    return categorized.join(broadcast_if_small(categories), "category_id")


def with_category(
    adoptions: DataFrame, product: DataFrame, category: DataFrame, filters: Filters = ()
) -> DataFrame:
    """Add `category_id` and the category's name, `category`, to rows that have a `product_id`.

    Rows are dropped if their product or its category is unknown, or if the name fails a filter.
    """
    name = F.col("name")
    category_names = category.where(matches_filters(name, filters)).select(
        "category_id", name.alias("category")
    )
    return join_categories_via_product(adoptions, product, category_names)


def index_category_names(category: DataFrame) -> DataFrame:
    """Return each `category_id` with its name, `category`, and that name's index, `number`.

    A table too large for one task is indexed in shards, which leaves gaps in the indices.
    """
    name = F.col("name")
    num_shards = 1 if is_catalogue_sized(category) else _NUMBERING_SHARDS
    shard = F.pmod(F.hash(name), F.lit(num_shards))
    rank = F.dense_rank().over(Window.partitionBy(shard).orderBy(name))
    index = ((rank - 1) * num_shards + shard).alias("number")
    return category.coalesce(num_shards).select(
        "category_id", name.alias("category"), index
    )


def category_bitmask_columns(category_index: DataFrame) -> dict[str, Column]:
    """Encode `number` as a bitset, with enough word columns for all of `category_index`."""
    [max_index] = category_index.agg(F.zeroifnull(F.max("number"))).first()
    return bitsets.singleton_bitset(F.col("number"), max_index)


def evidence(df: DataFrame, flag_col: str) -> DataFrame:
    """Select each row's `lead_id` with `flag_col` set to 1, as input for `flag_leads`."""
    return df.select("lead_id", F.lit(1).alias(flag_col))


def flag_leads(
    leads: DataFrame, flag_df: DataFrame, *other_dfs: DataFrame
) -> DataFrame:
    """Add flags to leads from DataFrames that have a `lead_id` and flag or bitmask columns.

    Flags are combined with bitwise OR. All inputs are reduced to one row per lead in a single
    aggregation before the join, so a lead with very many rows does not skew it.
    """
    combined = flag_df
    for other_df in other_dfs:
        combined = combined.unionByName(other_df, allowMissingColumns=True)
    flag_cols = [name for name in combined.columns if name != "lead_id"]
    lead_flags = combined.groupBy("lead_id").agg(
        *(F.bit_or(name).alias(name) for name in flag_cols)
    )
    return leads.join(lead_flags, "lead_id", "left").fillna(0, flag_cols)


def aggregate_season_flags(leads: DataFrame, *flag_dfs: DataFrame) -> DataFrame:
    """Aggregate the flags from `flag_leads` per `partner_id` and `season` with bitwise OR."""
    flagged = flag_leads(leads, *flag_dfs)
    flag_aggs = [
        F.bit_or(name).alias(name)
        for name in flagged.columns
        if name not in leads.columns
    ]
    return flagged.groupBy("partner_id", "season").agg(*flag_aggs)


def status_per_season(flagged_leads: DataFrame) -> DataFrame:
    """Return the lead count, adoption flags and `status` for each partner and season."""
    has_adoption = F.max("has_adoption")
    has_rival = F.max("has_rival")
    return flagged_leads.groupBy("partner_id", "season").agg(
        F.count("*").alias("leads"),
        has_adoption.alias("has_adoption"),
        has_rival.alias("has_rival"),
        F.greatest(has_adoption, has_rival).alias("has_info"),
        status_code(has_adoption, has_rival).alias("status"),
    )
