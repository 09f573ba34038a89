"""Association rules with one or two items in the antecedent.

Spark's FP-growth cannot cap itemsets at three items, so a few baskets that contain nearly the
whole catalogue, such as a central buyer's, would make it enumerate all of their subsets.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulastat.sinks import materialize

_ITEM_COLUMNS = ("first", "second", "third")


def association_rules(
    baskets: DataFrame, min_support: Fraction, min_confidence: float
) -> DataFrame:
    """Mine `antecedent` -> `consequent` rules from baskets of distinct, non-null `items`.

    The output column `baskets` is the rule's support count, at least `min_support` of all baskets.
    """
    itemsets = materialize(frequent_itemsets(baskets, min_support))
    total_baskets = itemsets.where(F.size("items") == 0).select("baskets").scalar()
    item_counts = itemsets.where(F.size("items") == 1).select(
        F.explode("items"), "baskets"
    )
    confidence = F.col("baskets") / F.col("with_antecedent")
    return (
        itemsets.where(F.size("items") > 1)
        .withColumn("consequent", F.explode("items"))
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
        .join(itemsets.toDF("antecedent", "with_antecedent"), "antecedent")
        .join(item_counts.toDF("consequent", "with_consequent"), "consequent")
        .where(confidence >= min_confidence)
        .select(
            "antecedent",
            "consequent",
            "baskets",
            confidence.alias("confidence"),
            (confidence / (F.col("with_consequent") / total_baskets)).alias("lift"),
        )
    )


def frequent_itemsets(baskets: DataFrame, min_support: Fraction) -> DataFrame:
    """Return sorted itemsets of up to three items that meet `min_support`, including the empty set.

    Identical baskets are processed once, and infrequent items are pruned first since no frequent
    itemset can contain one. Subsets are partially aggregated in the task that generates them.
    """
    basket_counts = materialize(
        baskets.groupBy(F.sort_array("items").alias("items")).count()
    )
    total_baskets = basket_counts.agg(F.sum("count")).scalar()
    support = F.sum("count").alias("baskets")
    is_frequent = (
        F.col("baskets") * min_support.denominator
        >= total_baskets * min_support.numerator
    )
    item_counts = (
        basket_counts.withColumn("item", F.explode("items"))
        .groupBy("item")
        .agg(support)
    )
    frequent_items = item_counts.where(is_frequent).agg(F.collect_list("item")).scalar()

    # Each item column takes an item after the previous column's, or null, which ends the subset.
    candidates = F.array_append(
        F.array_intersect("items", frequent_items), F.get("items", -1)
    )
    subsets = basket_counts.select("count", candidates.alias("rest"))
    for item_col in _ITEM_COLUMNS:
        subsets = subsets.select(
            "*", F.posexplode_outer("rest").alias("index", item_col)
        )
        remaining_items = F.slice("rest", F.col("index") + 2, F.size("rest"))
        subsets = subsets.withColumn("rest", remaining_items).drop("index")
    itemsets = subsets.groupBy(*_ITEM_COLUMNS).agg(support).where(is_frequent)
    return itemsets.select(
        F.array_compact(F.array(*_ITEM_COLUMNS)).alias("items"), "baskets"
    )
