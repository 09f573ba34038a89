"""Affinity analyses: schools with similar purchases and categories frequently adopted together."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.operators.baskets import association_rules
from aulastat.operators.similarity import find_similar_pairs
from aulastat.plans import facts
from aulastat.plans.choices import partition_choices_by_school, unpack_categories
from aulastat.sources import Crm, Source


def similar_partners(
    spark: SparkSession, source: Source, threshold: float = 0.6, min_products: int = 5
) -> DataFrame:
    """Find pairs of schools that adopt nearly the same products, a sign of joint purchasing.

    `similarity` is the Jaccard similarity of their product sets across all seasons. Every pair is
    verified exactly; at most about 2% of the pairs that meet `threshold` are missed.
    """
    crm = Crm(spark, source)
    product_sets = (
        facts.join_leads(crm, facts.product_adoptions(crm))
        .groupBy("partner_id")
        .agg(F.sort_array(F.collect_set("product_id")).alias("items"))
        .where(F.size("items") >= min_products)
    )
    pairs = find_similar_pairs(
        facts.filter_known_partners(crm, product_sets).toDF("id", "items"), threshold
    )
    return pairs.toDF("partner_a", "partner_b", "shared_products", "similarity")


def category_basket_rules(
    spark: SparkSession,
    source: Source,
    min_support: float = 0.005,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine association rules between adopted categories, with one or two in the antecedent.

    A basket is the set of categories that one school adopts in one season.
    """
    crm = facts.filter_non_null_season(Crm(spark, source))
    baskets = (
        unpack_categories(crm, partition_choices_by_school(crm))
        .groupBy("partner_id", "season")
        .agg(F.collect_list("category").alias("items"))
    )
    return association_rules(baskets, Fraction(str(min_support)), min_confidence)
