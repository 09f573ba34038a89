"""Rollups over place, category and school network hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.operators.hierarchies import ancestor_paths, find_roots
from aulastat.operators.sizes import broadcast_if_small
from aulastat.operators.skew import skew_aware_join, with_group_totals
from aulastat.plans import facts
from aulastat.sinks import materialize
from aulastat.sources import Crm, Source


def place_tree_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count schools and current-season adopters for each place, including its descendants.

    `root_id` and `depth` locate the place in its tree; both are null if its ancestors form a cycle.
    """
    crm = Crm(spark, source)
    paths = ancestor_paths(
        crm["place"].select("place_id", "parent_id").toDF("node", "parent")
    )
    totals = (
        facts.with_adopter_flag(crm, crm["partner"])
        .groupBy(F.col("place_id").alias("node"))
        .agg(F.count("*").alias("partners"), F.count_if("adopts").alias("adopters"))
        .join(broadcast_if_small(paths), "node")
        .withColumn("node", F.explode("path"))
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"), F.sum("adopters").alias("adopters"))
    )
    return paths.join(totals, "node", "left").select(
        F.col("node").alias("place_id"),
        F.when(F.col("is_rooted"), F.element_at("path", -1)).alias("root_id"),
        F.when(F.col("is_rooted"), F.size("path") - 1).alias("depth"),
        F.zeroifnull("partners").alias("partners"),
        F.zeroifnull("adopters").alias("adopters"),
    )


def category_tree_adoption(spark: SparkSession, source: Source) -> DataFrame:
    """Count adopting schools per category subtree for this season, last season and both."""
    crm = facts.filter_recent_seasons(Crm(spark, source), back=1)
    edges = crm["category"].select("category_id", "parent_id").toDF("node", "parent")
    paths = ancestor_paths(edges).select(F.col("node").alias("category_id"), "path")
    is_current = F.col("season") == crm.season()
    adopted_current = F.col("now")
    adopted_prev = F.col("before")
    conditions = {
        "partners_current": adopted_current,
        "partners_prev": adopted_prev,
        "partners_both": adopted_current & adopted_prev,
    }
    subtree_adoptions = (
        facts.join_leads(crm, facts.categorized_adoptions(crm))
        .join(broadcast_if_small(paths), "category_id")
        .withColumn("category_id", F.explode("path"))
        .groupBy("partner_id", "category_id")
        .agg(F.bool_or(is_current).alias("now"), F.bool_or(~is_current).alias("before"))
    )
    totals = (
        facts.filter_known_partners(crm, subtree_adoptions)
        .groupBy("category_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    categories = crm["category"].select("category_id", "name")
    return categories.join(totals, "category_id", "left").fillna(0, list(conditions))


def partner_network_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return each school's network root and depth, with the network's school and adopter counts.

    The root (`head_id`) is the top-level parent account, or the lowest ID in the cycle if the
    ancestors form one.
    """
    crm = Crm(spark, source)
    partners = crm["partner"]
    valid_parent_ids = partners.select(F.col("partner_id").alias("parent_id"))
    edges = skew_aware_join(
        partners, valid_parent_ids, "parent_id", "left_semi"
    ).select("partner_id", "parent_id")
    roots = find_roots(edges.toDF("node", "parent")).withColumnRenamed(
        "node", "partner_id"
    )
    schools = facts.with_adopter_flag(
        crm, partners.join(roots, "partner_id", "left")
    ).select(
        "partner_id",
        F.coalesce("head", "partner_id").alias("head_id"),
        F.zeroifnull("depth").cast("int").alias("depth"),
        "adopts",
    )
    return with_group_totals(
        materialize(schools),
        "head_id",
        F.count("*").alias("network_partners"),
        F.count_if("adopts").alias("network_adopters"),
    ).select("partner_id", "head_id", "depth", "network_partners", "network_adopters")
