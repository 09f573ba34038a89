"""Load raw extracts, storing valid rows and quarantining the rest with a rejection reason.

Each load writes two partitions, `zone=accepted` and `zone=quarantine`. They are written in one pass
and published atomically, so every row is in exactly one of them, even after an interruption.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.operators.sizes import broadcast_if_small
from aulastat.operators.skew import skew_aware_join
from aulastat.sinks import Output, Table, materialize, output_folder
from aulastat.sources import Crm, Source

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def lead_extract_load(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load valid leads into `leads`, partitioned by season; quarantine the rest with a `verdict`.

    Returns the written rows from both zones. Rerunning on the same files writes nothing.
    """
    table = Table(spark, f"{output_folder(spark, output)}/leads")
    input_tables = ["crm_lead", "partner", "crm_stage"]
    return _load(
        Crm(spark, source),
        input_tables,
        _validate_leads,
        table,
        partition_by=["season"],
    )


def adoption_extract_load(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load deduplicated own adoptions into `adoptions`, enriched with school, season and category.

    Rows with a missing lead, product or category are quarantined with a `verdict`. Returns the
    written rows from both zones. Rerunning on the same files writes nothing.
    """
    table = Table(spark, f"{output_folder(spark, output)}/adoptions")
    input_tables = ["own_adoption", "crm_lead", "product", "category"]
    return _load(Crm(spark, source), input_tables, _validate_adoptions, table)


def _load(
    crm: Crm,
    input_tables: Sequence[str],
    validate: Callable[[Crm], DataFrame],
    table: Table,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    zone = F.when(F.col("verdict") == ACCEPTED, ACCEPTED).otherwise(QUARANTINE)
    result = table.refresh(
        crm.fingerprint(input_tables),
        lambda: validate(crm).withColumn("zone", zone),
        partition_by=["zone", *partition_by],
    )
    return result.drop("zone")


def _validate_leads(crm: Crm) -> DataFrame:
    orphan_ids = _find_orphan_partner_ids(crm).withColumn("is_unknown", F.lit(True))
    stages = crm["crm_stage"].select("stage_id", F.lit(True).alias("has_stage"))
    verdict = (
        F.when(F.isnull("partner_id"), "no_partner")
        .when(F.col("is_unknown"), "unknown_partner")
        .when(F.isnull("season"), "no_season")
        .when(F.isnull("has_stage"), "unknown_stage")
        .otherwise(ACCEPTED)
    )
    return (
        skew_aware_join(crm["crm_lead"], orphan_ids, "partner_id", "left")
        .join(broadcast_if_small(stages), "stage_id", "left")
        .select(*crm["crm_lead"].columns, verdict.alias("verdict"))
    )


def _find_orphan_partner_ids(crm: Crm) -> DataFrame:
    """Materialize the `partner_id` values that appear in leads but not in the partner table.

    The result is usually small enough to broadcast. This avoids shuffling the leads and their
    large notes, as a direct join with the partner table would.
    """
    referenced_ids = crm["crm_lead"].select("partner_id").dropna().distinct()
    return materialize(referenced_ids.join(crm["partner"], "partner_id", "left_anti"))


def _validate_adoptions(crm: Crm) -> DataFrame:
    leads = crm["crm_lead"].select(
        "lead_id", "partner_id", "season", F.lit(True).alias("has_lead")
    )
    products = crm["product"].select(
        "product_id", "category_id", F.lit(True).alias("has_product")
    )
    categories = crm["category"].select("category_id", F.col("name").alias("category"))
    verdict = (
        F.when(F.isnull("has_lead"), "unknown_lead")
        .when(F.isnull("has_product"), "unknown_product")
        .when(F.isnull("category"), "no_category")
        .otherwise(ACCEPTED)
    )
    adoptions = crm["own_adoption"]
    return (
        skew_aware_join(
            adoptions, leads, "lead_id", "left", then=_deduplicate_with_counts
        )
        .join(broadcast_if_small(products), "product_id", "left")
        .join(broadcast_if_small(categories), "category_id", "left")
        .withColumn("verdict", verdict)
        .select(
            *adoptions.columns,
            "partner_id",
            "season",
            "category",
            "deliveries",
            "verdict",
        )
    )


def _deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("deliveries"))
