"""CSV exports of call lists for the sales team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.functions.status import is_adopted
from aulastat.operators.seasons import pair_seasons
from aulastat.plans import facts
from aulastat.session import shuffle_partitions
from aulastat.sinks import Output, Table, output_folder
from aulastat.sources import Crm, Source

# Spreadsheet-compatible CSV (RFC 4180), configured so that arbitrary text round-trips unchanged.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline CSV files are not splittable, and spreadsheets are limited to about a million rows.
    "maxRecordsPerFile": "1000000",
}


def lost_partner_export(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Export the schools that adopted last season but not this one, with their latest visit note.

    The `call_lists` table is written as CSV partitioned by `user_id`; schools with a null
    `user_id` go to Spark's default partition. Returns the rows read back from the files, where
    empty strings become null.
    """
    crm = Crm(spark, source)
    table = Table(spark, f"{output_folder(spark, output)}/call_lists")

    def build_call_lists() -> DataFrame:
        # Range partitioning gives most users one file but spreads very long lists across tasks.
        num_partitions = shuffle_partitions(spark)
        return get_lost_partners(crm).repartitionByRange(
            num_partitions, "user_id", "partner_id"
        )

    write_args = {
        "partition_by": ["user_id"],
        "file_format": "csv",
        "options": CSV_OPTIONS,
    }
    return table.refresh(
        crm.fingerprint([*facts.STATUS_TABLES, "partner"]),
        build_call_lists,
        **write_args,
    )


def get_lost_partners(crm: Crm) -> DataFrame:
    """Return the call list rows. Notes can be large, so they are joined only to selected leads."""
    crm = facts.filter_recent_seasons(crm, back=1)
    latest_lead = F.max(F.struct("updated_at", "lead_id"))["lead_id"].alias("lead_id")
    schools = pair_seasons(facts.flagged_leads(crm), crm.season(), latest_lead)
    name = F.col("display_name").alias("name")
    return (
        schools.where(is_adopted("status_prev") & ~is_adopted("status_current"))
        .join(crm["partner"], "partner_id")
        .join(crm["crm_lead"].select("lead_id", "note"), "lead_id")
        .select("user_id", "partner_id", name, "status_current", "lead_id", "note")
    )
