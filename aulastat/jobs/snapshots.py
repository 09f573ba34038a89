"""Change data capture (CDC) between two full extracts of the CRM."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.operators.changes import LEAD_VALUES
from aulastat.session import run_concurrently
from aulastat.sinks import Output, Table, output_folder
from aulastat.sources import LATER_TABLES, Crm, Source

# Each table's primary key, followed by the columns compared to detect updates.
COMPARED_COLUMNS = {
    "crm_lead": ("lead_id", *LEAD_VALUES),
    "own_adoption": ("adoption_id", "lead_id", "product_id"),
    "rival_adoption": ("rival_id", "lead_id"),
}
_SIDES = ("before", "after")


def snapshot_change_capture(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Log, apply and return the inserts, updates and deletes between two extracts.

    This also detects deleted adoptions, which no feed delivers. The changes are written to
    `change_log` first. Each table under `captured` is initialized from the earlier extract and
    then updated incrementally. Steps already completed for the same files are skipped.
    """
    crm = Crm(spark, source)
    folder = output_folder(spark, output)
    input_tables = [*LATER_TABLES, *LATER_TABLES.values()]
    crm.check_schemas(input_tables)
    fingerprint = crm.fingerprint(input_tables)
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    change_log_df = Table(spark, f"{folder}/change_log").refresh(
        fingerprint,
        lambda: reduce(
            union, (_diff_snapshots(crm, name) for name in COMPARED_COLUMNS)
        ),
        partition_by=["table_name"],
    )

    def apply_changes(name: str) -> None:
        table = Table(spark, f"{folder}/captured/{name}")
        base_fingerprint = crm.fingerprint([name])
        if table.holds(fingerprint):
            return
        key, *value_cols = COMPARED_COLUMNS[name]
        if not table.holds(base_fingerprint):
            table.upsert(
                crm[name].select(key, *value_cols).distinct(),
                [key],
                label=base_fingerprint,
                afresh=True,
            )
        after_cols = (F.col(f"{col}_after").alias(col) for col in value_cols)
        columns = [F.col("row_id").alias(key), *after_cols]
        changes_df = change_log_df.where(F.col("table_name") == name)
        is_delete = F.col("action") == "delete"
        table.upsert(
            changes_df, [key], delete=is_delete, columns=columns, label=fingerprint
        )

    run_concurrently(spark, apply_changes, COMPARED_COLUMNS)
    return change_log_df


def _diff_snapshots(crm: Crm, name: str) -> DataFrame:
    """Diff a table's two extracts in one aggregation that also deduplicates before the shuffle."""
    key, *value_cols = COMPARED_COLUMNS[name]
    before_df, after_df = (
        snapshot[name].select(
            F.col(key).alias("row_id"), *value_cols, F.lit(side).alias("side")
        )
        for side, snapshot in enumerate((crm, crm.later()))
    )

    def get_value(side: int, col: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(col)))

    old, new = (
        F.struct(*(get_value(side, col) for col in value_cols)) for side in (0, 1)
    )
    action = F.when(F.min("side") == 1, "insert").when(F.max("side") == 0, "delete")
    diff_cols = (
        get_value(side, col).alias(f"{col}_{_SIDES[side]}")
        for col in value_cols
        for side in (0, 1)
    )
    return (
        before_df.union(after_df)
        .groupBy(F.lit(name).alias("table_name"), "row_id")
        .agg(action.when(old != new, "update").alias("action"), *diff_cols)
        .dropna(subset="action")
    )
