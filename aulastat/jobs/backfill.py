"""Backfill of the season-over-season status comparison, partitioned by season."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.operators.seasons import in_seasons, pair_seasons
from aulastat.plans import facts
from aulastat.session import run_concurrently
from aulastat.sinks import Output, Table, materialize, output_folder, scratch_scope
from aulastat.sinks.files import Folder
from aulastat.sources import Crm, Source

COMPARISON_SCHEMA = "season int, partner_id bigint, status_prev int, status_current int"


def season_status_backfill(
    spark: SparkSession, source: Source, output: Output = None, redo: Iterable[int] = ()
) -> DataFrame:
    """Backfill each school's status and previous status for every season, and return all rows.

    Each season is a separate table, `status_by_season/season=<year>`. A run writes the seasons
    that are missing, whose statuses have changed, or that are listed in `redo`, and leaves the
    others untouched. Unlike in the partner report, schools that dropped out keep their id.
    """
    crm = facts.filter_up_to_season(Crm(spark, source))
    folder = f"{output_folder(spark, output)}/status_by_season"
    redo = set(redo)
    if any(
        crm.current_season is None or season > crm.current_season for season in redo
    ):
        raise ValueError("only seasons up to the current one can be redone")
    with scratch_scope():
        # Materialize the statuses once, so that each season reads only two small partitions.
        statuses = facts.season_statuses(crm).select("partner_id", "status", "season")
        statuses = materialize(
            facts.filter_known_partners(crm, statuses), partition_by=["season"]
        )
        checksum = F.bit_xor(F.xxhash64("partner_id", "status"))
        checksums = dict(statuses.groupBy("season").agg(checksum).collect())
        years = {
            *checksums,
            *(year + 1 for year in checksums if year < crm.current_season),
            *redo,
        }
        years |= _list_stored_seasons(crm, folder)
        tables = {
            year: Table(spark, f"{folder}/season={year}") for year in sorted(years)
        }

        def refresh_season(year: int) -> None:
            fingerprint = repr((checksums.get(year - 1), checksums.get(year)))
            if year in redo or not tables[year].holds(fingerprint):
                season = F.lit(year).cast("long")
                pairs = pair_seasons(statuses.where(in_seasons(season, back=1)), season)
                columns = (
                    F.lit(year).alias("season"),
                    "partner_id",
                    "status_prev",
                    "status_current",
                )
                tables[year].replace(pairs.select(*columns), label=fingerprint)

        run_concurrently(spark, refresh_season, tables)
    paths = [path for table in tables.values() for path in table.folders()]
    return spark.read.schema(COMPARISON_SCHEMA).parquet(*paths)


def _list_stored_seasons(crm: Crm, folder: str) -> set[int]:
    """List stored seasons up to the current one, so that any with no leads left can be emptied."""
    name_parts = (name.partition("=") for name in Folder(crm.spark, folder).names())
    years = {int(year) for prefix, _, year in name_parts if prefix == "season"}
    return {
        year
        for year in years
        if crm.current_season is not None and year <= crm.current_season
    }
