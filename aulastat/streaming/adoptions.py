"""Streaming jobs that maintain tables from own and rival adoption events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.functions.dates import MICROS_PER_HOUR, utc_week_start
from aulastat.functions.status import ADOPTED, NO_INFO, NOT_ADOPTED
from aulastat.operators.adoptions import with_category
from aulastat.operators.joins import make_batch_key_filter
from aulastat.operators.proximity import count_pairs_within_interval
from aulastat.operators.seasons import in_seasons
from aulastat.operators.skew import skew_aware_join
from aulastat.plans import facts
from aulastat.sinks import Output, Table, materialize, output_folder
from aulastat.sources import Crm, Source
from aulastat.streaming.runner import (
    MicroBatch,
    Pace,
    read_or_empty,
    run_stream,
    build_static_lookup,
)


def stream_partner_status(
    spark: SparkSession, source: Source, output: Output = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each school's status and its start time for the current and previous seasons.

    Events can only upgrade a row, so redelivered or replayed batches have no effect. Events are
    also stored per lead. If the leads or schools have changed, a run first rebuilds the statuses
    from that history, so a lead may be loaded after its adoptions or move to another school.
    """
    crm = Crm(spark, source)
    folder = f"{output_folder(spark, output)}/live_status_{crm.current_season}"
    table = Table(spark, f"{folder}/statuses", "partner_id")
    keys = ["partner_id", "season"]
    history = Table(spark, f"{folder}/evidence")
    label = crm.fingerprint(["crm_lead", "partner"])
    leads = (
        crm["crm_lead"].where(in_seasons(crm.season(), back=1)).select("lead_id", *keys)
    )
    lookup_leads = build_static_lookup(leads, "lead_id", f"{folder}/leads", label)
    if not table.holds(label):
        past_events = read_or_empty(
            history, "lead_id long, status int, status_since timestamp"
        )
        statuses = _aggregate_best_status(
            leads.join(past_events, "lead_id", "left"), *keys
        )
        statuses = facts.filter_known_partners(crm, statuses.fillna(NO_INFO, "status"))
        table.upsert(statuses, keys, label=label, afresh=True)

    def process_batch(batch: MicroBatch) -> None:
        history.append(batch.rows, batch.version)
        lead_events = batch.rows.join(lookup_leads(batch.rows), "lead_id")
        candidates = materialize(_aggregate_best_status(lead_events, *keys))
        existing = table.read(only=make_batch_key_filter(candidates, "partner_id"))
        joined = candidates.join(
            existing.select(*keys, _status_priority().alias("stored")), keys
        )
        updates = joined.where(_status_priority() < F.col("stored")).drop("stored")
        table.upsert(updates, keys, label=label)

    def aggregate_by_lead(events: DataFrame) -> DataFrame:
        return _aggregate_best_status(events, "lead_id")

    options = pace.source_options(spark)
    own = facts.join_named_category(crm, crm.stream("own_adoption", options))
    own = own.select("lead_id", *_status_columns(ADOPTED))
    rival = crm.stream("rival_adoption", options).select(
        "lead_id", *_status_columns(NOT_ADOPTED)
    )
    run_stream(
        own.unionByName(rival), folder, pace, process_batch, condense=aggregate_by_lead
    )
    return table.read()


def _status_columns(status: int) -> list[Column]:
    return [F.lit(status).alias("status"), F.col("recorded_at").alias("status_since")]


def _status_priority() -> Column:
    """Return a sort key that ranks events best first: by status, then by time, nulls last."""
    return F.struct(
        "status", F.isnull("status_since").alias("is_untimed"), "status_since"
    )


def _aggregate_best_status(rows: DataFrame, *keys: str) -> DataFrame:
    own_since, rival_since = (
        F.min(F.when(F.col("status") == status, F.col("status_since")))
        for status in (ADOPTED, NOT_ADOPTED)
    )
    since = F.when(F.min("status") == ADOPTED, own_since).otherwise(rival_since)
    return rows.groupBy(*keys).agg(
        F.min("status").alias("status"), since.alias("status_since")
    )


def stream_sold_categories(
    spark: SparkSession, source: Source, output: Output = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain this season's adoption and school counts and first and last sale time per category.

    Two state tables track the adoptions and school-category pairs that are already counted.
    """
    crm = facts.filter_recent_seasons(Crm(spark, source))
    folder = f"{output_folder(spark, output)}/sold_categories_{crm.current_season}"
    totals = Table(spark, f"{folder}/categories")
    seen_ids = Table(spark, f"{folder}/counted_adoptions", "adoption_id")
    buyers = Table(spark, f"{folder}/buyers", "partner_id")
    leads = crm["crm_lead"].select("lead_id", "partner_id")
    label = crm.fingerprint(["crm_lead"])
    lookup_leads = build_static_lookup(
        leads, "lead_id", f"{folder}/leads", label, exact=False
    )

    def process_batch(batch: MicroBatch) -> None:
        new_adoptions = batch.first_deliveries(seen_ids)
        adoptions = skew_aware_join(
            new_adoptions, lookup_leads(new_adoptions), "lead_id"
        )
        # Wrap the category name in a struct to make the join below null-safe.
        sales = materialize(
            with_category(adoptions, crm["product"], crm["category"])
            .groupBy("partner_id", F.struct("category").alias("name"))
            .agg(
                F.count("*").alias("adoptions"),
                F.min("recorded_at").alias("first_at"),
                F.max("recorded_at").alias("last_at"),
            )
        )
        new_buyers = sales.select("partner_id", "name").dropna()
        if (existing_buyers := batch.earlier(buyers, among=sales)) is not None:
            new_buyers = new_buyers.join(
                existing_buyers, ["partner_id", "name"], "left_anti"
            )
        buyers.append(new_buyers, batch.version)
        deltas = sales.withColumn("partners", F.lit(0)).unionByName(
            new_buyers.withColumn("partners", F.lit(1)), allowMissingColumns=True
        )
        aggs = {
            "adoptions": F.sum,
            "partners": F.sum,
            "first_at": F.min,
            "last_at": F.max,
        }
        deltas = deltas.select("name.*", *aggs)
        totals.replace(
            batch.new_totals(totals, deltas, ["category"], **aggs), batch.version
        )

    events = crm.stream("own_adoption", pace.source_options(spark)).drop("copies")
    run_stream(events, folder, pace, process_batch, condense=_distinct)
    schema = "category string, adoptions long, partners long, first_at timestamp, last_at timestamp"
    return read_or_empty(totals, schema)


def stream_weekly_adoptions(
    spark: SparkSession, source: Source, output: Output = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain adoptions and copies per UTC week and region, assigning late rows by event time."""
    crm = Crm(spark, source)
    folder = f"{output_folder(spark, output)}/weekly_adoptions"
    table = Table(spark, f"{folder}/weeks")
    seen_ids = Table(spark, f"{folder}/counted_adoptions", "adoption_id")
    leads = skew_aware_join(
        crm["crm_lead"], facts.partners_with_address(crm), "partner_id"
    )
    label = crm.fingerprint(["crm_lead", "partner", "place"])
    lookup_regions = build_static_lookup(
        leads["lead_id", "region"], "lead_id", f"{folder}/regions", label
    )

    def process_batch(batch: MicroBatch) -> None:
        adoptions = batch.first_deliveries(seen_ids)
        weekly_counts = (
            adoptions.groupBy("lead_id", "week_start")
            .agg(F.count("*").alias("adoptions"), F.sum("copies").alias("copies"))
            .join(lookup_regions(adoptions), "lead_id", "left")
        )
        aggs = {"adoptions": F.sum, "copies": F.sum}
        totals = batch.new_totals(
            table, weekly_counts, ["week_start", "region"], **aggs
        )
        table.replace(totals, batch.version)

    events = crm.stream("own_adoption", pace.source_options(spark)).dropna(
        subset="recorded_at"
    )
    week_start = utc_week_start(F.col("recorded_at")).alias("week_start")
    events_with_week = events.select("adoption_id", "lead_id", week_start, "copies")
    run_stream(events_with_week, folder, pace, process_batch, condense=_distinct)
    return read_or_empty(
        table, "week_start date, region string, adoptions long, copies long"
    )


def stream_contested_leads(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    pace: Pace = Pace(),
    hours: int = 7 * 24,
) -> DataFrame:
    """Flag leads with an own and a rival adoption recorded at most `hours` apart.

    A stream-stream join would emit every matching pair of a high-volume lead. Instead, pairs are
    counted over nearby stored events with and without the batch, and the difference is added.
    """
    crm = Crm(spark, source)
    folder = f"{output_folder(spark, output)}/contested_leads_{hours}h"
    flags = Table(spark, f"{folder}/leads", "lead_id")
    history = Table(spark, f"{folder}/sightings", "lead_id")
    interval_micros = hours * MICROS_PER_HOUR

    def process_batch(batch: MicroBatch) -> None:
        if history.exists(before=batch.version):
            nearby = materialize(
                _filter_near_batch(batch.earlier(history), batch.rows, interval_micros)
            )
            contested = (
                count_pairs_within_interval(
                    nearby.unionByName(batch.rows), interval_micros
                )
                .unionByName(
                    count_pairs_within_interval(nearby, interval_micros).withColumn(
                        "matches", -F.col("matches")
                    )
                )
                .unionByName(batch.earlier(flags))
                .groupBy("lead_id")
                .agg(
                    F.sum("matches").alias("matches"),
                    F.min("contested_at").alias("contested_at"),
                )
            )
        else:
            contested = count_pairs_within_interval(batch.rows, interval_micros)
        # Materialize first: a clustered write reads its input twice and would recount the pairs.
        flags.upsert(materialize(contested), ["lead_id"], batch.version)
        history.append(batch.rows, batch.version)

    options = pace.source_options(spark)
    own, rival = (
        crm.stream(name, options).select(
            "lead_id",
            F.lit(name == "own_adoption").alias("is_own"),
            F.col(key).alias("id"),
            F.unix_micros("recorded_at").alias("micros"),
        )
        for name, key in (
            ("own_adoption", "adoption_id"),
            ("rival_adoption", "rival_id"),
        )
    )
    run_stream(own.unionByName(rival).dropna(), folder, pace, process_batch)
    return read_or_empty(flags, "lead_id long, matches long, contested_at timestamp")


def _distinct(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def _filter_near_batch(
    events: DataFrame, batch: DataFrame, interval_micros: int
) -> DataFrame:
    """Return the events within `interval_micros` of the batch's time range for the same lead."""
    start = F.min("micros") - interval_micros
    end = F.max("micros") + interval_micros
    micros = F.col("micros")
    bounds = batch.groupBy("lead_id").agg(start.alias("start"), end.alias("end"))
    candidates = events.where(
        micros.between(batch.agg(start).scalar(), batch.agg(end).scalar())
    )
    nearby = skew_aware_join(candidates, bounds, "lead_id").where(
        micros.between(F.col("start"), F.col("end"))
    )
    return nearby.select(events.columns)
