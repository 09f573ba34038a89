"""Count pairs of events within a time interval of each other, without enumerating the pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulastat.operators.skew import skew_aware_join
from aulastat.operators.timelines import Timelines, apply_over_timelines
from aulastat.session import hot_key_rows
from aulastat.sinks import materialize


def count_pairs_within_interval(events: DataFrame, max_gap_micros: int) -> DataFrame:
    """Count own/rival event pairs at most `max_gap_micros` apart, as `matches` per `lead_id`.

    `events` must be materialized and have `lead_id`, `is_own`, `id` and `micros`; duplicates count
    once. `contested_at` is the timestamp of the event that completed the first pair.

    Uses a sweep line: each event stays active for `max_gap_micros`, and on arrival matches the
    active events of the other type. A lead with n rows costs a sort instead of O(n^2) comparisons.
    """
    leads = materialize(_candidate_leads(events, max_gap_micros))
    # Limit skew detection to the id range of the hot leads, which is empty if there are none.
    min_hot_id, max_hot_id = (
        leads.where("is_busy").agg(F.min("lead_id"), F.max("lead_id")).first()
    )
    skew_sample = events.where(F.col("lead_id").between(min_hot_id, max_hot_id))
    candidates = skew_aware_join(
        events, leads.where("meet"), "lead_id", "left_semi", sample=skew_sample
    )
    return apply_over_timelines(
        _build_sweep_events(candidates, max_gap_micros),
        ["lead_id"],
        ["at", "step", "is_own", "id"],
        _sweep_line_matches,
        sample=_build_sweep_events(skew_sample, max_gap_micros),
    )


def _candidate_leads(events: DataFrame, max_gap_micros: int) -> DataFrame:
    """Return leads whose own and rival time ranges are at most `max_gap_micros` apart (`meet`).

    This prunes most leads. Those with enough rows to be hot keys (`is_busy`) are always included.
    """
    own_ts = F.when(F.col("is_own"), F.col("micros"))
    rival_ts = F.when(~F.col("is_own"), F.col("micros"))
    overlaps = (F.min(own_ts) - max_gap_micros <= F.max(rival_ts)) & (
        F.min(rival_ts) - max_gap_micros <= F.max(own_ts)
    )
    is_hot_key = F.count("*") >= hot_key_rows(events.sparkSession)
    leads = events.groupBy("lead_id").agg(
        overlaps.alias("meet"), is_hot_key.alias("is_busy")
    )
    return leads.where("meet OR is_busy")


def _build_sweep_events(events: DataFrame, max_gap_micros: int) -> DataFrame:
    arrival = F.struct(F.col("micros").alias("at"), F.lit(1).alias("step"))
    expiry = F.struct(
        (F.col("micros") + (max_gap_micros + 1)).alias("at"), F.lit(-1).alias("step")
    )
    return events.select("lead_id", "is_own", "id", F.inline(F.array(arrival, expiry)))


def _sweep_line_matches(steps: DataFrame, timelines: Timelines) -> DataFrame:
    is_own, step = F.col("is_own"), F.col("step")
    running_counts = timelines.annotate(
        timelines.distinct(steps),
        running={
            "open_own": F.when(is_own, step).otherwise(0),
            "open_rival": F.when(is_own, 0).otherwise(step),
        },
    )
    match_count = F.when(is_own, F.col("open_rival")).otherwise(F.col("open_own"))
    return (
        running_counts.where((step == 1) & (match_count > 0))
        .groupBy("lead_id")
        .agg(
            F.sum(match_count).alias("matches"),
            F.timestamp_micros(F.min("at")).alias("contested_at"),
        )
    )
