"""Season-over-season summaries for sales management."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulastat.functions.dates import MICROS_PER_DAY, utc_date
from aulastat.functions.status import ADOPTED, NO_INFO, NOT_ADOPTED, is_adopted
from aulastat.functions.text import folded, owner_name
from aulastat.operators.grid import cross_join_axis
from aulastat.operators.ranking import rank_by_score, top_n_per_group
from aulastat.operators.seasons import pair_seasons
from aulastat.operators.sizes import broadcast_if_small
from aulastat.plans import facts
from aulastat.plans.portfolios import adopted_cells, build_portfolios, category_status
from aulastat.sinks import materialize
from aulastat.sources import Crm, Source

_MIN_TIMESTAMP_MICROS = -(2**63)


def category_transition_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count schools by sold category and status transition since the previous season.

    `share` is relative to the schools with the same previous status. To avoid a full
    school-by-category cross join, each category starts from baseline counts that assume no
    adoptions. Each adoption then adds -1 to its baseline transition and +1 to its actual one.
    """
    crm = Crm(spark, source)
    portfolios = build_portfolios(crm)
    schools = facts.filter_known_partners(crm, portfolios.schools)
    sold_categories = portfolios.sold.where(F.col("category").isNotNull())
    baseline_statuses = F.col("other_prev"), F.col("other_current")
    actual_statuses = [
        category_status(f"adopted_{period}", f"other_{period}")
        for period in ("prev", "current")
    ]

    baseline_counts = (
        schools.groupBy(*baseline_statuses)
        .count()
        .toDF("status_prev", "status_current", "partners")
    )
    deltas = adopted_cells(
        schools, broadcast_if_small(sold_categories, crm["category"])
    ).select(
        "category",
        F.inline(
            F.array(
                _transition_struct(*baseline_statuses, F.lit(-1)),
                _transition_struct(*actual_statuses, F.lit(1)),
            )
        ),
    )
    transitions = (
        cross_join_axis(baseline_counts, sold_categories.select("category"))
        .unionByName(deltas)
        .groupBy("category", "status_prev", "status_current")
        .agg(F.sum("partners").alias("partners"))
        .where(F.col("partners") > 0)
    )
    prev_status_window = Window.partitionBy("category", "status_prev")
    return transitions.withColumn(
        "share", F.col("partners") / F.sum("partners").over(prev_status_window)
    )


def _transition_struct(previous: Column, current: Column, partners: Column) -> Column:
    return F.struct(
        previous.alias("status_prev"),
        current.alias("status_current"),
        partners.alias("partners"),
    )


def adoption_rate_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Compute adoption and information rates by region and administrative dependency.

    Includes subtotals; `level` distinguishes their nulls from a null region or dependency.
    """
    crm = facts.filter_recent_seasons(Crm(spark, source), back=1)
    schools = facts.season_statuses(crm).join(
        facts.partners_with_address(crm), "partner_id"
    )
    base_counts = schools.groupBy("season", "region", "adm_dep").agg(
        F.count("*").alias("partners"),
        F.sum("has_adoption").alias("adopted"),
        F.sum("has_info").alias("informed"),
    )
    level = F.lit(["region_dep", "region", "dep", "all"])[
        2 * F.grouping("region") + F.grouping("adm_dep")
    ]
    count_columns = ("partners", "adopted", "informed")
    cube = base_counts.cube("season", "region", "adm_dep").agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in count_columns)
    )
    return cube.where(F.col("season").isNotNull()).select(
        "season",
        "level",
        "region",
        "adm_dep",
        *count_columns,
        (F.col("adopted") / F.col("partners")).alias("adoption_rate"),
        (F.col("informed") / F.col("partners")).alias("info_rate"),
    )


def owner_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Count retained, gained and lost schools per sales user, and rank users by net gain."""
    crm = Crm(spark, source)
    adopted_current = is_adopted("status_current")
    adopted_prev = is_adopted("status_prev")
    metrics = {
        "partners": F.count("*"),
        "worked": F.count("status_current"),
        "kept": F.count_if(adopted_prev & adopted_current),
        "gained": F.count_if(~adopted_prev & adopted_current),
        "lost": F.count_if(adopted_prev & ~adopted_current),
    }
    schools = crm["partner"].join(facts.status_pairs(crm), "partner_id", "left")
    user_metrics = schools.groupBy("user_id").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    users = crm["app_user"].select(
        "user_id", owner_name(F.col("login")).alias("owner_name")
    )
    scorecards = users.join(user_metrics, "user_id", "left").fillna(0, list(metrics))
    return rank_by_score(
        scorecards, F.col("gained") - F.col("lost"), "net_rank", crm["app_user"]
    )


def students_by_status_change(spark: SparkSession, source: Source) -> DataFrame:
    """Count schools and students by region and status transition to quantify wins and losses."""
    crm = Crm(spark, source)
    schools = facts.with_school_size(
        crm, facts.with_region(crm, facts.status_pairs(crm))
    )
    return schools.groupBy("region", "status_prev", "status_current").agg(
        F.count("*").alias("partners"), F.sum("students").alias("students")
    )


def top_products_by_region(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return each region's top products by school count this season, with last season's count."""
    crm = facts.filter_recent_seasons(Crm(spark, source), back=1)
    adoptions = facts.join_leads(crm, facts.product_adoptions(crm))
    distinct_adoptions = adoptions.select(
        "partner_id", "season", "product_id"
    ).distinct()
    is_current = F.col("season") == crm.season()
    school_counts = (
        facts.with_region(crm, distinct_adoptions)
        .groupBy("region", "product_id")
        .agg(
            F.count_if(is_current).alias("partners"),
            F.count_if(~is_current).alias("partners_prev"),
        )
        .where(F.col("partners") > 0)
    )
    product_names = crm["product"].select(
        "product_id", F.col("name").alias("product_name")
    )
    return (
        top_n_per_group(
            school_counts, ["region"], [F.desc("partners"), "product_id"], limit
        )
        .join(broadcast_if_small(product_names), "product_id")
        .select(
            "region",
            "position",
            "product_id",
            "product_name",
            "partners",
            "partners_prev",
        )
    )


def rival_gains(spark: SparkSession, source: Source) -> DataFrame:
    """Count each rival publisher's schools by region: total, shared with us, and won from us."""
    crm = facts.filter_recent_seasons(Crm(spark, source), back=1)
    own = facts.named_adoptions(crm).select("lead_id", F.lit(ADOPTED).alias("status"))
    # Wrap the publisher in a struct so that collect_set keeps null publishers.
    publisher = F.struct(folded(F.col("publisher")).alias("publisher")).alias("rival")
    rivals = crm["rival_adoption"].select(
        "lead_id", F.lit(NOT_ADOPTED).alias("status"), publisher
    )
    adoptions = own.unionByName(rivals, allowMissingColumns=True).distinct()
    current_rival = F.when(F.col("season") == crm.season(), F.col("rival"))
    current_rivals = F.collect_set(current_rival).alias("holders")
    schools = pair_seasons(
        crm["crm_lead"].join(adoptions, "lead_id"), crm.season(), current_rivals
    )
    lost_to_rival = (F.col("status_prev") == ADOPTED) & (
        F.col("status_current") == NOT_ADOPTED
    )
    return (
        facts.with_region(crm, schools)
        .select("*", F.inline("holders"))
        .groupBy("region", "publisher")
        .agg(
            F.count("*").alias("partners"),
            F.count_if(is_adopted("status_current")).alias("shared"),
            F.count_if(lost_to_rival).alias("taken"),
        )
    )


def season_pace(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the cumulative count of adopting schools with the same day of the previous season.

    A school is counted on the UTC date of its first adoption; `day_offset` is 0 on 1 January of
    the season's year. The unpartitioned window processes only one row per calendar day.
    """
    crm = facts.filter_recent_seasons(Crm(spark, source), back=1)
    first_recorded_at = F.min("recorded_at").alias("recorded_at")
    dated_adoptions = facts.named_adoptions(crm).where(F.col("recorded_at").isNotNull())
    leads = (
        dated_adoptions.groupBy("lead_id")
        .agg(first_recorded_at)
        .join(crm["crm_lead"], "lead_id")
    )
    schools = facts.filter_known_partners(
        crm, leads.groupBy("partner_id", "season").agg(first_recorded_at)
    )
    year_start = F.make_date("season", F.lit(1), F.lit(1))
    day_offset = F.date_diff(utc_date(F.col("recorded_at")), year_start).alias(
        "day_offset"
    )
    is_current = F.col("season") == crm.season()
    daily_counts = schools.groupBy(day_offset).agg(
        F.count_if(is_current).alias("new_current"),
        F.count_if(~is_current).alias("new_prev"),
    )
    cumulative_window = Window.orderBy("day_offset")
    return daily_counts.withColumns(
        {
            f"total_{period}": F.sum(f"new_{period}").over(cumulative_window)
            for period in ("current", "prev")
        }
    )


def recent_status_moves(
    spark: SparkSession, source: Source, days: int = 60
) -> DataFrame:
    """Return schools whose current status changed in the last `days`, to explain dashboard changes.

    The lookback is relative to the season's latest adoption (own or rival), not wall-clock time.
    Adoptions with a null timestamp are treated as older than the cutoff.
    """
    crm = facts.filter_recent_seasons(Crm(spark, source))
    schools = materialize(_first_adoption_times(crm))
    cutoff = schools.agg(F.max("newest")).scalar() - days * MICROS_PER_DAY
    own_since = F.col("own_since")
    rival_since = F.col("rival_since")
    status_before = F.when(rival_since <= cutoff, NOT_ADOPTED).otherwise(NO_INFO)
    changed_at = F.coalesce(own_since, rival_since)
    return schools.where(changed_at > cutoff).select(
        "partner_id",
        "name",
        "user_id",
        status_before.alias("status_before"),
        F.when(own_since.isNotNull(), ADOPTED)
        .otherwise(NOT_ADOPTED)
        .alias("status_current"),
        F.timestamp_micros(changed_at).alias("moved_at"),
    )


def _first_adoption_times(crm: Crm) -> DataFrame:
    """Return each school's first own, first rival and latest adoption times in epoch micros."""
    recorded_micros = F.unix_micros("recorded_at").alias("newest")
    micros_or_min = F.coalesce(recorded_micros, F.lit(_MIN_TIMESTAMP_MICROS))
    own = facts.named_adoptions(crm).select(
        "lead_id", recorded_micros, micros_or_min.alias("own_since")
    )
    rival = crm["rival_adoption"].select(
        "lead_id", recorded_micros, micros_or_min.alias("rival_since")
    )
    agg_funcs = {"own_since": F.min, "rival_since": F.min, "newest": F.max}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    leads = (
        own.unionByName(rival, allowMissingColumns=True)
        .groupBy("lead_id")
        .agg(*agg_exprs)
    )
    schools = (
        leads.join(crm["crm_lead"], "lead_id").groupBy("partner_id").agg(*agg_exprs)
    )
    partners = crm["partner"].select(
        "partner_id", F.col("display_name").alias("name"), "user_id"
    )
    return schools.join(partners, "partner_id")
