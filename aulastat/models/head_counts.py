"""Imputation of the head counts that schools did not report."""

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.operators.skew import skew_aware_join
from aulastat.sinks import materialize
from aulastat.sources import Crm, Source

# Minimum number of reports needed to fit a separate parameter for a grade or dependency.
MIN_REPORTS = 5
# A report is an outlier if it is 0, or over 20 times larger or smaller than the median.
MAX_LOG_RATIO = log(20)
# Schools with at least this many other reported grades share one regression.
SUFFICIENT_GRADES = 4


def missing_students_model(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean `reported` head count and a model `estimate` for each school and grade.

    The estimate is the grade's median size times a per-school scale factor. That factor is
    regressed on the size of the school's other grades relative to their medians, falling back to
    the mean for its administrative dependency if it reports no others. A row's own report is never
    a feature, so the two columns can be compared to evaluate the model. Sizes are in log space.
    """
    reports = materialize(_reported_head_counts(Crm(spark, source)))
    features = materialize(_with_other_grades(_with_log_ratio(reports), sample=reports))

    dependency_means = _fit_group_parameters(
        features, "dependency", F.avg("excess").alias("usual_excess")
    )
    predictor = F.coalesce("others_excess", "usual_excess", F.lit(0.0))
    features = skew_aware_join(
        features, dependency_means, "dependency", "left"
    ).withColumn("clue", predictor)
    coefficients = _fit_group_parameters(
        features,
        "others",
        F.regr_slope("excess", "clue").alias("slope"),
        F.regr_intercept("excess", "clue").alias("intercept"),
    )

    log_scale = F.coalesce(F.col("intercept") + F.col("slope") * F.col("clue"), "clue")
    log_size = F.col("typical") + F.greatest(
        F.lit(-MAX_LOG_RATIO), F.least(log_scale, F.lit(MAX_LOG_RATIO))
    )
    return features.join(coefficients, "others", "left").select(
        "partner_id",
        "grade",
        "reported",
        F.greatest(F.expm1(log_size), F.lit(0.0)).alias("estimate"),
    )


def _reported_head_counts(crm: Crm) -> DataFrame:
    """Return the mean `reported` count per school and grade, with a non-null `dependency` key."""
    reported = F.avg(F.when(F.col("students") >= 0, F.col("students"))).alias(
        "reported"
    )
    head_counts = (
        crm["enrolment"]
        .dropna(subset="grade")
        .groupBy("partner_id", "grade")
        .agg(reported)
    )
    schools = crm["partner"].select(
        "partner_id", F.xxhash64("adm_dep").alias("dependency")
    )
    return head_counts.join(schools, "partner_id")


def _with_log_ratio(df: DataFrame) -> DataFrame:
    """Add the grade's median log size (`typical`) and the residual (`excess`, null for outliers)."""
    log_size = F.when(F.col("reported") > 0, F.log1p("reported"))
    median = F.percentile_approx(log_size, 0.5, accuracy=1_000).alias("typical")
    medians = materialize(
        df.rollup("grade").agg(median, F.count(log_size).alias("reports"))
    )
    global_median = medians.where(F.isnull("grade")).select("typical").scalar()
    grade_medians = medians.where(F.col("reports") >= MIN_REPORTS).drop("reports")
    log_ratio = log_size - F.col("typical")
    return (
        skew_aware_join(df, grade_medians, "grade", "left")
        .withColumn("typical", F.coalesce("typical", global_median, F.lit(0.0)))
        .withColumn("excess", F.when(F.abs(log_ratio) <= MAX_LOG_RATIO, log_ratio))
    )


def _with_other_grades(df: DataFrame, sample: DataFrame) -> DataFrame:
    """Add the capped count (`others`) and mean `excess` of the school's other reported grades."""
    school_totals = df.groupBy("partner_id").agg(
        F.sum("excess").alias("sum"), F.count("excess").alias("count")
    )
    num_other_grades = F.col("count") - F.isnotnull("excess").cast("int")
    return (
        skew_aware_join(df, school_totals, "partner_id", sample=sample)
        .withColumn(
            "others_excess",
            F.try_divide(F.col("sum") - F.zeroifnull("excess"), num_other_grades),
        )
        .withColumn("others", F.least(num_other_grades, F.lit(SUFFICIENT_GRADES)))
        .drop("sum", "count")
    )


def _fit_group_parameters(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Fit and materialize parameters for each `key` with at least `MIN_REPORTS` valid reports."""
    group_params = df.groupBy(key).agg(F.count("excess").alias("reports"), *agg_exprs)
    return materialize(
        group_params.where(F.col("reports") >= MIN_REPORTS).drop("reports")
    )
