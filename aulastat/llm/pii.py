"""PII detection and redaction that processes text using only built-in Spark functions.

Matches of four fixed rules are always reported. Broader patterns generate additional candidate
spans, which boosted trees classify by format and context.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulastat.llm.arrays import sigmoid
from aulastat.llm.boosting import Tree, boosted_margin, fit_trees
from aulastat.llm.calibration import fit_logistic
from aulastat.llm.pii_candidates import (
    LEARNED_KINDS,
    RULES,
    features,
    generate_candidates,
    find_rule_matches,
)
from aulastat.llm.spans import bind_once, sort_spans, redact_spans, prefix_scan
from aulastat.llm.tasks import sanitize_text

KINDS = (*RULES, *LEARNED_KINDS)


@dataclass(frozen=True)
class PiiModel:
    """Boosted `trees`, a linear calibration from margin to log odds, and a threshold per kind."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def accepts(self, candidate: Column) -> Column:
        """Return whether a candidate's calibrated probability meets the threshold for its kind."""
        margin = bind_once(
            features(candidate), lambda values: boosted_margin(self.trees, values)
        )
        kinds, thresholds = (
            F.lit(list(items)) for items in zip(*self.thresholds.items())
        )
        probability = 1 / (1 + F.exp(-self.slope * margin - self.intercept))
        return probability >= F.map_from_arrays(kinds, thresholds)[candidate.kind]


def fit_pii_model(
    examples: DataFrame,
    max_candidates: int = 20_000,
    num_trees: int = 60,
    min_precision: float = 0.98,
) -> PiiModel:
    """Train on rows of `text` and ground-truth `spans`, such as those from `labelled_examples`.

    At most `max_candidates` candidates are sampled by hash and collected to the driver. Three
    quarters are used to fit the trees. The rest are held out to calibrate the probabilities and
    set each kind's threshold to the lowest value of at least 0.5 that achieves `min_precision`.
    """
    candidate = F.col("found")
    candidates_df = examples.select(
        "text", "spans", F.explode(generate_candidates(sanitize_text())).alias("found")
    )
    labelled_df = candidates_df.select(
        F.xxhash64("text").alias("lot"),
        candidate.kind.alias("kind"),
        features(candidate).alias("features"),
        F.array_contains("spans", _to_span(candidate)).eqNullSafe(True).alias("label"),
    )
    sample = labelled_df.orderBy(labelled_df.columns).take(max_candidates)
    if not sample:
        raise ValueError("the examples hold no candidate spans to learn from")
    text_hashes, kinds, feature_matrix, labels = map(np.array, zip(*sample))

    held_out = text_hashes % 4 == 0
    trees = fit_trees(feature_matrix[~held_out], labels[~held_out], num_trees)
    kinds, labels = kinds[held_out], labels[held_out]
    margins = sum(tree.predict(feature_matrix[held_out]) for tree in trees)
    [slope], intercept = fit_logistic(margins[:, None], labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _threshold_for_precision(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in LEARNED_KINDS
    }
    return PiiModel(trees, float(slope), intercept, thresholds)


def find_personal_data(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Add a `personal_data` column of PII spans, sorted by start and then by kind.

    Each row is scanned in full and independently, without a shuffle, so null or duplicate ids have
    no effect. Null or empty text yields no spans, empty input yields empty output, and an existing
    `personal_data` column is overwritten.
    """
    return documents.withColumn("personal_data", _detect_pii_spans(model))


def redact_personal_data(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace all detected PII in `text` with placeholders, preserving rows and columns."""
    return documents.withColumn(
        "text", redact_spans(F.col("text"), _detect_pii_spans(model))
    )


def _detect_pii_spans(model: PiiModel) -> Column:
    def detect(text: Column) -> Column:
        accepted = F.filter(
            generate_candidates(text), lambda candidate: model.accepts(candidate)
        )
        return F.concat(find_rule_matches(text), accepted)

    return sort_spans(_drop_nested_spans(bind_once(sanitize_text(), detect)), KINDS)


def _drop_nested_spans(candidates: Column) -> Column:
    """Convert candidates to spans, dropping model-detected spans nested within another span."""

    def with_sort_key(candidate: Column) -> Column:
        rank = F.array_position(F.lit(list(KINDS)), candidate.kind)
        return F.struct(
            candidate.start, -candidate.end, rank, _to_span(candidate).alias("span")
        )

    def drop_nested(spans: Column) -> Column:
        def filter_spans(running_max_ends: Column) -> Column:
            def should_keep(span: Column, index: Column) -> Column:
                return span.kind.isin(*RULES) | (
                    span.end > F.zeroifnull(F.get(running_max_ends, index - 1))
                )

            return F.filter(spans, should_keep)

        return bind_once(prefix_scan(spans.end, F.greatest), filter_spans)

    return bind_once(
        F.sort_array(F.transform(candidates, with_sort_key)).span, drop_nested
    )


def _to_span(candidate: Column) -> Column:
    return F.struct(*(candidate[name].alias(name) for name in ("kind", "start", "end")))


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    thresholds = np.arange(50, 101) / 100
    accepted = probabilities >= thresholds[:, None]
    meets_precision = (accepted & labels).sum(axis=1) >= min_precision * accepted.sum(
        axis=1
    )
    return float(thresholds[meets_precision].min(initial=1.0))
