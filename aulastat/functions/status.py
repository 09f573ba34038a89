"""School adoption status codes and labels for season-over-season status changes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ADOPTED = 1
NOT_ADOPTED = 2
NO_INFO = 3
NO_LEAD = None

ChangeLabels = Mapping[tuple[int | None, int | None], str]

# Dashboard label for each (previous status, current status) pair in the partner report.
PARTNER_CHANGE_LABELS: ChangeLabels = {
    (ADOPTED, ADOPTED): "Se mantiene adoptado",
    (ADOPTED, NOT_ADOPTED): "De adoptado a no adoptado",
    (ADOPTED, NO_INFO): "De adoptado a sin info",
    (ADOPTED, NO_LEAD): "De adoptado a sin info",
    (NOT_ADOPTED, ADOPTED): "De no adoptado a adoptado",
    (NOT_ADOPTED, NOT_ADOPTED): "Se mantiene no adoptado",
    (NOT_ADOPTED, NO_INFO): "De no adoptado a sin info",
    (NOT_ADOPTED, NO_LEAD): "De no adoptado a sin info",
    (NO_INFO, ADOPTED): "De no adoptado a adoptado",
    (NO_INFO, NOT_ADOPTED): "De sin info a no adoptado",
    (NO_INFO, NO_INFO): "Se mantiene sin info",
    (NO_INFO, NO_LEAD): "Se mantiene sin info",
    (NO_LEAD, ADOPTED): "De no adoptado a adoptado",
    (NO_LEAD, NOT_ADOPTED): "Se mantiene no adoptado",
    (NO_LEAD, NO_INFO): "Se mantiene sin info",
    (NO_LEAD, NO_LEAD): "Se mantiene sin info",
}

# The category report overrides one label.
CATEGORY_CHANGE_LABELS: ChangeLabels = {
    **PARTNER_CHANGE_LABELS,
    (NO_INFO, NOT_ADOPTED): "De sin info a con info",
}


def status_code(has_adoption: Column, has_rival: Column) -> Column:
    """Derive the status code from two 0/1 flags; null when the flags are null (no lead).

    Lower codes take precedence, so the status of several leads is the minimum of their statuses.
    """
    return (
        F.when(has_adoption == 1, ADOPTED)
        .when(has_rival == 1, NOT_ADOPTED)
        .when(has_rival == 0, NO_INFO)
    )


def is_adopted(status_col: str) -> Column:
    """Return whether the status is `ADOPTED`. Null-safe: false when there is no lead."""
    return F.col(status_col).eqNullSafe(ADOPTED)


def flatten_labels(labels: ChangeLabels) -> list[str]:
    """Flatten the labels into a list indexed by 4 * previous + current, where 0 means no lead."""
    statuses = (NO_LEAD, ADOPTED, NOT_ADOPTED, NO_INFO)
    return [labels[previous, current] for previous in statuses for current in statuses]


def change_label(previous: Column, current: Column, labels: ChangeLabels) -> Column:
    """Look up the label for a pair of statuses, either of which may be null."""
    return F.lit(flatten_labels(labels))[
        4 * F.zeroifnull(previous) + F.zeroifnull(current)
    ]
