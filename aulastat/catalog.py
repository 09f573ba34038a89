"""Job registry: maps names to the functions whose first parameters are `spark` and `source`."""

import inspect
from collections.abc import Callable

from aulastat.jobs import (
    backfill,
    dashboard,
    exports,
    loads,
    merges,
    refresh,
    snapshots,
)
from aulastat.models import attrition, forecasts, head_counts, recommendations, segments
from aulastat.plans import (
    affinities,
    call_lists,
    datasets,
    duplicates,
    estimates,
    funnel,
    loyalty,
    quality,
    reports,
    sales,
    saved_views,
    trees,
)
from aulastat.streaming import adoptions, leads

_MODULES = (
    *(reports, saved_views, datasets, sales, call_lists, loyalty, funnel),
    *(quality, trees, duplicates, estimates, affinities),
    *(refresh, dashboard, loads, merges, snapshots, backfill, exports),
    *(adoptions, leads),
    *(forecasts, attrition, head_counts, recommendations, segments),
)


def _is_job(member: object) -> bool:
    parameters = (
        list(inspect.signature(member).parameters) if inspect.isfunction(member) else []
    )
    return parameters[:2] == ["spark", "source"]


JOBS: dict[str, Callable] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(member)
}
