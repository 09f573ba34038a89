"""Dashboard category filters, expressed as column predicates.

Values are passed to Spark as literals and never interpolated into SQL, so they may contain quotes.
Matching is sensitive to case, whitespace and Unicode normalization form.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True, init=False)
class In:
    """Matches the listed names: `In("Lenguaje", "Artes")`. An empty list matches nothing."""

    names: tuple[str, ...]

    def __init__(self, *names: str):
        object.__setattr__(self, "names", names)

    def condition(self, column: Column) -> Column:
        """Return whether `column` equals one of the listed names."""
        return column.isin(*self.names)

    def sql(self, column: str, param_name: str) -> tuple[str, dict[str, str]]:
        """Return the predicate as parameterized SQL, with its parameter values."""
        params = {
            f"{param_name}_{index}": name for index, name in enumerate(self.names)
        }
        return (
            f"{column} IN ({', '.join(f':{key}' for key in params) or 'NULL'})",
            params,
        )


@dataclass(frozen=True)
class Like:
    """Matches entire names against a SQL LIKE pattern.

    `%` matches any sequence of characters, `_` matches one, and a backslash escapes the next one.
    """

    pattern: str

    def __post_init__(self):
        if (len(self.pattern) - len(self.pattern.rstrip("\\"))) % 2:
            raise ValueError(
                f"the pattern {self.pattern!r} ends in an unfinished escape"
            )

    def condition(self, column: Column) -> Column:
        """Return whether `column` matches the pattern."""
        return column.like(self._strict_pattern())

    def sql(self, column: str, param_name: str) -> tuple[str, dict[str, str]]:
        """Return the predicate as parameterized SQL, with its parameter value."""
        return f"{column} LIKE :{param_name}", {param_name: self._strict_pattern()}

    def _strict_pattern(self) -> str:
        # Spark rejects a backslash in front of a character that needs no escaping.
        return re.sub(r"(\\[%_\\])|\\", r"\1", self.pattern)


CategoryFilter = In | Like
Filters = Sequence[CategoryFilter]


def matches_filters(column: Column, filters: Filters) -> Column:
    """Return whether `column` matches all filters. With no filters, even null matches."""
    return reduce(and_, (filter_.condition(column) for filter_ in filters), F.lit(True))


def parse_filters(specs: Iterable[Mapping]) -> list[CategoryFilter]:
    """Parse dashboard filter specs of the form `{"op": "IN" or "LIKE", "val": ...}`.

    Any other operator raises `ValueError`: ignoring it would show unfiltered results as filtered.
    """
    filters: list[CategoryFilter] = []
    for spec in specs:
        match spec:
            case {"op": "IN", "val": [*names]}:
                filters.append(In(*names))
            case {"op": "IN", "val": str(name)}:
                filters.append(In(name))
            case {"op": "LIKE", "val": str(pattern)}:
                filters.append(Like(pattern))
            case _:
                raise ValueError(f"not an IN or LIKE category filter: {spec!r}")
    return filters
