"""Read the tables of a CRM extract with their declared schemas."""

import re
from collections.abc import Iterable, Mapping
from copy import copy
from functools import cached_property
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulastat.sources.schemas import LATER_TABLES, SCHEMAS

# A folder of `<table>.parquet` files or folders, or a mapping of table name to path or DataFrame.
Source = str | PathLike | Mapping[str, str | DataFrame]


class InputError(ValueError):
    """Raised when the input tables are missing or invalid."""


def catalog_tables(spark: SparkSession, schema: str) -> dict[str, DataFrame]:
    """Return the CRM tables in a Spark catalog schema as a source for non-streaming jobs."""
    qualified_names = {name: f"{schema}.{name}" for name in SCHEMAS}
    exists = spark.catalog.tableExists
    return {
        name: spark.table(table)
        for name, table in qualified_names.items()
        if exists(table)
    }


class Crm:
    """Provides a source's tables by name (`crm["partner"]`) and the configured season."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._source = source
        self._tables: dict[str, DataFrame] = {}
        self._conditions: list[tuple[str, Column]] = []
        self._stand_ins: Mapping[str, str] = {}

    def __getitem__(self, name: str) -> DataFrame:
        resolved = self._stand_ins.get(name, name)
        if resolved not in self._tables:
            path = self.path(resolved)
            schema = SCHEMAS[resolved]
            df = (
                self.spark.read.schema(schema).parquet(path)
                if path
                else self._source[resolved]
            )
            # This also moves partition columns back to their declared position.
            self._tables[resolved] = df if df.schema == schema else df.to(schema)
        return self._filtered(name, self._tables[resolved])

    def later(self) -> "Crm":
        """Return a view of this source that reads leads and adoptions from the later extract."""
        view = copy(self)
        view._stand_ins = LATER_TABLES
        return view

    def where(self, condition: Column, *names: str) -> "Crm":
        """Return a view of this source with the named tables filtered by `condition`."""
        view = copy(self)
        view._conditions = [*self._conditions, *((name, condition) for name in names)]
        return view

    def path(self, name: str) -> str | None:
        """Return a table's path, or None if it was provided as a DataFrame."""
        name = self._stand_ins.get(name, name)
        if not isinstance(self._source, Mapping):
            return f"{str(self._source).rstrip('/')}/{name}.parquet"
        if name not in self._source:
            raise InputError(f"the source has no table {name}")
        table = self._source[name]
        return None if isinstance(table, DataFrame) else str(table).rstrip("/")

    def stream(self, name: str, options: Mapping[str, str]) -> DataFrame:
        """Read a table as a stream of the existing and newly arriving Parquet files at its path."""
        path = self.path(name)
        if path is None:
            raise InputError(f"{name} must be given as a path to be read as a stream")
        # The file source requires a folder unless the path is a glob. Wrapping the last segment
        # in braces makes it a glob with one alternative, which also matches a single file.
        path_glob = re.sub(r"[^/]+$", r"{\g<0>}", path)
        df = (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(path_glob)
        )
        return self._filtered(name, df)

    @cached_property
    def current_season(self) -> int | None:
        """The season set in `company`, or None if it is empty. Raises if it has multiple rows."""
        rows = self["company"].select("season").take(2)
        if len(rows) > 1:
            raise InputError(
                "company has several rows, so the current season is ambiguous"
            )
        return rows[0].season if rows else None

    def season(self, back: int = 0) -> Column:
        """Return the season `back` years before the current one.

        The result is a literal, which allows predicate pushdown and season partition pruning.
        It is null if `company` is empty, so comparisons with it match no rows.
        """
        season = self.current_season
        return F.lit(None if season is None else season - back).cast("int")

    def fingerprint(self, names: Iterable[str], *parameters: object) -> str | None:
        """Return a fingerprint that changes whenever the tables' files or `parameters` change.

        Reads only file metadata. Returns None if any table was provided as a DataFrame.
        """
        paths = [self.path(name) for name in names]
        if None in paths:
            return None
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        [[digest]] = files.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).take(1)
        return repr((digest, *parameters))

    def check_schemas(self, names: Iterable[str]) -> None:
        """Raise `InputError` for a missing table, a missing column or a type mismatch.

        Parquet reads a missing column as nulls, which would silently produce a wrong report.
        """
        errors = [error for name in names for error in self._schema_problems(name)]
        if errors:
            raise InputError("; ".join(errors))

    def _filtered(self, name: str, df: DataFrame) -> DataFrame:
        for table, condition in self._conditions:
            if table == name:
                df = df.where(condition)
        return df

    def _schema_problems(self, name: str) -> list[str]:
        name = self._stand_ins.get(name, name)
        path = self.path(name)
        try:
            df = self.spark.read.parquet(path) if path else self._source[name]
        except AnalysisException as error:
            return [f"{name} cannot be read ({error.getCondition()})"]
        actual_types = dict(df.dtypes)
        return [
            f"{name}.{field.name} is {actual_types.get(field.name, 'missing')},"
            f" expected {field.dataType.simpleString()}"
            for field in SCHEMAS[name]
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
