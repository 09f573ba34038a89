"""Output tables with atomic commits and writes that are safe to retry after a failure.

Plain Parquet folders have no transactions, so each write goes to a new subfolder that becomes
visible only once a small commit file lists it. Files from an interrupted write are never read,
and readers see the previous version until the commit. A table supports one writer at a time.
"""

import json
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aulastat.operators.sizes import fits_broadcast
from aulastat.sinks.files import Folder

log = logging.getLogger(__name__)

_DELETED_COLUMN = "_deleted"
_VERSION_COLUMN = "_version"
_DATA_FOLDER_PATTERN = re.compile(r"v\d{8}-\w+")

# Small appends and upserts are compacted once a table reaches this many folders.
MAX_FOLDERS = 16
# A long-running writer retains this many versions and deletes its own older folders.
KEPT_VERSIONS = 16
# Lookups in a clustered table read whole Parquet pages, so keep the pages small.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

RowFilter = Callable[[DataFrame], DataFrame]


def _all_rows(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version: its data folders, oldest first, and how to read them."""

    folders: list[str]
    schema: dict
    keys: list[str] = field(default_factory=list)
    label: str | None = None
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


class Table:
    """A versioned table at `path`, written by either full overwrites, appends or upserts.

    Writing a `version` that is already committed is a no-op, so a stream that replays a batch
    after a restart does not duplicate its rows.

    With `cluster_by`, every write and compaction is sorted by that column, so reading a few
    ranges of its values skips most of the table.
    """

    def __init__(self, spark: SparkSession, path: str, cluster_by: str | None = None):
        self.spark = spark
        self.path = str(path)
        self.cluster_by = cluster_by
        self._data = Folder(spark, self.path)
        self._commits = Folder(spark, f"{self.path}/_commits")

    def version(self, before: int | None = None) -> int | None:
        """Return the latest committed version (below `before`, if given), or None."""
        candidates = [v for v in self._versions() if before is None or v < before]
        return max(candidates, default=None)

    def exists(self, before: int | None = None) -> bool:
        """Return whether any version (below `before`, if given) has been committed."""
        return self.version(before) is not None

    def holds(self, label: str | None) -> bool:
        """Return whether the latest commit has `label`. Always False for None."""
        return label is not None and self.exists() and self._newest().label == label

    def version_labelled(self, label: str | None) -> int | None:
        """Return the latest retained version committed with `label`, if any."""
        versions = reversed(self._versions() if label is not None else [])
        return next(
            (version for version in versions if self._at(version).label == label), None
        )

    def upserted_bytes(self) -> int:
        """Return the size of the delta folders that every read must merge with the base folder."""
        return sum(map(self._data.size, self._newest().folders[1:]))

    def folders(self) -> list[str]:
        """Return the current version's data folder paths. There is only one after `replace`."""
        return [f"{self.path}/{name}" for name in self._newest().folders]

    def unused_paths(self) -> list[str]:
        """List the paths left by old versions and interrupted writes, for manual cleanup.

        The previous version counts as in use because a replayed batch reads it.
        """
        versions = self._versions()
        referenced = {
            name for version in versions[-2:] for name in self._at(version).folders
        }
        existing = {
            name for name in self._data.names() if _DATA_FOLDER_PATTERN.fullmatch(name)
        }
        commits = [
            f"{self._commits.path}/{_commit_file(version)}" for version in versions[:-2]
        ]
        return [
            *commits,
            *(f"{self.path}/{name}" for name in sorted(existing - referenced)),
        ]

    def relation(self) -> str:
        """Return the SQL identifier of the Parquet folder last written by `replace`."""
        commit = self._newest()
        if commit.keys or len(commit.folders) > 1 or commit.file_format != "parquet":
            raise ValueError(f"{self.path} is not one plain Parquet folder")
        return f"parquet.`{self.folders()[0].replace('`', '``')}`"

    def expose_as(self, view: str) -> None:
        """Create or replace a Spark catalog view over the current `relation`."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {self.relation()}"
        )

    def read(
        self,
        before: int | None = None,
        only: RowFilter = _all_rows,
        with_deleted: bool = False,
    ) -> DataFrame:
        """Read the latest version of the table (below `before`, if given).

        `only` filters rows by key and is applied before upserts are merged.
        `with_deleted` includes the tombstones of deleted keys.
        """
        commit = self._newest(before)
        rows = self._combine(commit, commit.folders, only)
        if commit.keys and not with_deleted:
            rows = rows.where(~F.col(_DELETED_COLUMN))
        return rows.drop(_DELETED_COLUMN, _VERSION_COLUMN)

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        *,
        label: str | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the table with `rows`, partitioned by the `partition_by` columns."""
        if (version := self._claim(version)) is None:
            return
        name = self._new_folder(version)
        options = dict(options or {})
        writer = self._writer(rows).format(file_format).options(**options)
        writer.partitionBy(*partition_by).save(f"{self.path}/{name}")
        schema = rows.schema.jsonValue()
        self._commit(version, Commit([name], schema, [], label, file_format, options))

    def refresh(
        self, label: str | None, build: Callable[[], DataFrame], **kwargs
    ) -> DataFrame:
        """Overwrite the table with `build()` unless its latest commit has `label`, then read it.

        Using an input fingerprint as the label lets a rerun skip the rebuild.
        `kwargs` are forwarded to `replace`.
        """
        if self.holds(label):
            log.info("%s is up to date", self.path)
            return self.read()
        # A concurrent writer may commit first, which is harmless if the content is the same.
        version = self._claim(None)
        with suppress(FileExistsError):
            self.replace(build(), version, label=label, **kwargs)
        if self._at(version).label != label:
            raise FileExistsError(
                f"another job has just published other content at {self.path}"
            )
        return self.read(before=version + 1)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append `rows` to the table."""
        if (version := self._claim(version)) is not None:
            self._add(rows, version, keys=[])

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        version: int | None = None,
        *,
        delete: Column | None = None,
        columns: Sequence[Column | str] | None = None,
        label: str | None = None,
        afresh: bool = False,
    ) -> None:
        """Upsert one row per non-null key, or delete the key where `delete` is true.

        Only these rows are written, so the cost scales with the changes, not the table size.
        `columns` selects the columns to store (default: all). `afresh` starts from an empty table.
        """
        if (version := self._claim(version)) is None:
            return
        changes = rows.select(
            *(columns or rows.columns),
            (F.lit(False) if delete is None else delete.eqNullSafe(True)).alias(
                _DELETED_COLUMN
            ),
            F.lit(version).cast("long").alias(_VERSION_COLUMN),
        )
        self._add(changes, version, list(keys), label, afresh)

    def _versions(self) -> list[int]:
        names = [name for name in self._commits.names() if name.endswith(".json")]
        return sorted(int(name.removesuffix(".json")) for name in names)

    def _claim(self, version: int | None) -> int | None:
        """Return the version for a new write, or None if `version` is already committed."""
        latest = self.version()
        if version is None:
            return 0 if latest is None else latest + 1
        return version if latest is None or version > latest else None

    def _new_folder(self, version: int) -> str:
        return self._data.new_name(f"v{version:08d}")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if self.cluster_by is None:
            return rows.write
        if not fits_broadcast(rows):
            # The row hash lets a skewed key span several files.
            rows = rows.repartitionByRange(self.cluster_by, F.hash(*rows.columns))
        return rows.sortWithinPartitions(self.cluster_by).write.options(
            **_SMALL_PAGE_OPTIONS
        )

    def _add(
        self,
        rows: DataFrame,
        version: int,
        keys: list[str],
        label: str | None = None,
        afresh: bool = False,
    ) -> None:
        existing = (
            self._merge_small_folders(version) if self.exists() and not afresh else []
        )
        name = self._new_folder(version)
        self._writer(rows).parquet(f"{self.path}/{name}")
        self._commit(
            version, Commit([*existing, name], rows.schema.jsonValue(), keys, label)
        )

    def _merge_small_folders(self, version: int) -> list[str]:
        """Compact the newest folders, stopping at one that is larger than their combined size."""
        commit = self._newest()
        if len(commit.folders) < MAX_FOLDERS:
            return commit.folders
        sizes = [self._data.size(name) for name in commit.folders]
        start = len(sizes) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        name = self._new_folder(version)
        self._writer(self._combine(commit, commit.folders[start:])).parquet(
            f"{self.path}/{name}"
        )
        return [*commit.folders[:start], name]

    def _commit(self, version: int, commit: Commit) -> None:
        self._commits.create_text(_commit_file(version), json.dumps(asdict(commit)))
        log.info("published version %d of %s", version, self.path)
        self._discard_expired()

    def _discard_expired(self) -> None:
        """Delete files used only by the newly expired version, if this instance wrote them."""
        versions = self._versions()
        if len(versions) <= KEPT_VERSIONS:
            return
        expired = versions[-KEPT_VERSIONS - 1]
        oldest_retained = versions[-KEPT_VERSIONS]
        unused = set(self._at(expired).folders) - set(self._at(oldest_retained).folders)
        self._commits.discard(_commit_file(expired))
        for name in unused:
            self._data.discard(name)

    def _at(self, version: int) -> Commit:
        return Commit(**json.loads(self._commits.read_text(_commit_file(version))))

    def _newest(self, before: int | None = None) -> Commit:
        if (version := self.version(before)) is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return self._at(version)

    def _combine(
        self, commit: Commit, folders: Sequence[str], only: RowFilter = _all_rows
    ) -> DataFrame:
        """Read consecutive folders, keeping only the latest row per key if the table has keys."""
        if not commit.keys or len(folders) == 1:
            return only(self._load(commit, folders))
        # The base folder is large, so anti-join it against the deltas instead of aggregating it.
        base, deltas = only(self._load(commit, folders[:1])), only(
            self._load(commit, folders[1:])
        )
        if len(folders) > 2:
            values = F.struct(
                *(name for name in deltas.columns if name not in commit.keys)
            )
            latest = deltas.groupBy(*commit.keys).agg(
                F.max_by(values, _VERSION_COLUMN).alias("row")
            )
            deltas = latest.select(*commit.keys, "row.*")
        unchanged = base.join(deltas, commit.keys, "left_anti")
        return unchanged.unionByName(deltas).select(base.columns)

    def _load(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        paths = [f"{self.path}/{name}" for name in folders]
        rows = self.spark.read.load(paths, commit.file_format, schema, **commit.options)
        return rows.select(schema.names)


def _commit_file(version: int) -> str:
    return f"{version:08d}.json"
