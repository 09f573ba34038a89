"""Scratch storage for intermediate results in the shared `spark.checkpoint.dir` directory.

Results are written as Parquet rather than cached, so they survive executor loss and Spark plans
the next step using their actual size. Each application creates its own subdirectory, which is
deleted on application exit.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from aulastat.sinks.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A job's output directory. None means a trial run whose files are deleted on application exit.
Output = str | PathLike | None

_scratch_folders: dict[tuple[str, str], Folder] = {}
_scope: ContextVar[ExitStack | None] = ContextVar("scope", default=None)


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    session: SparkSession | None = None,
) -> DataFrame:
    """Write `rows` to Parquet and read them back (in `session`, if given) to truncate lineage."""
    spark = session or rows.sparkSession
    scratch_folder = _get_scratch_folder(spark)
    name = scratch_folder.new_name("step")
    if scope := _scope.get():
        scope.callback(scratch_folder.discard, name)
    path = f"{scratch_folder.path}/{name}"
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all data that `materialize` wrote within the context."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def output_folder(spark: SparkSession, output: Output) -> str:
    """Resolve a job's output directory: `output`, or a new temporary path if it is None."""
    if output is None:
        scratch_folder = _get_scratch_folder(spark)
        return f"{scratch_folder.path}/{scratch_folder.new_name('output')}"
    return str(output).rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_scratch_folder(spark: SparkSession) -> Folder:
    root = shared_folder(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _scratch_folders:
        _scratch_folders[key] = Folder(
            spark, Folder(spark, root).create_temporary("aulastat")
        )
    return _scratch_folders[key]
