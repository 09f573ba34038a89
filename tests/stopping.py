"""Helpers for simulating job crashes and inspecting a job's reads and writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from aulastat.sinks.files import Folder


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Allow `number` commits, then fail the next one after its data files are written."""
    original_create_text = Folder.create_text
    commit_counter = count()

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if next(commit_counter) >= number:
            raise OSError("stopped by the test")
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_text_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def rows_scanned(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the number of rows each stage read from files."""
    jvm_context = spark.sparkContext._jsc.sc()
    input_row_counts = []
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield input_row_counts
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            input_row_counts.append(
                jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
            )


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under `folder`."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
