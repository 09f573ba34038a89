"""Store a corpus as a folder of compressed token files, with random access to documents.

Tasks write the files directly to the folder through Arrow's file systems (a shared mount, HDFS,
S3 or GCS). Each task attempt uses unique file names, and a file is committed only once it is listed
in the folder's Parquet `manifest`, which is written last. A lost executor therefore leaves at worst
an orphan file.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulastat.llm.arrays import from_bytes, run_starts
from aulastat.llm.frames import FrameReader, FrameWriter
from aulastat.llm.tasks import cache_per_worker, slices, sanitize_text
from aulastat.llm.tokens import ID_TYPE, Encoder
from aulastat.session import shuffle_partitions
from aulastat.sinks import materialize
from aulastat.sinks.files import Folder

MANIFEST = "manifest"

_FILES_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    frame_tokens: int = 1 << 15,
    file_tokens: int = 1 << 27,
) -> DataFrame:
    """Encode all texts, write their token ids in ascending `doc_id` order, and return the manifest.

    A frame holds `frame_tokens` ids, of two bytes each if the vocabulary allows, and a file is
    closed once it reaches `file_tokens`. A null or empty text is stored as just the end id. Rows
    with a duplicate `doc_id` are all stored, ordered by text. Rows with a null `doc_id` are dropped,
    as they could not be looked up. Empty input produces an empty manifest, and other columns are
    ignored. Raises `FileExistsError` if the folder already has a manifest.
    """
    spark = documents.sparkSession
    target = Folder(spark, folder)
    if MANIFEST in target.names():
        raise FileExistsError(f"{folder} already holds token files")
    uri = target.uri()
    id_bytes = 2 if encoder.largest_id < 1 << 16 else 4
    get_encoder = cache_per_worker(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        text_slices = slices(batches)
        for file_index, first_slice in enumerate(text_slices):
            file_name = f"{TaskContext.get().partitionId():08}-{file_index:06}-{uuid4().hex}.zst"
            fs.create_dir(root)
            with fs.open_output_stream(f"{root}/{file_name}", compression=None) as sink:
                writer = FrameWriter(sink, id_bytes, frame_tokens)
                entry = _write_token_file(
                    writer,
                    chain([first_slice], text_slices),
                    get_encoder(),
                    file_tokens,
                )
            yield pa.RecordBatch.from_pylist([{"file": file_name, **entry}])

    texts = documents.select(
        sanitize_text().alias("text"), F.col("doc_id").cast("long")
    )
    sorted_texts = (
        texts.dropna()
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    manifest = materialize(sorted_texts.mapInArrow(write_partition, _FILES_SCHEMA))
    # The unpartitioned window has only one row per file, and file names sort in document order.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    manifest.withColumn("start", start_offset).write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read all documents, or only those in `doc_ids`, as `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's token offset in the corpus, and `ids` holds little-endian 32-bit ids.
    Only files and frames with a requested document are read; unknown ids are ignored. A corrupt
    frame fails the read.
    """
    uri = Folder(spark, folder).uri()
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    requested_ids = None if doc_ids is None else np.fromiter(doc_ids, np.int64)

    def should_read_file(entry: dict) -> bool:
        min_id = entry["first_doc_id"]
        max_id = entry["last_doc_id"]
        return (
            requested_ids is None
            or ((min_id <= requested_ids) & (requested_ids <= max_id)).any()
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for entry in filter(
            should_read_file, (row for batch in batches for row in batch.to_pylist())
        ):
            with fs.open_input_file(f"{root}/{entry['file']}") as source:
                yield from _read_documents(
                    FrameReader(source), entry["start"], requested_ids
                )

    return manifest.repartition(shuffle_partitions(spark)).mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )


def _write_token_file(
    writer: FrameWriter,
    text_slices: Iterator[list[pa.Array]],
    encoder: Encoder,
    token_budget: int,
) -> dict:
    for texts, doc_ids in text_slices:
        ids, offsets = encoder(texts)
        writer.add(doc_ids.to_numpy(), np.diff(offsets), ids)
        if (token_budget := token_budget - len(ids)) <= 0:
            break
    index = writer.finish()
    return {
        "first_doc_id": int(index["doc_id"][0]),
        "last_doc_id": int(index["doc_id"][-1]),
        "n_documents": len(index),
        "n_tokens": int(index["n_tokens"].sum()),
    }


def _read_documents(
    reader: FrameReader, start_offset: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Read the requested documents, coalescing adjacent ones up to about `_TOKENS_PER_BATCH` tokens."""
    n_docs = len(reader.doc_ids)
    is_requested = (
        np.ones(n_docs, bool)
        if requested_ids is None
        else np.isin(reader.doc_ids, requested_ids)
    )
    range_starts = run_starts(
        2 * (reader.bounds[:-1] // _TOKENS_PER_BATCH) + is_requested
    )
    for first, stop in zip(range_starts, [*range_starts[1:], n_docs]):
        if is_requested[first]:
            offsets = reader.bounds[first : stop + 1]
            ids = reader.tokens(offsets[0], offsets[-1]).astype(ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids[first:stop],
                    "start": start_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": from_bytes(
                        ids, (offsets - offsets[0]) * ID_TYPE.itemsize, pa.binary()
                    ),
                }
            )
