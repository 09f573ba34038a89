"""Main content extraction from web pages, using a bidirectional LSTM to classify text blocks."""

from collections.abc import Iterable, Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulastat.llm.arrays import sizes_to_offsets, chunks
from aulastat.llm.corpus import sample_by_hash
from aulastat.llm.html_blocks import CUES, PATH_BITS, Block, extract_text_blocks
from aulastat.llm.lstm import BiLstm
from aulastat.llm.page_layouts import SyntheticPage
from aulastat.llm.tasks import apply_text_udf, sanitize_text
from aulastat.llm.words import tokenize_alphanumeric

WORD_BUCKETS = 64

_NUM_LAYOUT_FEATURES = 11
_PAGES_PER_STEP = 32

# A page's blocks and their labels (True for main text).
LabelledPage = tuple[list[Block], list[bool]]


def fit_block_labeller(
    pages_df: DataFrame,
    max_pages: int = 300,
    max_page_chars: int = 200_000,
    layouts: int = 3_000,
) -> BiLstm:
    """Train without manual labels on a hash sample of at most `max_pages` pages.

    Pages longer than `max_page_chars` are excluded. Pages that mark their article with semantic
    HTML tags are labelled from that markup. The sampled words also fill `layouts` synthetic pages,
    which teach the model not to rely on those tags. Training therefore works even on empty input.
    """
    html_df = pages_df.select(sanitize_text("html").alias("html"))
    sample_df = sample_by_hash(
        html_df.where(F.length("html") <= max_page_chars), max_pages
    )
    sample = [extract_text_blocks(row.html) for row in sorted(sample_df.collect())]
    # Truncate long pages: the first and last blocks are enough for training.
    sample = [blocks[:30] + blocks[30:][-30:] for blocks in sample]
    labelled_pages = [(blocks, list(map(_is_marked_main, blocks))) for blocks in sample]
    words = [word for block in chain(*sample) for word in block.text.split()[:200]]
    synthetic_pages = (SyntheticPage(words, seed) for seed in range(layouts))
    synthetic_pages = (
        (extract_text_blocks(page.html), page.labels) for page in synthetic_pages
    )
    return train_block_labeller(
        chain((page for page in labelled_pages if any(page[1])), synthetic_pages)
    )


def train_block_labeller(pages: Iterable[LabelledPage], steps: int = 500) -> BiLstm:
    """Train on labelled pages, weighting each block by the log of its text length."""
    examples = [
        (
            _build_features(blocks, _compute_layout_features(blocks)).astype(
                np.float16
            ),
            np.float32(labels),
            np.log1p([len(block.text) for block in blocks], dtype=np.float32),
        )
        for blocks, labels in pages
    ]

    def generate_batches() -> Iterator[tuple]:
        rng = np.random.default_rng(0)
        while True:
            batch = [
                examples[i] for i in rng.integers(len(examples), size=_PAGES_PER_STEP)
            ]
            arrays = (np.concatenate(field, dtype=np.float32) for field in zip(*batch))
            inputs, labels, weights = arrays
            yield inputs, np.array(
                [len(example[1]) for example in batch]
            ), labels, weights / weights.sum()

    model = BiLstm(PATH_BITS + WORD_BUCKETS + _NUM_LAYOUT_FEATURES)
    model.train(generate_batches(), steps)
    return model


def with_main_text(pages_df: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add a `text` column with the main text blocks of the full `html`, joined by single spaces.

    Rows are processed independently, without a shuffle, so null or duplicate ids are safe. Null or
    empty HTML yields an empty string, empty input stays empty, and an existing `text` is replaced.
    """
    main_text = apply_text_udf(
        lambda html: extract_main_texts(html, labeller), "string", "html"
    )
    return pages_df.withColumn("text", main_text)


def extract_main_texts(html: pa.Array, labeller: BiLstm) -> pa.Array:
    """Extract the main text from each HTML page in an Arrow array."""
    pages = [extract_text_blocks(page) for page in html.to_pylist()]
    blocks = list(chain(*pages))
    lengths = np.array([len(page) for page in pages])
    layout_features = [row for page in pages for row in _compute_layout_features(page)]
    batches = list(chunks(len(blocks), 4096)) or [slice(0)]
    embeddings = np.vstack(
        [
            labeller.embed(_build_features(blocks[batch], layout_features[batch]))
            for batch in batches
        ]
    )
    predictions = np.split(
        labeller.logits(embeddings, lengths) > 0, sizes_to_offsets(lengths)[1:-1]
    )
    filtered_pages = (
        compress(page, is_main) for page, is_main in zip(pages, predictions)
    )
    return pa.array(
        [" ".join(block.text for block in page) for page in filtered_pages], pa.string()
    )


def _is_marked_main(block: Block) -> bool:
    element = block.element
    cues = {cue for cue in CUES if element.is_under(f".{cue}")} - {"content"}
    return element.is_under("article") and cues <= (
        {"header"} if element.tag == "h1" else set()
    )


def _build_features(blocks: list[Block], layout_features: list[tuple]) -> np.ndarray:
    """Build a feature vector per block: tag path bits, hashed bag of words and layout features."""
    paths = np.frombuffer(
        b"".join(block.element.path_vector() for block in blocks), np.uint8
    )
    words = tokenize_alphanumeric(
        pa.array([block.text for block in blocks], pa.string())
    )
    bucket_idx = words.owners() * WORD_BUCKETS + (words.hashes() % WORD_BUCKETS).view(
        np.int64
    )
    word_counts = np.bincount(bucket_idx, minlength=len(blocks) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    feature_groups = (
        np.unpackbits(paths).reshape(-1, PATH_BITS),
        word_counts / (2 + np.diff(words.bounds))[:, None],
        np.reshape(layout_features, (-1, _NUM_LAYOUT_FEATURES)),
    )
    return np.hstack(feature_groups, dtype=np.float32)


def _compute_layout_features(blocks: list[Block]) -> list[tuple]:
    """Compute each block's length, link density, DOM position and local share of the page text."""
    total_chars = 1 + sum(len(block.text) - block.link_chars for block in blocks)
    largest_parent = max(
        (block.element.parent for block in blocks),
        key=lambda parent: parent.chars,
        default=None,
    )
    return [
        (
            1,
            min(len(block.text), 600) ** 0.5 / 10,
            block.link_chars / len(block.text),
            block.text[-1] in ".!?",
            "©" in block.text,
            min(block.closed, 4) / 2,
            min(block.opened, 4) / 2,
            (
                len(block.text) / total_chars
                if block.link_chars < len(block.text) / 2
                else 0
            ),
            block.element.parent.chars / total_chars,
            block.element.parent is largest_parent,
            block.element.parent.parent is largest_parent,
        )
        for block in blocks
    ]
