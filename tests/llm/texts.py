"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Synthetic texts designed to exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  Two  WORDS\n",
    "É ñ 📚 \N{ZERO WIDTH NO-BREAK SPACE}x\N{NO-BREAK SPACE} y\N{EM SPACE} \0 漢字 <|endoftext|>",
    "x" * 200_000,
    "long and repeated, " * 40_000,
]


class TextGenerator(random.Random):
    """Generate sentences from a synthetic vocabulary with heavily skewed word frequencies."""

    def __init__(self, seed: int):
        super().__init__(0)
        syllables = [
            consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
        ]
        self.vocabulary = [
            "".join(self.choices(syllables, k=1 + n % 3)) for n in range(6000)
        ]
        self.seed(seed)

    def words(self, num_words: int) -> list[str]:
        return [
            self.vocabulary[int(6000 ** self.random()) - 1] for _ in range(num_words)
        ]

    def text(self, num_words: int) -> str:
        return " ".join(
            word + "." * (self.random() < 0.1) for word in self.words(num_words)
        )

    def reworded(self, text: str, num_replacements: int) -> str:
        words = text.split()
        for index in self.sample(range(len(words)), num_replacements):
            words[index] = self.choice(self.vocabulary)
        return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: list[str | None], *conflicting_columns: str
) -> DataFrame:
    """Create documents with IDs from 0, plus columns that collide with an operator's own names."""
    return add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts))), *conflicting_columns
    )


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.select("*", *(F.lit("clash").alias(name) for name in column_names))


def read_sample_rows(folder: Path, table_name: str = "documents") -> list[dict]:
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
