"""Encode full texts as token ids, using a vocabulary file of the `tokenizers` library."""

import json
import os
import re
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from aulastat.llm.arrays import sizes_to_offsets, get_byte_buffer, chunks, from_bytes
from aulastat.llm.words import WordCache, is_letter, is_space

# The dtype of token ids in a binary column.
ID_TYPE = np.dtype("<u4")


def vocabulary_path(name: str = "byte_bpe_50k.json") -> Path:
    """Return a vocabulary file's path in the folder set by the `TOKENIZER_DIR` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts as token ids, adding no special tokens except a final `end_id`.

    The file is loaded at construction and serialized with the encoder. A byte-level tokenizer never
    merges across word boundaries, so each distinct word is encoded once per task. Other tokenizers
    receive the full texts.
    """

    def __init__(self, path: str | os.PathLike, end_id: int):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.end_id = end_id
        self.largest_id = max(end_id, *vocabulary.values())
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        can_cache_words = _encodes_words_independently(
            json.loads(self._tokenizer.to_str())
        )
        self._memo = WordCache(self._encode_words) if can_cache_words else None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the offsets of each text in it."""
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark runs a task per core.
        if self._memo:
            data, text_offsets = get_byte_buffer(texts)
            word_offsets = _find_word_boundaries(data, text_offsets)
            encoded = self._memo(from_bytes(data, word_offsets))
            ids = encoded.values.to_numpy()
            id_offsets = encoded.offsets.to_numpy()[
                word_offsets.searchsorted(text_offsets)
            ]
        else:
            ids, id_offsets = self._encode(texts.to_pylist())
        return np.insert(ids, id_offsets[1:], self.end_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, then split the ids by word using byte lengths."""
        batches = [words[chunk].to_pylist() for chunk in chunks(len(words), 64)]
        ids, _ = self._encode(batches, is_pretokenized=True)
        id_offsets = sizes_to_offsets(self._token_bytes[ids]).searchsorted(
            get_byte_buffer(words)[1]
        )
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    def _encode(self, inputs: list, **options: bool) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False, **options
        )
        id_lists = [encode([sequence])[0].ids for sequence in inputs]
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), sizes_to_offsets(
            list(map(len, id_lists))
        )


def _encodes_words_independently(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer["use_regex"]
        and (config["normalizer"], model["type"]) == (None, "BPE")
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(re.fullmatch(r"[!-+/-~]+", token["content"]) for token in added_tokens)
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus offsets where the byte-level regex is guaranteed to split.

    These are before whitespace that follows non-whitespace, and between a letter and a comma or
    full stop.
    """
    is_non_space = data > 32
    # Non-ASCII whitespace has one of these lead bytes; never split after such a character.
    is_non_space[1:] &= data[:-1] != 0xC2
    is_non_space[2:] &= data[:-2] - np.uint8(0xE1) > 2
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_non_space[:-1] & is_space(data[1:])) | (
        is_letter(data[:-1]) & is_punct[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
