"""Bitsets: sets of small integers stored as 64-bit words.

Set union is `bit_or`, which Spark partially aggregates in place before the shuffle. Collecting the
same sets as arrays requires a sort and takes about twice as long.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def word_index(bit: Column) -> Column:
    """Return the index of the word that contains position `bit`."""
    return F.shiftright(bit, WORD_BITS.bit_length() - 1)


def bit_mask(bit: Column) -> Column:
    """Return a word with only position `bit` set. Positions wrap modulo the word size."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def has_bit(word: Column | str, bit: Column) -> Column:
    """Return whether the bit selected by `bit_mask(bit)` is set in `word`."""
    return F.bit_get(word, bit.bitwiseAND(WORD_BITS - 1)) == 1


def nth_set_bit(word: Column | str, n: Column | str) -> Column:
    """Return the 0-based position of the `n`th lowest set bit, with `n` starting at 1."""
    return F.length(
        F.call_function("substring_index", F.reverse(F.bin(word)), F.lit("1"), n)
    )


def singleton_bitset(bit: Column, max_bit: int) -> dict[str, Column]:
    """Build a bitset containing only `bit` (at most `max_bit`), as named word columns."""
    return {
        f"word_{index}": F.when(word_index(bit) == index, bit_mask(bit)).otherwise(0)
        for index in range(max_bit // WORD_BITS + 1)
    }


def contains(words: Column, bit: Column) -> Column:
    """Return whether a bitset, given as an array of words, contains `bit`."""
    return has_bit(words[word_index(bit)], bit)


def intersects(words: Column, masks: Sequence[Column]) -> Column:
    """Return whether the bitset array `words` shares a set bit with the per-word `masks`."""
    return reduce(
        or_, (words[index].bitwiseAND(mask) != 0 for index, mask in enumerate(masks))
    )
