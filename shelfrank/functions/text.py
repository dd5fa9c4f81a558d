"""Splitting of texts into words, and stemming of the words.

Splitting is native. Stemming works on slices of Arrow batches and calls Python only for words that the task
has not met before, so it needs neither a shuffle nor a vocabulary that fits anywhere.
"""

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.functions.porter import stem

# '_' stays inside an indexed word but separates the words of a query and of an encoder's input.
INDEX_WORD_PATTERN = "[a-z0-9_]+"
PLAIN_WORD_PATTERN = "[a-z0-9]+"
# The words, plus an empty piece where the text starts or ends with a separator. A split gives the same, more slowly.
QUERY_TOKEN_PATTERN = r"[a-z0-9]+|\A|(?<![a-z0-9])\z"

_STEM_CACHE_SIZE = 500_000
# A batch of long texts holds millions of words, and stemming and counting make several arrays of that length.
_WORDS_PER_SLICE = 250_000


def index_words(text: Column) -> Column:
    """List the lower-cased runs of letters, digits and '_'; empty for null."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(INDEX_WORD_PATTERN), 0
    )


def plain_words(text: Column) -> Column:
    """List the lower-cased runs of letters and digits; empty for null."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(PLAIN_WORD_PATTERN), 0
    )


def tokenize_query(text: Column) -> Column:
    """Split a query at its separators, keeping the empty pieces at its ends; empty for null."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(QUERY_TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def to_sql_in_list(words: Iterable[str]) -> str:
    """Write words as the operand of SQL's ``IN``, leaving out those that no text is ever split into."""
    possible = sorted(
        word for word in set(words) if re.fullmatch(INDEX_WORD_PATTERN, word)
    )
    return "('" + "', '".join(possible) + "')"


def stem_words(words: Column | str) -> Column:
    """Replace each word of an array by its stem."""

    @F.arrow_udf("array<string>")
    def stemmed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lengths, codes, stems in _stem_batches(batches):
            yield pa.ListArray.from_arrays(_offsets(lengths), stems.take(codes))

    return stemmed(words)


def count_stems(words: Column | str) -> Column:
    """Map each stem of an array of words to the number of its occurrences."""

    @F.arrow_udf("map<string, int>")
    def stem_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lengths, codes, stems in _stem_batches(batches):
            width = max(len(stems), 1)
            pairs, counts = np.unique(
                np.repeat(np.arange(len(lengths)), lengths) * width + codes,
                return_counts=True,
            )
            sizes = np.bincount(pairs // width, minlength=len(lengths))
            yield pa.MapArray.from_arrays(
                _offsets(sizes), stems.take(pairs % width), pa.array(counts, pa.int32())
            )

    return stem_counts(words)


def _stem_batches(
    batches: Iterator[pa.Array],
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Yield per slice the length of each array, a stem number for each word, and the distinct stems."""
    remembered_stem = lru_cache(_STEM_CACHE_SIZE)(stem)
    for batch in _slices(batches):
        words = batch.flatten().dictionary_encode()
        stems = pa.array(
            map(remembered_stem, words.dictionary.to_pylist()), batch.type.value_type
        ).dictionary_encode()
        lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
        yield lengths, stems.indices.take(words.indices).to_numpy(), stems.dictionary


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Recut batches of word arrays to a bounded number of words. A longer array is never divided."""
    for batch in batches:
        first_words = batch.offsets.to_numpy()[:-1]
        cuts = np.flatnonzero(np.diff(first_words // _WORDS_PER_SLICE)) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *cuts.tolist(), len(batch)])
        )


def _offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
