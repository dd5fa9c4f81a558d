"""Vectorized tokenization of text batches that avoids creating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.common import arrays

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
_SLICE_BYTES = 1 << 19
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def slices(
    batches: Iterable[pa.RecordBatch], n_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``n_bytes`` of ``text`` each, to bound the size of derived arrays."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in arrays.slice_by_size(sizes, n_bytes)
        )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts tokenized into words, with ASCII letters lowercased.

    ``data`` holds the texts at offsets ``text_starts``, each followed by a space. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and ``bounds`` holds each text's range of word indices. A null text has no words.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
    ) -> Self:
        raw, text_bounds = arrays.from_binary(texts)
        padded = np.insert(raw, text_bounds, ord(" ")).tobytes().lower() + b" " * 8
        in_word = np.frombuffer(
            padded.translate(bytes(code not in separators for code in range(256))), bool
        )
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_starts = text_bounds + np.arange(1, len(text_bounds) + 1)
        return cls(
            np.frombuffer(padded, np.uint8),
            text_starts,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
        )

    @classmethod
    def caseless(
        cls, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
    ) -> Self:
        """Tokenize after Unicode case folding. Offsets refer to the folded texts."""
        folded = [
            _casefold(text or b"") for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return cls.of(pa.array(folded, pa.large_binary()), separators)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        heads = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = arrays.mix64(heads + lengths.view(np.uint64) * arrays.GOLDEN_GAMMA)

        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, n_tail_chunks)
        offset = arrays.concat_ranges(1, n_tail_chunks) << 3
        tails = (
            chunks[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            arrays.mix64(tails - offset.view(np.uint64) * arrays.GOLDEN_GAMMA),
        )
        return hashes


def _casefold(text: bytes) -> bytes:
    """Apply Unicode case folding, which unlike lowercasing equates ß with SS. Invalid UTF-8 bytes are preserved.

    Dotted and dotless i are normalized to the same letter because their uppercase forms are locale-dependent.
    """
    if text.isascii():
        return text.lower()
    folded = (
        text.decode(errors="surrogateescape")
        .casefold()
        .replace("ı", "i")
        .replace("i\u0307", "i")
    )
    return folded.encode(errors="surrogateescape")
