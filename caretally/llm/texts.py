"""Vectorised word splitting and hashing over batches of texts, for use in Arrow UDFs."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, sha2, unhex

from caretally.functions import ColumnOrName, as_column

CHUNK_BYTES = 1 << 20
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_ROW_OVERHEAD_BYTES = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_byte_mask(byte_values: bytes) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    return bytes(value in byte_values for value in range(256))


# Two definitions of a word: a run of anything but ASCII whitespace, or a run of digits, letters and non-ASCII characters.
NON_SPACE = make_byte_mask(
    bytes(value for value in range(256) if chr(value) not in string.whitespace)
)
ALPHANUMERIC = make_byte_mask(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)


def sanitize_text(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def text_digest(text: ColumnOrName) -> Column:
    """Return the SHA-256 digest of the sanitised text, for use as a compact join key."""
    return unhex(sha2(sanitize_text(text), 256))


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` each, without splitting any text, to keep intermediate arrays small."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, max_bytes: int = CHUNK_BYTES
) -> Callable:
    """Wrap ``func`` as an Arrow UDF over a text column and any additional columns.

    ``func`` is called once per chunk (see :func:`iter_chunks`) and never receives a null text.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in iter_chunks(columns[0], max_bytes)
        ]
        return pa.concat_arrays(results)

    udf = arrow_udf(apply_in_chunks, return_type)
    return lambda text, *other_columns: udf(sanitize_text(text), *other_columns)


class Spans:
    """Ordered byte ranges in a :class:`TextBlock`. The spans of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, text_bounds: np.ndarray):
        self.starts, self.ends = starts, ends
        self.offsets = np.searchsorted(starts, text_bounds)
        self.counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(self.counts)), self.counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-span ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.counts))

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` consecutive spans within a single text."""
        end_text_indices = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)


class TextBlock:
    """Texts concatenated into one UTF-8 buffer, each followed by a newline. ``fold_case`` lowercases A-Z."""

    def __init__(self, texts: pa.Array, *, fold_case: bool = False):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        joined = b"\n".join([*encoded, b""])
        self.raw = joined.lower() if fold_case else joined
        self.data = np.frombuffer(self.raw, np.uint8)
        self.bounds = np.cumsum([0, *(len(text) + 1 for text in encoded)])

    def mask(self, byte_mask: bytes) -> np.ndarray:
        """Return a boolean array marking the bytes that match ``byte_mask`` (see :func:`make_byte_mask`)."""
        return np.frombuffer(self.raw.translate(byte_mask), np.bool_)

    def words(self, byte_mask: bytes) -> Spans:
        """Return the maximal runs of bytes that match ``byte_mask``, which must exclude the newline."""
        boundaries = np.flatnonzero(np.diff(self.mask(byte_mask), prepend=False))
        return Spans(boundaries[::2].copy(), boundaries[1::2].copy(), self.bounds)

    def lines_with(self, words: Spans) -> Spans:
        """Return the lines that contain at least one of ``words``."""
        ends = np.flatnonzero(self.data == ord("\n"))
        starts = np.concatenate([[0], ends + 1])[:-1]
        has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
            words.starts, ends
        )
        return Spans(starts[has_word], ends[has_word], self.bounds)

    def byte_counts(self) -> np.ndarray:
        """Return a histogram of the 256 byte values, with one row per text."""
        counts = [
            np.bincount(self.data[start : end - 1], minlength=256)
            for start, end in pairwise(self.bounds)
        ]
        return np.array(counts, np.int64).reshape(-1, 256)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each range, reading eight at a time. Ranges must be non-empty."""
        uint64_view = np.ndarray(
            len(self.raw), "<u8", self.raw + bytes(8), strides=(1,)
        )
        n_reads = (ends - starts + 7) >> 3
        first_read = np.cumsum(n_reads) - n_reads
        positions = np.repeat(starts - 8 * first_read, n_reads) + 8 * np.arange(
            n_reads.sum()
        )
        remaining = np.repeat(ends, n_reads) - positions
        values = (
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        ) + remaining.view(np.uint64) * GOLDEN_RATIO
        return np.add.reduceat(splitmix64(values), first_read)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers in which each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words. Use :meth:`Spans.window_starts` to select those within a single text."""
    n_ngrams = max(len(word_hashes) - length + 1, 0)
    ngram_hashes = word_hashes[:n_ngrams]
    for offset in range(1, length):
        ngram_hashes = (
            ngram_hashes * GOLDEN_RATIO + word_hashes[offset : offset + n_ngrams]
        )
    return splitmix64(ngram_hashes)
