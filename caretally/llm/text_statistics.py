"""Language-agnostic text statistics: counts and ratios over bytes, words and lines."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from caretally.llm.texts import GOLDEN_RATIO, NON_SPACE, Spans, TextBlock, hash_ngrams

REPEAT_WINDOW_WORDS = 5
RULE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = list(b"#*$%&|<>")
_WHITESPACE_BYTES = list(string.whitespace.encode())
_CONTINUATION_BYTES = list(range(0x80, 0xC0))
_SENTENCE_ENDS = list(b".?\"'")
_BYTE_CLASSES = {
    "lower_case": list(string.ascii_lowercase.encode()),
    "upper_case": list(string.ascii_uppercase.encode()),
    "digit": list(string.digits.encode()),
    "white_space": _WHITESPACE_BYTES,
    "punctuation": list(string.punctuation.encode()),
    "stop": list(b".,;:?"),
    "exclamation": list(b"!"),
    "symbol": _SYMBOLS,
    "non_ascii": list(range(0x80, 0x100)),
}


def rule_counts(texts: pa.Array) -> pa.StructArray:
    """Compute the ``RULE_COUNT_COLUMNS`` for each text, splitting words on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``#*$%&|<>``, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by any 5-gram that occurs
    more than once in the text.
    """
    block = TextBlock(texts)
    words = block.words(NON_SPACE)
    byte_counts = block.byte_counts()
    counts = (
        words.counts,
        np.delete(byte_counts, _WHITESPACE_BYTES + _CONTINUATION_BYTES, axis=1).sum(
            axis=1
        ),
        byte_counts[:, _SYMBOLS].sum(axis=1),
        _count_duplicate_lines(block, block.lines_with(words)),
        _count_repeated_words(words, block.hashes(words.starts, words.ends)),
    )
    return pa.StructArray.from_arrays(
        [count.astype(np.int64) for count in counts], RULE_COUNT_COLUMNS
    )


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute per-text statistics, keyed by name. Ratios with a zero denominator are 0."""
    block = TextBlock(texts)
    words = block.words(NON_SPACE)
    byte_counts = block.byte_counts()
    lines = block.lines_with(words)
    hashes = block.hashes(words.starts, words.ends)
    lengths = words.ends - words.starts
    n_bytes = byte_counts.sum(axis=1)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    byte_shares = byte_counts / np.maximum(n_bytes, 1)[:, None]
    class_counts = {
        name: byte_counts[:, byte_values].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    occurrences = _count_hash_occurrences(hashes, words.owners)
    bigram_starts = words.window_starts(2)
    equals_next_word = np.zeros(len(hashes))
    equals_next_word[bigram_starts] = hashes[bigram_starts] == hashes[bigram_starts + 1]
    mean_length = words.sums(lengths) / n_words
    return {
        "log_bytes": np.log1p(n_bytes),
        "byte_entropy": -(byte_shares * np.log2(np.maximum(byte_shares, 1e-12))).sum(
            axis=1
        ),
        **{
            f"{name}_share": count / np.maximum(n_bytes, 1)
            for name, count in class_counts.items()
        },
        "mean_word_bytes": mean_length,
        "word_bytes_variance": words.sums(lengths**2) / n_words - mean_length**2,
        "short_word_share": words.sums(lengths <= 3) / n_words,
        "long_word_share": words.sums(lengths > 20) / n_words,
        "distinct_word_share": np.rint(words.sums(1 / occurrences)) / n_words,
        "word_coincidence": words.sums(occurrences - 1) / n_words**2,
        "stutter_share": words.sums(equals_next_word) / n_words,
        "repeated_word_share": _count_repeated_words(words, hashes) / n_words,
        "words_per_line": words.counts / n_lines,
        "duplicate_line_share": _count_duplicate_lines(block, lines) / n_lines,
        "finished_line_share": lines.sums(
            np.isin(block.data[lines.ends - 1], _SENTENCE_ENDS)
        )
        / n_lines,
    }


def _count_hash_occurrences(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return how many times each hash occurs within its own text."""
    salted_hashes = hashes + text_indices.view(np.uint64) * GOLDEN_RATIO
    _, inverse, counts = np.unique(
        salted_hashes, return_inverse=True, return_counts=True
    )
    return counts[inverse]


def _count_duplicate_lines(block: TextBlock, lines: Spans) -> np.ndarray:
    n_distinct = lines.sums(
        1
        / _count_hash_occurrences(block.hashes(lines.starts, lines.ends), lines.owners)
    )
    return lines.counts - np.rint(n_distinct)


def _count_repeated_words(words: Spans, hashes: np.ndarray) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    repeated = starts[
        _count_hash_occurrences(
            hash_ngrams(hashes, REPEAT_WINDOW_WORDS)[starts], words.owners[starts]
        )
        > 1
    ]
    covered = np.zeros(len(hashes))
    covered[repeated[:, None] + np.arange(REPEAT_WINDOW_WORDS)] = 1
    return words.sums(covered)
