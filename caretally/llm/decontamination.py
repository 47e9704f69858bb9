"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted by the minimum k-gram hash of each sliding window. Identical windows
have the same fingerprint, so a fingerprint join finds every shared span of at least one window. Each match is then
expanded to its source windows and verified word for word, which eliminates hash collisions.

Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    inline,
    inline_outer,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    zip_with,
)

from caretally.llm.texts import (
    ALPHANUMERIC,
    Spans,
    TextBlock,
    hash_ngrams,
    splitmix64,
    text_digest,
    make_text_udf,
)
from caretally.operators.joins import skew_join
from caretally.runtime.workspace import stage

# The Bloom filter uses 8 bytes per cell. Saturating it only lets more false positives through to the join.
MAX_FILTER_CELLS = 1 << 22

_WINNOW_RESULT_SCHEMA = """
    n_words bigint, fingerprints array<struct<fingerprint: bigint, width: int, start: bigint, passage: string>>
"""
_FINGERPRINT_ARROW_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "width": pa.int32(),
        "start": pa.int64(),
        "passage": pa.string(),
    }
)
_SEPARATORS_TO_SPACE = bytes(
    value if ALPHANUMERIC[value] else ord(" ") for value in range(256)
)
_FILTER_BIT_SHIFTS = (0, 6, 12)
_FILTER_CELL_SHIFT = 18


@dataclass(frozen=True)
class WinnowingConfig:
    """Window and k-gram sizes for winnowing.

    Every shared span of ``window_words`` is detected. A smaller ``gram_words`` gives fewer, less selective fingerprints.
    """

    window_words: int = 10
    gram_words: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.gram_words <= self.window_words:
            raise ValueError("gram_words must be from 1 to window_words.")


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, config: WinnowingConfig | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the benchmark ``overlaps`` for each row. Other columns are dropped.

    An overlap holds an ``item_id`` and the zero-based word offsets ``start`` and ``end`` (exclusive) of a maximal span
    covered by that item's windows. An item shorter than a window is treated as a single window, and an item with no
    words never matches. Items with the same id, including a null id, are treated as one item.
    """
    scanned, overlaps = _match_documents(
        documents, benchmark, config or WinnowingConfig()
    )
    joined = skew_join(scanned.drop("fingerprints"), overlaps, ["digest"], "left")
    return joined.select(
        "doc_id", "n_words", coalesce("overlaps", array()).alias("overlaps")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: WinnowingConfig | None = None
) -> DataFrame:
    """Return the rows with no benchmark overlap, unchanged. See :func:`find_overlaps` for the matching rules."""
    _, overlaps = _match_documents(documents, benchmark, config or WinnowingConfig())
    keyed = documents.select(
        text_digest("text").alias("digest"), struct("*").alias("row")
    )
    return keyed.join(overlaps.select("digest"), "digest", "left_anti").select("row.*")


def winnow(
    words: Spans, word_hashes: np.ndarray, width: int, gram_words: int
) -> tuple[np.ndarray, ...]:
    """Return the fingerprints of ``width``-word windows, and the first and last word index of each one's span."""
    gram_words = min(gram_words, width)
    gram_hashes = hash_ngrams(word_hashes, gram_words)
    starts = words.window_starts(width)
    min_hashes = gram_hashes[: max(len(word_hashes) - width + 1, 0)]
    for offset in range(1, width - gram_words + 1):
        min_hashes = np.minimum(
            min_hashes, gram_hashes[offset : offset + len(min_hashes)]
        )
    min_hashes = min_hashes[starts]
    text_indices = words.owners[starts]
    is_boundary = np.ones(len(starts) + 1, np.bool_)
    is_boundary[1:-1] = (min_hashes[1:] != min_hashes[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    return (
        splitmix64(min_hashes[is_first] + np.uint64(width)).view(np.int64),
        starts[is_first],
        starts[is_last] + width - 1,
    )


def _match_documents(
    documents: DataFrame, benchmark: DataFrame, config: WinnowingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-document scan results and the overlaps of each distinct contaminated text, both keyed by ``digest``."""
    items = _build_benchmark_fingerprints(benchmark, config)
    count, widths = items.agg(F.count("*"), sort_array(collect_set("width"))).first()
    bloom = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, min(4 * count + 1, MAX_FILTER_CELLS))
    )
    winnowed = _winnow_text(
        widths,
        config.gram_words,
        lambda fingerprints, *_: _might_contain(bloom.value, fingerprints),
    )
    scanned = documents.select(
        "doc_id", text_digest("text").alias("digest"), winnowed.alias("winnowed")
    )
    scanned = stage(scanned.select("doc_id", "digest", "winnowed.*"))

    candidates = scanned.select("digest", inline("fingerprints")).distinct()
    hits = candidates.join(items.select("fingerprint"), "fingerprint", "left_semi")
    # Include the words in the join key to avoid fan-out on a phrase that many items share.
    item_windows = (
        _expand_to_windows(items).select("fingerprint", "words", "item_id").distinct()
    )
    matches = _expand_to_windows(hits).join(item_windows, ["fingerprint", "words"])
    windows = sort_array(collect_list(struct("item_id", "width", "start"))).alias(
        "windows"
    )
    return scanned, stage(
        matches.groupBy("digest")
        .agg(windows)
        .select("digest", _merge_windows("windows").alias("overlaps"))
    )


def _build_benchmark_fingerprints(
    benchmark: DataFrame, config: WinnowingConfig
) -> DataFrame:
    def matches_item_width(
        _: np.ndarray, width: int, n_words: np.ndarray
    ) -> np.ndarray:
        return np.minimum(n_words, config.window_words) == width

    winnowed = _winnow_text(
        range(1, config.window_words + 1), config.gram_words, matches_item_width
    )
    return stage(
        benchmark.select("item_id", inline_outer(winnowed["fingerprints"]))
    ).dropna(subset=["fingerprint"])


def _winnow_text(
    widths: Sequence[int], gram_words: int, predicate: Callable[..., np.ndarray]
) -> Column:
    """Return each text's word count and the fingerprints that pass ``predicate(fingerprints, width, n_words)``."""

    def winnow_batch(texts: pa.Array) -> pa.StructArray:
        block = TextBlock(texts, fold_case=True)
        words = block.words(ALPHANUMERIC)
        hashes = block.hashes(words.starts, words.ends)
        results: list[list[tuple]] = [[] for _ in range(len(texts))]
        for width in widths:
            fingerprints, first_words, last_words = winnow(
                words, hashes, width, gram_words
            )
            text_indices = words.owners[first_words]
            for i in np.flatnonzero(
                predicate(fingerprints, width, words.counts[text_indices])
            ):
                raw_passage = block.raw[
                    words.starts[first_words[i]] : words.ends[last_words[i]]
                ]
                passage = b" ".join(raw_passage.translate(_SEPARATORS_TO_SPACE).split())
                results[text_indices[i]].append(
                    (
                        fingerprints[i],
                        width,
                        first_words[i] - words.offsets[text_indices[i]],
                        passage,
                    )
                )
        fingerprint_lists = pa.array(results, pa.list_(_FINGERPRINT_ARROW_TYPE))
        return pa.StructArray.from_arrays(
            [words.counts, fingerprint_lists], ["n_words", "fingerprints"]
        )

    return make_text_udf(winnow_batch, _WINNOW_RESULT_SCHEMA)("text")


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per source window, with that window's ``words`` and ``start``."""
    tokenized = fingerprints.withColumn("passage", split("passage", " "))
    exploded = tokenized.withColumn(
        "shift", explode(sequence(lit(0), size("passage") - col("width")))
    )
    words = array_join(F.slice("passage", col("shift") + 1, col("width")), " ")
    return exploded.withColumns({"words": words, "start": col("start") + col("shift")})


def _merge_windows(windows_col: str) -> Column:
    """Merge adjacent or overlapping windows of the same item into spans. The windows must be sorted."""

    def extends_previous(index: Column) -> Column:
        previous = get(windows_col, index - 1)
        current = get(windows_col, index)
        same_group = previous["item_id"].eqNullSafe(current["item_id"]) & (
            previous["width"] == current["width"]
        )
        return coalesce(
            same_group & (current["start"] <= previous["start"] + previous["width"]),
            lit(False),
        )

    def build_span(first: Column, last: Column) -> Column:
        end = last["start"] + last["width"]
        return struct(
            first["item_id"].alias("item_id"),
            first["start"].alias("start"),
            end.alias("end"),
        )

    first_windows = F.filter(windows_col, lambda _, index: ~extends_previous(index))
    last_windows = F.filter(windows_col, lambda _, index: ~extends_previous(index + 1))
    return zip_with(first_windows, last_windows, build_span)


def _build_bloom_filter(items: DataFrame, n_cells: int) -> np.ndarray:
    """Build a blocked Bloom filter that drops nearly all non-matching fingerprints before the shuffle.

    Each fingerprint sets three bits in one cell.
    """
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in _FILTER_BIT_SHIFTS
    )
    cell = pmod(shiftright("fingerprint", _FILTER_CELL_SHIFT), lit(n_cells)).alias(
        "cell"
    )
    cell_masks = items.groupBy(cell).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def _might_contain(cells: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    cell = cells[(fingerprints >> _FILTER_CELL_SHIFT) % len(cells)]
    return np.logical_and.reduce(
        [cell >> (fingerprints >> shift & 63) & 1 for shift in _FILTER_BIT_SHIFTS]
    )
