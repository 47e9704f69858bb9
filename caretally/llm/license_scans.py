"""Detect license notices with ordered signature rules, using only built-in Spark functions and no shuffle.

A single-pass keyword prefilter skips most texts. The rest are matched only against the rules whose keywords they
contain, and overlapping detections are resolved by priority and containment.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    exists,
    flatten,
    from_json,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from caretally.llm.license_rules import TIERS, Signature, load_builtin_signatures
from caretally.llm.texts import sanitize_text

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_SCHEMA = """array<struct<
    number: int, label: string, tier: string, priority: int, confidence: double,
    keywords: array<string>, pattern: string
>>"""


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Add ``n_words``, all ``detections``, the sorted unsuppressed ``licenses``, and their max confidence as ``score``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. A detection holds the
    zero-based word offsets ``start`` and ``end`` (exclusive), and its rule's ``label``, ``tier``, ``priority`` and
    ``confidence``. It is ``suppressed`` if it overlaps a higher-priority detection or is contained in one of equal
    priority; for identical spans, the earlier rule takes precedence. A text with no unsuppressed license scores 0.
    """
    signatures = load_builtin_signatures() if signatures is None else signatures
    text = sanitize_text("text")
    # Full lowercasing is faster than translating A to Z. It preserves word boundaries and can only add keyword hits.
    words = regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)
    scan = _bind_once(words, lambda tokens: _scan_licenses(text, tokens, signatures))
    scanned = documents.select(struct("*").alias("row"), inline(scan))

    accepted = F.filter(
        "detections",
        lambda detection: ~detection["suppressed"] & (detection["tier"] != "denial"),
    )
    output_columns = {
        "n_words": col("n_words"),
        "detections": col("detections"),
        "licenses": array_sort(array_distinct(accepted["label"])),
        "score": coalesce(array_max(accepted["confidence"]), lit(0.0)),
    }
    row = col("row")
    for name, column in output_columns.items():
        row = row.withField(name, column)
    return scanned.select(row.alias("row")).select("row.*")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` in a one-element array, preventing the optimizer from re-evaluating ``value``."""
    return transform(array(value), func)


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal from a single JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)


def _scan_licenses(
    text: Column, words: Column, signatures: Sequence[Signature]
) -> Column:
    rules = [
        signature._asdict()
        | dict(zip(("priority", "confidence"), TIERS[signature.tier], strict=True))
        | {"number": index, "pattern": f"(?<![^ ])(?:{signature.pattern})(?![^ ])"}
        for index, signature in enumerate(signatures)
    ]
    keywords = sorted(
        {keyword for signature in signatures for keyword in signature.keywords}
    )
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    normalized = array_join(regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0), " ")

    def detect(keyword_hits: Column) -> Column:
        candidate_rules = F.filter(
            _large_literal(rules, _RULES_SCHEMA),
            lambda rule: arrays_overlap(rule["keywords"], keyword_hits),
        )
        matches = _bind_once(
            normalized,
            lambda bound_text: flatten(
                transform(
                    candidate_rules, lambda rule: _find_rule_matches(bound_text, rule)
                )
            ),
        )
        return when(
            size(keyword_hits) > 0,
            _bind_once(sort_array(matches[0]), _mark_suppressed)[0],
        ).otherwise(array())

    detections = _bind_once(
        array_intersect(words, _large_literal(keywords, "array<string>")), detect
    )[0]
    return struct(
        size(words).cast("bigint").alias("n_words"), detections.alias("detections")
    )


def _find_rule_matches(text: Column, rule: Column) -> Column:
    """Return all matches of one rule in normalized text.

    Matches are wrapped in angle brackets, which never occur in words, to recover their word offsets.
    """

    def build_detection(first: Column, last: Column) -> Column:
        rule_fields = (
            rule[name].alias(name)
            for name in ("number", "label", "tier", "priority", "confidence")
        )
        return struct(
            first.cast("bigint").alias("start"),
            (last + 1).cast("bigint").alias("end"),
            *rule_fields,
        )

    def extract_detections(words: Column) -> Column:
        first_indices = array_compact(
            transform(words, lambda word, index: when(word.startswith("<"), index))
        )
        last_indices = array_compact(
            transform(words, lambda word, index: when(word.endswith(">"), index))
        )
        return zip_with(first_indices, last_indices, build_detection)

    marked_words = split(regexp_replace(text, rule["pattern"], lit("<$0>")), " ")
    return when(
        regexp_like(text, rule["pattern"]),
        _bind_once(marked_words, extract_detections)[0],
    ).otherwise(array())


def _mark_suppressed(detections: Column) -> Column:
    """Add a ``suppressed`` flag to each detection. The detections must be sorted by ``start``.

    Each rule has at most one match starting at any word, so overlapping detections lie within a bounded distance of
    each other in the array. Checking only those neighbors keeps the runtime linear for texts with many notices.
    """

    def suppresses(other: Column, detection: Column) -> Column:
        overlaps = (other["start"] < detection["end"]) & (
            detection["start"] < other["end"]
        )
        contains = (other["start"] <= detection["start"]) & (
            detection["end"] <= other["end"]
        )
        is_longer = (
            other["end"] - other["start"] > detection["end"] - detection["start"]
        )
        subsumes = contains & (is_longer | (other["number"] < detection["number"]))
        priority_diff = other["priority"] - detection["priority"]
        return (overlaps & (priority_diff > 0)) | (subsumes & (priority_diff == 0))

    def mark_all(radius: Column) -> Column:
        def mark_detection(detection: Column, index: Column) -> Column:
            neighbors = F.slice(
                detections, greatest(index - radius, lit(0)) + 1, 2 * radius + 1
            )
            return detection.withField(
                "suppressed",
                exists(neighbors, lambda other: suppresses(other, detection)),
            )

        return transform(detections, mark_detection)

    max_length = array_max(
        transform(detections, lambda detection: detection["end"] - detection["start"])
    )
    return _bind_once(
        (max_length * size(array_distinct(detections["number"]))).cast("int"), mark_all
    )[0]
