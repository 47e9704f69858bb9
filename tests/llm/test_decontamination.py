"""Tests that winnowing finds the same overlaps as an exhaustive comparison of all windows."""

import random

import pyarrow as pa
import pytest
from caretally.llm.decontamination import WinnowingConfig, find_overlaps, winnow
from caretally.llm.texts import ALPHANUMERIC, TextBlock
from tests.llm.support import generate_text
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("gram_words", [1, 5, 10])
def test_matches_extend_to_full_overlapping_span(table, documents, gram_words):
    item_words = [f"w{i}" for i in range(40)]
    texts = [
        " ".join(["x", *item_words[3:25], "x", "x", *item_words[30:]]),
        " ".join([*item_words[:9], "x", *item_words[10:19]]),
    ]
    benchmark_df = table(
        [("quiz/1", " ".join(item_words))], "item_id string, text string"
    )
    overlaps_df = find_overlaps(
        documents(texts), benchmark_df, WinnowingConfig(gram_words=gram_words)
    )
    assert collect_sorted_rows(overlaps_df) == [
        (0, 35, [("quiz/1", 1, 23), ("quiz/1", 25, 35)]),
        (1, 19, []),
    ]


def test_winnowing_selects_about_two_in_seven_ngrams():
    block = TextBlock(pa.array([generate_text(random.Random(1), 20_000)]))
    words = block.words(ALPHANUMERIC)
    fingerprints, _, _ = winnow(
        words, block.hashes(words.starts, words.ends), width=10, gram_words=5
    )
    assert len(fingerprints) / 20_000 == pytest.approx(2 / 7, rel=0.05)
