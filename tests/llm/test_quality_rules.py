"""Tests for counts, the Kneser-Ney model and its perplexity bands. The garbled texts are synthetic."""

import math
import random
import re
import string
from collections import Counter, defaultdict

import pytest
from caretally.llm.kneser_ney import fit_kneser_ney, with_log_probability
from tests.llm.support import generate_text
from tests.support import get_executed_plan, collect_sorted_rows

NGRAM_ORDER = 3


def extract_ngrams(text):
    padded = b"\xff" * (NGRAM_ORDER - 1) + (text or "").encode() + b"\xfe"
    return [
        padded[start : start + NGRAM_ORDER]
        for start in range(len(padded) - NGRAM_ORDER + 1)
    ]


def fit_reference_model(texts):
    counts = {
        NGRAM_ORDER: Counter(ngram for text in texts for ngram in extract_ngrams(text))
    }
    for order in range(NGRAM_ORDER - 1, 0, -1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for order, ngram_counts in counts.items():
        count_of_counts = Counter(ngram_counts.values())
        for k in (1, 2, 3):
            divisor = (count_of_counts[1] + 2 * count_of_counts[2]) * count_of_counts[k]
            estimate = (
                k - (k + 1) * count_of_counts[1] * count_of_counts[k + 1] / divisor
                if divisor
                else 0
            )
            discounts[order, k] = estimate if 0 < estimate < k else k / 2
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        if not ngram:
            return 1 / 256
        context_counts = counts_by_context[ngram[:-1]]
        count = counts[len(ngram)][ngram]
        if not context_counts:
            return probability(ngram[1:])
        backoff_mass = sum(
            discounts[len(ngram), min(context_count, 3)]
            for context_count in context_counts
        )
        return (
            count
            - discounts.get((len(ngram), min(count, 3)), 0)
            + backoff_mass * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


def test_broadcast_and_block_scoring_match_reference_model(table):
    rng = random.Random(0)
    schema = "doc_id bigint, text string, lang string, block string"
    noise = "".join(rng.choices(string.ascii_lowercase, k=900))
    corpora = {
        "en": [generate_text(rng, 80), generate_text(rng, 200), noise, None],
        None: ["é\x00\U0001f600", "abab"],
    }
    train_df = table(
        [(1, text, lang, "") for lang in corpora for text in corpora[lang]], schema
    )
    model = fit_kneser_ney(train_df, NGRAM_ORDER, in_halves=False)
    test_cases = [
        (text, lang)
        for lang in ("en", None, "xx")
        for text in (corpora["en"][0], "unseen ŋ", "abab", "", None)
    ]
    reference_models = {
        lang: fit_reference_model(corpora.get(lang, [])) for _, lang in test_cases
    }
    expected = [
        sum(math.log(reference_models[lang](ngram)) for ngram in extract_ngrams(text))
        for text, lang in test_cases
    ]
    assert sum(
        reference_models["en"](b"an" + bytes([next_byte])) for next_byte in range(256)
    ) == pytest.approx(1)

    test_df = table(
        [(doc_id, *test_case, "mine") for doc_id, test_case in enumerate(test_cases)],
        schema,
    )
    for options in ({}, {"max_broadcast_entries": 0, "block_bytes": 500}):
        scored_df = with_log_probability(test_df, model, **options)
        assert collect_sorted_rows(
            scored_df.drop("log_probability")
        ) == collect_sorted_rows(test_df)
        assert [
            value
            for _, value in collect_sorted_rows(scored_df, "doc_id", "log_probability")
        ] == pytest.approx(expected, rel=1e-5)


def test_block_scoring_shuffles_rows_without_duplicating_text(documents):
    documents_df = documents(["one text", "another"])
    plan = get_executed_plan(
        with_log_probability(
            documents_df, fit_kneser_ney(documents_df, 1), max_broadcast_entries=0
        )
    )
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(block.*\n(.*\brow#.*)", plan
    )
    assert len(shuffle_inputs) == 1 and not re.search(
        r"AS text#|TableScan .*\btext#", shuffle_inputs[0]
    )


def test_score_excludes_ngram_counts_from_the_same_text(documents):
    rng = random.Random(2)
    texts = [generate_text(rng, 50) for _ in range(20)]
    baseline_model, model_with_duplicates = (
        fit_kneser_ney(documents(texts + texts[:1] * copies)) for copies in (0, 100)
    )
    assert collect_sorted_rows(
        with_log_probability(documents(texts[:1]), baseline_model)
    ) == collect_sorted_rows(
        with_log_probability(
            documents(texts[:1]), model_with_duplicates, max_broadcast_entries=0
        )
    )
