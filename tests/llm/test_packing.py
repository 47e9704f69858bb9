"""Tests for tokenization, packing plans and sequence packing."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from caretally.llm.packing import assemble_sequences, pack_pieces
from caretally.llm.packing_plan import (
    pack_best_fit,
    enumerate_patterns,
    fit_repeats,
    plan_sequences,
)
from caretally.llm.tokenization import (
    DEFAULT_TOKENIZER,
    FragmentEncoder,
    TextEncoder,
    split_into_pieces,
    supports_fragment_encoding,
    tokenize,
)


def read_tokenizer_file(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def test_fragment_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    substrings = [
        *" \n\t\r.,;:!?'sdtaB7é\u00a0\u2003\u3000\x85\x1c\x00ж\U0001f600",
        "  ",
        "'ll",
        "<|endoftext|>",
        "the",
    ]
    texts = pa.array(
        ["".join(rng.choices(substrings, k=rng.randrange(25))) for _ in range(5000)]
    )
    text_encoder = TextEncoder(read_tokenizer_file(), 2)
    fragment_encoder = FragmentEncoder(read_tokenizer_file(), 2)
    for batch in (texts[:2500], texts[2500:]):
        assert (
            fragment_encoder.encode(batch).to_pylist()
            == text_encoder.encode(batch).to_pylist()
        )
    assert supports_fragment_encoding(
        read_tokenizer_file()
    ) and not supports_fragment_encoding(read_tokenizer_file("word_bpe_49k.json"))


def test_fit_repeats_satisfies_nnls_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 200, 48))
    patterns = enumerate_patterns(histogram)
    matrix = np.array(
        [np.bincount(pattern, minlength=49)[1:] for pattern in patterns]
    ).T
    repeats = fit_repeats(patterns, histogram)
    gradient = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert (patterns.sum(axis=1) == 48).all() and repeats.min() >= 0
    assert gradient.max() < 0.05 and np.abs(gradient[repeats > 0]).max() < 0.05


@pytest.mark.parametrize(
    ("count", "median"), [(0, 1), (1, 500), (300, 600), (100_000, 600), (20_000, 20)]
)
def test_plan_packs_every_piece_with_low_padding(count, median):
    lengths = (
        np.random.default_rng(1).lognormal(np.log(median), 1, count).astype(int) % 1024
        + 1
    )
    histogram = np.bincount(lengths, minlength=1025)
    plan = plan_sequences(histogram)
    packed_counts = np.zeros(1025, int)
    for pattern, repeats in plan.items():
        assert sum(pattern) <= 1024
        np.add.at(packed_counts, list(pattern), repeats)
    assert packed_counts.tolist() == histogram.tolist()
    assert plan.total() <= pack_best_fit(histogram).total()
    assert count < 1000 or plan.total() <= 1.001 * lengths.sum() / 1024 + 1


def test_pattern_packing_beats_best_fit_when_greedy_is_suboptimal():
    histogram = np.bincount([40] * 600 + [30] * 1200, minlength=101)
    assert (plan_sequences(histogram).total(), pack_best_fit(histogram).total()) == (
        600,
        700,
    )


def test_packed_sequences_decode_to_original_documents(documents):
    texts = ["First one.", "The second, é", "Third", "Third"]
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    packed_df = pack_pieces(split_into_pieces(tokenize(documents(texts)), 8), 8)
    decoded_texts = {}
    for _, token_ids, doc_ids, offsets in assemble_sequences(packed_df).collect():
        for doc_id, doc_tokens in zip(
            doc_ids, np.split(np.frombuffer(token_ids, "<u4"), offsets[1:]), strict=True
        ):
            decoded_texts[doc_id] = tokenizer.decode(doc_tokens[:-1].tolist())
    assert decoded_texts == dict(enumerate(texts))


def test_rejects_pieces_with_invalid_length(table):
    with pytest.raises(ValueError, match="2 pieces are not from 1 to 8"):
        pack_pieces(table([(9,), (None,), (8,)], "length bigint"), 8)
