"""Tokenize documents with a ``tokenizers`` file, and split the token ids into pieces that fit the sequence length."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode_outer, expr, greatest, lit
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from caretally.llm.texts import TextBlock, make_byte_mask, iter_chunks, sanitize_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
TOKEN_ID_BYTES = 4

_CHUNK_BYTES = 3 << 20
_MAX_CACHE_BYTES = 24 << 20
_ENCODE_BATCH_BYTES = 2 << 20
_PUNCTUATION = ".,;:!?"
_PLAIN_ADDED_TOKEN_PATTERN = re.compile(r"[<\[][\w<>|/\[\]-]*", re.ASCII)
_UTF8_WHITESPACE = [
    character.encode() for character in map(chr, range(0x3001)) if character.isspace()
]
_WHITESPACE_END_BYTES = make_byte_mask(bytes(space[-1] for space in _UTF8_WHITESPACE))
_IS_LETTER = make_byte_mask(string.ascii_letters.encode())
_IS_STOP = make_byte_mask(_PUNCTUATION.encode())


def tokenize(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Add ``token_ids``: the text's token ids followed by ``end_id``, packed as little-endian uint32.

    The tokenizer file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``, is read on the driver and broadcast.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    encoder_class = (
        FragmentEncoder
        if supports_fragment_encoding(tokenizer_json.value)
        else TextEncoder
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_class(tokenizer_json.value, end_id)
        for texts in batches:
            for chunk in iter_chunks(texts, _CHUNK_BYTES):
                yield encoder.encode(texts[chunk])

    return documents.withColumn(
        "token_ids", arrow_udf(encode, "binary")(sanitize_text("text"))
    )


def split_into_pieces(tokenized: DataFrame, max_tokens: int) -> DataFrame:
    """Return one row per piece: ``doc_id``, zero-based ``piece``, ``start`` offset, ``length`` and ``token_ids``.

    Only documents longer than ``max_tokens`` are split. The first piece holds the remainder, and the rest are full.
    """
    with_total = tokenized.select(
        "doc_id",
        "token_ids",
        expr(f"octet_length(token_ids) div {TOKEN_ID_BYTES}").alias("total"),
    )
    pieces = with_total.withColumn(
        "piece", explode_outer(expr(f"sequence(0, int((total - 1) div {max_tokens}))"))
    )
    end = (col("total") - 1) % max_tokens + 1 + col("piece").cast("bigint") * max_tokens
    start = greatest(end - max_tokens, lit(0))
    ids = col("token_ids").substr(
        (TOKEN_ID_BYTES * start + 1).cast("int"),
        (TOKEN_ID_BYTES * (end - start)).cast("int"),
    )
    return pieces.select(
        "doc_id",
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        ids.alias("token_ids"),
    )


def supports_fragment_encoding(tokenizer_json: str) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, whose tokens never cross ``FragmentEncoder`` boundaries."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    has_unsupported_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or not _PLAIN_ADDED_TOKEN_PATTERN.fullmatch(token["content"])
        for token in config.get("added_tokens", [])
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_lossless = is_byte_level and all(
        byte in config["model"]["vocab"] for byte in ByteLevel.alphabet()
    )
    return is_lossless and not (
        pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or has_unsupported_tokens
    )


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end = end_id.to_bytes(TOKEN_ID_BYTES, "little")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's packed token ids, including the end-of-document id."""
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [
                np.array(encoding.ids, "<u4").tobytes() + self.end
                for encoding in encodings
            ],
            pa.binary(),
        )


class FragmentEncoder(TextEncoder):
    """Produces the same ids much faster by splitting texts at pre-tokenizer boundaries and caching each fragment's ids."""

    def __init__(self, tokenizer_json: str, end_id: int):
        super().__init__(tokenizer_json, end_id)
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's packed token ids, including the end-of-document id."""
        if self.known.nbytes + self.known_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        fragments, text_offsets = _split_into_fragments(texts)
        # Dictionary encoding orders values by first appearance, so cached fragments keep their indices.
        n_cached = len(self.known)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self.known, fragments]))
        self.known, uncached = (
            dict_encoded.dictionary,
            dict_encoded.dictionary[n_cached:],
        )
        new_ids = [
            self._ids_of(uncached[chunk])
            for chunk in iter_chunks(uncached, _ENCODE_BATCH_BYTES)
            if len(uncached)
        ]
        self.known_ids = pa.concat_arrays([self.known_ids, *new_ids])
        offsets, data = _to_buffers(
            self.known_ids.take(dict_encoded.indices[n_cached:])
        )
        return _from_buffers(data, offsets[text_offsets]).cast(pa.binary())

    def _forget(self) -> None:
        self.known, self.known_ids = (
            pa.array([value], pa.large_binary()) for value in (b"\xff", self.end)
        )

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Encode space-separated fragments as one text, then map tokens back to fragments by their byte lengths."""
        offsets, data = _to_buffers(fragments)
        boundaries = offsets[1:-1]
        can_merge = (data[boundaries] == ord(" ")) & ~np.frombuffer(
            _WHITESPACE_END_BYTES, np.bool_
        )[data[boundaries - 1]]
        merged = _from_buffers(
            data, np.concatenate([offsets[:1], boundaries[~can_merge], offsets[-1:]])
        ).cast(pa.large_string())
        encodings = self.tokenizer.encode_batch_fast(
            merged.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        token_ends = offsets[0] + np.cumsum(self.token_bytes[ids])
        return _from_buffers(
            ids, TOKEN_ID_BYTES * np.searchsorted(token_ends, offsets, side="right")
        )


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of a large binary array."""
    _, offsets, data = values.buffers()
    return np.frombuffer(
        offsets, np.int64, len(values) + 1, 8 * values.offset
    ), np.frombuffer(data, np.uint8)


def _from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a large binary array from its buffers. The inverse of :func:`_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the fragments of all texts and the index of each text's first fragment.

    Each text ends with the sentinel fragment 0xFF, which never occurs in UTF-8. Texts are split where whitespace
    begins, before a space that precedes a letter, and between a letter and a punctuation mark.
    """
    block = TextBlock(texts)
    is_space = block.data == ord(" ")
    is_letter = block.mask(_IS_LETTER)
    ends = block.bounds[1:] - 1
    is_boundary = np.zeros(len(block.data) + 1, np.bool_)
    is_boundary[1:-1] = (
        ~block.mask(_WHITESPACE_END_BYTES)[:-1]
        & (is_space | (block.data == ord("\n")))[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_letter[1:]
    is_boundary[1:-1] |= is_letter[:-1] & block.mask(_IS_STOP)[1:]
    is_boundary[block.bounds] = is_boundary[ends] = True
    data = block.data.copy()
    offsets = np.flatnonzero(is_boundary)
    data[ends] = 0xFF
    return _from_buffers(data, offsets), np.searchsorted(offsets, block.bounds)
