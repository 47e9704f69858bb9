"""Helpers for building small test corpora. All texts are synthetic, and the malformed ones are intentional."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from caretally.specs import load_sql
from tests.support import sort_rows, collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no\u00a0break \u212a \u0130 É é \U0001f600 \x00 \x1c \x85",
    "same line\nsame line\r\nsame line\n\n \n \nsame line",
    "#*$%&|<> ... ,,, a-b_c",
    "x" * 300_000,
    "a b c d e " * 20_000,
]

_TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}
_SYLLABLES = "an be ci do el fu ga hi jo ka lu me no or pa qui ré sa ti ur vo".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    rng: random.Random, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate sentences of random synthetic words."""
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return (
        "".join(word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words)
        .strip()
        .capitalize()
    )


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build rows matching ``DOCUMENTS_SCHEMA``, with IDs starting at 0."""
    return [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet and return their directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in _TABLE_SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def alphanumeric_words(text: str | None) -> list[str]:
    """Split text into words the same way as the decontamination and license scans."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def assert_matches_named_sql(
    result_df: DataFrame, sql_name: str, data_dir: str
) -> None:
    """Assert that the result matches the named SQL query run in DuckDB, comparing only the query's columns."""
    with duckdb.connect() as connection:
        for name in _TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(load_sql(sql_name))
        assert collect_sorted_rows(result_df, *expected.columns) == sort_rows(
            expected.fetchall()
        )
