"""Tests for every operator and stage on nulls, duplicates, very long texts, column name collisions and empty input."""

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from caretally.llm.decontamination import find_overlaps
from caretally.llm.html_extraction import extract_main_text
from caretally.llm.kneser_ney import fit_kneser_ney
from caretally.llm.license_scans import scan_licenses
from caretally.llm.packing import pack_pieces
from caretally.llm.quality_classifier import fit_quality_model, score_quality
from caretally.llm.quality_rules import apply_quality_rules
from caretally.llm.secret_examples import bootstrap_findings
from caretally.llm.secret_scans import find_secrets, fit_secret_model
from caretally.llm.sharding import assign_shards
from caretally.llm.simhash import near_duplicate_components
from caretally.llm.tables import sample_labelled_documents
from caretally.llm.tokenization import split_into_pieces, tokenize
from caretally.llm.toxicity import fit_chain, score_toxicity
from caretally.runtime.literals import literal_table
from caretally.runtime.workspace import stage
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows

EDGE_CASE_ROWS = [
    *make_document_rows(EDGE_CASE_TEXTS),
    *make_document_rows(EDGE_CASE_TEXTS)[3:5],
    (None,) * 5,
    (None, "no id", None, None, None),
]
COLLIDING_COLUMN_NAMES = """
    row key digest page host paths path score toxic predicted quality n_words kept fingerprint root component_id
    overlaps winnowed detections licenses secrets slot shard token_ids length piece total offset sequence_id item_id
    draw count
""".split()


def add_labels(documents_df):
    return documents_df.withColumns(
        {"quality": col("doc_id") % 2, "toxic": col("doc_id") % 2}
    )


def fit_toxicity_chain(documents_df):
    return fit_chain(
        sample_labelled_documents(documents_df, add_labels(documents_df), ["toxic"], 9),
        ["toxic"],
    )


OPERATORS = {
    "toxic": lambda df: score_toxicity(df, fit_toxicity_chain(df)),
    "predicted": lambda df: score_quality(df, fit_quality_model(df, add_labels(df))),
    "kept": lambda df: apply_quality_rules(df, fit_kneser_ney(df)),
    "overlaps": lambda df: find_overlaps(df, df.where("doc_id < 6")),
    "licenses": scan_licenses,
    "text": lambda df: extract_main_text(
        df.withColumns({"url": col("source"), "html": col("text")})
    ),
    "sequence_id": lambda df: pack_pieces(split_into_pieces(tokenize(df), 1024)).where(
        "piece = 0"
    ),
    "secrets": lambda df: find_secrets(
        df, fit_secret_model(bootstrap_findings(df, 300), steps=5)
    ),
    "fingerprint": near_duplicate_components,
    "shard": lambda df: assign_shards(df, ["a", "b"], n_slots=7),
}


@pytest.fixture(scope="module")
def odd(spark):
    return stage(
        literal_table(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).withColumns(
            dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("mine"))
        )
    )


@pytest.mark.parametrize("output", OPERATORS)
def test_operator_returns_one_row_per_input_row_and_handles_empty_input(odd, output):
    result_df = OPERATORS[output](odd)
    empty_result_df = OPERATORS[output](stage(odd.limit(0)))
    assert collect_sorted_rows(result_df, "doc_id") == collect_sorted_rows(
        odd, "doc_id"
    )
    assert all(
        value not in (None, "mine") for (value,) in result_df.select(output).collect()
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert "row" not in result_df.columns or collect_sorted_rows(
        result_df, "row", "key"
    ) == [("mine", "mine")] * len(EDGE_CASE_ROWS)
    assert (empty_result_df.dtypes, empty_result_df.collect()) == (result_df.dtypes, [])


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("quality_classifier", [None, None, 0, 1, 2, 3, 3, 4, 4, 5, 6, 7, 8, 9]),
        ("simhash_near_dedup", [None, 0, 3, 4, 5, 6, 7, 8, 9]),
        ("benchmark_decontamination", [None, 0, 1, 2, 3, 3, 5, 6, 7, 8, 9]),
        ("secret_scans", [None, None, 0, 1, 2, 3, 3, 4, 4, 5, 6, 7, 8, 9]),
        ("best_fit_packing", [None, None, 0, 1, 2, 3, 3, 4, 4, 5, 6, 7, 8, 9]),
    ],
)
def test_stage_retains_expected_rows_and_columns(spark, odd, tmp_path, name, survivors):
    apply_stage = dict(corpus_pipeline.STAGES)[name]
    benchmark_rows = [(1, "two words"), (None, "no id"), (2, None)]
    data_dir = write_corpus(
        tmp_path, labels=[(None, None, None)], benchmark=benchmark_rows
    )
    result_df, empty_result_df = apply_stage(spark, odd, data_dir), apply_stage(
        spark, stage(odd.limit(0)), data_dir
    )
    assert (empty_result_df.dtypes, empty_result_df.collect()) == (result_df.dtypes, [])
    if name == "best_fit_packing":
        result_df = result_df.where("piece = 0")
    else:
        assert result_df.dtypes == odd.dtypes and set(
            collect_sorted_rows(result_df)
        ) <= set(collect_sorted_rows(odd))
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
    ] == survivors
