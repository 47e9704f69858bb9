"""End-to-end tests for the corpus pipeline. The low-quality texts and the credential are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import make_document_rows, generate_text, write_corpus
from tests.support import get_data_file_mtimes, collect_sorted_rows, stopping_at


def test_applies_every_stage_and_resumes_interrupted_run(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 400) for _ in range(40)]
    benchmark_text = generate_text(rng, 30)
    low_quality_texts = [
        generate_text(rng, 400).replace(" ", "### ") for _ in range(20)
    ]
    injected_texts = [
        clean_texts[0].upper().replace("É", "é"),
        f"{generate_text(rng, 400)} {benchmark_text}",
        f"{generate_text(rng, 400)} token=Zq81kWp0",
    ]
    labels = [(doc_id, int(doc_id < 40), 0) for doc_id in range(55)]
    rows = make_document_rows(clean_texts + low_quality_texts + injected_texts)
    data_dir = write_corpus(
        tmp_path / "in", documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    with stopping_at(monkeypatch, "secret_scans"):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    mtimes_before_resume = get_data_file_mtimes(tmp_path)
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    assert (
        mtimes_before_resume
        and mtimes_before_resume.items() < get_data_file_mtimes(tmp_path).items()
    )

    filtered_rows, deduplicated_rows, decontaminated_rows, redacted_rows = (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / name)))
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (filtered_rows, deduplicated_rows, decontaminated_rows) == (
        rows[:40] + rows[60:],
        rows[:40] + rows[61:],
        rows[:40] + rows[62:],
    )
    redacted_text = injected_texts[2].replace("Zq81kWp0", "[REDACTED]")
    assert redacted_rows == [
        *rows[:40],
        (62, redacted_text, "en", "web", len(redacted_text)),
    ]
    assert collect_sorted_rows(packed_df.where("piece = 0"), "doc_id") == [
        row[:1] for row in redacted_rows
    ]
    assert packed_df.where(
        "octet_length(token_ids) <> 4 * length OR offset + length > 1024"
    ).isEmpty()


def test_resume_fails_when_input_has_changed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, data_dir: docs)]
    )
    data_dir = write_corpus(tmp_path / "in", documents=make_document_rows(["one"]))
    output_dir = str(tmp_path / "out")
    assert [
        corpus_pipeline.run(spark, data_dir, output_dir).count() for _ in range(2)
    ] == [1, 1]
    write_corpus(tmp_path / "in", documents=make_document_rows(["one", "two"]))
    with pytest.raises(ValueError, match="changed.*documents"):
        corpus_pipeline.run(spark, data_dir, output_dir)
