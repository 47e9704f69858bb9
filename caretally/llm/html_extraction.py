"""Extract the main text of web pages using per-host voting on the article's DOM path.

Scoring a page in isolation is unreliable: its comments may be longer than its article. Pages from the same host share
templates, so each page votes for the tag and class path of its highest-scoring container. A second pass then extracts
the text of every page at its host's top paths.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    lower,
    nullif,
    regexp_extract,
    row_number,
    sort_array,
    struct,
)

from caretally.llm.html_pages import Page
from caretally.llm.texts import make_text_udf
from caretally.operators.joins import skew_join
from caretally.runtime.workspace import stage

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_EXTRACTION_ARROW_TYPE = pa.struct({"text": pa.string(), "path": pa.string()})


def select_top_paths(
    pages: DataFrame, max_paths: int = 8, min_share: float = 0.1
) -> DataFrame:
    """Return, for each ``host``, the ``paths`` that have at least ``min_share`` of the top path's votes.

    Paths are ordered by descending votes, then by name. Each host keeps up to ``max_paths``, one for each of its main
    templates. Pages without prose do not vote.
    """
    best_path = make_text_udf(_find_best_paths, "string")("html")
    grouped = pages.select(
        _extract_host().alias("host"), best_path.alias("path")
    ).groupBy("host", "path")
    vote_counts = grouped.agg(count("path").alias("votes")).where(
        col("host").isNotNull() & (col("votes") > 0)
    )
    rank_window = Window.partitionBy("host").orderBy(desc("votes"), "path")
    ranked = vote_counts.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= max_paths
    )
    per_host = ranked.groupBy("host").agg(
        sort_array(collect_list(struct("place", "votes", "path"))).alias("all")
    )
    top_paths = F.filter(
        "all", lambda entry: entry["votes"] >= min_share * col("all")[0]["votes"]
    )
    return per_host.select("host", top_paths["path"].alias("paths"))


def extract_main_text(pages: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Add the article ``text`` and the ``path`` it was extracted from to rows with ``url`` and ``html``.

    Each page uses the first matching path from :func:`select_top_paths` for its host. If none matches, or the page has
    no host, it falls back to its own highest-scoring container. The text has one block per line, with character
    references decoded and whitespace collapsed. Null pages and pages without an article get an empty text. Pass
    ``winners`` to reuse precomputed top paths, for example from an earlier crawl.
    """
    keyed = pages.select(_extract_host().alias("host"), struct("*").alias("page"))
    with_paths = skew_join(
        keyed,
        stage(select_top_paths(pages)) if winners is None else winners,
        ["host"],
        "left",
    )
    extracted = make_text_udf(_extract_text_batch, "text string, path string")(
        "page.html", "paths"
    )
    page_with_text = (
        col("page")
        .withField("text", extracted["text"])
        .withField("path", extracted["path"])
    )
    return with_paths.select(page_with_text.alias("page")).select("page.*")


def _extract_host() -> Column:
    return nullif(
        lower(regexp_extract(col("url").cast("string"), _HOST_PATTERN, 1)), lit("")
    )


def _find_best_paths(pages: pa.Array) -> pa.Array:
    return pa.array([Page(html).best_path() for html in pages.to_pylist()], pa.string())


def _extract_text_batch(pages: pa.Array, winners: pa.Array) -> pa.Array:
    results = []
    for html, paths in zip(pages.to_pylist(), winners.to_pylist(), strict=True):
        page = Page(html)
        path = (
            next((path for path in paths or [] if page.at(path)), None)
            or page.best_path()
        )
        results.append((page.text_of(page.at(path)) if path else "", path))
    return pa.array(results, _EXTRACTION_ARROW_TYPE)
