"""Filter documents using count-based rules and a per-language perplexity band.

Text above the band is atypical for its language, such as noise or runs of symbols. Text below it is too predictable,
such as templates and lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    percentile,
    sqrt,
)

from caretally.llm.kneser_ney import KneserNeyModel, with_log_probability
from caretally.llm.text_statistics import RULE_COUNT_COLUMNS, rule_counts
from caretally.llm.texts import make_text_udf
from caretally.operators.joins import join_aggregate
from caretally.runtime.workspace import stage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class PerplexityBandConfig:
    """Settings for deriving a language's band from the log perplexities of its documents.

    The band extends from ``Q1 - below * IQR`` to ``Q3 + above * IQR``. It is asymmetric because a few rare words raise
    a good text's perplexity far more easily than anything lowers it. Each margin is at least ``min_margin``, so that
    many near-duplicates cannot collapse the band. If the model is split into two folds, each gets its own band, since
    their perplexities may not be comparable. No band is computed from fewer than ``min_documents`` distinct texts.
    """

    below: float = 2.0
    above: float = 4.0
    min_margin: float = 0.5
    min_documents: int = 20


def apply_quality_rules(
    documents: DataFrame,
    model: KneserNeyModel,
    config: PerplexityBandConfig | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, rule counts, perplexity, band bounds and ``kept`` flag.

    The counts come from :func:`~caretally.llm.text_statistics.rule_counts`. ``base_failed`` flags texts with fewer
    than 10 words, or with over 20% of their words in repeated passages; these are never kept and do not affect the
    bands. Other texts are kept if their per-word ``perplexity`` is between ``min_perplexity`` and ``max_perplexity``,
    or if those bounds are null because the language has no band. A short text's perplexity is a noisy average, so its
    band widens in proportion to the standard error. A null ``lang`` is treated as a separate language. All other
    columns are dropped.
    """
    counts = make_text_udf(
        rule_counts, ", ".join(f"{name} bigint" for name in RULE_COUNT_COLUMNS)
    )("text")
    scored_df = with_log_probability(documents.select("doc_id", "lang", "text"), model)
    n_words = col("n_words")
    metrics_df = scored_df.withColumns(
        {name: counts[name] for name in RULE_COUNT_COLUMNS}
    ).withColumns(
        {
            "base_failed": (n_words < MIN_WORDS)
            | (100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words),
            "log_perplexity": -col("log_probability") / (n_words + 1),
            "part": model.part(),
        }
    )
    metrics_df = stage(metrics_df.drop("text", "log_probability"))

    joined_df = join_aggregate(
        metrics_df,
        _compute_language_bands(metrics_df, config or PerplexityBandConfig()),
        ["part"],
        "left",
    )
    lower_bound = _widen_bound("lower_fence")
    upper_bound = _widen_bound("upper_fence")
    in_band = coalesce(
        col("log_perplexity").between(lower_bound, upper_bound), lit(True)
    )
    return joined_df.select(
        "doc_id",
        *RULE_COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & in_band).alias("kept"),
        "lang",
        exp("log_perplexity").alias("perplexity"),
        exp(lower_bound).alias("min_perplexity"),
        exp(upper_bound).alias("max_perplexity"),
    )


def _compute_language_bands(
    metrics_df: DataFrame, config: PerplexityBandConfig
) -> DataFrame:
    """Compute bands from the quartiles of distinct texts. Rounding first bounds the exact percentile's state size."""
    distinct_df = (
        metrics_df.where(~col("base_failed"))
        .select("part", *RULE_COUNT_COLUMNS, "log_perplexity")
        .distinct()
    )
    summary_df = distinct_df.groupBy("part").agg(
        count("*").alias("texts"),
        percentile(F.round("log_perplexity", 3), [0.25, 0.5, 0.75]).alias("quartiles"),
        exp(F.median(F.round(log("n_words"), 2))).alias("usual_words"),
    )
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    lower_margin, upper_margin = (
        greatest(n * (q3 - q1), lit(config.min_margin))
        for n in (config.below, config.above)
    )
    return summary_df.where(col("texts") >= config.min_documents).select(
        "part",
        "usual_words",
        median.alias("centre"),
        (q1 - lower_margin).alias("lower_fence"),
        (q3 + upper_margin).alias("upper_fence"),
    )


def _widen_bound(fence_column: str) -> Column:
    scale_factor = sqrt(greatest(col("usual_words") / (col("n_words") + 1), lit(1.0)))
    return col("centre") + (col(fence_column) - col("centre")) * scale_factor
