"""Document quality rules and host-level filtering. Everything runs in the JVM.

Three failures out of three documents is weak evidence against a host. A beta prior is therefore fitted to the
failure rates of all hosts, and each host is scored by its posterior mean (empirical Bayes shrinkage).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.llm.text import WORD_PATTERN, bind_once, null_to_empty, words
from tickmart.operators.joins import skew_aware_join
from tickmart.operators.materialize import materialize_to_parquet

SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW_WORDS = 5
# Bounds on the prior strength, in documents. The upper bound applies when hosts differ only by sampling noise.
_LEAST_STRENGTH, _MOST_STRENGTH = 1.0, 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Inclusive quality thresholds for documents and hosts."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by a window that repeats within the text. A hash check skips the sort for most texts."""
    starts = F.sequence(F.lit(0), F.size(text_words) - _REPEAT_WINDOW_WORDS)

    def get_window(start: Column) -> list[Column]:
        return [text_words[start + offset] for offset in range(_REPEAT_WINDOW_WORDS)]

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["words"].isin(
                F.get(sorted_windows, index - 1)["words"],
                F.get(sorted_windows, index + 1)["words"],
            )

        duplicates = F.filter(sorted_windows, is_duplicate)
        positions = F.transform(
            duplicates,
            lambda window: F.sequence(
                window["start"], window["start"] + _REPEAT_WINDOW_WORDS - 1
            ),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def build_window_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_window(start)))
    return (
        F.when(F.size(text_words) <= _REPEAT_WINDOW_WORDS, 0)
        .when(
            F.size(F.array_distinct(hashes))
            > F.size(text_words) - _REPEAT_WINDOW_WORDS,
            0,
        )
        .otherwise(
            bind_once(
                F.sort_array(F.transform(starts, build_window_struct)),
                count_covered_words,
            )
        )
    )


def text_metrics(text: Column | str) -> Column:
    """Return a struct of the metrics used by the rules. Lines without a word are ignored; null is treated as empty."""
    text = null_to_empty(text)

    def build_metrics(text_words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(text_words),
            "word_chars": F.length(F.concat_ws("", text_words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(text_words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        words(text),
        lambda text_words: bind_once(
            non_blank_lines, lambda lines: build_metrics(text_words, lines)
        ),
    )


def fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Estimate ``(alpha, beta)`` from per-host ``documents`` and ``failures`` by the method of moments.

    Only variance in excess of sampling noise is attributed to the hosts (Kleinman, "Proportions with
    Extraneous Variance", 1973). Hosts are weighted equally so that one very large host cannot dominate the prior.
    """
    rate_expr = "failures / documents"
    mean, variance, sampling_noise = hosts_df.selectExpr(
        f"avg({rate_expr})", f"var_samp({rate_expr})", "avg(1 / documents)"
    ).first()
    if variance is None or sampling_noise == 1 or mean in (0, 1):
        mean, strength = mean or 0.0, _LEAST_STRENGTH
    else:
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        strength = max(
            1 / max(correlation, 1 / (1 + _MOST_STRENGTH)) - 1, _LEAST_STRENGTH
        )
    # Round so that floating-point summation order across tasks cannot change whether a host is kept.
    return round(mean * strength, 9), round((1 - mean) * strength, 9)


def score_hosts(flagged_df: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate ``rule_failed`` by ``host`` into counts, a smoothed failure rate and a ``host_kept`` flag."""
    hosts_df = materialize_to_parquet(
        flagged_df.groupBy("host").agg(
            F.expr("count(*) AS documents"), F.expr("count_if(rule_failed) failures")
        )
    )
    alpha, beta = fit_beta_prior(hosts_df)
    smoothed_rate = (F.col("failures") + alpha) / (F.col("documents") + (alpha + beta))
    return hosts_df.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_kept": smoothed_rate <= max_failure_rate,
        }
    )


def apply_host_rules(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, ``host``, the ``text_metrics`` fields and the quality flags for every row.

    ``base_failed``: too few words or too many repeated words. ``rule_failed``: ``base_failed``, or too many symbols
    or duplicate lines; this flag drives the host's failure rate. ``kept``: ``host_kept`` and not ``rule_failed``.
    ``host`` is a column such as ``url_filter.url_host("url")``.

    Null text is treated as empty and fails; long texts are not truncated. Null hosts form their own group, and a
    value exactly at a threshold passes. Duplicate rows are each counted and returned, regardless of id. Other
    columns are ignored, and empty input produces an empty result.
    """
    host = F.col(host) if isinstance(host, str) else host
    metrics_df = docs.select(
        "doc_id", host.alias("host"), text_metrics("text").alias("measures")
    )
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    flagged_df = (
        materialize_to_parquet(metrics_df)
        .selectExpr("doc_id", "host", "measures.*")
        .selectExpr(
            "*",
            f"{base_failed} AS base_failed",
            f"{base_failed} OR 100 * n_symbols > {rules.max_symbol_percent} * word_chars "
            f"OR 100 * n_dup_lines > {rules.max_dup_line_percent} * n_lines AS rule_failed",
            "struct(host) AS host_key",
        )
    )
    hosts_df = score_hosts(flagged_df, rules.max_host_failure_rate)
    host_scores_df = hosts_df.selectExpr(
        "struct(host) AS host_key", "host_failure_rate", "host_kept"
    )
    joined_df = skew_aware_join(
        flagged_df, host_scores_df, ["host_key"], "doc_id, word_chars"
    )
    return joined_df.selectExpr(
        "* EXCEPT (host_key)", "host_kept AND NOT rule_failed AS kept"
    )
