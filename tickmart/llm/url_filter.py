"""URL allowlists and blocklists, matched with equi-joins so that they scale to any number of rules.

Each URL is expanded into the expressions that a matching rule could have: every host suffix combined with
every path prefix. These are joined to the rules on the leading bytes of their SHA-256 digests. Candidate
matches are verified against the full digest, and the longest matching rule takes precedence.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.llm.text import null_to_empty, unpack_row, pack_row
from tickmart.operators.joins import skew_aware_join
from tickmart.operators.materialize import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if there is none."""
    return _lowercase_host(
        F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def _with_digest(df: DataFrame, expression: Column, prefix_bytes: int) -> DataFrame:
    hashed = df.withColumn("digest", F.unhex(F.sha2(expression, 256)))
    return hashed.withColumn("short_hash", F.substring("digest", 1, prefix_bytes))


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.select(
        _lowercase_host(F.col("host")).alias("host"),
        null_to_empty("path").alias("path"),
        "verdict",
    )
    is_well_formed = F.expr(
        "host != '' AND NOT contains(host, '/') AND (path = '' OR startswith(path, '/'))"
    )
    return normalized.filter(is_well_formed & F.col("verdict").isin(ALLOW, BLOCK))


def _expand_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode URLs into host ``suffix`` and path ``prefix`` pairs, limited to the depths and lengths the rules use."""
    host_depths, directory_lengths, other_lengths = rules.selectExpr(
        "collect_set(size(split(host, '[.]')))",
        "collect_set(if(endswith(path, '/'), length(path), NULL))",
        "collect_set(if(endswith(path, '/'), NULL, length(path)))",
    ).first()

    def int_array(values: list[int]) -> Column:
        return F.lit(sorted(values)).cast("array<int>")

    def path_prefixes(lengths: list[int]) -> Column:
        return F.transform(int_array(lengths), lambda length: F.left("path", length))

    def host_suffix(depth: Column) -> Column:
        return F.call_function("substring_index", F.col("host"), F.lit("."), -depth)

    prefixes = F.array_union(
        F.filter(path_prefixes(directory_lengths), lambda prefix: prefix.endswith("/")),
        path_prefixes(other_lengths),
    )
    with_suffixes = urls.withColumn(
        "suffix",
        F.explode(F.array_distinct(F.transform(int_array(host_depths), host_suffix))),
    )
    return with_suffixes.withColumn("prefix", F.explode(prefixes))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, its best matching ``rule``, if any, and the resulting ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path. The longest rule takes precedence, and ties resolve to block. Unmatched URLs
    get the ``default`` verdict. URLs are not decoded or resolved, and the port is treated as part of the host.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. A rule with a null path
    matches all paths; a rule without a host or a valid verdict is ignored. Long URLs and duplicate rows are
    preserved. The new columns replace existing columns of the same names, and either input may be empty.
    """
    rules = _filter_valid_rules(rules)
    entry_expr = (
        "struct(length(host || path) AS length, verdict, host || path AS rule, digest)"
    )
    rule_index = _with_digest(rules, F.concat("host", "path"), prefix_bytes).groupBy(
        "short_hash"
    )
    rule_index = materialize_to_parquet(
        rule_index.agg(F.expr(f"collect_set({entry_expr}) AS entries"))
    )

    parsed = pages.select(
        pack_row(), url_host("url").alias("host"), url_path("url").alias("path")
    )
    expressions = _expand_url_expressions(
        parsed.select("host", "path").distinct(), rules
    )
    hashed = _with_digest(expressions, F.concat("suffix", "prefix"), prefix_bytes)
    candidates = skew_aware_join(
        hashed, rule_index, ["short_hash"], "host, path", "inner"
    )
    matches = candidates.selectExpr(
        "host",
        "path",
        "explode(filter(entries, entry -> entry.digest = digest)) AS entry",
    )
    best_matches = matches.groupBy("host", "path").agg(F.max("entry").alias("entry"))

    return unpack_row(
        skew_aware_join(parsed, best_matches, ["host", "path"], "string(row)"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("entry.rule"),
        verdict=F.coalesce("entry.verdict", F.lit(default)),
    )
