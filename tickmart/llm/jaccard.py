"""Jaccard similarity join on word shingles, with prefix filtering under multiple global orderings.

Under any global ordering of shingles, two sufficiently similar sets share a shingle in their prefixes
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). This holds for every ordering,
so a pair whose prefixes are disjoint under any of them can be pruned without verification (Rong et al., "Efficient
and Scalable Processing of String Similarity Join", 2013). The first ordering, rarest first, generates the candidates.
Each further ordering halves the frequency resolution and breaks ties with a different hash.

At the first shingle two sets share, the smaller set must have enough shingles remaining to match a set of its own
size; such a posting is called a *leader*. Two non-leader postings are never joined, and a posting is dropped if no
leader in its posting list could match it. Pages that share a template but little else thus produce no candidate pairs.

Connected components are computed without expanding groups into all pairs. Identical sets collapse into one node.
In each posting list, a few nodes probe all the others and are then removed; nodes already in the same component are
not compared; and a list is resolved once its remaining nodes are connected. No edge that could change a component
is missed.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.llm import arrays, census
from tickmart.llm.text import row_key, unpack_row, pack_row
from tickmart.operators.components import connected_components
from tickmart.operators.joins import skew_aware_join
from tickmart.operators.materialize import (
    MaterializeFn,
    observe_metrics,
    materialize_to_parquet,
    working_tables,
)
from tickmart.operators.selection import filter_without_pushdown
from tickmart.operators.sizing import row_count_fits_broadcast

# The number of probes per posting list grows by this factor on each iteration.
_PROBE_GROWTH = 32
_NODES_PER_SALT = 128
_IS_LEADER_SQL = "n_shingles <= reach"
# The set-size bounds implied by a posting list's leaders, and the predicate that checks a posting against them.
_LEADER_BOUNDS = (
    f"min(if({_IS_LEADER_SQL}, n_shingles, NULL)) AS smallest",
    f"max(if({_IS_LEADER_SQL}, reach, NULL)) AS furthest",
)
_MATCHES_LEADER_BOUNDS_SQL = "smallest <= reach AND n_shingles <= furthest"
# In-memory row size for each array column. On disk, the arrays of near duplicates compress to a twentieth of this.
_ROW_BYTES_SQL = {
    "shared": "64 + 8L * size(shared)",
    "other_prefixes": "96 + 4L * size(flatten(other_prefixes))",
}
_SET_DDL = (
    "n_shingles long, digest binary, centrality float, "
    "shared array<long>, prefix array<long>, other_prefixes array<array<int>>"
)
_SET_ARROW_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "centrality": pa.float32(),
        "shared": pa.list_(pa.int64()),
        "prefix": pa.list_(pa.int64()),
        "other_prefixes": pa.list_(pa.list_(pa.int32())),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their ``shingle_words``-word shingles have at least ``percent`` Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.shingle_words > 0 and self.orders > 0):
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words and orders positive."
            )

    def is_reached(self, overlap: str) -> str:
        """Return SQL testing whether sets of size ``n_shingles`` and ``probe_shingles`` match at this overlap."""
        return f"{100 + self.percent}L * {overlap} >= {self.percent} * (n_shingles + probe_shingles)"


def _summarize_shingle_set(
    windows: np.ndarray, marks: bytes | None, similarity: SimilarityConfig
) -> dict:
    """Return a set's size and digest, plus its shared shingles and prefixes if enough are shared for a match.

    Shingles that occur only once sort first in every ordering. They count toward the prefix length but never match.
    """
    shingles, first_indices = np.unique(windows, return_index=True)
    summary = {"n_shingles": len(shingles), "digest": xxhash.xxh3_128_digest(shingles)}
    frequencies = np.frombuffer(marks or bytes(len(windows)), np.uint8)[first_indices]
    shared = shingles[frequencies > 0]
    ranks = frequencies[frequencies > 0]
    min_overlap = -(-similarity.percent * len(shingles) // 100)
    if len(shared) < min_overlap:
        return summary
    prefix, *other_prefixes = (
        shared[
            np.lexsort((arrays.mix64(shared + order), ranks >> order))[
                : len(shared) - min_overlap + 1
            ]
        ]
        for order in range(similarity.orders)
    )
    return summary | {
        "centrality": frequencies.mean(),
        "shared": shared.view(np.int64),
        "prefix": prefix.view(np.int64),
        "other_prefixes": [other.astype(np.int32) for other in other_prefixes],
    }


def _summarize_shingle_sets(
    documents: pa.StructArray, similarity: SimilarityConfig
) -> list[pa.Array]:
    words = arrays.split_words(pc.ascii_lower(documents.field("text")))
    hashes = arrays.hash_words(words)
    windows = arrays.hash_word_windows(hashes, words.offsets, similarity.shingle_words)
    summaries = []
    for row, marks in enumerate(documents.field("marks").to_pylist()):
        doc_words = hashes[words.offsets[row] : words.offsets[row + 1]]
        doc_windows = windows.hashes[windows.offsets[row] : windows.offsets[row + 1]]
        if len(doc_windows):
            summaries.append(_summarize_shingle_set(doc_windows, marks, similarity))
        elif len(doc_words):
            summaries.append(
                {"n_shingles": 1, "digest": xxhash.xxh3_128_digest(doc_words, seed=1)}
            )
        else:
            summaries.append({"n_shingles": 0})
    return pa.array(summaries, _SET_ARROW_TYPE).flatten()


def _build_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig, keep: MaterializeFn
) -> DataFrame:
    """Build each row's shingle set and assign it a unique ``number``. Each empty set gets a unique digest."""
    texts = docs.select(row_key(), "doc_id", "text")
    marks = keep(census.mark_windows(texts, similarity.shingle_words, fold_case=True))
    marked = texts.join(marks.hint("merge"), "row_key", "left")
    documents = marked.selectExpr(
        "row_key", "doc_id", "struct(text, marks) AS document"
    )
    sets = arrays.with_computed_columns(
        documents,
        "document",
        _SET_DDL,
        lambda block: _summarize_shingle_sets(block, similarity),
    )
    numbered = sets.withColumn("number", F.monotonically_increasing_id())
    return keep(
        numbered.withColumn("digest", F.expr("coalesce(digest, unhex(hex(number)))"))
    )


def _distinct_set_nodes(sets: DataFrame) -> DataFrame:
    """Deduplicate the sets that could match another, using the lowest ``number`` of each as its node id."""
    first_values = [
        F.first(name).alias(name) for name in _SET_ARROW_TYPE.names if name != "digest"
    ]
    nodes = (
        sets.filter("shared IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("number").alias("node"), *first_values)
    )
    return nodes.withColumn("n_shared", F.size("shared"))


def _build_prefix_postings(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one posting per shingle in each node's prefix under the first ordering.

    ``reach`` is the size of the largest set the node could match using only the shingles from that position on.
    """
    exploded = nodes.selectExpr("*", "posexplode(prefix) AS (place, shingle)")
    reach = f"({100 + similarity.percent}L * (n_shared - place)) div {similarity.percent} - n_shingles AS reach"
    return exploded.selectExpr("shingle", "node", "n_shingles", "centrality", reach)


def _worth_verifying(meetings: DataFrame) -> DataFrame:
    """Apply the positional filter: keep distinct pairs with enough shingles left, from the shared one on, to match."""
    can_match = "n_shingles <= probe_reach AND probe_shingles <= reach"
    return (
        meetings.filter(f"node != probe AND {can_match}")
        .select("probe", "node")
        .distinct()
    )


class _CandidateSets(NamedTuple):
    """Shingle sets of the nodes in ``pair_count`` pairs, with the probe side's in-memory size per array column."""

    sets: DataFrame
    pair_count: int
    probe_bytes: dict[str, int]


def _join_shingle_sets(df: DataFrame, row_count: int, sets: DataFrame) -> DataFrame:
    """Join the narrow rows of ``df`` to their sets on ``node``. The sets are never broadcast, however small on disk."""
    return sets.join(
        df.hint("broadcast" if row_count_fits_broadcast(df, row_count) else "merge"),
        "node",
    )


def _verify(
    pairs: DataFrame, involved: _CandidateSets, similarity: SimilarityConfig
) -> DataFrame:
    """Return the matching pairs. Sets are fetched only for pairs whose prefixes overlap under every ordering."""
    sets, pair_count, probe_bytes = involved

    def join_both_sides(df: DataFrame, column: str) -> DataFrame:
        node_side = _join_shingle_sets(
            df, pair_count, sets.select("node", "n_shingles", column)
        )
        probes = sets.filter("is_probe").selectExpr(
            "node AS probe",
            "n_shingles AS probe_shingles",
            f"{column} AS probe_{column}",
        )
        return skew_aware_join(
            node_side,
            probes,
            ["probe"],
            "node",
            "inner",
            as_skewed_as=pairs,
            table_bytes=probe_bytes[column],
        )

    prefixes_overlap = "forall(zip_with(other_prefixes, probe_other_prefixes, (a, b) -> arrays_overlap(a, b)), met -> met)"
    candidates = (
        join_both_sides(pairs, "other_prefixes")
        .filter(prefixes_overlap)
        .select("probe", "node")
    )
    compared = join_both_sides(candidates, "shared").withColumn(
        "overlap", F.size(F.array_intersect("shared", "probe_shared"))
    )
    edges = filter_without_pushdown(compared, similarity.is_reached("overlap"))
    return edges.selectExpr(
        "probe", "node", "overlap / (n_shingles + probe_shingles - overlap) AS jaccard"
    )


def _center_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Pair each posting that could match with its list's most central node, the likely source of near duplicates."""
    probe = "struct(centrality, node AS probe, n_shingles AS probe_shingles, reach AS probe_reach)"
    agg_exprs = [f"max({probe}) AS central", "count(*) AS members", *_LEADER_BOUNDS]
    list_stats = (
        postings.groupBy("shingle")
        .agg(*map(F.expr, agg_exprs))
        .filter("members > 1 AND smallest IS NOT NULL")
    )
    probes = list_stats.select("shingle", "smallest", "furthest", "central.*").drop(
        "centrality"
    )
    joined = skew_aware_join(
        postings.drop("centrality"), probes, ["shingle"], "node", "inner"
    )
    return joined.filter(_MATCHES_LEADER_BOUNDS_SQL).drop("smallest", "furthest")


def _unresolved_postings(
    postings: DataFrame,
    components: DataFrame,
    probes_per_list: int,
    keep: MaterializeFn,
) -> DataFrame:
    """Return the postings of lists that span multiple components.

    In each list, about ``probes_per_list`` postings outside the largest component are flagged ``is_probe``.
    Lists are salted into small buckets, leader buckets first. A posting belongs to bucket ``salt``, and a probe
    is joined to the first ``salts`` buckets: all of them if it is a leader, otherwise only the leader buckets.
    """
    labelled = postings.select("shingle", "node", "n_shingles", "reach").join(
        components, "node", "left"
    )
    labelled = keep(labelled.withColumn("component", F.coalesce("component", "node")))
    agg_exprs = [
        "count(*) AS count",
        f"count_if({_IS_LEADER_SQL}) AS leaders",
        *_LEADER_BOUNDS,
    ]
    component_stats = labelled.groupBy("shingle", "component").agg(
        *map(F.expr, agg_exprs)
    )
    list_stats = component_stats.groupBy("shingle").agg(
        F.expr("sum(count) - max(count) AS outsiders"),
        F.expr("max(struct(count, component)).component AS largest"),
        F.expr(f"ceil(sum(leaders) / {_NODES_PER_SALT}) AS lead_salts"),
        F.expr(f"ceil(sum(count - leaders) / {_NODES_PER_SALT}) AS other_salts"),
        F.expr("min(smallest) AS smallest"),
        F.expr("max(furthest) AS furthest"),
    )
    is_sampled = (
        f"pmod(xxhash64(node), {2**32}) / {2**32} * outsiders < {probes_per_list}"
    )
    joined = skew_aware_join(
        labelled,
        list_stats.filter("outsiders > 0 AND smallest IS NOT NULL"),
        ["shingle"],
        "node",
        "inner",
    )
    return joined.filter(_MATCHES_LEADER_BOUNDS_SQL).selectExpr(
        *labelled.columns,
        f"if({_IS_LEADER_SQL}, pmod(xxhash64(node), lead_salts), lead_salts + pmod(xxhash64(node), other_salts)) AS salt",
        f"lead_salts + if({_IS_LEADER_SQL}, other_salts, 0) AS salts",
        f"component != largest AND {is_sampled} AS is_probe",
    )


def _probe_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Pair each probe with the postings from other components in the first ``salts`` buckets of its list."""
    probes = postings.filter("is_probe").selectExpr(
        "shingle",
        "explode(sequence(0L, salts - 1)) AS salt",
        "node AS probe",
        "n_shingles AS probe_shingles",
        "reach AS probe_reach",
        "component AS probe_component",
    )
    joined = postings.join(probes, ["shingle", "salt"])
    return joined.filter(
        "component != probe_component AND (NOT is_probe OR probe < node)"
    )


def _materialize_and_count(df: DataFrame, keep: MaterializeFn) -> tuple[DataFrame, int]:
    df, observation = observe_metrics(df, count="count(*)")
    return keep(df), observation.get["count"]


def _verify_candidate_pairs(
    meetings: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    keep: MaterializeFn,
) -> tuple[DataFrame, int]:
    """Return the verified edges among the candidate pairs and their count. Only the candidates' sets are shuffled."""
    pairs, pair_count = _materialize_and_count(_worth_verifying(meetings), keep)
    if not pair_count:
        return pairs, 0
    roles = pairs.selectExpr("stack(2, probe, true, node, false) AS (node, is_probe)")
    endpoints = roles.groupBy("node").agg(F.max("is_probe").alias("is_probe"))
    sets, probe_bytes = observe_metrics(
        _join_shingle_sets(
            endpoints,
            2 * pair_count,
            nodes.select("node", "n_shingles", *_ROW_BYTES_SQL),
        ),
        **{
            column: f"sum(if(is_probe, {size}, 0))"
            for column, size in _ROW_BYTES_SQL.items()
        },
    )
    sets = keep(sets)
    return _materialize_and_count(
        _verify(pairs, _CandidateSets(sets, pair_count, probe_bytes.get), similarity),
        keep,
    )


def _connect(
    nodes: DataFrame, similarity: SimilarityConfig, keep: MaterializeFn
) -> DataFrame:
    """Return ``(node, component)`` for every node connected, directly or transitively, to one with a smaller id."""
    postings = keep(
        _center_candidate_pairs(_build_prefix_postings(nodes, similarity)).filter(
            "node != probe"
        )
    )
    edges, _ = _verify_candidate_pairs(postings, nodes, similarity, keep)
    components = connected_components(edges, "probe", "node")
    probes_per_list = 1
    while True:
        probes_per_list *= _PROBE_GROWTH
        postings, unresolved_count = _materialize_and_count(
            _unresolved_postings(postings, components, probes_per_list, keep), keep
        )
        if not unresolved_count:
            return components
        edges, edge_count = _verify_candidate_pairs(
            _probe_candidate_pairs(postings), nodes, similarity, keep
        )
        if edge_count:
            components = connected_components(
                edges.drop("jaccard").union(components), "probe", "node"
            )
        postings = postings.filter("NOT is_probe")


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, id and set size, along with the first row and size of its component."""
    with working_tables(docs.sparkSession) as keep:
        sets = _build_shingle_sets(docs, similarity, keep)
        components = _connect(keep(_distinct_set_nodes(sets)), similarity, keep)
        first_row = F.expr(
            "min(struct(doc_id IS NULL AS lacks_id, doc_id, row_key)) AS first"
        )
        digest_groups = sets.groupBy("digest").agg(
            F.min("number").alias("node"), first_row, F.expr("count(*) AS copies")
        )
        digest_groups = keep(
            digest_groups.join(components, "node", "left").withColumn(
                "root", F.coalesce("component", "node")
            )
        )
        component_stats = digest_groups.groupBy("root").agg(
            F.expr("min(first) AS first"), F.expr("sum(copies) AS component_size")
        )
        assignments = skew_aware_join(
            digest_groups.select("digest", "root"), component_stats, ["root"], "digest"
        )
        rows = skew_aware_join(
            sets.select("row_key", "doc_id", "n_shingles", "digest", "number"),
            assignments,
            ["digest"],
            "number",
        )
        return materialize_to_parquet(
            rows.select("row_key", "doc_id", "n_shingles", "first", "component_size")
        )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, other_id, jaccard)`` for every matching pair, with the larger id first.

    Documents with identical sets are represented by the one with the smallest id, and the others are paired only
    with it. Near duplicates are all paired with each other, so prefer ``similarity_components`` if groups are enough.
    Edge cases are handled as in that function, except that rows with a null id are dropped.
    """
    with working_tables(docs.sparkSession) as keep:
        sets = _build_shingle_sets(docs.filter("doc_id IS NOT NULL"), similarity, keep)
        nodes = keep(_distinct_set_nodes(sets))
        empty_components = nodes.selectExpr("node", "node AS component").limit(0)
        postings = keep(
            _unresolved_postings(
                _build_prefix_postings(nodes, similarity),
                empty_components,
                sys.maxsize,
                keep,
            )
        )
        edges, _ = _verify_candidate_pairs(
            _probe_candidate_pairs(postings), nodes, similarity, keep
        )
        digest_groups = keep(
            sets.groupBy("digest").agg(
                F.min("number").alias("node"), F.min("doc_id").alias("first_id")
            )
        )
        for endpoint in ("probe", "node"):
            ids = digest_groups.selectExpr(
                f"node AS {endpoint}", f"first_id AS {endpoint}_id"
            )
            edges = skew_aware_join(edges, ids, [endpoint], "probe, node")
        duplicates = skew_aware_join(
            sets.select("doc_id", "digest"), digest_groups, ["digest"], "doc_id"
        ).filter("doc_id != first_id")
        near_duplicates = edges.selectExpr(
            "greatest(probe_id, node_id)", "least(probe_id, node_id)", "jaccard"
        )
        return materialize_to_parquet(
            duplicates.selectExpr(
                "doc_id", "first_id AS other_id", "1D AS jaccard"
            ).union(near_duplicates)
        )


def similarity_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, component_size)`` for every row.

    Texts are ASCII-lowercased and never truncated; shingles are compared by 64-bit hash. A text shorter than the
    shingle size counts as a single shingle. ``component_id`` is the smallest id in the connected component, and
    the similarity threshold is inclusive.

    Null and blank texts have no shingles and match nothing. Each row is counted separately, even if ids are
    duplicated. A row with a null id matches like any other but cannot supply the ``component_id``. Other columns
    are ignored, and empty input gives an empty result.
    """
    assigned = _assign_components(docs, similarity)
    return assigned.selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, from each of the ``similarity_components``.

    Null and blank texts are kept. Rows with the same id and text are deduplicated to one.
    """
    retained_keys = (
        _assign_components(docs, similarity)
        .filter("row_key = first.row_key")
        .select("row_key")
    )
    rows = docs.select(row_key(), pack_row()).join(
        retained_keys, "row_key", "left_semi"
    )
    return unpack_row(rows.dropDuplicates(["row_key"]))
