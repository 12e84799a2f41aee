from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import documents, edge_case_documents, with_conflicting_columns
from tests.support import frame, collect_rows, collect_sorted_rows
from tickmart.llm import fm_index, spelling
from tickmart.llm.fm_index import LEFT, RIGHT, BidirectionalIndex
from tickmart.llm.spelling import VariantConfig, group_variants, extract_words
from tickmart.operators.materialize import working_tables


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    prefix_length = next(
        (i for i, pair in enumerate(zip(shorter, longer)) if pair[0] != pair[1]),
        len(shorter),
    )
    return (
        left != right
        and longer[prefix_length + 1 :]
        == shorter[prefix_length + (len(shorter) == len(longer)) :]
    )


def reference_spelling_variants(
    occurrences: list[str], config: VariantConfig = VariantConfig()
) -> list[tuple]:
    """Group spelling variants by comparing all pairs of similar-length words that share a prefix or suffix."""
    counts = Counter(word for word in occurrences if len(word) >= config.min_length)
    counts = {word: n for word, n in counts.items() if n >= config.min_count}
    blocks = defaultdict(list)
    neighbors = defaultdict(set)
    affix_length = config.min_length // 2
    for word, length_offset in product(counts, (0, 1)):
        blocks["start", len(word) + length_offset, word[:affix_length]].append(word)
        blocks[
            "end", len(word) + length_offset, word[len(word) - affix_length :]
        ].append(word)
    for left, right in (
        pair
        for words in blocks.values()
        for pair in combinations(words, 2)
        if is_one_edit_apart(*pair)
    ):
        neighbors[left].add(right)
        neighbors[right].add(left)
    top_neighbors = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbors.items()
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= config.ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    word_form_pairs = [(word, preferred_forms.get(word)) for word in sorted(counts)]
    return [
        (
            word,
            form,
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(form),
        )
        for word, form in word_form_pairs
    ]


def make_occurrences_df(spark, words: list[str | None]):
    return frame(spark, "word string", [(word,) for word in words])


def assert_every_pair_is_found_once(words: set[str], rng: random.Random) -> None:
    words = sorted(words)
    index, actual_pairs = BidirectionalIndex(pa.array(words)), []
    split_points = [rng.randint(0, len(word)) for word in words]
    spans_by_side = {
        LEFT: [(0, split) for split in split_points],
        RIGHT: [(split, len(word)) for split, word in zip(split_points, words)],
    }
    for side, spans in spans_by_side.items():
        searches = np.array(
            [
                (word_id, *span)
                for word_id, span in enumerate(spans)
                if span[0] < span[1]
            ],
            int,
        )
        actual_pairs += [
            tuple(sorted(pair))
            for pair in zip(*index.search(*searches.reshape(-1, 3).T, side))
        ]
    expected = [pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)]
    assert [
        (words[left], words[right]) for left, right in sorted(actual_pairs)
    ] == expected


def generate_edit_variants(word: str, num_edits: int, rng: random.Random) -> set[str]:
    """Return the word plus variants, each made by deleting, inserting or substituting a character in an earlier one."""
    words = [word]
    for _ in range(num_edits):
        position = rng.randint(0, len(word := rng.choice(words)))
        words.append(
            word[:position]
            + rng.choice(["", "a", "b", "東"])
            + word[position + rng.randint(0, 1) :]
        )
    return set(words) - {""}


@settings(max_examples=150, deadline=None)
@given(
    st.sets(st.text("ab東\x00", min_size=1, max_size=5), min_size=1, max_size=60),
    st.randoms(),
)
def test_search_finds_each_pair_once_for_any_split(words, rng):
    assert_every_pair_is_found_once(words, rng)


@pytest.mark.parametrize("steps_per_leap", [1, 2, 5])
def test_skipping_ahead_does_not_drop_or_duplicate_pairs(monkeypatch, steps_per_leap):
    monkeypatch.setattr(fm_index, "_STEPS_PER_LEAP", steps_per_leap)
    rng = random.Random(steps_per_leap)
    for _ in range(150):
        runs = [
            rng.choice(["a", "b", "ab", "東"]) * rng.randint(1, 9)
            for _ in range(rng.randint(1, 6))
        ]
        assert_every_pair_is_found_once(
            generate_edit_variants("".join(runs), rng.randint(1, 12), rng), rng
        )


@pytest.mark.parametrize("pieces", [["a"], ["ab"], ["a", "b", "c"]])
def test_search_step_count_does_not_grow_with_word_length(pieces):
    rng = random.Random(0)
    words = generate_edit_variants("".join(rng.choices(pieces, k=30_000)), 5, rng)
    with patch.object(
        BidirectionalIndex,
        "_extend",
        autospec=True,
        side_effect=BidirectionalIndex._extend,
    ) as extend_spy:
        assert_every_pair_is_found_once(words, rng)
    assert len(words) > 1 and extend_spy.call_count < 5000


def test_resolves_preferred_forms_with_ties_and_chains(spark):
    counts = {
        "market": 48,
        "markex": 24,
        "markxx": 12,
        "marxxx": 6,
        "maxxxx": 3,
        "mrket": 25,
        "rare!": 2,
        "tiny": 9,
    }
    counts |= {"zebra": 3, "zebrä": 6, "zebras": 6}
    grouped_df = group_variants(
        make_occurrences_df(spark, list(Counter(counts).elements()))
    )
    assert collect_sorted_rows(grouped_df) == [
        ("market", None, "market", 48, 2, None),
        ("markex", "market", "market", 24, 2, 48),
        ("markxx", "markex", "market", 12, 2, 24),
        ("marxxx", "markxx", "market", 6, 2, 12),
        ("maxxxx", "marxxx", "market", 3, 1, 6),
        ("mrket", None, "mrket", 25, 1, None),
        ("zebra", "zebras", "zebras", 3, 2, 6),
        ("zebras", None, "zebras", 6, 1, None),
        ("zebrä", None, "zebrä", 6, 1, None),
    ]


@pytest.mark.parametrize(
    "variants", [VariantConfig(), VariantConfig(1, 1, 1.5, shard_letters=900, crowd=6)]
)
def test_dense_vocabulary_matches_reference(cluster_like, variants):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("aaabbé🙂", k=rng.randint(1, 7)))
        for _ in range(4000 * variants.min_count)
    ]
    assert collect_sorted_rows(
        group_variants(make_occurrences_df(cluster_like, words), variants)
    ) == reference_spelling_variants(words, variants)


def test_common_prefix_does_not_skew_blocking_keys(spark):
    words_df = spark.range(10_000, 20_000).selectExpr(
        "'partnumber' || id AS word", "3L AS n"
    )
    with working_tables(spark) as materialize:
        block_sizes_df = (
            spelling.assign_blocking_keys(
                words_df, VariantConfig(crowd=100), materialize
            )
            .groupBy("key")
            .count()
        )
        [(max_block_size, total_assignments)] = collect_rows(
            block_sizes_df, "max(count)", "sum(count)"
        )
    assert max_block_size <= 100 and total_assignments <= 10 * 10_000


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_words = " ".join(["Q" * 3000, "q" * 2999, "q" * 3000] * 3)
    rows = [
        *edge_case_documents() * 3,
        (20, long_words),
        (21, "ÉCOLE Ecole,écoleĀecole×"),
        (21, "ÉCOLE ÉcolE"),
    ]
    words_df = extract_words(with_conflicting_columns(documents(spark, rows)))
    words = [word for (word,) in collect_rows(words_df, "word")]
    assert words[-6:] == ["École", "ecole", "école", "ecole×", "École", "École"]
    with_nulls_df = with_conflicting_columns(
        words_df.select("word").union(make_occurrences_df(spark, [None, ""] * 3))
    )
    assert collect_sorted_rows(
        group_variants(with_nulls_df)
    ) == reference_spelling_variants(words)
    assert ("q" * 2999, "q" * 3000, "q" * 3000, 3, 1, 6) in reference_spelling_variants(
        words
    )


def test_handles_empty_input_and_rejects_invalid_ratio(spark):
    assert group_variants(extract_words(documents(spark, []))).collect() == []
    with pytest.raises(ValueError):
        VariantConfig(ratio=1)
