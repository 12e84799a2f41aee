from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm.texts import (
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tickmart.llm import infilling
from tickmart.llm.infilling import InfillingConfig, fill_in_middle, restore_text

RESULT_COLUMNS = ["doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars"]
# Synthetic texts containing a sentinel token, or a partial one that splitting and reordering could complete.
SENTINEL_EDGE_CASES = [
    "<P>",
    "a<S>b",
    "<M",
    "<<S<M<P",
    "P>S>M><",
    "<\n>",
    "á🙂\x00�\xff",
    "<m>",
]


def reference_fill_in_middle(
    doc_id: int | None, text: str | None, config: InfillingConfig = InfillingConfig()
) -> tuple:
    text, digest = (
        text or "",
        sha256(
            f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest(),
    )
    boundaries = sorted(
        {0, len(text), *(match.end() for match in re.finditer(config.unit, text))}
    )
    *split_draws, apply_draw, order_draw = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in config.marks)
        or apply_draw % 100 >= config.percent
    ):
        return doc_id, text, len(boundaries) - 1, "plain", None, None
    low, high = sorted(boundaries[draw % len(boundaries)] for draw in split_draws)
    prefix, suffix, middle = map(
        str.__add__, config.marks, (text[:low], text[high:], text[low:high])
    )
    form, output = (
        ("spm", suffix + prefix)
        if order_draw % 100 < config.suffix_first_percent
        else ("psm", prefix + suffix)
    )
    return doc_id, output + middle, len(boundaries) - 1, form, low, high - low


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*edge_case_documents(), *enumerate(SENTINEL_EDGE_CASES * 30, start=100)]
    result_df = fill_in_middle(with_conflicting_columns(documents(spark, rows)))
    assert collect_rows(result_df, *RESULT_COLUMNS) == [
        reference_fill_in_middle(*row) for row in rows
    ]
    assert collect_rows(result_df.select(restore_text())) == [
        (text or "",) for _, text in rows
    ]
    assert set(collect_rows(result_df, "row", "document", "`odd.name`")) == {
        ("mine",) * 3
    }
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("unit", [infilling.CHARACTERS, infilling.LINES, " +"])
def test_supports_custom_units_rates_and_sentinels(spark, unit):
    config = InfillingConfig(unit, 50, 50, 7, "[pre]", "[suf]", "[mid]")
    rows = [
        (doc_id, random_text(doc_id, doc_id % 9).replace("1", "é\n"))
        for doc_id in range(600)
    ]
    result_df = fill_in_middle(documents(spark, rows), config)
    assert collect_rows(result_df, *RESULT_COLUMNS) == [
        reference_fill_in_middle(*row, config) for row in rows
    ]
    assert (
        collect_rows(result_df.select("doc_id", restore_text(infilling=config))) == rows
    )
    form_counts = Counter(
        form for (form,) in collect_rows(result_df.filter("n_units > 0"), "form")
    )
    form_ratios = {
        form: count / form_counts.total() for form, count in form_counts.items()
    }
    assert form_ratios == pytest.approx(
        {"plain": 0.5, "psm": 0.25, "spm": 0.25}, abs=0.07
    )


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    result_df = fill_in_middle(
        spark.range(9).selectExpr("id AS doc_id", "string(unhex('61FF62')) AS text")
    )
    assert set(collect_rows(result_df.select("n_units", restore_text()))) == {
        (3, "a�b")
    }


@pytest.mark.parametrize("mark", ["<S>", "||", ">P", ""])
def test_rejects_sentinels_that_can_overlap(mark):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(prefix_mark=mark)


def test_handles_empty_input_and_null_text(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []
    assert collect_rows(
        fill_in_middle(documents(spark, [(1, None)])), *RESULT_COLUMNS
    ) == [(1, "", 0, "plain", None, None)]
