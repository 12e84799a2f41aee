from __future__ import annotations

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import (
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    sample_data_dir,
)
from tickmart.llm import queries
from tickmart.operators.materialize import materialize_to_parquet
from tickmart.sql_files import load_equivalent_sql


def with_corpus_columns(docs_df):
    column_exprs = {
        "lang": "if(doc_id % 5 = 0, NULL, 'en')",
        "source": "string(doc_id % 2)",
        "n_chars": "bigint(length(text))",
    }
    return docs_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.substring_dedup, queries.infilled_texts]
)
def test_queries_match_equivalent_sql(spark, query):
    data_dir = sample_data_dir("sf0.01")
    expected = connect_duckdb(data_dir).sql(load_equivalent_sql(query))
    assert_same_rows(query(spark, data_dir).toArrow(), expected.to_arrow_table())


def test_each_stage_applies_its_transformation(spark):
    overlapping_text = f"{random_text(7, 30)} {random_text(2, 20)}"
    rows = [
        *edge_case_documents(),
        (20, "12 34"),
        (21, overlapping_text),
        (22, random_text(2, 15)),
    ]
    docs_df = with_conflicting_columns(with_corpus_columns(documents(spark, rows)))
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize_to_parquet(stage(spark, docs_df, ""))
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.filter("n_chars != length(text)").count() == 0
        )
        docs_df, rows_by_stage[name] = result_df, collect_rows(
            result_df, "doc_id", "text"
        )

    def get_dropped_ids(input_rows: list[tuple], stage_name: str) -> Counter:
        return Counter(doc_id for doc_id, _ in input_rows) - Counter(
            doc_id for doc_id, _ in rows_by_stage[stage_name]
        )

    def count_words(stage_name: str) -> int:
        return sum(len(tokenize_words(text)) for _, text in rows_by_stage[stage_name])

    assert get_dropped_ids(rows, "language_id") == Counter([1, 2, 3, None, 20])
    assert get_dropped_ids(rows_by_stage["language_id"], "jaccard_join") == Counter(
        [5, 7, 8, None]
    )
    assert get_dropped_ids(rows_by_stage["jaccard_join"], "substring_dedup") == Counter(
        [22]
    )
    assert dict(rows_by_stage["substring_dedup"])[21] == f"{random_text(7, 30)} "
    assert count_words("source_mix") == count_words("substring_dedup")
    assert rows_by_stage["source_mix"].count((21, f"{random_text(7, 30)} ")) == 3
    encoded_df = corpus_pipeline.encode_texts(spark, docs_df, "")
    assert collect_rows(encoded_df, "n_tokens = size(ids) AND decodes_to_text") == [
        (True,)
    ] * len(rows_by_stage["source_mix"])


def test_encode_stage_handles_null_text_and_drops_extra_columns(spark):
    docs_df = with_conflicting_columns(
        with_corpus_columns(documents(spark, [(1, None), (None, "")]))
    )
    encoded_df = corpus_pipeline.encode_texts(spark, docs_df, "")
    assert set(encoded_df.columns) == {
        "doc_id",
        "lang",
        "source",
        "ids",
        "n_tokens",
        "decodes_to_text",
    }
    assert collect_rows(encoded_df, "doc_id", "ids", "decodes_to_text") == [
        (1, [], True),
        (None, [], True),
    ]


def test_run_cleans_up_intermediate_files(spark, monkeypatch):
    input_files_per_stage = []

    def recording_stage(spark, docs_df, sf_dir):
        input_files_per_stage.append(
            [Path(urlparse(file).path) for file in docs_df.inputFiles()]
        )
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", recording_stage)] * 3)
    assert corpus_pipeline.run(spark, sample_data_dir("sf0.001")).count() > 0
    assert [any(map(Path.exists, files)) for files in input_files_per_stage] == [
        True,
        False,
        False,
    ]


def test_handles_empty_corpus(spark, tmp_path):
    with_corpus_columns(documents(spark, [])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
