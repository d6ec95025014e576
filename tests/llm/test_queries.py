"""End-to-end tests for the built-in queries and the corpus pipeline."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_with_conflicting_columns,
)
from tests.sql_check import assert_matches_sql
from viewmart.llm import bpe, queries
from viewmart.workspace import materialize


def read_parquet_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.mark.parametrize(
    "name",
    ["nearest_embeddings", "repeated_passages", "benchmark_overlap", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, medium_dir),
        medium_dir,
        getattr(queries, f"{name.upper()}_SQL"),
    )


@pytest.mark.parametrize(
    "name, table, columns",
    [
        (
            "document_lengths",
            "documents",
            "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
        ),
        (
            "encoded_documents",
            "documents",
            "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
        ),
        (
            "archived_pages",
            "pages",
            "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint",
        ),
        (
            "language_model_scores",
            "documents",
            "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
            "base_score:double,score:double,perplexity:double",
        ),
    ],
)
def test_query_returns_expected_schema_and_one_row_per_id(
    spark, small_dir, name, table, columns
):
    result = getattr(queries, name)(spark, small_dir)
    key = result.columns[0]
    assert result.schema.simpleString() == f"struct<{columns}>"
    assert set(collect_by_id(result, key)) == {
        row[key] for row in read_parquet_rows(small_dir, table)
    }


def test_predicts_quality_of_held_out_documents(spark, medium_dir):
    scores = collect_by_id(queries.quality_scores(spark, medium_dir))
    labels = [
        row
        for row in read_parquet_rows(medium_dir, "labels")
        if scores[row["doc_id"]].held_out
    ]
    assert (
        sum(scores[row["doc_id"]].predicted == row["quality"] for row in labels)
        >= 0.97 * len(labels)
        > 100
    )


def test_each_stage_removes_only_targeted_content(spark, medium_dir, tmp_path):
    rng = random.Random(1)
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(medium_dir, "documents")
    }
    labels = read_parquet_rows(medium_dir, "labels")
    high_quality_words = [
        word
        for row in labels
        if row["quality"]
        for word in texts[row["doc_id"]].split()
    ]
    first, second, third, benchmark_text = (
        " ".join(rng.choices(high_quality_words, k=size))
        for size in (300, 300, 300, 40)
    )
    passage = " ".join(first.split()[:60])
    injected_docs = {
        -6: first,
        -5: first + " and",
        -4: f"{passage} {second}",
        -3: f"{third} {benchmark_text}",
        -2: " ".join(
            f"{word.upper()}!!" for word in rng.choices(high_quality_words, k=200)
        ),
    }
    docs = [
        *injected_docs.items(),
        *((row["doc_id"], texts[row["doc_id"]]) for row in labels),
    ]
    tables = {
        "documents": spark.createDataFrame(docs, DOCS_SCHEMA),
        "labels": spark.read.parquet(f"{medium_dir}/labels.parquet"),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.coalesce(2).write.parquet(f"{tmp_path}/{name}.parquet")
    actual = collect_by_id(
        corpus_pipeline.run(spark, str(tmp_path)).filter("doc_id < 0")
    )
    expected = collect_by_id(
        bpe.encode(
            spark.createDataFrame([(-6, first), (-4, second)], DOCS_SCHEMA).coalesce(1)
        )
    )
    assert {doc_id: row.ids for doc_id, row in actual.items()} == {
        doc_id: row.ids for doc_id, row in expected.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_columns_of_edge_case_rows(spark, small_dir, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "the"),
        (50, "of the"),
        (50, "of the"),
    ]
    docs = make_docs_with_conflicting_columns(spark, rows).coalesce(2)
    output_df = stage(spark, docs, small_dir)
    output_rows = Counter(materialize(output_df).collect())
    input_rows = Counter(docs.collect())
    assert output_df.dtypes == docs.dtypes and (
        output_rows and output_rows <= input_rows
        if name == "quality"
        else output_rows == input_rows
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, small_dir, stage):
    assert (
        stage(
            spark, spark.createDataFrame([], DOCS_SCHEMA).coalesce(1), small_dir
        ).collect()
        == []
    )


def test_tokenize_handles_edge_case_rows(spark, small_dir):
    docs = make_docs_with_conflicting_columns(
        spark, [(None, None), (1, "a"), (1, "a"), (2, "")]
    ).coalesce(1)
    tokens = corpus_pipeline.tokenize(spark, docs, small_dir)
    assert tokens.collect() == [(None, 0, []), *[(1, 1, [320])] * 2, (2, 0, [])]


def test_passage_deduplication_updates_n_chars_and_drops_emptied_docs(spark, small_dir):
    passage = " ".join(f"w{n}" for n in range(13))
    rows = [(1, passage, None), (2, f"{passage} é", 0), (3, passage, 0)]
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, spark.createDataFrame(rows, f"{DOCS_SCHEMA}, n_chars long"), small_dir
    )
    assert sorted(deduped_df.collect()) == [rows[0], (2, "é", 1)]
