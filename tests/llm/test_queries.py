"""Tests for the queries (against reference SQL and on empty tables) and the end-to-end pipeline."""

import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

import corpus_pipeline
from tagatlas.llm import queries
from tagatlas.llm.__main__ import main
from tagatlas.llm.pieces import decode_ids
from tagatlas.llm.sql import load_sql
from tagatlas.llm.tables import SCHEMAS, piece_model_path
from tagatlas.sources.tables import table_path
from tagatlas.storage.scratch import materialize
from tests.comparison import assert_same_table
from tests.llm.corpora import (
    make_edge_case_documents,
    sort_records,
    read_stored_rows,
    table,
    write_data_folder,
)

QUERIES = [*queries.QUERIES, corpus_pipeline.run]


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.anchored_repeats,
    ],
)
def test_query_matches_reference_sql_before_and_after_shuffle_output_loss(
    spark, data_dir, query
):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = connection.sql(load_sql(query.__name__)).to_arrow_table()
    result_df = query(spark, data_dir)
    assert_same_table(result_df.toArrow(), expected)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_table(result_df.toArrow(), expected)


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    input_dir = write_data_folder(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(
                lambda query: query(spark.newSession(), input_dir).collect(), QUERIES
            )
        ) == [[]] * len(QUERIES)


def test_cli_writes_result_and_rejects_existing_output_dir(spark, small_dir, tmp_path):
    args = ["secret_ownership", small_dir, str(tmp_path / "out")]
    main(args)
    assert spark.read.parquet(args[-1]).count() == len(
        read_stored_rows(small_dir, "documents", "doc_id")
    )
    with pytest.raises(FileExistsError):
        main(args)


def test_pipeline_applies_every_stage(spark, small_dir, tmp_path):
    labels = read_stored_rows(small_dir, "labels", "doc_id", "quality", "toxic")
    docs = read_stored_rows(
        small_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    high_quality_ids = {doc_id for doc_id, quality, _ in labels if quality}
    lines = [
        line
        for doc_id, text, *_ in docs
        if doc_id in high_quality_ids
        for line in text.split("\n")
    ]
    lines = sorted(
        {
            line
            for line in lines
            if len(line) > 150 and re.sub("[ ,.]", "", line).isalpha()
        }
    )
    clean_text, contaminated_text, secret_doc_body = (
        "\n".join(lines[start::20]) for start in range(3)
    )
    injected_docs = {
        1000: clean_text,
        1001: f"{clean_text} More.",
        1002: "BUY!! NOW!! " * 200,
        1003: contaminated_text,
        # This password is fake test data.
        1004: f"The password=k9Tr2Lq8Zx of {secret_doc_body}",
    }
    docs += [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in injected_docs.items()
    ]
    benchmark = [(1, " ".join(contaminated_text.split()[5:20]))]
    encoded_df = corpus_pipeline.run(
        spark,
        write_data_folder(tmp_path, documents=docs, labels=labels, benchmark=benchmark),
    )
    decoded_rows = decode_ids(
        encoded_df.filter("doc_id >= 1000"), piece_model_path()
    ).collect()
    assert sort_records(decoded_rows) == [
        (1000, clean_text),
        (1004, f"The password=[SECRET] of {secret_doc_body}"),
    ]


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, small_dir):
    docs_df = materialize(
        table(
            spark,
            SCHEMAS["documents"],
            [(*doc, None, None, None) for doc in make_edge_case_documents()],
        )
    )
    results = {
        name: stage(spark, docs_df, small_dir) for name, stage in corpus_pipeline.STAGES
    }
    assert all(
        result_df.dtypes == docs_df.dtypes for result_df in list(results.values())[:-1]
    )
    row_counts = {name: len(result_df.collect()) for name, result_df in results.items()}
    assert row_counts.pop("quality") <= 9
    assert row_counts == {
        "near_duplicates": 12,
        "decontamination": 13,
        "secrets": 13,
        "encoding": 13,
    }
