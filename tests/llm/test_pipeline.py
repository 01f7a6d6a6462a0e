"""Test that each pipeline stage is applied and clean documents pass through unchanged."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm.tables import read_table, materialize_table
from tests.llm.corpus import make_edge_case_documents, generate_prose, sha256
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def write_corpus(tmp_path_factory, documents, table):
    def write_tables(rows, labels, items):
        data_dir = tmp_path_factory.mktemp("corpus")
        tables = {
            "documents": documents(rows).withColumn(
                "n_chars", F.length("text").cast("long")
            ),
            "labels": table("doc_id long, toxic int", labels),
            "benchmark": table("item_id long, text string", items),
        }
        for name, df in tables.items():
            df.write.parquet(f"{data_dir}/{name}.parquet")
        return str(data_dir)

    return write_tables


def test_each_stage_removes_expected_content(spark, write_corpus):
    # The toxic term and the password are fake test data.
    texts = {
        n: generate_prose(n, 30) + " Grumblewort!" * (n % 4 == 0) for n in range(400)
    }
    texts |= {
        500: texts[1],
        501: f"{generate_prose('before', 30)} {generate_prose('question', 12)}",
        502: f"{generate_prose('config', 30)} password=hunter2 end",
    }
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [(9008, 0)]
    data_dir = write_corpus(
        [*texts.items(), *make_edge_case_documents()],
        labels,
        [(1, generate_prose("question", 24))],
    )

    docs_df = read_table(spark, data_dir, "documents")
    removed_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_table(stage(spark, docs_df, data_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        removed_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        removed_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(removed_df)]
        )
        docs_df = output_df
    assert removed_ids_by_stage == [
        list(range(0, 400, 4)),
        [500, 9001, 9002, 9020, None],
        [501],
        [],
    ]
    assert docs_df.filter("not n_chars <=> length(text)").isEmpty()

    texts[502] = texts[502].replace("password=hunter2", "[REDACTED]")
    encoded_rows = corpus_pipeline.encode(spark, docs_df, data_dir).collect()
    assert len(encoded_rows) == docs_df.count()
    assert all(
        r.decoded_sha256 == sha256(texts[r.doc_id])
        for r in encoded_rows
        if r.doc_id in texts
    )


def test_empty_corpus_returns_empty_result_with_expected_columns(spark, write_corpus):
    result_df = corpus_pipeline.run(spark, write_corpus([], [], []))
    assert result_df.isEmpty()
    assert result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
