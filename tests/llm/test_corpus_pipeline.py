"""End-to-end pipeline tests on a corpus with known cases. All text and PII is synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starcast.llm.packing import assemble_sequences
from starcast.sources.storage import materialize
from starcast.sources.tables import create_literal_df
from tests.llm.corpora import (
    index_rows_by_id,
    write_corpus_tables,
    create_documents_df,
    generate_text,
)

LABEL = "doc_id long, toxic int"
ITEM = "item_id long, text string"
TOXIC, EXACT_COPY, NEAR_COPY, LEAK, PRIVATE, LONG, NULL, EMPTY, COPY_OF_TOXIC = range(
    200, 209
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    texts = {
        n: generate_text(rng, 60) + " You stupid idiot." * (n % 4 == 0)
        for n in range(160)
    }
    texts[1], non_toxic_text = generate_text(rng, 3000), generate_text(rng, 3000)
    return texts | {
        TOXIC: f"{non_toxic_text} Stupid idiot!",
        EXACT_COPY: texts[2],
        NEAR_COPY: f"{texts[1]} more",
        LEAK: generate_text(rng, 90),
        PRIVATE: f"{generate_text(rng, 30)} Ask Mary Quillington at mary@example.org today.",
        LONG: generate_text(rng, 20_000),
        NULL: None,
        EMPTY: "",
        COPY_OF_TOXIC: non_toxic_text,
    }


def test_each_stage_processes_previous_stage_output(spark, texts, plain_ids, tmp_path):
    input_df = create_documents_df(
        spark, [*texts.items(), (3, texts[3]), (None, "no id")]
    )
    data_dir = write_corpus_tables(
        tmp_path,
        documents=input_df.withColumn("n_chars", F.length("text").cast("long")),
        labels=create_literal_df(
            spark, [(n, int(n % 4 == 0)) for n in range(160)] + [(NULL, None)], LABEL
        ),
        benchmark=create_literal_df(spark, [(1, texts[LEAK][50:250]), (2, None)], ITEM),
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    expected_removals = [
        {*range(0, 160, 4), TOXIC},
        {EXACT_COPY, NEAR_COPY, EMPTY},
        {LEAK},
        set(),
    ]
    remaining_ids = set(texts)
    expected_dtypes = docs.dtypes
    for (_, stage), removed_ids in zip(filter_stages, expected_removals, strict=True):
        docs, remaining_ids = (
            materialize(stage(spark, docs, data_dir)),
            remaining_ids - removed_ids,
        )
        assert docs.dtypes == expected_dtypes
        assert {row.doc_id for row in docs.collect()} == remaining_ids

    rows_by_id = index_rows_by_id(docs)
    assert [n for n, row in rows_by_id.items() if row.text != texts[n]] == [PRIVATE]
    assert (
        "Quillington" not in rows_by_id[PRIVATE].text
        and "mary@" not in rows_by_id[PRIVATE].text
    )
    assert rows_by_id[PRIVATE].n_chars == len(rows_by_id[PRIVATE].text)
    token_counts = pack_stage(spark, docs, data_dir).groupBy("doc_id").sum("length")
    assert dict(token_counts.collect()) == {
        n: len(plain_ids(row.text)) for n, row in rows_by_id.items()
    }


def test_pseudonymised_sequences_can_be_rebuilt_from_output_alone(
    spark, texts, plain_ids, tmp_path
):
    docs = create_documents_df(spark, [(n, texts[n]) for n in (1, 2, PRIVATE)])
    tables = {
        "labels": create_literal_df(spark, [], LABEL),
        "benchmark": create_literal_df(spark, [], ITEM),
    }
    data_dir = write_corpus_tables(tmp_path, documents=docs, **tables)
    packed_df = corpus_pipeline.run(spark, data_dir)
    sequences = index_rows_by_id(assemble_sequences(packed_df))
    rebuilt_ids = {}
    for piece in packed_df.orderBy("piece").collect():
        ids = sequences[piece.sequence_id].ids[
            piece.offset : piece.offset + piece.length
        ]
        rebuilt_ids.setdefault(piece.doc_id, []).extend(ids)
    pseudonymised_rows = corpus_pipeline.pseudonymise(spark, docs, data_dir).collect()
    assert rebuilt_ids == {
        row.doc_id: plain_ids(row.text) for row in pseudonymised_rows
    }
    assert rebuilt_ids[PRIVATE] != plain_ids(texts[PRIVATE])


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    tables = {
        "labels": create_literal_df(spark, [], LABEL),
        "benchmark": create_literal_df(spark, [], ITEM),
    }
    data_dir = write_corpus_tables(
        tmp_path, documents=create_documents_df(spark, []), **tables
    )
    result = corpus_pipeline.run(spark, data_dir)
    assert result.isEmpty() and result.columns[-2:] == ["sequence_id", "offset"]
