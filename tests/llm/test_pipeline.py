"""Stage-by-stage tests for the corpus pipeline. All PII in the test data is synthetic."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_clean_text,
    with_conflicting_columns,
)
from tomescope.llm.packing import TOKENIZER_FILE
from tomescope.llm.vocabularies import read_vocabulary
from tomescope.sources.scratch import materialize


def test_each_stage_produces_expected_output(spark):
    rng = random.Random(17)
    clean_text, duplicate_text, near_duplicate_text, pii_text, null_id_text = (
        generate_clean_text(rng, 80) for _ in range(5)
    )
    long_text = generate_clean_text(rng, 30_000)
    documents = [
        (1, clean_text),
        (2, duplicate_text),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, near_duplicate_text),
        (5, f"{near_duplicate_text} more"),
    ]
    documents += [
        (6, "spam " * 99),
        (7, f"{pii_text} reader@example.com"),
        (8, long_text),
        (None, null_id_text),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, documents)
    ).withColumn("n_chars", length("text").cast("long"))

    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(
            [row.doc_id for row in docs_df.select("doc_id").orderBy("doc_id").collect()]
        )
    assert doc_ids_by_stage == [
        [None, 1, 2, 3, 3, 4, 5, 7, 8],
        [None, 1, 3, 4, 5, 7, 8],
        *[[None, 1, 3, 4, 7, 8]] * 2,
    ]

    token_ids_by_doc = {}
    for chunk in sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, "").collect(),
        key=lambda chunk: chunk.start,
    ):
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_buffer(read_vocabulary(TOKENIZER_FILE))
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded_texts == {
        None: null_id_text,
        1: clean_text,
        3: duplicate_text,
        4: near_duplicate_text,
        7: f"{pii_text} [EMAIL]",
        8: long_text,
    }


def test_run_packs_most_sample_documents_without_truncation(spark, small_dir):
    packed = (
        corpus_pipeline.run(spark, small_dir)
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length"))
        .collect()
    )
    assert 140 < len(packed) < 189 and all(
        n_tokens == n_packed for _, n_tokens, n_packed in packed
    )


def test_run_returns_no_rows_when_first_stage_drops_all_documents(spark, tmp_path):
    create_documents_df(spark, EDGE_CASE_DOCUMENTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
