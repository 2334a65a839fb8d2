from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from anaquel.llm.tables import DOCUMENT_COLUMNS, read_table
from anaquel.scratch import pin_table
from tests.llm.support import (
    TABLE_SCHEMAS,
    apply_random_edits,
    plain_ids,
    generate_text,
    write_corpus,
)
from tests.support import collect_dicts, make_df, collect_sorted_tuples


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    rng = Random(25)
    page = generate_text(rng, 200)
    question = generate_text(rng, 30)
    texts = {
        1: page,
        2: page,
        3: apply_random_edits(rng, page, 2),
        4: f"{generate_text(rng, 50)} {question}",
        # Fake credential for testing.
        5: f"{page[:200]} password = hunter22",
        6: generate_text(rng, 30_000),
        7: "12345 !!!",
        8: None,
        9: "",
    }
    rows = [(n, text, "en", "web", 0) for n, text in texts.items()]
    rows += [
        rows[0],
        (10, generate_text(rng, 40)),
        (11, "中文没有空格"),
        (None, "thing", "en"),
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=[(0, question)])
    expected_ids = {
        "language_id": [None, 1, 1, 2, 3, 4, 5, 6, 10],
        "near_duplicates": [1, 4, 5, 6, 10],
        "decontamination": [1, 5, 6, 10],
        "secret_scan": [1, 5, 6, 10],
    }
    conflicting_columns = {
        name: F.lit("extra") for name in ("score", "class_id", "leaks", "repeat", "ids")
    }
    docs_df = read_table(spark, corpus_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = pin_table(
            stage(spark, docs_df.withColumns(conflicting_columns), corpus_dir)
        )
        assert tuple(docs_df.columns) == DOCUMENT_COLUMNS
        assert [
            doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
        ] == expected_ids[name]
    output_texts = dict(collect_sorted_tuples(docs_df, "doc_id", "text"))
    assert dict(collect_sorted_tuples(docs_df, "doc_id", "n_chars")) == {
        1: 0,
        5: len(output_texts[5]),
        6: 0,
        10: None,
    }
    assert output_texts == {
        1: page,
        5: f"{page[:200]} password = <REDACTED>",
        6: texts[6],
        10: rows[10][1],
    }

    unpacked = {doc_id: {} for doc_id in output_texts}
    for sequence in collect_dicts(
        corpus_pipeline.pack(
            spark, docs_df.withColumns(conflicting_columns), corpus_dir
        )
    ):
        for segment in sequence["segments"]:
            ids = np.frombuffer(sequence["ids"], "<u4")[segment["offset"] :][
                : segment["length"]
            ]
            unpacked[segment["doc_id"]].update(
                enumerate(ids.tolist(), segment["start"])
            )
    assert unpacked == {
        n: dict(enumerate([*plain_ids(text), 1])) for n, text in output_texts.items()
    }


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [None, 4, 4]),
        ("near_duplicates", [1, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 4, 4]),
        ("secret_scan", [None, 1, 2, 3, 4, 4]),
        ("packing", [None, 1, 2, 3, 4, 4]),
    ],
)
def test_each_stage_handles_null_empty_and_duplicate_rows(spark, tmp_path, name, kept):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        *[(4, "the thing", "en")] * 2,
        (None, "the other", "en"),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[(1, "no such words"), (2, None)]
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, read_table(spark, corpus_dir, "documents"), corpus_dir)
    result_df = (
        result_df.select(F.inline("segments")) if name == "packing" else result_df
    )
    assert [doc_id for (doc_id,) in collect_sorted_tuples(result_df, "doc_id")] == kept


def test_unlabeled_corpus_keeps_all_texts_with_letters(spark):
    rows = [{"doc_id": 1, "text": "é"}, {"doc_id": 2, "text": "1"}]
    docs_df = make_df(spark, TABLE_SCHEMAS["documents"], rows)
    assert collect_sorted_tuples(
        corpus_pipeline.keep_identified(spark, docs_df, "unused"), "doc_id"
    ) == [(1,)]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
