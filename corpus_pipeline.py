"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py CORPUS_DIR OUT_DIR

Each stage consumes the previous stage's output. All but the last return the ``documents``
schema and drop any other columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anaquel.llm.decontamination import find_contamination
from anaquel.llm.jaccard_join import drop_near_duplicates
from anaquel.llm.language import identify_language, train_language_model
from anaquel.llm.packing import pack_documents
from anaquel.llm.secret_scan import (
    bootstrap_findings,
    redact_secrets,
    train_secret_model,
)
from anaquel.llm.tables import DOCUMENT_COLUMNS, read_documents, read_table
from anaquel.llm.tokens import TokenEncoder
from anaquel.scratch import pin_table
from anaquel.session import build_session

MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a low language ID score, using a model trained on the labeled ones.

    Texts that are null or contain no letters are dropped; a null lang alone does not drop a row.
    If no document has a language label, no scoring is possible and every text containing a letter
    is kept. Duplicate rows are kept or dropped together.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identified = identify_language(docs, model).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified.select(*DOCUMENT_COLUMNS)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest doc_id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Rows are deduplicated by doc_id; null ids are dropped.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    scanned = find_contamination(docs.select(*DOCUMENT_COLUMNS), benchmark)
    return scanned.filter("size(leaks) = 0").drop("leaks")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute n_chars where the text length changed.

    All rows are kept, including duplicates. Null, empty and secret-free texts are unchanged.
    """
    docs = docs.select(*DOCUMENT_COLUMNS, F.length("text").alias("old_length"))
    redacted = redact_secrets(docs, train_secret_model(bootstrap_findings(docs)))
    n_chars = F.expr("IF(length(text) <=> old_length, n_chars, length(text))")
    return redacted.withColumn("n_chars", n_chars).drop("old_length")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence of at most 2,048 tokens, with its token ids and source documents.

    Every input row is packed; a null or empty text contributes only the end-of-text token.
    """
    return pack_documents(docs, TokenEncoder())


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to shared storage."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = pin_table(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    run(build_session(), args.corpus_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
