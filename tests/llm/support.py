"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from anaquel.llm.tasks import ddl_to_arrow_schema
from tests.support import make_df

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

SYLLABLES = {
    "en": "th er on an ing ed ly wh sh ble".split(),
    "de": "sch ung keit ach pf tz ei ü ß ver".split(),
    "fr": "eau oi é ç ment eux qu è aux elle".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "!!! ...",
    "x",
    "it's  they'll 'sure'\r\n\r\n  a\xa0 b   c 　d ",
    "中文，没有空格。😀 é İ ſ ×÷ \x00\x1c 12ab34 <|endoftext|>",
    "z" * 3000,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "score size digest roots block tile lot ids start group row rank n cell _result".split()


def generate_text(rng: Random, n_words: int, language: str = "en") -> str:
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(2, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(spark, rows) -> DataFrame:
    """Build a two-partition (doc_id, text) DataFrame with extra columns to test name collisions."""
    docs = make_df(spark, "doc_id long, text string", list(rows)).coalesce(2)
    return docs.withColumns({name: F.lit("extra") for name in _CONFLICTING_COLUMNS})


def write_corpus(corpus_dir: Path, **rows_by_table) -> str:
    """Write every corpus table as Parquet; omitted tables are empty and omitted values are null."""
    corpus_dir.mkdir(exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = ddl_to_arrow_schema(ddl)
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def connect_to_corpus(corpus_dir: str):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{corpus_dir}/{name}.parquet'"
        )
    return connection


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Return reference token ids by encoding the whole text directly with ``tokenizers``."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))
