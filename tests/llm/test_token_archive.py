import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException

from anaquel.llm import rans
from anaquel.llm.token_archive import read_token_archive, write_token_archive
from anaquel.llm.tokens import TokenEncoder
from anaquel.session import with_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    plain_ids,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_tuples


def zipf_symbols(n: int) -> np.ndarray:
    return np.random.default_rng(n).zipf(1.3, n) % 70_000


def reference_token_stream(rows, end_id: int) -> list[tuple]:
    """Return (doc_id, start, n_tokens, ids) for each row, using only the tokenizer library."""
    records, start = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = np.array([*plain_ids(text), end_id], "<u4")
        records.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    return records


@pytest.mark.parametrize(
    "symbols",
    [
        np.array([5]),
        np.zeros(70_000, int),
        *map(zipf_symbols, (33, 65_536, 65_537, 200_000)),
    ],
    ids=len,
)
def test_rans_round_trip_preserves_symbols(symbols):
    table = rans.build_frequency_table(symbols)
    assert rans.decode(rans.encode(symbols, table), table).tolist() == symbols.tolist()


def test_blocks_decode_independently_and_compress_near_entropy_bound():
    symbols = zipf_symbols(4 * rans.BLOCK_SYMBOLS)
    table = rans.build_frequency_table(symbols)
    blocks = rans.encode(symbols, table)
    assert (rans.decode(blocks[2:3], table) == np.split(symbols, 4)[2]).all()
    counts = np.unique(symbols, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / len(symbols))).sum() / 8
    assert (
        sum(len(block.words + block.checkpoints) for block in blocks)
        < 1.03 * entropy_bytes
    )


@pytest.mark.parametrize("field", ["words", "checkpoints"])
def test_checksum_detects_bit_flip(field):
    symbols = zipf_symbols(5000)
    table = rans.build_frequency_table(symbols)
    (block,) = rans.encode(symbols, table)
    # Flip one bit to simulate corruption.
    corrupted = bytearray(getattr(block, field))
    corrupted[22] ^= 4
    with pytest.raises(ValueError, match="checksum"):
        rans.decode([block._replace(**{field: bytes(corrupted)})], table)


def test_archive_round_trips_in_order_and_supports_range_reads(spark, out_dir):
    rng = Random(3)
    rows = [(n, generate_text(rng, rng.randrange(80))) for n in range(-20, 60)]
    rows += [
        (7, "same"),
        (7, "same"),
        (None, "no id"),
        (30, generate_text(rng, 60_000)),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, start=2**40)
    rng.shuffle(rows)
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_archive(
            make_documents_df(spark, rows), out_dir, TokenEncoder(), end_id=9
        )
    assert len(list(Path(out_dir).glob("frames/*.parquet"))) > 4
    expected = reference_token_stream(rows, 9)
    assert collect_sorted_tuples(read_token_archive(spark, out_dir)) == expected
    expected_in_range = [row for row in expected if row[0] in range(31, 45)]
    assert (
        collect_sorted_tuples(read_token_archive(spark, out_dir, id_range=(31, 44)))
        == expected_in_range
    )


def test_archive_rejects_overwrite_and_corrupted_frames(spark, tmp_path, out_dir):
    docs_df = make_documents_df(spark, [(1, "one"), (2, "two words")])
    write_token_archive(docs_df, out_dir, TokenEncoder(), end_id=0)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_archive(docs_df, out_dir, TokenEncoder(), end_id=0)

    # Simulate corruption in a copy of the archive.
    frames = pq.read_table(f"{out_dir}/frames")
    copy_dir = tmp_path / "copy"
    corrupted_frames = [
        {**frame, "lengths": frame["lengths"][::-1]} for frame in frames.to_pylist()
    ]
    (copy_dir / "frames").mkdir(parents=True)
    pq.write_table(
        pa.Table.from_pylist(corrupted_frames, frames.schema),
        copy_dir / "frames/0.parquet",
    )
    (copy_dir / "archive.json").write_text(Path(out_dir, "archive.json").read_text())
    with pytest.raises(PythonException, match="checksum"):
        read_token_archive(spark, str(copy_dir)).collect()
