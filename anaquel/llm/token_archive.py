"""Store a corpus as one stream of token ids in ``doc_id`` order, compressed with static rANS.

Archive directory layout::

    frames/part-00000-....parquet    one row per frame, in stream order
    archive.json                     manifest with each partition's stream offset; written last

A frame holds a few megabytes of complete documents: their ids and lengths, a frequency table over
all their tokens, and the :mod:`anaquel.llm.rans` blocks encoded with that table. Parquet is only
the container format. It provides Spark's commit protocol, so a retried task leaves no partial file,
and column statistics that let readers skip frames.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anaquel.filesystem import Folder
from anaquel.llm import rans
from anaquel.llm.arrays import to_binary_array, lengths_to_offsets
from anaquel.llm.tasks import Columns, map_batches, share, text_slices, whole_text
from anaquel.llm.tokens import ENCODE_BYTES, TokenEncoder

FORMAT = "rans-frames-1"

_MANIFEST = "archive.json"

_FRAME_SCHEMA = """part int, offset long, n_tokens long, first_id long, last_id long,
    doc_ids array<long>, lengths array<long>, index_checksum long, frequencies binary,
    blocks array<struct<n_symbols int, checksum long, checkpoints binary, words binary>>"""

# Frames are large and already compressed, so flush a row group after only a few of them.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_archive(
    docs: DataFrame, location: str, encoder: TokenEncoder, end_id: int
) -> None:
    """Tokenize every text, append ``end_id`` to each, and write a new archive at ``location``.

    Texts are range-partitioned by ``doc_id`` in a single shuffle and tokenized once. Every row is
    stored, with a null or empty text encoded as just ``end_id``. Null ids sort first, and rows with
    the same id are sorted by text. Other columns are ignored. Empty input produces an empty
    archive. An existing archive is never overwritten.
    """
    spark = docs.sparkSession
    folder = Folder(spark, location)
    broadcast_encoder = share(spark, encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row_slice in text_slices(batch["text"], limit=ENCODE_BYTES):
                token_ids, offsets = broadcast_encoder.value.encode(
                    batch["text"][row_slice], end_id
                )
                frame = _encode_frame(
                    batch["doc_id"][row_slice].to_pylist(),
                    np.diff(offsets).tolist(),
                    token_ids,
                )
                yield {
                    name: [v]
                    for name, v in {
                        "part": partition_id,
                        "offset": offset,
                        **frame,
                    }.items()
                }
                offset += len(token_ids)

    partitioned = docs.select(
        F.col("doc_id").cast("long"), whole_text()
    ).repartitionByRange("doc_id")
    frames = map_batches(
        partitioned.sortWithinPartitions("doc_id", "text"),
        encode_partition,
        _FRAME_SCHEMA,
    )
    frames.write.options(**_PARQUET_OPTIONS).parquet(folder.path("frames"))

    token_counts = dict(
        _read_frames(spark, folder).groupBy("part").sum("n_tokens").collect()
    )
    partition_ids = range(max(token_counts, default=0) + 1)
    *starts, total = lengths_to_offsets(
        [token_counts.get(part, 0) for part in partition_ids]
    ).tolist()
    manifest = {
        "format": FORMAT,
        "end_id": end_id,
        "n_tokens": total,
        "part_starts": starts,
    }
    folder.create_text(_MANIFEST, json.dumps(manifest))


def read_token_archive(
    spark: SparkSession, location: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per document: doc_id, start (stream offset), n_tokens and ids.

    Token ids are packed as little-endian uint32. If an inclusive ``id_range`` is given, only blocks
    containing documents in that range are decoded. A corrupt frame fails the job.
    """
    folder = Folder(spark, location)
    manifest = json.loads(folder.read_text(_MANIFEST))
    if manifest["format"] != FORMAT:
        raise ValueError(f"{location} has the unknown format {manifest['format']}")
    part_starts = share(spark, manifest["part_starts"])

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for frame in batch.to_struct_array():
                yield from _decode_documents(frame.as_py(), part_starts.value, id_range)

    frames = _read_frames(spark, folder)
    if id_range:
        min_id, max_id = id_range
        frames = frames.filter(
            (F.col("last_id") >= min_id) & (F.col("first_id") <= max_id)
        )
    return map_batches(
        frames, decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_frames(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.schema(_FRAME_SCHEMA).parquet(folder.path("frames"))


def _encode_frame(doc_ids: list, lengths: list[int], token_ids: np.ndarray) -> dict:
    frequencies = rans.build_frequency_table(token_ids)
    return {
        "n_tokens": len(token_ids),
        "first_id": next((doc_id for doc_id in doc_ids if doc_id is not None), None),
        "last_id": doc_ids[-1],
        "doc_ids": doc_ids,
        "lengths": lengths,
        "index_checksum": _index_checksum(doc_ids, lengths),
        "frequencies": zlib.compress(frequencies),
        "blocks": rans.encode(token_ids, frequencies),
    }


def _index_checksum(doc_ids: list, lengths: list[int]) -> int:
    return zlib.crc32(json.dumps([doc_ids, lengths]).encode())


def _decode_documents(
    frame: dict, part_starts: list[int], id_range: tuple | None
) -> Iterator[Columns]:
    doc_ids, offsets = frame["doc_ids"], lengths_to_offsets(frame["lengths"])
    if _index_checksum(doc_ids, frame["lengths"]) != frame["index_checksum"]:
        raise ValueError("a frame's list of documents does not match its checksum")
    if id_range:
        min_id, max_id = id_range
        indices = [
            i
            for i, doc_id in enumerate(doc_ids)
            if doc_id is not None and min_id <= doc_id <= max_id
        ]
        if not indices:
            return
        doc_ids, offsets = (
            doc_ids[indices[0] : indices[-1] + 1],
            offsets[indices[0] : indices[-1] + 2],
        )
    first_block = offsets[0] // rans.BLOCK_SYMBOLS
    last_block = (offsets[-1] - 1) // rans.BLOCK_SYMBOLS
    blocks = [
        rans.Block(**block) for block in frame["blocks"][first_block : last_block + 1]
    ]
    token_ids = rans.decode(
        blocks, np.frombuffer(zlib.decompress(frame["frequencies"]), "<u4")
    )
    yield {
        "doc_id": doc_ids,
        "start": part_starts[frame["part"]] + frame["offset"] + offsets[:-1],
        "n_tokens": np.diff(offsets),
        "ids": to_binary_array(token_ids, offsets - first_block * rans.BLOCK_SYMBOLS),
    }
