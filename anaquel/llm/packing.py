"""Packs examples into training sequences subject to multiple capacity limits.

Implements vector bin packing with the dot-product heuristic of Panigrahy et al., "Heuristics for
Vector Bin Packing" (2011). Each example has a demand vector of (tokens, one segment, loss tokens).
Among the examples that still fit, the one whose demand has the largest dot product with the
remaining capacity is added next, so a sequence low on one resource favors examples using the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    run_sums,
)
from anaquel.llm.tasks import (
    Columns,
    map_batches,
    n_partitions,
    share,
    text_slices,
    whole_text,
)
from anaquel.llm.tokens import ENCODE_BYTES, TokenEncoder

_CHUNK_SCHEMA = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary"

_SEQUENCE_SCHEMA = """sequence_id long, n_tokens long, loss_tokens long, ids binary, segments array<struct<
    doc_id long, start long, length long, loss_tokens long, doc_tokens long, offset long>>"""


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(f"every limit must be at least 1: {self}")


def pack_examples(
    examples: DataFrame,
    encoder: TokenEncoder,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
    fill_gaps_from: int | None = None,
    pool_size: int = 2048,
) -> DataFrame:
    """Pack examples into one row per sequence: sequence_id, n_tokens, loss_tokens, ids, segments.

    Each example consists of the tokens of the optional ``prompt_col``, which are excluded from the
    loss, followed by its text tokens and ``end_id``. ids are unpadded little-endian uint32. Each
    segment records a slice (start, length) of an example and its offset in the sequence. A
    segment's loss tokens are at its end.

    An example is split only if it exceeds a limit on its own, or to fill a gap of at least
    ``fill_gaps_from`` tokens where no whole chunk fits. Chunks are hash-partitioned, which mixes
    sources and duplicates, and packed ``pool_size`` at a time. Ties go to the lower hash, so the
    result is independent of input partitioning. Sequence ids are unique but not consecutive.

    All rows are packed, including duplicates and rows with a null id. Null or empty text encodes
    to just ``end_id``. Other columns are ignored, and empty input produces empty output.
    """
    spark = examples.sparkSession
    dtype = encoder.dtype
    broadcast_encoder = share(spark, encoder)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows in text_slices(batch["prompt"], batch["text"], limit=ENCODE_BYTES):
                yield _pieces(batch[rows], broadcast_encoder.value, end_id, limits)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        next_id = TaskContext.get().partitionId() << 36
        for pool in _iter_pools(batches, pool_size):
            sequences = _build_sequences(pool, dtype, limits, fill_gaps_from)
            yield {
                "sequence_id": next_id + np.arange(len(sequences["ids"])),
                **sequences,
            }
            next_id += len(sequences["ids"])

    prompts = whole_text(prompt_col) if prompt_col else F.lit("")
    texts = examples.select(
        F.col("doc_id").cast("long"), prompts.alias("prompt"), whole_text()
    )
    n_tasks = min(examples.count() // pool_size + 1, n_partitions(examples))
    chunks = map_batches(texts, chunk_partition, _CHUNK_SCHEMA).withColumn(
        "lot", F.xxhash64("doc_id", "start", "ids")
    )
    shuffled = chunks.repartition(n_tasks, "lot").sortWithinPartitions(
        "lot", "loss_tokens"
    )
    return map_batches(shuffled, pack_partition, _SEQUENCE_SCHEMA)


def pack_documents(
    docs: DataFrame,
    encoder: TokenEncoder,
    limits: SequenceLimits = SequenceLimits(segments=1024),
) -> DataFrame:
    """Pack plain documents into sequences, using end token id 1 and allowing splits anywhere.

    The default segment limit lets even single-token texts fill a 2,048-token sequence.
    """
    return pack_examples(docs, encoder, end_id=1, limits=limits, fill_gaps_from=32)


def pack_chunks(
    lengths: np.ndarray,
    loss_counts: np.ndarray,
    limits: SequenceLimits,
    fill_gaps_from: int | None = None,
) -> Iterator[list[tuple[int, int, int, int]]]:
    """Yield each sequence as a list of (chunk index, offset in chunk, length, loss token count)."""
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demand = np.array([lengths, np.ones(len(lengths)), loss_counts], float)
    # Normalize both vectors by sequence capacity and give scarcer resources more weight.
    weights = demand.sum(axis=1) / capacity**3
    pending = np.ones(len(lengths), bool)
    while pending.any():
        available, sequence = capacity.copy(), []
        while available[0] and available[1]:
            fits = pending & (demand[0] <= available[0]) & (demand[2] <= available[2])
            any_fits = fits.any()
            chunk_idx = int(
                (
                    ((weights * available) @ demand) * (fits if any_fits else pending)
                ).argmax()
            )
            n_remaining = int(demand[0, chunk_idx])
            n_remaining_loss = int(demand[2, chunk_idx])
            length, loss_tokens = _longest_fitting_prefix(
                n_remaining, n_remaining_loss, int(available[0]), int(available[2])
            )
            if not (
                any_fits
                or fill_gaps_from
                and pending[chunk_idx]
                and length >= fill_gaps_from
            ):
                break
            sequence.append(
                (chunk_idx, lengths[chunk_idx] - n_remaining, length, loss_tokens)
            )
            available -= length, 1, loss_tokens
            demand[:, chunk_idx] -= length, 0, loss_tokens
            pending[chunk_idx] = not any_fits
        yield sequence


def _longest_fitting_prefix(
    length: int, loss_tokens: int, max_length: int, max_loss_tokens: int
) -> tuple[int, int]:
    """Return the length and loss token count of a chunk's longest prefix within both limits."""
    prompt_length = length - loss_tokens
    prefix_length = min(length, max_length, prompt_length + max_loss_tokens)
    return prefix_length, max(prefix_length - prompt_length, 0)


def _pieces(
    examples: pa.RecordBatch, encoder: TokenEncoder, end_id: int, limits: SequenceLimits
) -> Columns:
    """Tokenize examples and split each into chunks that fit in an empty sequence."""
    ids, offsets = encoder.encode(examples["text"], end_id)
    loss_counts = token_counts = np.diff(offsets)
    if len(get_bytes_and_offsets(examples["prompt"])[0]):
        prompt_ids, prompt_offsets = encoder.encode(examples["prompt"])
        ids = np.insert(
            ids, np.repeat(offsets[:-1], np.diff(prompt_offsets)), prompt_ids
        )
        token_counts = loss_counts + np.diff(prompt_offsets)
    chunks = []
    for row, (n_tokens, n_remaining_loss) in enumerate(
        zip(token_counts.tolist(), loss_counts.tolist())
    ):
        start = 0
        while start < n_tokens:
            length, loss_tokens = _longest_fitting_prefix(
                n_tokens - start, n_remaining_loss, limits.tokens, limits.loss_tokens
            )
            chunks.append((row, start, length, loss_tokens))
            start = start + length
            n_remaining_loss = n_remaining_loss - loss_tokens
    rows, starts, lengths, chunk_loss_counts = np.array(chunks).T
    return {
        "doc_id": examples["doc_id"].take(rows),
        "start": starts,
        "length": lengths,
        "loss_tokens": chunk_loss_counts,
        "doc_tokens": token_counts[rows],
        "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
    }


def _iter_pools(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield pools of ``size`` rows. A small remainder would pack poorly, so it joins the last pool."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= size + size // 2:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer:
        yield buffer


def _build_sequences(
    pool: pa.RecordBatch, dtype, limits: SequenceLimits, fill_gaps_from: int | None
) -> Columns:
    demands = pool["length"].to_numpy(), pool["loss_tokens"].to_numpy()
    plan = list(pack_chunks(*demands, limits, fill_gaps_from))
    chunk_indices, offsets_in_chunk, lengths, loss_counts = np.concatenate(plan).T
    segment_offsets = lengths_to_offsets([len(sequence) for sequence in plan])
    token_offsets = lengths_to_offsets(lengths)
    segments = {
        "doc_id": pool["doc_id"].take(chunk_indices),
        "start": pool["start"].to_numpy()[chunk_indices] + offsets_in_chunk,
        "length": lengths,
        "loss_tokens": loss_counts,
        "doc_tokens": pool["doc_tokens"].take(chunk_indices),
        "offset": token_offsets[:-1]
        - np.repeat(token_offsets[segment_offsets[:-1]], np.diff(segment_offsets)),
    }
    data, byte_offsets = get_bytes_and_offsets(pool["ids"])
    ids = data.view(dtype)
    source_starts = byte_offsets[chunk_indices] // dtype.itemsize + offsets_in_chunk
    packed = np.concatenate(
        [ids[start : start + n] for start, n in zip(source_starts, lengths)],
        dtype="<u4",
    )
    return {
        "n_tokens": run_sums(lengths, segment_offsets),
        "loss_tokens": run_sums(loss_counts, segment_offsets),
        "ids": to_binary_array(packed, token_offsets[segment_offsets]),
        "segments": pa.ListArray.from_arrays(
            segment_offsets, pa.record_batch(segments).to_struct_array()
        ),
    }
