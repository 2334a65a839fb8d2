"""Exact set membership as a column expression, using a Bloom filter cascade.

The first filter encodes the included keys. The second encodes its false positives from a known
universe of keys, the third the included keys that pass the second, and so on until no false
positives remain. The first filter to reject a key determines its membership. See Larisch et al.,
"CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers" (2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anaquel.scratch import pin_measured

# The filters are sent to executors as literals in the query plan.
MAX_CASCADE_BYTES = 16 << 20

# Filters after the first have a false positive rate of 1 in 2**8, so few levels are needed.
_LATER_LEVEL_HASHES = 8

# Use only 7 bits because the fastest way to read a byte in SQL is as an ASCII character.
_BITS_PER_BYTE = 7


class CascadeTooLarge(ValueError):
    """Raised when the filters would exceed the size limit for sending them to every executor."""


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    n_hashes: int
    bits: bytes

    @classmethod
    def of(
        cls, keys_df: DataFrame, seed: int, n_hashes: int, n_bytes: int
    ) -> BloomFilter:
        """Build a filter by aggregating bits into 64-bit words and collecting only those words."""
        byte_index, bit_index = _bit_position(
            F.col("key"), seed, F.col("hash_no"), n_bytes
        )
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), byte_index % 8 * 8 + bit_index
        )
        probes_df = keys_df.select(
            "key", F.explode(_one_based_range(n_hashes)).alias("hash_no")
        )
        bits = bytearray(n_bytes)
        for offset, word in (
            probes_df.groupBy(byte_index - byte_index % 8).agg(F.bit_or(mask)).collect()
        ):
            bits[offset : offset + 8] = word.to_bytes(8, "little")
        return cls(seed, n_hashes, bytes(bits))

    def may_hold(self, key: Column) -> Column:
        def is_bit_set(hash_no: Column) -> Column:
            byte_index, bit_index = _bit_position(
                key, self.seed, hash_no, len(self.bits)
            )
            byte_value = F.ascii(
                F.substring(F.lit(self.bits), byte_index + 1, 1).cast("string")
            )
            return F.getbit(byte_value, bit_index) == 1

        return F.forall(_one_based_range(self.n_hashes), is_bit_set)


@dataclass(frozen=True)
class Cascade:
    levels: tuple[BloomFilter, ...]

    def holds(self, key: Column) -> Column:
        """Check whether a key is in the set. Exact for included keys and all keys in the universe."""
        is_included = F.lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            is_included = F.when(level.may_hold(key), is_included).otherwise(
                depth % 2 == 1
            )
        return key.isNotNull() & is_included


def build_cascade(
    included_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> Cascade:
    """Build a cascade that separates the keys in ``included_df`` from the rest of ``universe_df``.

    Both inputs need a string column ``key``; nulls are ignored and duplicates are allowed. The
    first filter is sized for about as many false positives as included keys, and only keys that
    pass it are shuffled. Cascade size therefore grows linearly with the included keys and
    logarithmically with the universe.
    """
    included_df, universe_df = (
        df.select("key").dropna() for df in (included_df, universe_df)
    )
    levels: list[BloomFilter] = []

    def add_level(keys_df: DataFrame, n_keys: int, n_hashes: int) -> Column:
        n_bytes = 8 * math.ceil(n_keys * n_hashes / math.log(2) / _BITS_PER_BYTE / 8)
        if n_bytes + sum(len(level.bits) for level in levels) > max_bytes:
            raise CascadeTooLarge(f"the filters need more than {max_bytes:,} bytes")
        levels.append(BloomFilter.of(keys_df, len(levels), n_hashes, n_bytes))
        return levels[-1].may_hold(F.col("key"))

    if not (n_included := included_df.count()):
        return Cascade(())
    (n_universe,) = universe_df.agg(F.approx_count_distinct("key")).first()
    passes_filter = add_level(
        included_df, n_included, max((n_universe // n_included).bit_length(), 1)
    )
    labeled_df = included_df.withColumn("is_listed", F.lit(True)).union(
        universe_df.filter(passes_filter).withColumn("is_listed", F.lit(False))
    )
    false_positives_df = labeled_df.groupBy("key").agg(
        F.max("is_listed").alias("is_listed")
    )
    false_positives_df = false_positives_df.filter("NOT is_listed")
    encoded_df = included_df
    while True:
        false_positives_df, n_false_positives = pin_measured(
            false_positives_df, "count(*)"
        )
        if not n_false_positives:
            return Cascade(tuple(levels))
        passes_filter = add_level(
            false_positives_df, n_false_positives, _LATER_LEVEL_HASHES
        )
        false_positives_df, encoded_df = (
            encoded_df.filter(passes_filter),
            false_positives_df,
        )


def _one_based_range(count: int) -> Column:
    return F.sequence(F.lit(1), F.lit(count))


def _bit_position(
    key: Column, seed: int, hash_no: Column, n_bytes: int
) -> tuple[Column, Column]:
    """Return the zero-based byte and bit indices that one hash function maps a key to."""
    digest = F.xxhash64(F.lit(seed), hash_no, key)
    byte_index = F.pmod(F.shiftright(digest, 16), F.lit(n_bytes))
    return byte_index.cast("int"), F.pmod(digest, F.lit(_BITS_PER_BYTE)).cast("int")
