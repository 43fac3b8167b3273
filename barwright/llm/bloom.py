"""Exact set membership as a column expression, using a Bloom filter cascade built only with DataFrame functions.

Based on Larisch et al., "CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers", 2017.
"""

import math
import struct
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.lookups import LookupTable

# A false positive rate of 1/2 would minimize the cascade size; this uses a few more bits but a quarter of the passes.
INNER_LEVEL_ERROR_RATE = 1 / 16

# Spark can only read a byte of a binary value as a number via its ASCII code, which leaves 7 usable bits.
_BITS_PER_BYTE = 7

# Each level costs a few Spark jobs, so the last levels, which hold very few keys, are deliberately oversized.
_MIN_WORDS = 4


def _bit_position(
    key: Column, seed: int, probe: Column, num_bytes: int
) -> tuple[Column, Column]:
    hashed = F.xxhash64(F.lit(seed), probe, key)
    return F.pmod(F.shiftright(hashed, 16), F.lit(num_bytes)).cast("int"), F.pmod(
        hashed, F.lit(_BITS_PER_BYTE)
    ).cast("int")


def _probe_indices(num_probes: int) -> Column:
    return F.sequence(F.lit(1), F.lit(num_probes))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter whose ``bits`` are collected to the driver and embedded in the query plan.

    Each halving of the false positive rate costs under two bits per key.
    """

    seed: int
    probes: int
    bits: bytes

    @classmethod
    def of(cls, keys: DataFrame, num_keys: int, error_rate: float, seed: int) -> Self:
        """Build a filter from the ``num_keys`` values in the ``key`` column."""
        num_probes = math.ceil(-math.log2(error_rate))
        words = [0] * max(
            math.ceil(num_keys * num_probes / math.log(2) / (8 * _BITS_PER_BYTE)),
            _MIN_WORDS,
        )
        key_probes = keys.select(
            "key", F.explode(_probe_indices(num_probes)).alias("probe")
        )
        byte, bit = _bit_position(F.col("key"), seed, F.col("probe"), 8 * len(words))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), byte % 8 * 8 + bit)
        for word_index, word in (
            key_probes.groupBy(F.shiftright(byte, 3)).agg(F.bit_or(mask)).collect()
        ):
            words[word_index] = word
        return cls(seed, num_probes, struct.pack(f"<{len(words)}q", *words))

    def might_contain(self, key: Column) -> Column:
        def is_bit_set(probe: Column) -> Column:
            byte, bit = _bit_position(key, self.seed, probe, len(self.bits))
            return (
                F.bit_get(
                    F.ascii(F.substring(F.lit(self.bits), byte + 1, 1).cast("string")),
                    bit,
                )
                == 1
            )

        return F.forall(_probe_indices(self.probes), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A cascade whose first level holds the member keys and each later level the previous level's false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls, members: DataFrame, universe: DataFrame, universe_size: int | None = None
    ) -> Self:
        """Build a cascade that separates the ``key`` values of ``members`` from all other keys in ``universe``.

        Both inputs may contain duplicates. The first level admits about as many false positives as there are members,
        so its size is linear in the members and only logarithmic in the universe, and only those few keys are ever
        shuffled or stored. An approximate ``universe_size`` skips the counting pass and cannot affect correctness.
        """
        key = F.col("key")
        member_lookup = LookupTable(members.select("key").dropna().distinct())
        member_keys = member_lookup.table
        num_members = member_lookup.size
        if not num_members:
            return cls(())
        cardinality = (
            universe_size or universe.agg(F.approx_count_distinct("key")).first()[0]
        )
        levels = [
            BloomFilter.of(
                member_keys,
                num_members,
                num_members / max(cardinality, 2 * num_members),
                seed=0,
            )
        ]

        candidates = universe.dropna(subset="key").filter(levels[0].might_contain(key))
        flagged = candidates.select("key", F.lit(False).alias("listed")).union(
            member_keys.select("key", F.lit(True))
        )
        non_members = (
            flagged.groupBy("key")
            .agg(F.bool_or("listed").alias("listed"))
            .filter(~F.col("listed"))
        )
        false_positives = LookupTable(non_members.select("key"))
        excluded = member_lookup
        while false_positives.size:
            levels.append(
                BloomFilter.of(
                    false_positives.table,
                    false_positives.size,
                    INNER_LEVEL_ERROR_RATE,
                    seed=len(levels),
                )
            )
            false_positives, excluded = (
                LookupTable(excluded.table.filter(levels[-1].might_contain(key))),
                false_positives,
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Check whether ``key`` is a member; exact for all member keys and all keys in the universe."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member
