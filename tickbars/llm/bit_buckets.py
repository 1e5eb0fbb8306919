"""Bucket 64-bit fingerprints so every near-duplicate pair shares a bucket (Manku et al., 2007).

Fingerprints within Hamming distance r match on at least two of r + 2 bit blocks, so each pair of
blocks defines a bucket key. Near-duplicates of one text can still produce an oversized bucket. If
the bits that vary within it are split into r + 1 blocks, near-duplicates match on at least one, so
the bucket is split again by each block. Every split leaves fewer varying bits, which bounds the
bucket size.
"""

import itertools
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    isnull,
    lit,
    when,
    xxhash64,
)

from tickbars.llm.salting import SaltedGroups
from tickbars.workspace import checkpoint

FINGERPRINT_BITS = 64


def build_candidate_buckets(
    distinct_fingerprints: DataFrame, max_distance: int, most_rows: int
) -> DataFrame:
    """Return ``fingerprint``, ``bucket`` and bucket size ``n_rows`` for multi-member buckets.

    A bucket larger than ``most_rows`` is split, unless its blocks would have no more possible
    values than there are blocks. For a distance of 2, such a bucket has at most 32 members.
    """
    if not 0 <= max_distance <= FINGERPRINT_BITS - 2:
        raise ValueError(f"max_distance must lie between 0 and {FINGERPRINT_BITS - 2}")
    fingerprint = col("fingerprint")
    varying_bits = col("varying")
    n_blocks = max_distance + 1
    is_splittable = bit_count(varying_bits) >= n_blocks * n_blocks.bit_length()
    should_split = (col("n_rows") > most_rows) & is_splittable

    root_bucket = distinct_fingerprints.withColumn("bucket", lit(0))
    members = _split_buckets(
        root_bucket, _long_array_literal(_block_pair_masks(max_distance + 2))
    )
    completed = []
    while True:
        bucket_stats = members.groupBy("bucket").agg(
            count("*").alias("n_rows"),
            bit_or(fingerprint).bitwiseXOR(bit_and(fingerprint)).alias("varying"),
        )
        masks = when(
            should_split, _split_bits_into_masks(varying_bits, n_blocks)
        ).alias("masks")
        candidate_buckets = bucket_stats.filter("n_rows > 1").select(
            "bucket", "n_rows", masks
        )
        buckets = SaltedGroups.of(candidate_buckets, ["bucket"], crowded=count("masks"))
        assignments = buckets.join_to(members, ["fingerprint"])
        if not buckets.measures["crowded"]:
            return reduce(DataFrame.union, completed, assignments).select(
                fingerprint, "bucket", "n_rows"
            )
        assignments = checkpoint(assignments)
        completed.append(assignments.filter(isnull("masks")))
        members = _split_buckets(assignments, col("masks"))


def _split_buckets(members: DataFrame, masks: Column) -> DataFrame:
    """Assign each member to one sub-bucket per mask, keyed by its masked fingerprint."""
    fingerprint = col("fingerprint")
    mask = col("mask")
    sub_bucket = xxhash64("bucket", mask, fingerprint.bitwiseAND(mask))
    return members.withColumn("mask", explode(masks)).select(
        fingerprint, sub_bucket.alias("bucket")
    )


def _block_pair_masks(n_blocks: int) -> list[int]:
    """Return a mask for every pair among ``n_blocks`` interleaved bit blocks."""
    blocks = [
        sum(1 << bit for bit in range(start, FINGERPRINT_BITS, n_blocks))
        for start in range(n_blocks)
    ]
    return [left | right for left, right in itertools.combinations(blocks, 2)]


def _split_bits_into_masks(bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits round-robin across ``n_blocks`` masks."""
    all_bits = _long_array_literal(
        [1 << position for position in range(FINGERPRINT_BITS)]
    )
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_block_mask(block_idx: int) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % n_blocks == block_idx)
        return aggregate(
            block_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return array(*map(build_block_mask, range(n_blocks)))


def _long_array_literal(unsigned_values: list[int]) -> Column:
    return lit(np.array(unsigned_values, np.uint64).view(np.int64))
