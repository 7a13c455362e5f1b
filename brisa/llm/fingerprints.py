"""Compact MinHash text fingerprints, computed using only Spark built-in functions.

Each shingle is hashed once, the high bits of the hash select a bin, and each bin keeps its minimum hash
(one-permutation hashing, Li et al., 2012). An empty bin follows its own random probe sequence,
identical for all texts, and takes the value of the first non-empty bin (optimal densification,
Shrivastava, 2017). Only a few low bits of each bin are stored, and :meth:`MinHash.likeness` corrects for the
resulting random collisions (b-bit minwise hashing, Li and König, 2010).
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from hashlib import blake2b

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    coalesce,
    col,
    concat,
    from_json,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from brisa.llm.corpus import WORD_PATTERN, let

_HASH_BITS = 62
_QUICK_PROBES = 6


@dataclass(frozen=True)
class MinHash:
    """MinHash scheme with ``bins`` bins of ``bits`` bits each, over shingles of ``shingle_words`` lowercase words."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill whole 64-bit words"
            )

    def _shingle_hashes(self, words: Column) -> Column:
        """Hash each shingle. Text that is empty or shorter than a shingle counts as a single shingle."""
        starts = sequence(
            lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
        )
        return transform(
            starts,
            lambda pos: shiftrightunsigned(
                xxhash64(F.slice(words, pos, self.shingle_words)), 64 - _HASH_BITS
            ),
        )

    def _least_per_bin(self, hashes: Column) -> Column:
        """Return the minimum hash in each bin, or null for an empty bin.

        Each bin's maximum possible value is sorted in with the hashes as a sentinel, so every bin has a first element.
        """
        shift = _HASH_BITS - self.bins.bit_length() + 1
        low_mask = (1 << shift) - 1
        sentinels = sequence(lit(low_mask), lit((1 << _HASH_BITS) - 1), lit(1 << shift))

        def first_per_bin(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes,
                lambda value, i: (i == 0)
                | (value.bitwiseXOR(get(sorted_hashes, i - 1)) > low_mask),
            )

        min_hashes = let(sort_array(concat(hashes, sentinels)), first_per_bin)
        return transform(
            min_hashes,
            lambda value: when(value.bitwiseAND(low_mask) != low_mask, value),
        )

    def probes(self) -> list[list[int]]:
        """Return each bin's probe sequence: the bin itself, then all others ordered by a hash of the bin pair."""

        def probe_key(source: int, target: int) -> bytes:
            return (
                b""
                if source == target
                else blake2b(f"{source} {target}".encode(), digest_size=8).digest()
            )

        return [
            sorted(range(self.bins), key=lambda target: probe_key(source, target))
            for source in range(self.bins)
        ]

    def _densified(self, min_hashes: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its probe sequence.

        The value is rehashed with the bin index, otherwise bins that share a donor would have correlated collisions.
        """

        def fill_bin(probes: Column, bin_index: Column) -> Column:
            quick_values = (
                get(min_hashes, get(probes, attempt))
                for attempt in range(1, _QUICK_PROBES + 1)
            )
            donor_bin = get(
                F.filter(probes, lambda probe: get(min_hashes, probe).isNotNull()), 0
            )
            return coalesce(
                get(min_hashes, bin_index),
                xxhash64(
                    coalesce(*quick_values, get(min_hashes, donor_bin)), bin_index
                ),
            )

        return transform(
            from_json(lit(json.dumps(self.probes())), "array<array<int>>"), fill_bin
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits

        def append_bits(word: Column, value: Column) -> Column:
            return shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        starts = sequence(lit(1), lit(self.bins), lit(bins_per_word))
        zero = lit(0).cast("bigint")
        return transform(
            starts,
            lambda pos: aggregate(
                F.slice(values, pos, bins_per_word), zero, append_bits
            ),
        )

    def fingerprint(self, text: Column) -> Column:
        """Return a deterministic fingerprint of the full text, packed into 64-bit words. Null is treated as empty."""
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
        return let(
            let(self._least_per_bin(let(words, self._shingle_hashes)), self._densified),
            self._packed,
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints."""
        lsb_mask = sum(1 << shift for shift in range(0, 64, self.bits))

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            diff_bits = left_word.bitwiseXOR(right_word)
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    shiftrightunsigned(diff_bits, 1 << step)
                )
            return bit_count(diff_bits.bitwiseAND((lsb_mask + 2**63) % 2**64 - 2**63))

        mismatches = aggregate(
            zip_with(left, right, count_mismatches),
            lit(0),
            lambda acc, count: acc + count,
        )
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))


def as_hex(fingerprint: Column) -> Column:
    """Format a packed fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def with_fingerprints(
    docs: DataFrame, scheme: MinHash = MinHash(), name: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of each row's ``text`` as column ``name``, without dropping or shuffling rows."""
    return docs.withColumn(name, scheme.fingerprint(col("text")))
