"""Near-duplicate detection with SimHash, using a byte-position inverted index and a count filter.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index has one posting list of fingerprints per (position, byte). A pair is counted once for each list
that contains both, and the Hamming distance is computed only for pairs that reach the minimum count.

A single posting list would hold 1/256 of the corpus, so the index is partitioned into *cells*: sets
of fingerprints that are equal under a bit mask. A pair's first two matching bytes are among its first
``d + 2``, so the initial masks are those two-byte combinations. An oversized cell, caused by a large
corpus or by many similar documents, is split again: its unmasked bits are divided into ``d + 1`` parts,
and a near-duplicate pair must match on at least one. No match is lost, and a task emits at most one
edge per fingerprint. Every join on a cell, group or fingerprint is salted for skewed keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, explode, lit, struct
from xxhash import xxh64_intdigest

from brisa.llm.arrays import (
    chunks,
    group_bounds,
    segment_ids,
    concat_ranges,
    runs,
    rebatch_by_group,
)
from brisa.llm.corpus import (
    KEY_COLUMNS,
    key,
    select_documents,
    union_all,
    staged,
    get_shuffle_partitions,
)
from brisa.operators.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
)
from brisa.operators.joins import salted_join
from brisa.operators.shapes import repartition_if_small

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CELL_ROWS = 1_024

_SEED = 42
_FINGERPRINT_BYTES = 8
_ROUTING_BYTES = 2
_HASHES_PER_BATCH = 2**16 - 1
_PAIRS_PER_BATCH = 1 << 19


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, num_hashes = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _HASHES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_hashes += len(batch)
    return np.packbits(2 * bit_counts > num_hashes).tobytes()


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint from the bits set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words is a single shingle. Null or blank text has fingerprint zero.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return compute_fingerprints(text.cast("binary"))


def _to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def _initial_masks(max_distance: int) -> list[int]:
    mask_bytes = min(_ROUTING_BYTES, _FINGERPRINT_BYTES - max_distance)
    position_sets = combinations(range(max_distance + mask_bytes), mask_bytes)
    return [
        _to_signed_int64(sum(0xFF << 8 * position for position in positions))
        for positions in position_sets
    ]


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    unmasked = [bit for bit in range(64) if not mask >> bit & 1]
    return [
        _to_signed_int64(mask | sum(1 << int(bit) for bit in part))
        for part in np.array_split(unmasked, max_distance + 1)
    ]


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Assign distinct fingerprints to bounded cells keyed by ``mask`` and ``bits``. Each matching pair shares a cell."""

    @arrow_udf("array<bigint>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refined = [
            _refine_mask(mask, max_distance) for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(refined, pa.list_(pa.int64())).take(encoded.indices)

    def apply_masks(df: DataFrame, masks: Column) -> DataFrame:
        masked = df.select("fingerprint", explode(masks).alias("mask"))
        return masked.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))

    # A cell with at most max_distance unmasked bits cannot be split, and does not need to be.
    is_oversized = col("count") > max(cell_rows, 2**max_distance)
    cell_keys, finalized = ["mask", "bits"], []
    members = apply_masks(
        fingerprints, lit(_initial_masks(max_distance)).cast("array<bigint>")
    )
    while not (
        oversized := staged(members.groupBy(*cell_keys).count().filter(is_oversized))
    ).isEmpty():
        finalized.append(
            salted_join(members, oversized, cell_keys, oversized, "left_anti")
        )
        to_split = salted_join(
            members,
            oversized.select(*cell_keys, refine_masks("mask").alias("finer")),
            cell_keys,
            oversized,
        )
        members = staged(apply_masks(to_split, col("finer")).distinct())
    return union_all([*finalized, members])


def _pairs_in_lists(list_ids: np.ndarray) -> np.ndarray:
    """Return all pairs of rows with the same posting list id, encoded as ``left * num_rows + right``."""
    order = list_ids.argsort(kind="stable")
    starts, lengths = runs(list_ids[order])
    positions = np.arange(len(order))
    pair_counts = (starts + lengths).repeat(lengths) - positions - 1
    return (
        order.repeat(pair_counts) * len(order)
        + order[concat_ranges(positions + 1, pair_counts)]
    )


def _find_cell_edges(
    fingerprints: np.ndarray, cell_ids: np.ndarray, mask: int, max_distance: int
) -> tuple[np.ndarray, ...]:
    """Find edges in cells that share a mask by applying the count filter, then verifying the Hamming distance."""
    min_matches = _FINGERPRINT_BYTES - max_distance
    matched = [
        position
        for position in range(_FINGERPRINT_BYTES)
        if mask >> 8 * position & 0xFF == 0xFF
    ][: min_matches - 1]
    indexed = [
        position for position in range(_FINGERPRINT_BYTES) if position not in matched
    ]
    pairs = np.concatenate(
        [
            _pairs_in_lists(cell_ids << 8 | fingerprints >> 8 * position & 0xFF)
            for position in indexed
        ]
    )
    pairs.sort()
    starts, match_counts = runs(pairs)
    candidates = pairs[starts[len(matched) + match_counts >= min_matches]]
    left, right = fingerprints[np.stack(np.divmod(candidates, len(fingerprints)))]
    within_distance = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    return contract_to_stars(left[within_distance], right[within_distance])


def _find_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["mask", "bits"], 1 << 22):
        edges = []
        for start, length in zip(*group_bounds(batch, ["mask"])):
            members = batch.slice(start, length)
            mask = members["mask"][0].as_py()
            fingerprints = members["fingerprint"].to_numpy()
            cell_starts, cell_sizes = group_bounds(members, ["bits"])
            for chunk in chunks(cell_sizes**2, _PAIRS_PER_BATCH):
                chunk_fingerprints = fingerprints[
                    concat_ranges(cell_starts[chunk], cell_sizes[chunk])
                ]
                edges.append(
                    _find_cell_edges(
                        chunk_fingerprints,
                        segment_ids(cell_sizes[chunk]),
                        mask,
                        max_distance,
                    )
                )
        yield pa.record_batch(
            list(contract_to_stars(*map(np.concatenate, zip(*edges)))), ["one", "other"]
        )


def cluster_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Add ``component``, the smallest ``fingerprint`` in each row's connected component. Fingerprints must be distinct."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            "max_distance must be from 0 to 7, so that linked fingerprints share a byte"
        )
    cells = _partition_into_cells(df.select("fingerprint"), max_distance, cell_rows)
    sorted_cells = cells.repartition(
        get_shuffle_partitions(df), "mask", "bits"
    ).sortWithinPartitions("mask", "bits")
    components = connected_components(
        sorted_cells.mapInArrow(
            partial(_find_edges, max_distance=max_distance), EDGE_SCHEMA
        )
    )
    joined = df.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and the ``first`` document and row ``count`` per distinct fingerprint."""
    texts = repartition_if_small(docs.select(*key(), "doc_id", "text"), "tie")
    fingerprinted = staged(
        texts.select(
            *KEY_COLUMNS,
            "doc_id",
            simhash(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    return fingerprinted, _aggregate_first_and_count(
        fingerprinted, "fingerprint", struct(*KEY_COLUMNS, "doc_id")
    )


def _aggregate_first_and_count(
    df: DataFrame, group_key: str, document: Column
) -> DataFrame:
    return staged(
        df.groupBy(group_key).agg(
            F.min(document).alias("first"), count("*").alias("count")
        )
    )


def _group_fingerprints(
    distinct: DataFrame, max_distance: int, cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return each fingerprint's ``component``, and the ``first`` document and fingerprint ``count`` per component."""
    clustered = cluster_fingerprints(distinct, max_distance, cell_rows)
    return clustered.select("fingerprint", "component"), _aggregate_first_and_count(
        clustered, "component", col("first")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are connected components, with an edge between fingerprints within Hamming distance
    ``max_distance``. Null and empty texts have fingerprint zero and are matched like any other. Duplicate
    rows are preserved, and ``component_id`` is null only if no member has an id. Other columns are ignored.
    ``cell_rows`` limits the work per task and does not affect the result.
    """
    fingerprinted, distinct = _fingerprint_documents(docs, shingle_words)
    clustered, groups = _group_fingerprints(distinct, max_distance, cell_rows)
    labelled = salted_join(
        clustered,
        groups.selectExpr("component", "first.doc_id AS component_id"),
        ["component"],
        groups,
    )
    return salted_join(fingerprinted, labelled, ["fingerprint"], distinct).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicate_groups` group, with all its columns."""
    _, distinct = _fingerprint_documents(docs, shingle_words)
    _, groups = _group_fingerprints(distinct, max_distance, cell_rows)
    return select_documents(docs, groups.select("first.*").withColumn("copies", lit(1)))
