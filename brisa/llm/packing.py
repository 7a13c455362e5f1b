"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

Only documents longer than a sequence are split, into full-length pieces and a remainder (Ding et al.,
2024). Pieces are placed longest first, each in the sequence with the least remaining capacity that
fits it and satisfies these constraints:

* Documents in the same duplicate cluster never share a sequence, since a model could copy one from
  the other.
* A sequence contains at most ``max_sources`` sources, and never a pair listed as conflicting.

Open sequences are indexed by remaining capacity, and each has one bitmap for its sources and one for
its clusters. The search starts at the smallest capacity that fits the piece and tries larger ones
until the bitmaps show no conflict. Pieces are hash-partitioned into blocks that are packed in
parallel, so a large source or cluster is spread across all blocks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from brisa.llm.corpus import (
    KEY_COLUMNS,
    WORD_PATTERN,
    key,
    let,
    number_duplicates,
    staged,
    get_shuffle_partitions,
    text_or_empty,
)
from brisa.schemas import BIGINT, build_schema

CAPACITY = 2_048
MAX_SOURCES = 4
BLOCK_PIECES = 4_096

SourceConflicts = Sequence[tuple[str | None, str | None]]


class _Piece(NamedTuple):
    """A piece's length and bitmaps of its source, conflicting sources and cluster (0 if it has no other members)."""

    length: int
    source: int
    rivals: int
    cluster: int


@dataclass(slots=True)
class _Bin:
    number: int
    room: int
    sources: int = 0
    clusters: int = 0


class _OpenBins:
    """Bins indexed by remaining capacity. Bit ``r`` of ``rooms`` is set while any bin has ``r`` tokens free."""

    def __init__(self, max_sources: int) -> None:
        self.max_sources, self.rooms = max_sources, 0
        self.with_room: dict[int, list[_Bin]] = defaultdict(list)

    def put(self, bin_: _Bin) -> None:
        self.with_room[bin_.room].append(bin_)
        self.rooms |= 1 << bin_.room

    def take_tightest(self, piece: _Piece) -> _Bin | None:
        """Remove and return the best-fit bin that satisfies the piece's constraints, or None if there is none."""
        free_capacity = piece.length
        while candidate_bits := self.rooms >> free_capacity:
            free_capacity += (candidate_bits & -candidate_bits).bit_length() - 1
            bins = self.with_room[free_capacity]
            for index, bin_ in enumerate(bins):
                has_conflict = (
                    bin_.clusters & piece.cluster or bin_.sources & piece.rivals
                )
                if (
                    not has_conflict
                    and (bin_.sources | piece.source).bit_count() <= self.max_sources
                ):
                    if len(bins) == 1:
                        self.rooms ^= 1 << free_capacity
                    return bins.pop(index)
            free_capacity += 1
        return None


def _pack_best_fit(
    pieces: Iterable[_Piece], capacity: int, max_sources: int
) -> Iterator[tuple[int, int] | None]:
    """Yield each piece's bin number and offset, or None for a zero-length piece."""
    bins, num_bins = _OpenBins(max_sources), 0
    for piece in pieces:
        if not piece.length:
            yield None
            continue
        bin_ = bins.take_tightest(piece)
        if bin_ is None:
            bin_ = _Bin(num_bins, capacity)
            num_bins = num_bins + 1
        yield bin_.number, capacity - bin_.room
        bin_.room -= piece.length
        bin_.sources |= piece.source
        bin_.clusters |= piece.cluster
        bins.put(bin_)


def _sort_for_packing(block: pa.Table) -> pa.Table:
    """Sort by descending length, with large clusters first because too few bins could fit them later."""
    tiebreakers = [
        (name, "ascending") for name in (*KEY_COLUMNS, "copy", "first_token")
    ]
    block = block.sort_by([("n_tokens", "descending"), *tiebreakers])
    cluster_sizes = Counter(clusters := block["cluster"].to_pylist())
    is_low_priority = [
        cluster is None or cluster_sizes[cluster] ** 2 <= len(block)
        for cluster in clusters
    ]
    return block.take(sorted(range(len(block)), key=is_low_priority.__getitem__))


def _encode_pieces(
    block: pa.Table, source_conflicts: SourceConflicts
) -> Iterator[_Piece]:
    """Encode rows as pieces. Bits are assigned per block, so bitmap width never exceeds the block's row count."""
    lengths, sources, clusters = (
        block[name].to_pylist() for name in ("n_tokens", "source", "cluster")
    )
    source_bits = {
        source: 1 << index for index, source in enumerate(dict.fromkeys(sources))
    }
    shared_clusters = (
        cluster
        for cluster, count in Counter(clusters).items()
        if count > 1 and cluster is not None
    )
    cluster_bits = {
        cluster: 1 << index for index, cluster in enumerate(shared_clusters)
    }
    conflict_bits = defaultdict(int)
    for source_a, source_b in source_conflicts:
        conflict_bits[source_a] |= source_bits.get(source_b, 0)
        conflict_bits[source_b] |= source_bits.get(source_a, 0)
    for length, source, cluster in zip(lengths, sources, clusters):
        yield _Piece(
            length,
            source_bits[source],
            conflict_bits[source],
            cluster_bits.get(cluster, 0),
        )


def _tokens_or_words(tokens: Column | None) -> Column:
    return (
        regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)
        if tokens is None
        else tokens
    )


def plan_packing(
    docs_df: DataFrame,
    capacity: int = CAPACITY,
    max_sources: int = MAX_SOURCES,
    source_conflicts: SourceConflicts = (),
    tokens: Column | None = None,
    cluster: Column | None = None,
    block_pieces: int = BLOCK_PIECES,
) -> DataFrame:
    """Return one row per piece, mapping ``n_tokens`` tokens from ``first_token`` to ``offset`` in ``sequence_id``.

    ``tokens`` is an array column that defaults to each document's words. ``cluster`` identifies duplicate
    documents, by default those with identical text; null means no cluster. A source that conflicts with
    itself is limited to one piece per sequence. Sequence ids are unique and deterministic, but not contiguous.

    Every token is placed exactly once. Duplicate rows are distinguished by ``copy``. A document with no tokens
    produces one row with a null sequence id. Null is treated as its own source, and other columns are ignored.
    """
    if min(capacity, max_sources) < 1:
        raise ValueError("a sequence must take at least one token and one source")
    size = (
        greatest(array_size(_tokens_or_words(tokens)), lit(0))
        .cast("bigint")
        .alias("size")
    )
    cluster = (xxhash64(text_or_empty()) if cluster is None else cluster).alias(
        "cluster"
    )
    doc_sizes_df = number_duplicates(
        docs_df.select(*key("source"), "doc_id", "source", cluster, size)
    )
    piece_starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(capacity))
    piece_length = least(col("size") - col("first_token"), lit(capacity))
    pieces_df = staged(
        doc_sizes_df.withColumn("first_token", explode(piece_starts)).withColumn(
            "n_tokens", piece_length
        )
    )

    def pack_block(group_key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block = _sort_for_packing(block.drop_columns("block"))
        base_id = group_key[0].as_py() << 32
        placements = list(
            _pack_best_fit(
                _encode_pieces(block, source_conflicts), capacity, max_sources
            )
        )
        sequence_ids = pa.array(
            [placement and base_id + placement[0] for placement in placements],
            pa.int64(),
        )
        offsets = pa.array(
            [placement and placement[1] for placement in placements], pa.int64()
        )
        return block.append_column("sequence_id", sequence_ids).append_column(
            "offset", offsets
        )

    block_id = pmod(
        xxhash64(*KEY_COLUMNS, "copy", "first_token"),
        lit(max(1, -(-pieces_df.count() // block_pieces))),
    )
    partitioned_df = pieces_df.withColumn("block", block_id).repartition(
        get_shuffle_partitions(pieces_df), "block"
    )
    return partitioned_df.groupBy("block").applyInArrow(
        pack_block, build_schema(pieces_df.schema, sequence_id=BIGINT, offset=BIGINT)
    )


def pack_sequences(
    docs_df: DataFrame,
    plan_df: DataFrame,
    capacity: int = CAPACITY,
    tokens: Column | None = None,
) -> DataFrame:
    """Build sequences from a :func:`plan_packing` plan, which must use the same ``capacity`` and ``tokens``.

    Returns one row per ``sequence_id`` with its ``tokens`` and the ``doc_ids`` and ``offsets`` of its pieces.
    """

    def split_tokens(doc_tokens: Column) -> Column:
        piece_starts = sequence(
            lit(0), greatest(F.size(doc_tokens) - 1, lit(0)), lit(capacity)
        )
        pieces = transform(
            piece_starts, lambda start: F.slice(doc_tokens, start + 1, capacity)
        )
        return arrays_zip(piece_starts, pieces)

    deduplicated_df = docs_df.select(
        *key("source"), let(_tokens_or_words(tokens), split_tokens).alias("parts")
    ).dropDuplicates(list(KEY_COLUMNS))
    assigned_df = plan_df.filter(col("sequence_id").isNotNull())
    joined_df = assigned_df.join(
        deduplicated_df.select(
            *KEY_COLUMNS, inline("parts").alias("first_token", "part")
        ),
        [*KEY_COLUMNS, "first_token"],
    )
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "part"))).alias(
        "pieces"
    )
    return (
        joined_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.part) AS tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
