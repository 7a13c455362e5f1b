"""Exact substring deduplication: remove long passages that occur earlier in the corpus, using suffix arrays.

A *window* is a substring of ``min_length`` bytes in a document. A suffix array of the whole corpus
would not fit in one task, so windows are partitioned into small buckets that keep equal ones together:

1. A window's *anchor* (minimizer) is the minimum hash of its fixed-length substrings. Adjacent
   windows usually share it, and a window whose anchor occurs nowhere else cannot be a duplicate.
2. An anchor's bucket id comes from one *stretch* (a fixed-size segment) of one document containing
   it. The anchors of copied text map to the same few stretches, so it is shuffled in long *passages*.
3. Identical passages are indexed once. A bucket that is still oversized, for example because many
   documents quote one line, is repartitioned with longer anchors and shorter stretches. In the final
   pass, a bucket's passages all come from a dozen distinct windows, which bounds its size.

Equal windows are adjacent in a bucket's suffix array, and all but the earliest are duplicates.
Anchors are only used for routing: a hash collision adds work but cannot change the result. Joins on
anchors and buckets are salted for skewed keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    lit,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from brisa.llm.arrays import (
    byte_lengths,
    chunks,
    group_bounds,
    concatenated_bytes,
    mix64,
    segment_ids,
    concat_ranges,
    runs,
    start_offsets,
    segment_bounds,
    rebatch_by_group,
)
from brisa.llm.corpus import (
    KEY_COLUMNS,
    key,
    let,
    union_all,
    staged,
    get_shuffle_partitions,
    unique_column_name,
    join_annotations,
)
from brisa.llm.suffix_array import build_suffix_arrays
from brisa.operators.joins import salted_join
from brisa.operators.shapes import repartition_if_small

MIN_LENGTH = 100

# A bucket is repartitioned if its distinct passages total more than this many window lengths.
_WINDOWS_PER_BUCKET = 128
_HASH_BATCH_SIZE = 1 << 15
_BYTES_PER_BATCH = 1 << 20

_POSITION_COLUMNS = [*KEY_COLUMNS, "start"]
_ANCHOR_SCHEMA = (
    "id bigint, tie bigint, start bigint, first bigint, windows bigint, anchor bigint"
)
_PASSAGE_SCHEMA = "id bigint, tie bigint, start bigint, bucket bigint, bytes binary"
_RANGE_SCHEMA = "id bigint, tie bigint, start bigint, end bigint"


class _RoutingConfig(NamedTuple):
    """Sizes for one bucketing pass: ``window`` and ``anchor`` substring in bytes, ``stretch`` in windows."""

    window: int
    anchor: int
    stretch: int


def _routing_configs(window: int) -> list[_RoutingConfig]:
    return [
        _RoutingConfig(window, max(1, window * 8 // 25), 5 * window),
        _RoutingConfig(window, window - window // 8, 1 + window // 2),
        _RoutingConfig(window, window, 12),
    ]


def _sliding_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position, doubling the hashed width at each step."""
    width = 8 if length >= 8 else 1
    hashes = mix64(
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
            np.uint64
        )
    )
    while step := min(width, length - width):
        hashes = mix64(hashes[:-step] * np.uint64(2 * width + 1) + hashes[step:])
        width = width + step
    return hashes


def _sliding_min(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``length`` values."""
    width = 1
    while step := min(width, length - width):
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _find_anchor_changes(
    data: np.ndarray, routing: _RoutingConfig
) -> tuple[np.ndarray, ...]:
    """Return the offsets where the anchor changes, the new anchors, and the offsets of windows starting with their anchor."""
    batch_results = []
    for offset in range(0, len(data) - routing.window + 1, _HASH_BATCH_SIZE):
        hashes = _sliding_hashes(
            data[offset : offset + _HASH_BATCH_SIZE + routing.window - 1],
            routing.anchor,
        )
        min_hashes = _sliding_min(hashes, routing.window - routing.anchor + 1)
        run_starts, _ = runs(min_hashes)
        batch_results.append(
            (
                offset + run_starts,
                min_hashes[run_starts],
                offset + np.flatnonzero(min_hashes == hashes[: len(min_hashes)]),
            )
        )
    change_offsets, anchors, leading_offsets = map(np.concatenate, zip(*batch_results))
    merged_run_starts, _ = runs(anchors)
    return (
        change_offsets[merged_run_starts],
        anchors[merged_run_starts],
        leading_offsets,
    )


def _find_anchor_runs(texts: pa.RecordBatch, routing: _RoutingConfig) -> pa.RecordBatch:
    """Return each run of windows sharing an anchor. Texts are hashed as one buffer, then split by row.

    If a run continues after its anchor's substring leaves the window, that substring occurs again,
    as in periodic text. Such a run is emitted twice, since its windows may duplicate each other.
    """
    data = concatenated_bytes(texts["bytes"])
    lengths = byte_lengths(texts["bytes"])
    (change_offsets, anchors, leading_offsets), text_starts = _find_anchor_changes(
        data, routing
    ), start_offsets(lengths)
    run_starts = np.sort(np.append(change_offsets, text_starts))
    row_indices = text_starts.searchsorted(run_starts, "right") - 1
    window_counts = (
        np.minimum(
            np.append(run_starts[1:], len(data)),
            (text_starts + lengths - routing.window + 1)[row_indices],
        )
        - run_starts
    )
    emit_counts = (window_counts > 0) * (
        1
        + (
            leading_offsets.searchsorted(run_starts)
            < leading_offsets.searchsorted(run_starts + window_counts - 1)
        )
    )
    run_starts, row_indices, window_counts = (
        column.repeat(emit_counts)
        for column in (run_starts, row_indices, window_counts)
    )
    run_columns = [
        run_starts - text_starts[row_indices],
        window_counts,
        anchors[change_offsets.searchsorted(run_starts, "right") - 1].view(np.int64),
    ]
    return pa.record_batch(
        texts.select(_POSITION_COLUMNS).take(row_indices).columns + run_columns,
        [*_POSITION_COLUMNS, "first", "windows", "anchor"],
    )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], routing: _RoutingConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(byte_lengths(batch["bytes"]), _BYTES_PER_BATCH):
            yield _find_anchor_runs(batch[chunk], routing)


def _build_passages(
    batches: Iterator[pa.RecordBatch], routing: _RoutingConfig
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent window runs in the same bucket into passages of at most two stretches."""
    max_windows = 2 * routing.stretch
    for batch in batches:
        row_indices, flat_runs = (
            segment_ids(batch["runs"].value_lengths().to_numpy()),
            batch["runs"].flatten(),
        )
        offsets, window_counts, buckets = (
            flat_runs.field(name).to_numpy() for name in ("first", "windows", "bucket")
        )
        first_runs, _ = segment_bounds(
            (np.diff(row_indices) != 0)
            | (buckets[1:] != buckets[:-1])
            | (np.diff(offsets) != window_counts[:-1])
        )
        window_counts = np.add.reduceat(window_counts, first_runs)
        passage_counts = -(-window_counts // max_windows)
        first_runs = first_runs.repeat(passage_counts)
        split_offsets = (
            concat_ranges(np.zeros_like(passage_counts), passage_counts) * max_windows
        )
        row_indices = row_indices[first_runs]
        offsets = offsets[first_runs] + split_offsets
        lengths = (
            np.minimum(
                window_counts.repeat(passage_counts) - split_offsets, max_windows
            )
            + routing.window
            - 1
        )

        # PyArrow never releases a memoryview that it has converted, so the slices must be copies.
        data, buffer_offsets = (
            concatenated_bytes(batch["bytes"]).tobytes(),
            start_offsets(byte_lengths(batch["bytes"]))[row_indices] + offsets,
        )
        starts = batch["start"].to_numpy()[row_indices] + offsets
        for chunk in chunks(lengths, _BYTES_PER_BATCH):
            texts = [
                data[start : start + length]
                for start, length in zip(
                    buffer_offsets[chunk].tolist(), lengths[chunk].tolist()
                )
            ]
            passage_columns = [
                starts[chunk],
                buckets[first_runs[chunk]],
                pa.array(texts, "binary"),
            ]
            yield pa.record_batch(
                batch.select(KEY_COLUMNS).take(row_indices[chunk]).columns
                + passage_columns,
                [*_POSITION_COLUMNS, "bucket", "bytes"],
            )


def _shared_passages(texts: DataFrame, routing: _RoutingConfig) -> DataFrame:
    """Return the passages of ``texts`` whose windows may occur elsewhere, each with its ``bucket``."""
    anchors_df = staged(
        texts.mapInArrow(partial(_extract_anchors, routing=routing), _ANCHOR_SCHEMA)
    )
    stretch_hash = xxhash64(expr(f"(start + first) DIV {routing.stretch}"))
    # The high bits depend only on the document, so anchors that always co-occur select the same document.
    candidate_bucket = xxhash64(*KEY_COLUMNS).bitwiseXOR(
        shiftrightunsigned(stretch_hash, 32)
    )
    anchor_counts_df = anchors_df.groupBy("anchor").agg(
        F.min(candidate_bucket).alias("bucket"), count("*").alias("count")
    )
    recurring_df = staged(anchor_counts_df.filter(col("count") > 1))
    shared_runs_df = salted_join(
        anchors_df, recurring_df.drop("count"), ["anchor"], recurring_df
    )
    sorted_runs = sort_array(collect_set(struct("first", "windows", "bucket")))
    annotated_df = texts.join(
        staged(
            shared_runs_df.groupBy(*_POSITION_COLUMNS).agg(sorted_runs.alias("runs"))
        ),
        _POSITION_COLUMNS,
    )
    return staged(
        annotated_df.mapInArrow(
            partial(_build_passages, routing=routing), _PASSAGE_SCHEMA
        )
    )


def _find_duplicate_windows(passages: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the byte ranges of windows that occur earlier in their bucket. Passages must be in corpus order."""
    data = concatenated_bytes(passages["bytes"])
    lengths = byte_lengths(passages["bytes"])
    passage_starts = start_offsets(lengths)
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[concat_ranges(passage_starts, lengths - window + 1)] = True
    suffix_array = build_suffix_arrays(
        data, np.add.reduceat(lengths, group_bounds(passages, ["bucket"])[0])
    )
    suffix_array = suffix_array[is_duplicate[suffix_array]]

    windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=1)
    chunk_size = max(1, _BYTES_PER_BATCH // window)
    sorted_chunks = (
        windows[suffix_array[offset : offset + chunk_size + 1]]
        for offset in range(0, len(suffix_array), chunk_size)
    )
    group_starts, _ = segment_bounds(
        np.concatenate([chunk[1:] != chunk[:-1] for chunk in sorted_chunks])
    )
    is_duplicate[np.minimum.reduceat(suffix_array, group_starts)] = False

    duplicate_offsets = np.flatnonzero(is_duplicate)
    row_indices = passage_starts.searchsorted(duplicate_offsets, "right") - 1
    run_starts, run_lengths = runs(
        duplicate_offsets + row_indices - np.arange(len(duplicate_offsets))
    )
    row_indices = row_indices[run_starts]
    range_starts = (
        passages["start"].to_numpy()[row_indices]
        + duplicate_offsets[run_starts]
        - passage_starts[row_indices]
    )
    range_columns = [range_starts, range_starts + run_lengths + window - 1]
    return pa.record_batch(
        passages.select(KEY_COLUMNS).take(row_indices).columns + range_columns,
        [*_POSITION_COLUMNS, "end"],
    )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for passages in rebatch_by_group(batches, ["bucket"], 8 * _BYTES_PER_BATCH):
        bucket_starts, passage_counts = group_bounds(passages, ["bucket"])
        bucket_sizes = np.add.reduceat(byte_lengths(passages["bytes"]), bucket_starts)
        # Buckets processed together take as many steps as the largest one, so batch them by similar size.
        size_order = bucket_sizes.argsort()
        for chunk in chunks(bucket_sizes[size_order], _BYTES_PER_BATCH):
            yield _find_duplicate_windows(
                passages.take(
                    concat_ranges(
                        bucket_starts[size_order[chunk]],
                        passage_counts[size_order[chunk]],
                    )
                ),
                window,
            )


def _find_repeated_ranges(docs: DataFrame, window: int) -> DataFrame:
    """Return byte ranges ``[start, end)`` whose windows are all duplicates. No window is in two ranges."""
    texts_df = docs.select(
        *key(),
        lit(0).cast("bigint").alias("start"),
        col("text").cast("binary").alias("bytes"),
    )
    texts_df = repartition_if_small(texts_df.filter(F.length("bytes") >= window), "tie")
    duplicate_dfs = []
    bucket_dfs = []
    routings = _routing_configs(window)
    while routings:
        passages_df = _shared_passages(texts_df, routings.pop(0))
        earliest_df = passages_df.groupBy("bucket", "bytes").agg(
            F.min(struct(*_POSITION_COLUMNS)).alias("place")
        )
        distinct_df = staged(earliest_df.select("place.*", "bucket", "bytes"))
        ranges_df = passages_df.select(
            *_POSITION_COLUMNS, (col("start") + F.length("bytes")).alias("end")
        )
        duplicate_dfs.append(
            ranges_df.join(distinct_df, _POSITION_COLUMNS, "left_anti")
        )

        sizes_df = distinct_df.groupBy("bucket").agg(
            F.sum(F.length("bytes")).alias("size"), count("*").alias("count")
        )
        if (
            not routings
            or (
                oversized_df := staged(
                    sizes_df.filter(col("size") > _WINDOWS_PER_BUCKET * window)
                )
            ).isEmpty()
        ):
            bucket_dfs.append(distinct_df)
            break
        bucket_dfs.append(
            salted_join(
                distinct_df, oversized_df, ["bucket"], oversized_df, "left_anti"
            )
        )
        texts_df = salted_join(
            distinct_df, oversized_df, ["bucket"], oversized_df, "left_semi"
        ).drop("bucket")

    rekeyed_dfs = [
        df.withColumn("bucket", xxhash64("bucket", lit(i)))
        for i, df in enumerate(bucket_dfs)
    ]
    sorted_df = (
        union_all(rekeyed_dfs)
        .repartition(get_shuffle_partitions(docs), "bucket")
        .sortWithinPartitions("bucket", *_POSITION_COLUMNS)
    )
    return union_all(
        [
            *duplicate_dfs,
            sorted_df.mapInArrow(
                partial(_search_buckets, window=window), _RANGE_SCHEMA
            ),
        ]
    )


def _merge_ranges(ranges_in_order: Column) -> Column:
    """Merge adjacent or overlapping ranges. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    first_ranges = F.filter(
        ranges_in_order, lambda span, i: has_gap(get(ranges_in_order, i - 1), span)
    )
    last_ranges = F.filter(
        ranges_in_order, lambda span, i: has_gap(span, get(ranges_in_order, i + 1))
    )
    return zip_with(
        first_ranges,
        last_ranges,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def with_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, name: str = "spans"
) -> DataFrame:
    """Add column ``name`` with the maximal spans covered by ``min_length``-byte substrings that also occur earlier.

    Spans are zero-based ``[start, end)`` byte ranges in the UTF-8 text. Earlier means in a document
    with a smaller id, or at a lower offset in the same one. Substrings may overlap, never cross
    documents, and are matched against the original input. Null and short texts have no spans, and
    duplicate rows are not matched against each other. See :mod:`brisa.llm` for the handling of null
    ids, duplicate ids and other columns.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    sorted_ranges = sort_array(collect_set(struct("start", "end")))
    spans_df = (
        _find_repeated_ranges(docs, min_length)
        .groupBy(*KEY_COLUMNS)
        .agg(let(sorted_ranges, _merge_ranges).alias(name))
    )
    return join_annotations(docs, staged(spans_df)).withColumn(
        name, coalesce(name, array())
    )


def _concat_outside_spans(
    spans_col: str, kind: str, concat_fn: Callable[[list[bytes]], bytes | str]
) -> Column:
    """Concatenate the parts of a text outside its spans. Texts without spans stay in the JVM."""

    def remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes | str:
        boundaries = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        return concat_fn(
            [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
        )

    @arrow_udf(kind)
    def remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [text and remove_spans(text, spans) for text, spans in pairs], kind
        )

    affected_text = when(size(spans_col) > 0, col("text").cast("binary"))
    return coalesce(
        remove_spans_batch(affected_text, spans_col), col("text").cast(kind)
    )


def bytes_outside_spans(spans: str = "spans") -> Column:
    """Return exactly the bytes outside the spans added by :func:`with_repeated_spans`, or null for null text."""
    return _concat_outside_spans(spans, "binary", b"".join)


def remove_repeated_spans(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by :func:`with_repeated_spans` from each ``text``, preserving all rows and columns.

    A character split by a span boundary is also removed, so texts remain valid UTF-8. Texts may
    become empty, and nulls are preserved.
    """
    spans_col = unique_column_name(docs.columns, "spans")
    deduplicated_text = _concat_outside_spans(
        spans_col,
        "string",
        lambda parts: "".join(part.decode(errors="ignore") for part in parts),
    )
    return (
        with_repeated_spans(docs, min_length, spans_col)
        .withColumn("text", deduplicated_text)
        .drop(spans_col)
    )
