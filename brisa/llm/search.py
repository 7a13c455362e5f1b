"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes the documents that it reads, in shards of bounded size, so no text is shuffled.
The document count, mean document length and each term's document frequency are aggregated over all
shards. Every shard scores with those global statistics, so merging the per-shard top-k results
(:mod:`brisa.llm.wand`) gives the exact global top-k.

A query's score for a document is the sum, over the query's distinct terms, of::

    ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    make_valid_utf8,
    nullif,
    row_number,
    size,
)

from brisa.llm.arrays import byte_lengths, chunks
from brisa.llm.corpus import KEY_COLUMNS, NULL_ID_SENTINEL, key, union_all, staged
from brisa.llm.terms import count_terms
from brisa.llm.wand import TopKResults, WeightedLists, Shard
from brisa.operators.sequences import add_running_total
from brisa.operators.shapes import repartition_if_small

TOP_K = 10
K1, B = 1.2, 0.75
SHARD_BYTES = 12 << 20
QUERY_BLOCK_TERMS = 4_000_000

# Per-document overhead counted towards shard size. This bounds the number of documents in a shard.
_BYTES_PER_DOCUMENT = 1_024
# Batch size for looking up and weighting a block's query terms in a shard.
_TERMS_AT_ONCE = 500_000
# Parquet is written and read in whole row groups, and by default a task's shards would all share one.
# Dictionaries would hold extra copies of the postings, and statistics retain theirs until the file is closed.
_ONE_SHARD_PER_ROW_GROUP = {
    "parquet.block.row.count.limit": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
_SHARD_SCHEMA = "ids array<bigint>, lengths array<bigint>, terms array<string>, holders array<bigint>, postings binary"
_HIT_SCHEMA = "id bigint, tie bigint, found bigint, score double"


def _build_index_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build a shard as a single row. Its postings store all document indices, followed by their term frequencies."""
    vocabulary, row_indices, term_ids, term_freqs = count_terms(docs["text"])
    doc_freqs = np.bincount(term_ids)
    doc_lengths = np.bincount(row_indices, term_freqs, len(docs)).astype(np.int64)
    # Block-max bounds are tighter if adjacent documents are similar, so sort by most common term and by length.
    max_doc_freqs = np.zeros(len(docs), np.int64)
    np.maximum.at(max_doc_freqs, row_indices, doc_freqs[term_ids])
    doc_order = np.lexsort((-doc_lengths, -max_doc_freqs))
    doc_indices = doc_order.argsort()[row_indices]
    posting_order = (term_ids * len(docs) + doc_indices).argsort()
    postings = (
        np.stack([doc_indices, term_freqs]).astype(np.int32)[:, posting_order].tobytes()
    )
    arrays = {
        "ids": docs["id"].take(doc_order),
        "lengths": doc_lengths[doc_order],
        "terms": vocabulary,
        "holders": doc_freqs,
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.record_batch(list_columns | {"postings": [postings]})


@dataclass(frozen=True)
class Index:
    """An inverted index: its ``shards``, each ``term`` with its document frequency (``holders``), and corpus statistics."""

    shards: DataFrame
    vocabulary: DataFrame
    documents: int
    mean_length: float


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Index:
    """Index the terms (:mod:`brisa.llm.terms`) of every row's full text.

    Every row counts as a document, including duplicates. Documents with null or empty text never match.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            *full_chunks, last_chunk = chunks(
                byte_lengths(rows["text"]) + _BYTES_PER_DOCUMENT, shard_bytes
            )
            yield from (_build_index_shard(rows[chunk]) for chunk in full_chunks)
            pending = [rows[last_chunk]]
        yield from map(_build_index_shard, pending)
        # The worker later runs the search in NumPy, which cannot reuse memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()

    texts_df = repartition_if_small(
        docs.select(*key(), make_valid_utf8("text").alias("text")), "tie"
    )
    shards_df = staged(
        texts_df.drop("tie").mapInArrow(index_partition, _SHARD_SCHEMA),
        _ONE_SHARD_PER_ROW_GROUP,
    )
    doc_freqs_df = shards_df.select(inline(arrays_zip("terms", "holders")))
    vocabulary_df = staged(
        doc_freqs_df.groupBy(col("terms").alias("term")).agg(
            F.sum("holders").alias("holders")
        )
    )
    num_docs, total_length = (
        shards_df.select(explode("lengths").alias("length"))
        .agg(count("*"), F.sum("length"))
        .first()
    )
    return Index(
        shards_df,
        vocabulary_df,
        num_docs,
        total_length / num_docs if total_length else 1.0,
    )


def _distinct_terms(text: str) -> Column:
    @arrow_udf("array<string>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        term_arrays = []
        for chunk in chunks(byte_lengths(texts), SHARD_BYTES):
            counts = count_terms(texts[chunk])
            offsets = counts.texts.searchsorted(
                np.arange(len(texts[chunk]) + 1)
            ).astype(np.int32)
            term_arrays.append(
                pa.ListArray.from_arrays(offsets, counts.vocabulary.take(counts.terms))
            )
        return pa.concat_arrays(term_arrays)

    return extract_terms(make_valid_utf8(text))


def _collect_query_block(
    index: Index, block: DataFrame
) -> tuple[pa.Table, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Collect a query block to the driver as keys, vocabulary, IDF weights, query lengths and term ids."""
    queries = block.select(*KEY_COLUMNS, "terms").toArrow()
    query_terms_df = block.select(explode("terms").alias("term")).distinct()
    term_stats = (
        query_terms_df.join(index.vocabulary, "term", "left")
        .fillna(0, "holders")
        .toArrow()
    )
    vocabulary = term_stats["term"].combine_chunks()
    doc_freqs = term_stats["holders"].to_numpy()
    idf = np.log1p((index.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
    term_ids = pc.index_in(pc.list_flatten(queries["terms"]), vocabulary).to_numpy()
    return (
        queries.select(KEY_COLUMNS),
        vocabulary,
        idf,
        pc.list_value_length(queries["terms"]).to_numpy(),
        term_ids,
    )


def _top_k_per_task(
    index: Index, block: DataFrame, k: int, k1: float, b: float
) -> DataFrame:
    """Search all shards for one block of queries. Thresholds carry over from shard to shard within a task."""
    sc = block.sparkSession.sparkContext
    mean_length = index.mean_length
    broadcast_queries = sc.broadcast(_collect_query_block(index, block))

    def load_shard(row: pa.RecordBatch) -> Shard:
        doc_ids, doc_lengths, doc_freqs = (
            row[name].flatten().to_numpy() for name in ("ids", "lengths", "holders")
        )
        doc_indices, term_freqs = np.frombuffer(
            row["postings"][0].as_buffer(), np.int32
        ).reshape(2, -1)
        impacts = (
            term_freqs
            * (k1 + 1)
            / (term_freqs + (k1 * (1 - b + b * doc_lengths / mean_length))[doc_indices])
        )
        # Append an empty posting list for terms that are missing from the shard.
        return Shard(
            doc_ids, WeightedLists(np.append(doc_freqs, 0), doc_indices, impacts)
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_keys, vocabulary, idf, query_lengths, term_ids = broadcast_queries.value
        top_k = TopKResults(len(query_keys), k)
        query_offsets = np.append(0, query_lengths.cumsum())

        def search_shard(shard: Shard, shard_terms: pa.Array) -> None:
            shard_term_ids = (
                pc.index_in(vocabulary, shard_terms).fill_null(-1).to_numpy()
            )
            for chunk in chunks(query_lengths, _TERMS_AT_ONCE):
                chunk_term_ids = term_ids[
                    query_offsets[chunk.start] : query_offsets[chunk.stop]
                ]
                shard.search(
                    WeightedLists(
                        query_lengths[chunk],
                        shard_term_ids.take(chunk_term_ids),
                        idf.take(chunk_term_ids),
                    ),
                    top_k,
                    chunk.start,
                )

        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            search_shard(load_shard(row), row["terms"].flatten())
        is_hit = top_k.scores > 0
        hit_columns = [pa.array(top_k.ids[is_hit]), pa.array(top_k.scores[is_hit])]
        yield from pa.table(
            query_keys.take(is_hit.nonzero()[0]).columns + hit_columns,
            [*KEY_COLUMNS, "found", "score"],
        ).to_batches()

    try:
        return staged(
            index.shards.coalesce(2 * sc.defaultParallelism).mapInArrow(
                search_partition, _HIT_SCHEMA
            )
        )
    finally:
        broadcast_queries.destroy()


def search_top_k(
    index: Index,
    queries: DataFrame,
    k: int = TOP_K,
    k1: float = K1,
    b: float = B,
    block_terms: int = QUERY_BLOCK_TERMS,
) -> DataFrame:
    """Return the top ``k`` documents per query (``doc_id``, ``text``) as ``query_id``, ``rank``, ``doc_id``, ``score``.

    Scores have six decimal places, and ties are broken by ascending id, nulls last. Only documents
    that share a term with the query match, so a null or empty query returns no rows. Queries are
    deduplicated, and other columns are ignored.

    Queries are broadcast in blocks, with one pass over the index per block. Excluding its first query,
    a block's terms plus result slots (``k`` per query) total less than ``block_terms``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distinct_df = queries.select(*key(), "text").dropDuplicates(list(KEY_COLUMNS))
    parsed_df = distinct_df.select(*KEY_COLUMNS, _distinct_terms("text").alias("terms"))
    sized_df = staged(parsed_df).withColumn("size", size("terms") + k)
    block_id = expr(f"end DIV {block_terms}")
    blocks_df = staged(
        add_running_total(sized_df, [], KEY_COLUMNS, "size", "end").withColumn(
            "block", block_id
        )
    )
    block_ids = sorted(n for (n,) in blocks_df.select("block").distinct().collect())
    hits_df = union_all(
        [
            _top_k_per_task(index, blocks_df.filter(col("block") == n), k, k1, b)
            for n in block_ids or [0]
        ]
    )

    rank = row_number().over(
        Window.partitionBy(*KEY_COLUMNS).orderBy(desc("score"), "found")
    )
    query_id, doc_id = (
        nullif(col(name), lit(NULL_ID_SENTINEL)) for name in ("id", "found")
    )
    top_k_df = hits_df.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k_df.select(
        query_id.alias("query_id"), "rank", doc_id.alias("doc_id"), "score"
    )
