"""Jobs that run each operator on a full table in a data directory, using production settings.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``source``, ...), ``labels.parquet``
(``doc_id``, ``quality``, ``toxic``) and ``pages.parquet`` (``page_id``, ``url``, ``html``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from brisa.llm import (
    fingerprints,
    html_text,
    mixing,
    packing,
    quality,
    repeats,
    search,
    sharding,
    simhash,
    toxicity,
)
from brisa.llm.corpus import KEY_COLUMNS, configure_arrow_batch_size, text_or_empty
from brisa.operators.shapes import repartition_if_small
from brisa.runtime import new_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8
QUALITY_THRESHOLD = 0.7
QUERY_EVERY = 50


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", text_or_empty().alias("text")
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string assigns a row to ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _select_predictions(
    scored_df: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining bytes."""
    spans_df = repeats.with_repeated_spans(_read_texts(spark, data_dir))
    return spans_df.select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(repeats.bytes_outside_spans(), 256).alias("kept_sha256"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labels table, holding out one of five folds for evaluation."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return toxicity.fit_toxicity(_read_texts(spark, data_dir), train_labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was ``held_out`` from training."""
    docs_df = repartition_if_small(_read_texts(spark, data_dir), "doc_id")
    scored_df = toxicity.with_toxicity(
        docs_df, train_toxicity_model(spark, data_dir), "score"
    )
    return _select_predictions(scored_df, _in_fold(0, 5), toxicity.THRESHOLD)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count ``taken`` from each document for a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    docs_df = read_table(spark, data_dir, "documents")
    plan_df = mixing.plan_mix(
        docs_df, mixing.assign_cyclic_weights(docs_df, SOURCE_WEIGHTS)
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the documents into ``SHARDS`` shards of equal byte size and read back each row's location.

    Writes to a scratch directory. ``grown_shard`` is null because the ``bytes`` strategy has no fixed assignment.
    """
    input_shards = sharding.Shards.of_table(read_table(spark, data_dir, "documents"))
    return (
        sharding.reshard(input_shards, [1] * SHARDS, new_scratch_dir(spark))
        .read()
        .select(
            "doc_id",
            sharding.row_size_bytes().alias("size"),
            crc32(text_or_empty()).alias("text_crc32"),
            lit("bytes").alias("law"),
            "shard",
            "slot",
            lit(None).cast("int").alias("grown_shard"),
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    pages_df = repartition_if_small(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html"), "page_id"
    )
    return html_text.with_visible_text(pages_df).drop("html")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece when packed into 2,048-word sequences."""
    return packing.plan_packing(read_table(spark, data_dir, "documents")).drop(
        *KEY_COLUMNS
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for the full text of each document whose id is divisible by ``QUERY_EVERY``."""
    docs_df = _read_texts(spark, data_dir)
    return search.search_top_k(
        search.build_index(docs_df), docs_df.filter(col("doc_id") % QUERY_EVERY == 0)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on positive labels with one of four folds ``held_out``."""
    stats_df = quality.compute_document_statistics(_read_texts(spark, data_dir))
    is_held_out = _in_fold(2, 4)
    positives_df = read_table(spark, data_dir, "labels").filter(
        ~is_held_out & (col("quality") == 1)
    )
    model = quality.fit_quality(
        stats_df.join(positives_df.select("doc_id"), "doc_id", "left_semi"), stats_df
    )
    return _select_predictions(
        stats_df.withColumn("score", model.score(col("statistics"))),
        is_held_out,
        QUALITY_THRESHOLD,
    )


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's packed MinHash signature for later pairwise similarity estimation."""
    return fingerprints.with_fingerprints(
        repartition_if_small(_read_texts(spark, data_dir), "doc_id")
    ).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
