"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. The first four preserve the input columns, and the
last returns the position of each document chunk in its sequence.

Text is never truncated, and empty input produces empty output. Null text is treated as empty: it is
not toxic, documents without words are deduplicated to one, and packing lists that document with no
sequence. A null source is treated as a regular source, and a null ID has the lowest priority.
Near-duplicate removal keeps one copy of duplicate rows, while the other stages treat each copy as a
separate document. Extra columns pass through unchanged, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from brisa.llm import jobs, mixing, packing, repeats, simhash, toxicity
from brisa.llm.corpus import KEY_COLUMNS, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove text spans that occur earlier in the remaining corpus, and update ``n_chars`` if present."""
    deduplicated_df = repeats.remove_repeated_spans(docs)
    return (
        deduplicated_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduplicated_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Copies keep the original ID."""
    return mixing.apply_mix(
        docs,
        mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words into sequences, placing upsampled copies of a document in different sequences."""
    return packing.plan_packing(docs).drop(*KEY_COLUMNS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeats),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
