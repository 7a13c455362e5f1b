"""Mix sources to target weights using a sample balanced on word and document counts.

If a source's target is 2.3 times its size, each document is included twice, and a third time with
probability 0.3. Independent sampling would deviate from the target, especially when a few documents
are long. The cube method (:mod:`brisa.llm.cube`) uses the same inclusion probabilities but matches
each source's target word and document counts up to a small rounding error.

Each source is partitioned into blocks that run the method's flight phase in parallel. This phase
preserves the totals exactly, so the few undecided units from many blocks can be merged for another
round. Only a source's final block needs the landing phase.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    floor,
    get,
    isnull,
    least,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from brisa.llm import cube
from brisa.llm.corpus import (
    KEY_COLUMNS,
    key,
    number_duplicates,
    select_documents,
    union_all,
    staged,
    get_shuffle_partitions,
    word_count,
)
from brisa.operators.joins import lookup_join
from brisa.operators.sequences import numbered

MAX_EPOCHS = 3
BLOCK_ROWS = 4_096


def _source_join_key() -> Column:
    """Build a non-null join key from ``source``."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("stratum")


def assign_cyclic_weights(docs_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, with sources in code point order, null last."""
    sources_df = (
        docs_df.select("source").distinct().withColumn("unnamed", isnull("source"))
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_index).alias(
        "weight"
    )
    return numbered(sources_df, [], ["unnamed", "source"], "place").select(
        "source", weight
    )


def _compute_source_targets(
    doc_sizes_df: DataFrame, weights_df: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's document count, size and ``target``, redistributing any excess over its cap by weight."""
    source_sizes_df = doc_sizes_df.groupBy(_source_join_key()).agg(
        count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    source_weights_df = (
        weights_df.filter(col("weight") > 0)
        .groupBy(_source_join_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources_df = staged(
        source_sizes_df.join(source_weights_df, "stratum", "left").fillna(0.0, "weight")
    )

    max_words = col("source_size").cast("double") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > max_words
        remaining_words = F.sum(
            col("source_size") * fraction - when(is_capped, max_words).otherwise(0)
        )
        (next_words_per_weight,) = sources_df.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", least(max_words, col("weight") * words_per_weight)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _run_block_flights(units_df: DataFrame, seed: int) -> DataFrame:
    """Run the flight phase on each block, then the landing phase for sources with a single block.

    For a given seed, the sample depends only on the rows, not on their order or partitioning.
    """

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in (*KEY_COLUMNS, "copy")])
        num_blocks = block["blocks"][0].as_py()
        sizes = block["size"].to_numpy().astype(float)
        rng = np.random.default_rng(
            [
                seed,
                num_blocks,
                block["block"][0].as_py(),
                block["tie"][0].as_py() % 2**64,
            ]
        )
        probabilities = cube.run_flight_phase(block["chance"].to_numpy(), sizes, rng)
        if num_blocks == 1:
            probabilities = cube.run_landing_phase(probabilities, sizes, rng)
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(probabilities)
        )

    partitioned_df = units_df.repartition(
        get_shuffle_partitions(units_df), "source", "block"
    )
    return staged(
        partitioned_df.groupBy("source", "block").applyInArrow(
            sample_block, units_df.schema.toNullable()
        )
    )


def plan_mix(
    docs_df: DataFrame,
    weights_df: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Deterministically compute how many ``copies`` of each row to include, up to ``max_epochs``.

    Allocates ``fraction`` of the total word count across sources by ``weights_df`` (``source``,
    ``weight``), as far as their sizes allow. Each output row also has its key, ``doc_id``, ``source``,
    ``size`` in words, and its source's ``source_size`` and ``target``. Null is treated as its own source.
    Sources with no positive weight or no words contribute nothing. Null and empty texts have size 0 and
    only affect document counts. Duplicate rows are sampled individually, and other columns are ignored.
    """
    doc_sizes_df = staged(
        number_duplicates(
            docs_df.select(
                *key("source"), "doc_id", "source", word_count().alias("size")
            )
        )
    )
    targets_df = _compute_source_targets(doc_sizes_df, weights_df, fraction, max_epochs)
    epochs = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(float(max_epochs))
    )
    num_blocks = ceil(col("documents") / block_rows)
    units_df = (
        lookup_join(
            doc_sizes_df.select("*", _source_join_key()), targets_df, ["stratum"]
        )
        .withColumns(
            {
                "copies": floor(epochs),
                "chance": epochs - floor(epochs),
                "blocks": num_blocks,
                "block": pmod(xxhash64(*KEY_COLUMNS, "copy"), num_blocks),
            }
        )
        .drop("stratum", "documents")
    )

    merge_factor = max(2, block_rows // cube.MAX_UNDECIDED_AFTER_FLIGHT)
    is_decided = col("chance").isin(0.0, 1.0)
    decided_dfs = []
    while not decided_dfs or not units_df.isEmpty():
        sampled_df = _run_block_flights(units_df, seed)
        decided_dfs.append(sampled_df.filter(is_decided))
        merged_block_cols = {
            "blocks": ceil(col("blocks") / merge_factor),
            "block": floor(col("block") / merge_factor),
        }
        units_df = sampled_df.filter(~is_decided).withColumns(merged_block_cols)
    copies = (col("copies") + col("chance")).cast("int").alias("copies")
    return union_all(decided_dfs).select(
        *KEY_COLUMNS, "doc_id", "source", "size", "source_size", "target", copies
    )


def apply_mix(docs_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row as specified by :func:`plan_mix`, preserving its id and columns."""
    return select_documents(
        docs_df,
        plan_df.groupBy(*KEY_COLUMNS).agg(F.sum("copies").alias("copies")),
        "source",
    )
