"""Apply a numpy function to blocks of rows that Spark has already split to a bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brisa.functions.geo import AXES, KM_DECIMALS
from brisa.runtime import get_int_setting, register_module_by_value
from brisa.schemas import build_schema

BLOCK_ROWS = 1_024

BlockFunction = Callable[..., Sequence[np.ndarray]]


def get_block_rows(spark: SparkSession) -> int:
    """How many rows to put in a block: ``spark.brisa.blockRows``."""
    return get_int_setting(spark, "blockRows", BLOCK_ROWS)


def km_between(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distance matrix for two blocks with ``x``, ``y`` and ``z`` fields."""
    squared_distances = sum(
        np.subtract.outer(ones[axis], others[axis]) ** 2 for axis in AXES
    )
    return np.sqrt(squared_distances).round(KM_DECIMALS)


def _as_records(lists: pa.ListArray) -> list[np.ndarray]:
    rows = lists.flatten()
    columns = [column.to_numpy() for column in rows.flatten()]
    records = np.rec.fromarrays(columns, names=[field.name for field in rows.type])
    return np.split(
        np.asarray(records), np.cumsum(lists.value_lengths().to_numpy())[:-1]
    )


def map_blocks(
    blocks: DataFrame,
    input_columns: Sequence[str],
    func: BlockFunction,
    result_schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each row's ``input_columns``, and return its results alongside the remaining columns.

    Each input is an array of structs of non-null numbers, passed as a structured numpy array. ``func`` returns
    one array per field of ``result_schema``, with NaN for null. The remaining columns form the block key.
    Blocks are repartitioned across all cores, because their size in bytes is a poor estimate of compute cost.
    """
    key_schema = blocks.drop(*input_columns).schema
    schema = build_schema(key_schema, result_schema)
    arrow_schema = to_arrow_schema(schema)
    key_columns = key_schema.names

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = list(
                map(func, *(_as_records(batch[name]) for name in input_columns))
            )
            block_indices = np.repeat(
                np.arange(len(results)), [len(result[0]) for result in results]
            )
            columns = [
                pa.array(np.concatenate(parts), from_pandas=True)
                for parts in zip(*results)
            ]
            yield pa.record_batch(
                batch.select(key_columns).take(block_indices).columns + columns,
                arrow_schema,
            )

    register_module_by_value(__name__)
    register_module_by_value(func.__module__)
    return blocks.repartition(
        blocks.sparkSession.sparkContext.defaultParallelism, *key_columns
    ).mapInArrow(apply, schema)
