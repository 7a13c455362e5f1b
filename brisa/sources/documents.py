"""Storage for UTF-8 text documents, partitioned by day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    struct,
    substring_index,
)

from brisa.operators.sequences import (
    POSITION_COLUMN,
    SLICE_COLUMN,
    add_row_number_from_position,
)
from brisa.operators.shapes import sort_with_salt
from brisa.sources.releases import DAY_PARTITION_COLUMN, Releases


class DocumentStore:
    """Stores one document per day. Reading its part files in name order preserves line order."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.releases = Releases(spark, path)

    def replace_day(
        self, day: dt.date, lines: DataFrame, sort_columns: Sequence[str]
    ) -> None:
        """Replace the document for ``day`` with the ``line`` column, sorted by ``sort_columns``."""
        writer = sort_with_salt(lines, sort_columns).select("line").write
        self.releases.publish(
            self.releases.current(),
            [str(day)],
            lambda output_dir: writer.text(
                f"{output_dir}/{DAY_PARTITION_COLUMN}={day}"
            ),
        )

    def replace_days(self, lines: DataFrame, sort_columns: Sequence[str]) -> None:
        """Like :meth:`replace_day`, but replace every date in the ``day`` column in a single release."""
        dated_lines = lines.withColumn(DAY_PARTITION_COLUMN, col("day").cast("string"))
        days = [
            day
            for (day,) in dated_lines.select(DAY_PARTITION_COLUMN).distinct().collect()
        ]
        writer = (
            sort_with_salt(dated_lines, [DAY_PARTITION_COLUMN, *sort_columns])
            .select(DAY_PARTITION_COLUMN, "line")
            .write
        )
        self.releases.publish(
            self.releases.current(), days, writer.partitionBy(DAY_PARTITION_COLUMN).text
        )

    def folder(self, day: dt.date) -> str:
        """Return the directory containing the current document for ``day``."""
        paths = self.releases.paths(self.releases.current(), [str(day)])
        if not paths:
            raise FileNotFoundError(f"{self.releases.path} has no document for {day}")
        return paths[0]

    def read(self, day: dt.date) -> DataFrame:
        """Read the document for ``day`` as ``line_no`` (1-based) and ``line`` columns."""
        lines = self.spark.read.text(self.folder(day), lineSep="\n").select(
            col("value").alias("line"),
            substring_index("_metadata.file_path", "/part-", 1).alias("document"),
            struct("_metadata.file_name", "_metadata.file_block_start").alias(
                SLICE_COLUMN
            ),
            monotonically_increasing_id().alias(POSITION_COLUMN),
        )
        return add_row_number_from_position(lines, ["document"], "line_no").select(
            "line_no", "line"
        )
