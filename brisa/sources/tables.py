"""File-based tables, partitioned by day, with atomic commits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit
from pyspark.sql.types import StructType

from brisa.functions.times import day_of, is_within
from brisa.operators.joins import upserted
from brisa.operators.shapes import (
    conform_to_schema,
    repartition_by_salted_range,
    create_empty_df,
)
from brisa.sources import buckets
from brisa.sources.releases import DAY_PARTITION_COLUMN, UNDATED, Release, Releases

Transform = Callable[[DataFrame], DataFrame]

MAX_ROWS_PER_FILE = 5_000_000


def _get_partition_day(part: str) -> str:
    return part.partition(".")[0]


def _find_overlapping_partitions(
    release: Release, partitions: Collection[str] | None
) -> list[str]:
    """Return the stored partitions that overlap ``partitions``, or all of them if it is None."""
    if partitions is None:
        return sorted(release.folders)
    requested = set(partitions)
    parent_days = set(map(_get_partition_day, partitions))
    return sorted(
        part
        for part in release.folders
        if part in requested
        or part in parent_days
        or _get_partition_day(part) in requested
    )


@dataclass
class Table:
    """A table stored at ``path``. Updates read and rewrite only the affected day partitions.

    Days are ISO date strings derived from ``day_column``; rows with equal ``keys`` must have the same day.
    Jobs with frequent small updates can set ``split_days_by``, a numeric expression that depends only on
    the key. They then write sub-partitions (*parts*) such as ``2024-01-15.7`` without rewriting the day's
    other sub-partitions. A sub-partition is accepted wherever a day is.

    Files are range-partitioned by ``distribute_by`` and sorted by ``sort_by``. If ``shards`` is set on the
    first write, the table is also hash-bucketed, and the bucket count is fixed from then on.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    declared: StructType
    keys: Sequence[str] = ()
    day_column: str | None = None
    split_days_by: Column | None = None
    distribute_by: Sequence[str] = ()
    shards: int | None = None
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def releases(self) -> Releases:
        """The store of the table's committed versions."""
        return Releases(self.spark, self.path)

    @property
    def key_columns(self) -> StructType:
        """The declared schema of the key columns."""
        return StructType([self.declared[key] for key in self.keys])

    def schema(self) -> StructType:
        """Return the current schema, which a refresh or schema evolution may have changed."""
        return self._schema(self.releases.current())

    def widened_by(self, other_schema: StructType) -> StructType:
        """Return the current schema with any new columns from ``other_schema`` appended."""
        current = self.schema()
        return StructType(
            [
                *current,
                *(
                    column
                    for column in other_schema
                    if column.name not in current.names
                ),
            ]
        )

    def days(self, since: dt.date | None = None) -> list[str]:
        """List the non-empty days on or after ``since``, in order. The undated partition sorts last."""
        return sorted(
            {
                _get_partition_day(part)
                for part in self.releases.current().folders
                if since is None or part >= str(since)
            }
        )

    def batches_from(self, min_batch_id: int) -> list[str]:
        """List the sub-partitions written by :meth:`append_batch` from ``min_batch_id`` onward."""
        return sorted(
            part
            for part, batch_id in self._batch_numbers().items()
            if batch_id >= min_batch_id
        )

    def mark(self) -> int:
        """Return the high-water mark last committed with the data, or 0 if there is none."""
        return self.releases.current().mark

    def shard_count(self) -> int | None:
        """Return the stored shard count, or the configured one if the table does not exist yet."""
        return buckets.get_shard_count(self.schema()) if self.exists() else self.shards

    def days_touched_by(self, batch_df: DataFrame) -> list[str]:
        """List the stored partitions and sub-partitions affected by ``batch_df``."""
        release = self.releases.current()
        if not release.folders or self.day_column is None:
            return sorted(release.folders)
        parts = batch_df.select(self._part()).distinct().collect()
        return _find_overlapping_partitions(
            release, [str(part or UNDATED) for (part,) in parts]
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current version of the table, optionally limited to ``days``."""
        release = self.releases.current()
        paths = self.releases.paths(
            release, _find_overlapping_partitions(release, days)
        )
        return self._scan(paths, self._schema(release))

    def read_sharded(self, days: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but let Spark use bucket pruning and bucketed joins."""
        if not self.shard_count():
            raise ValueError(f"{self.path} is not stored in shards")
        release = self.releases.current()
        paths = self.releases.paths(
            release, _find_overlapping_partitions(release, days)
        )
        return buckets.read(
            self.spark,
            self.path,
            paths,
            self._schema(release),
            self.distribute_by,
            self.shard_count(),
        )

    def read_with_shard(self) -> DataFrame:
        """Read the table with a ``shard`` column. This is a regular file scan, so large shards can be split."""
        df = self.read()
        return df.withColumn(
            "shard",
            buckets.shard_id_from_filename() if self.days() else lit(None).cast("int"),
        )

    def read_between(self, start: dt.datetime, end: dt.datetime) -> DataFrame:
        """Read the rows in ``[start, end)``. Other day partitions are pruned before files are listed."""
        last_day = (end - dt.timedelta(microseconds=1)).date()
        df = self.read(
            [day for day in self.days(since=start.date()) if day <= str(last_day)]
        )
        return df.filter(is_within(self.day_column, start, end))

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self.releases.current().number > 0

    def create_if_absent(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.recreate()

    def recreate(self) -> None:
        """Truncate the table and reset it to the declared schema."""
        base = self.releases.current()
        self.releases.publish(
            base, base.folders, None, schema=self._recorded(self.declared), mark=0
        )

    def append(self, df: DataFrame, mark: int | None = None) -> list[str]:
        """Append rows, matching columns by name, without reading or rewriting existing files."""
        return self.rewrite([], lambda _: df, mark=mark)

    def append_batch(self, df: DataFrame, batch_id: int) -> list[str]:
        """Append rows to sub-partition ``batch_id`` of their days and set the high-water mark to that ID.

        The table must be written only through this method. Batch IDs must not decrease, because a reader
        that is already past an ID would miss its rows.
        """
        if batch_id < max(self._batch_numbers().values(), default=batch_id):
            raise ValueError(f"{self.path} already holds a batch later than {batch_id}")
        return replace(self, split_days_by=lit(batch_id)).append(df, mark=batch_id)

    def overwrite(self, df: DataFrame, schema: StructType | None = None) -> list[str]:
        """Overwrite all rows, and also the schema if ``schema`` is given."""
        return self.rewrite(None, lambda _: df, schema)

    def upsert(
        self,
        batch_df: DataFrame,
        days: Collection[str] | None = None,
        schema: StructType | None = None,
    ) -> list[str]:
        """Upsert ``batch_df`` by key. Pass its ``days`` if they are already known."""
        partitions = (
            self.days_touched_by(batch_df)
            if days is None
            else _find_overlapping_partitions(self.releases.current(), days)
        )
        return self.rewrite(
            partitions,
            lambda existing_df: (
                upserted(existing_df, batch_df, self.keys) if partitions else batch_df
            ),
            schema,
        )

    def insert_missing(
        self, batch_df: DataFrame, origin: DataFrame | None = None
    ) -> list[str]:
        """Append the rows returned by :meth:`missing`. This operation is idempotent."""
        return self.append(self.missing(batch_df, origin))

    def missing(
        self, batch_df: DataFrame, origin: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of ``batch_df`` whose keys are not in the table yet.

        The batch is expected to have one row per key, so there is no key skew. If it is expensive to
        compute, pass an ``origin`` DataFrame that contains all of its keys and days.
        """
        origin = batch_df if origin is None else origin
        if partitions := self.days_touched_by(origin):
            keys = list(self.keys)
            existing_df = self.read(partitions).join(
                origin.select(keys).distinct(), keys, "left_semi"
            )
            batch_df = batch_df.join(
                existing_df.select(keys).distinct(), keys, "left_anti"
            )
        return batch_df

    def merge(
        self, batch_df: DataFrame, merge_fn: Transform, mark: int | None = None
    ) -> list[str]:
        """Replace matching rows with the result of ``merge_fn`` on their union with the batch.

        Rows are matched by key, or by partition if the table has no keys.
        """
        partitions = self.days_touched_by(batch_df)
        keys = list(self.keys)

        def merge_batch(existing_df: DataFrame) -> DataFrame:
            if not (keys and partitions):
                return merge_fn(existing_df.unionByName(batch_df))
            matched_df, unmatched_df = (
                existing_df.join(batch_df.select(keys).distinct(), keys, how)
                for how in ("left_semi", "left_anti")
            )
            return unmatched_df.unionByName(merge_fn(matched_df.unionByName(batch_df)))

        return self.rewrite(partitions, merge_batch, mark=mark)

    def rewrite(
        self,
        days: Collection[str] | None,
        transform: Transform,
        schema: StructType | None = None,
        mark: int | None = None,
    ) -> list[str]:
        """Rewrite the partitions in ``days`` (all if None) by applying ``transform`` to their rows.

        Output rows for other days are appended to those days. If ``schema`` is omitted, declared
        columns dropped by a refresh are restored. ``mark`` is committed atomically with the data.
        Returns the partitions that were written.
        """
        base = self.releases.current()
        schema = self.widened_by(self.declared) if schema is None else schema
        partitions = _find_overlapping_partitions(base, days)
        df = conform_to_schema(
            transform(self._scan(self.releases.paths(base, partitions), schema)), schema
        )
        return self.releases.publish(
            base,
            partitions,
            lambda output_dir: self._write(df, output_dir),
            schema=self._recorded(schema),
            mark=base.mark if mark is None else mark,
        )

    def _batch_numbers(self) -> dict[str, int]:
        batch_ids = {
            part: part.partition(".")[2] for part in self.releases.current().folders
        }
        if not all(batch_ids.values()):
            raise ValueError(
                f"{self.path} holds rows that were not written in numbered batches"
            )
        return {part: int(batch_id) for part, batch_id in batch_ids.items()}

    def _part(self) -> Column:
        """Return the expression for a row's day partition or sub-partition."""
        day = day_of(self.day_column)
        if self.split_days_by is None:
            return day
        return concat(
            coalesce(day.cast("string"), lit(UNDATED)), lit("."), self.split_days_by
        )

    def _recorded(self, schema: StructType) -> dict:
        return buckets.with_shard_metadata(
            schema, self.distribute_by, self.shard_count()
        ).jsonValue()

    def _schema(self, release: Release) -> StructType:
        return StructType.fromJson(release.schema) if release.schema else self.declared

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(paths, self.file_format, schema, **self.options)

    def _write(self, df: DataFrame, output_dir: str) -> None:
        partition_cols = []
        if self.day_column:
            name = DAY_PARTITION_COLUMN
            while name in df.columns:
                name += "_"
            df = df.withColumn(name, self._part())
            partition_cols = [name]
        num_shards = self.shard_count()
        shard_cols = (
            [buckets.compute_shard_id(self.distribute_by, num_shards)]
            if num_shards
            else []
        )
        if self.distribute_by:
            # Include the sort columns in the range partitioning so that a skewed key is split across tasks.
            df = repartition_by_salted_range(
                df,
                [
                    *partition_cols,
                    *shard_cols,
                    *dict.fromkeys([*self.distribute_by, *self.sort_by]),
                ],
            )
        else:
            df = df.hint("rebalance", *partition_cols)
        if self.sort_by and not num_shards:
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        writer = df.write.format(self.file_format).options(
            maxRecordsPerFile=MAX_ROWS_PER_FILE, **self.options
        )
        if num_shards:
            buckets.save(
                self.spark,
                writer.partitionBy(partition_cols),
                output_dir,
                self.distribute_by,
                self.sort_by,
                num_shards,
            )
        else:
            writer.save(output_dir, partitionBy=partition_cols or None)
