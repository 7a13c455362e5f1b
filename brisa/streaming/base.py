"""Base classes for streaming jobs.

A poll may arrive days late or more than once, but must be counted exactly once. A watermark would
drop late polls, and operator state without a watermark would grow unbounded. These jobs therefore keep
state in tables partitioned by day or hour, and each micro-batch reads only the affected partitions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from brisa.operators.polls import LATEST, deduplicate_polls
from brisa.sources.inputs import Inputs
from brisa.sources.tables import Table
from brisa.sources.warehouse import Warehouse


class PollStreamJob(ABC):
    """Incrementally updates ``table`` from one endpoint's polls. Checkpoints are stored in the warehouse."""

    name: str
    endpoint = LATEST

    def __init__(self, warehouse: Warehouse, inputs: Inputs):
        self.warehouse, self.inputs = warehouse, inputs

    @property
    @abstractmethod
    def table(self) -> Table:
        """The output table."""

    @abstractmethod
    def process(self, batch_df: DataFrame) -> None:
        """Process one micro-batch. Must be idempotent, as rows may be replayed after a restart."""

    def start(
        self, polls_df: DataFrame | None = None, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on ``polls_df``, which defaults to the input directory's poll stream.

        ``every`` is the trigger interval. If omitted, the query stops after processing the available data.
        """
        polls_df = (
            self.inputs.poll_stream(self.endpoint) if polls_df is None else polls_df
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            polls_df.writeStream.option(
                "checkpointLocation", f"{self.warehouse.root}/progress/{self.name}"
            )
            .trigger(**trigger)
            .foreachBatch(lambda batch_df, _: self.process(batch_df))
            .start()
        )

    def drain(self, polls_df: DataFrame | None = None) -> DataFrame:
        """Process all available polls and return the contents of the output table."""
        self.start(polls_df).awaitTermination()
        return self.table.read()


class LedgerJob(PollStreamJob):
    """A job that needs exactly-once processing because it counts polls or depends on their order.

    Each batch first appends unseen polls to a ledger, sub-partitioned by batch ID. All batches above the
    output table's high-water mark are then applied, and the mark is advanced in the same commit.
    After an interruption at any point, the next batch therefore applies exactly the pending entries.
    """

    entry_schema: StructType

    @property
    def ledger(self) -> Table:
        """The ledger table, with one entry for each poll seen so far."""
        name = f"ledgers/{self.name}"
        return self.warehouse.table(
            name, self.entry_schema, keys=["poll_id"], day_column="fetched_at"
        )

    @abstractmethod
    def entries(self, polls_df: DataFrame) -> DataFrame:
        """Extract ledger entries from the raw polls relevant to this job."""

    @abstractmethod
    def fold(self, new_df: DataFrame, mark: int) -> None:
        """Apply the entries in ``new_df`` to ``table``, storing ``mark`` in the same commit."""

    def process(self, batch_df: DataFrame) -> None:
        ledger = self.ledger
        batch_id = ledger.mark() + 1
        ledger.append_batch(
            ledger.missing(deduplicate_polls(self.entries(batch_df)), origin=batch_df),
            batch_id,
        )
        if pending_partitions := ledger.batches_from(self.table.mark() + 1):
            self.fold(ledger.read(pending_partitions), batch_id)
