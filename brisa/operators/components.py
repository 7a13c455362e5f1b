"""Connected components of a graph with too many edges for a single task.

Each iteration contracts every task's local subgraph into stars, and then rewires the edges with the
large-star and small-star operations (Kiveris et al., 2014). The number of iterations is logarithmic in
a component's diameter. A node's neighbours are only ever aggregated to their minimum, so a component
of any size stays distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from brisa.operators.joins import lookup_join
from brisa.runtime import get_int_setting, register_module_by_value, written

EDGE_SCHEMA = "one bigint, other bigint"
EDGES_PER_TASK = 500_000

register_module_by_value(__name__)


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list with the same components, connecting each node to its component's smallest node."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[leaves], nodes[roots[leaves]]


def _contract_locally(links: DataFrame) -> DataFrame:
    """Join ``spark.brisa.linksPerTask`` links at a time. Tasks with only a few links each would join nothing."""
    edges_per_task = get_int_setting(links.sparkSession, "linksPerTask", EDGES_PER_TASK)

    def contract_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        src, dst = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        return pa.record_batch(list(contract_to_stars(src, dst)), ["one", "other"])

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            if sum(map(len, buffer)) >= edges_per_task:
                yield contract_batches(buffer)
                buffer = []
            buffer.append(batch)
        if buffer:
            yield contract_batches(buffer)

    return written(
        links.coalesce(1 + links.count() // edges_per_task).mapInArrow(
            contract_partition, EDGE_SCHEMA
        )
    )


def _min_neighbours(links: DataFrame, join_key: str) -> DataFrame:
    """Return each node's smallest neighbour, materialized so that the join has accurate size statistics."""
    return written(
        links.groupBy(col("one").alias(join_key)).agg(F.min("other").alias("least"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = lookup_join(links, _min_neighbours(links, "other"), ["other"], "left")
    return written(joined.select("one", coalesce("least", "other").alias("other")))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(links, _min_neighbours(links, "one"), ["one"])
    return joined.selectExpr("IF(other = least, one, other) AS one", "least AS other")


def _are_stars(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = links.select(posexplode(array("one", "other")).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("links")
    )
    return nodes.filter((col("end") == 0) & (col("links") > 1)).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Compute connected components from an edge list with columns ``one`` and ``other``.

    Return each ``node`` with its ``component``, the smallest node it is connected to. Those root nodes are omitted.
    """
    while True:
        links = _contract_locally(written(links.select("one", "other").distinct()))
        if _are_stars(links):
            return links.toDF("node", "component")
        links = _small_star(_large_star(links))
