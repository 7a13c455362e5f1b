"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Names that collide with the operators' internal or output columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "id",
    "tie",
    "start",
    "bytes",
    "spans",
    "row",
    "_0",
    "_1",
    "size",
    "copy",
    "copies",
    "count",
    "fingerprint",
    "score",
    "toxicity",
    "toxic",
    "quality",
    "block",
    "cluster",
    "shard",
    "slot",
    "moved",
    "uri",
    "draw",
    "a.b",
)
_SYLLABLES = (
    "ba",
    "ren",
    "to",
    "ki",
    "mu",
    "sel",
    "ña",
    "vo",
    "dü",
    "pra",
    "li",
    "gon",
    "é",
    "fa",
    "zu",
    "her",
)


def generate_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` pseudo-random words. Short words tend to repeat."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Cover nulls in every column, empty, blank and very long texts, duplicate and extreme IDs, and duplicate rows."""
    return [
        (9_001, None, "a"),
        (9_002, "", None),
        (9_003, " \t\r\n\x0b\x0c", ""),
        (9_004, generate_text("long", 30_000), "a"),
        (9_005, "x" * 20_000, "b"),
        (9_006, "漢字 🙂\u00a0İ\x00 " * 30, "é"),
        (9_007, generate_text("repeated", 60), "b"),
        (9_007, generate_text("repeated", 60), "b"),
        (9_007, generate_text("same id", 60), "b"),
        (None, generate_text("no id", 50), None),
        (None, None, None),
        (-(2**63), generate_text("least id", 40), "a"),
        (2**62, generate_text("least id", 40), "B"),
    ]


def to_arrow_table(rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, with extra columns that each hold their own name."""
    return spark.createDataFrame(to_arrow_table(rows)).select(
        "*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS)
    )


def assert_extra_columns_preserved(result: Sequence, but: str = "") -> None:
    assert result and all(
        row[name] == name for row in result for name in COLLIDING_COLUMNS if name != but
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
