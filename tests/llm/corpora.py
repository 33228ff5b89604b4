"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "node",
    "first",
    "digest",
    "set",
    "spans",
    "found",
    "lot",
    "offset",
    "_salt",
    "a.b",
    "x y",
)


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each column in :data:`CONFLICTING_COLUMNS`, using its name as its value."""
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_checked_rows(result: DataFrame) -> list[dict]:
    """Assert that the columns from :func:`with_conflicting_columns` are intact and return the rows without them."""
    rows = result.toArrow().to_pylist()
    assert all(row.pop(name) == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def words(
    rng: random.Random,
    count: int,
    syllables: str = "ba de fi go hu ja ke li mo nu pa re si to vu",
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, word_count: int, *syllables: str) -> str:
    return " ".join(words(rng, word_count, *syllables))


def cut(text: str, span: dict) -> str:
    return text.encode()[span["start"] : span["end"]].decode()


def plan_of(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()
