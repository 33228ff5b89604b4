"""Comparing a query with its statement in DuckDB SQL."""

import math
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.plans.catalog import Query, all_queries
from touchline.sources.tables import SCHEMAS


def queries_with_sql() -> dict[str, tuple[Query, str]]:
    """Each query that has an SQL statement beside it, under its own name in capitals."""
    found = {}
    for name, query in all_queries().items():
        module = f"{query.__module__}_sql"
        if find_spec(module) and (
            sql := getattr(import_module(module), name.upper(), None)
        ):
            found[name] = (query, sql)
    return found


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE TABLE {table} AS SELECT * FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """The same columns in the same order, the same types and the same rows, doubles to nine digits."""
    tables = [_normalize_timestamps(table) for table in (actual.toArrow(), expected)]
    got_columns, wanted_columns = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert got_columns == wanted_columns
    got, wanted = (
        sorted(zip(*table.to_pydict().values(), strict=True), key=_sort_key)
        for table in tables
    )
    assert len(got) == len(wanted), f"{len(got)} rows, not {len(wanted)}"
    for got_row, wanted_row in zip(got, wanted, strict=True):
        assert all(
            map(_values_match, got_row, wanted_row)
        ), f"{got_row} is not {wanted_row}"


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    plain = pa.timestamp("us")
    fields = [
        field.with_type(plain) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_key(row: tuple) -> list:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
