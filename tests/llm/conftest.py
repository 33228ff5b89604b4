from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpora import plan_of


@pytest.fixture
def stays_in_the_jvm(monkeypatch: pytest.MonkeyPatch) -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet write in the test.

    On teardown, assert that there was at least one write and that no plan uses Python or a cross join.
    """
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, *args, **options) -> None:
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    yield plans
    assert plans
    assert not [
        node
        for plan in plans
        for node in ("Python", "InArrow", "Cartesian", "NestedLoop")
        if node in plan
    ]
