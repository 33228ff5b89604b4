"""Check that every query expressible in SQL exactly matches its reference SQL result.

Each query runs on the sample season, on empty tables, and on adversarial data. The adversarial run splits keys
into slices and uses one micro-batch per Parquet file or per few match files.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_table, queries_with_sql, run_sql
from touchline.session import BATCH_BYTES_KEY, SLICE_ROWS_KEY, clone_session

QUERIES = queries_with_sql()
DATASET_CONFS = {
    "season": {},
    "hostile": {SLICE_ROWS_KEY: 150, BATCH_BYTES_KEY: 1},
    "empty": {},
}
MATCH_FILE_QUERY_CONFS = dict.fromkeys(
    ("publish_match_documents", "documents_to_feeds"), {BATCH_BYTES_KEY: 100_000}
)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, hostile_dir, empty_dir):
    """Yield futures for the selected comparisons, run concurrently because a single one leaves most cores idle."""
    data_dirs = {
        "season": f"{data_root}/sf0.01",
        "hostile": hostile_dir,
        "empty": empty_dir,
    }

    def compare(data, name):
        query, sql = QUERIES[name]
        expected = run_sql(sql, data_dirs[data])
        assert len(expected) > 0 or data == "empty"
        conf = DATASET_CONFS[data] | (
            MATCH_FILE_QUERY_CONFS.get(name, {}) if data == "hostile" else {}
        )
        assert_same_table(query(clone_session(spark, conf), data_dirs[data]), expected)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["data"], case["name"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", DATASET_CONFS)
def test_query_matches_reference_sql(comparisons, data, name):
    comparisons[data, name].result()
