"""Check each built-in query against its reference SQL.

Planning dominates the run time on small tables, so several queries run concurrently, each in its own session.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from logloom import schemas
from logloom.plans.catalog import QUERIES, get_reference_sql
from logloom.session import configured
from tests.support import assert_matches_sql

SCENARIO_CONFS = {
    "awkward rows": {"spark.sql.session.timeZone": "America/New_York"},
    "small blocks": {
        "spark.sql.files.maxPartitionBytes": "3001",
        "spark.sql.files.maxPartitionNum": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty tables": {},
}
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# These queries are the most sensitive to block boundaries and empty join inputs, so they always run in every scenario.
LAYOUT_SENSITIVE_QUERIES = {
    *(
        "accounting_records",
        "delimited_records",
        "line_offsets",
        "index_by_block",
        "block_indexed_lookup",
    ),
    *(
        "subscriber_access_full",
        "older_subscriber_access",
        "user_comments_prepared_outer",
    ),
}
MARKS = {
    name: () if name in LAYOUT_SENSITIVE_QUERIES else pytest.mark.exhaustive
    for name in QUERIES
}
CASES = [
    *[pytest.param("awkward rows", name) for name in QUERIES_WITH_SQL],
    *[
        pytest.param("small blocks", name, marks=MARKS[name])
        for name in QUERIES_WITH_SQL
    ],
    *[pytest.param("empty tables", name, marks=MARKS[name]) for name in QUERIES],
]


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in schemas.TABLES:
        pq.write_table(
            pq.read_table(data_root / "sf0.001" / f"{name}.parquet")[:0],
            empty_dir / f"{name}.parquet",
        )
    return {
        "awkward rows": awkward_dir,
        "small blocks": str(data_root / "sf0.01"),
        "empty tables": str(empty_dir),
    }


@pytest.fixture(scope="module")
def checks(request, spark, folders):
    """Submit each selected test case to a thread pool and yield the futures, keyed by (case, name)."""

    def check_query(case, name):
        session, query = spark.newSession(), QUERIES[name]
        with configured(session, SCENARIO_CONFS[case]):
            result_df = query(session, folders[case])
            if name in QUERIES_WITH_SQL:
                assert_matches_sql(result_df, get_reference_sql(query), folders[case])
            else:
                assert result_df.collect() == []

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (params["case"], params["name"]): pool.submit(check_query, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("case", "name"), CASES)
def test_query(checks, case, name):
    checks[case, name].result()
