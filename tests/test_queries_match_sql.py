"""Check each query that has reference SQL against the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from salesvane.queries import discover_queries, get_reference_sql
from salesvane.session import ROWS_PER_TASK_CONF_KEY
from tests.support import assert_matches_sql, get_physical_plan, get_sample_dir

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}

# Physical operators that do not scale: Cartesian or nested loop joins and row-wise Python UDFs.
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def compare(spark, folder: str, query) -> None:
    result_df = query(spark, folder)
    assert_matches_sql(result_df, folder, get_reference_sql(query))
    plan = get_physical_plan(result_df)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_folder):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""
    # Force all large-table code paths in this session: range partitioning, salting, shuffle joins.
    large_table_session = spark.newSession()
    large_table_session.conf.set(ROWS_PER_TASK_CONF_KEY, 16)
    large_table_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    inputs = {
        "sample": (spark, get_sample_dir("sf0.001")),
        "awkward": (large_table_session, awkward_folder),
    }
    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(
                compare, *inputs[case["tables"]], QUERIES_WITH_SQL[case["name"]]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
