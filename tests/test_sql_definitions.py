"""Check each query that has a reference SQL definition against it on sample, edge-case and empty datasets."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from wagelens.cli import query_catalog
from wagelens.queries import cleaning, streams

QUERIES = query_catalog()


def _find_query_sql(query_name: str) -> str | None:
    return getattr(
        sys.modules[QUERIES[query_name].__module__], f"{query_name.upper()}_SQL", None
    )


SQL_DEFINITIONS = {name: _find_query_sql(name) for name in QUERIES} | {
    "stream_clean_filings": cleaning.CLEAN_FILINGS_SQL,
    "stream_contact_list": streams.FISCAL_YEAR_CONTACTS_SQL,
    "stream_monthly_cases": streams.DECIDED_CASES_PER_MONTH_SQL,
    "stream_case_status": streams.CURRENT_CASE_STATUS_SQL,
    "stream_employer_filing_waves": streams.EMPLOYER_FILING_WAVES_SQL,
}


@pytest.fixture(scope="module")
def comparisons(spark, request, sample_dir, awkward_dir, empty_dir):
    """Yield futures for the selected comparisons, run concurrently because a single one leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare_with_sql(name, tables):
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[tables]),
            SQL_DEFINITIONS[name],
            data_dirs[tables],
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        (params["name"], params["tables"]): pool.submit(compare_with_sql, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name, sql in SQL_DEFINITIONS.items() if sql])
def test_query_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name", [name for name, sql in SQL_DEFINITIONS.items() if not sql]
)
def test_query_without_sql_definition_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
