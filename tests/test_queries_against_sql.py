"""Tests that registered queries match their reference SQL, where available, and handle empty tables."""

from __future__ import annotations

from collections.abc import Callable

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    QUERIES,
    REFERENCE_SQL,
    assert_matches_sql,
    data_dir,
    settings,
    submit_checks_concurrently,
    write_tables,
)


def make_sql_check(spark, input_dir: str) -> Callable[[str], None]:
    return lambda name: assert_matches_sql(
        QUERIES[name](spark, input_dir), REFERENCE_SQL[name], input_dir
    )


class TestSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark):
        yield from submit_checks_concurrently(
            request, make_sql_check(spark, data_dir("sf0.01"))
        )

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_matches_reference_sql(self, checks, name):
        checks[name].result()


class TestEdgeCaseTablesWithLargeScalePlans:
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark, odd_folder):
        with settings(spark, LARGE_SCALE_CONF):
            yield from submit_checks_concurrently(
                request, make_sql_check(spark, odd_folder)
            )

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_matches_reference_sql(self, checks, name):
        checks[name].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def emptiness(request, spark, tmp_path_factory):
        input_dir = write_tables(tmp_path_factory.mktemp("empty"))
        yield from submit_checks_concurrently(
            request, lambda name: QUERIES[name](spark, input_dir).isEmpty()
        )

    @pytest.mark.parametrize("name", QUERIES)
    def test_only_column_summary_queries_return_rows(self, emptiness, name):
        assert emptiness[name].result() == (
            name not in ("catalog_publish", "ingest_csv", "metric_correlations")
        )
