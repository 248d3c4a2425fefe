"""Tests that each query with a reference SQL statement matches its columns, types and rows."""

from __future__ import annotations

import pytest

from tests.support.compare import assert_matches_sql
from triagekit.plans.registry import QUERIES
from triagekit.plans.statements import list_statement_names


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql_on_edge_case_data(spark, awkward_data, name):
    assert (
        assert_matches_sql(QUERIES[name](spark, str(awkward_data)), name, awkward_data)
        > 0
    )


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql_on_sample_data(spark, sample_data, name):
    data_dir = sample_data / "sf0.01"
    assert_matches_sql(QUERIES[name](spark, str(data_dir)), name, data_dir)
