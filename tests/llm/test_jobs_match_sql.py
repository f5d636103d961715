"""Tests that corpus jobs expressible in plain SQL match their reference queries."""

import pytest

from rollcall.llm.jobs import nearest_embeddings, similar_lines
from rollcall.sql_text import load_statement
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("job", [nearest_embeddings, similar_lines])
def test_job_matches_reference_sql(spark, small_data, job):
    assert_same_rows(
        job(spark, small_data), run_sql(load_statement(job.__name__), small_data)
    )
