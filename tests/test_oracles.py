"""Queries equal their reference SQL (run on DuckDB) on the test tables."""

from __future__ import annotations

import pytest

from flowscope.plans import capture_jobs, message_jobs
from flowscope.plans.capture_sql import QUERIES as CAPTURE_QUERIES
from flowscope.plans.message_sql import QUERIES as MESSAGE_QUERIES
from tests.oracle import assert_matches

MESSAGE_JOBS = {name: getattr(message_jobs, name) for name in MESSAGE_QUERIES}


@pytest.mark.parametrize("name", sorted(MESSAGE_QUERIES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_message_queries(spark, name, folder):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{folder}"
    assert_matches(MESSAGE_JOBS[name](spark, data_dir), MESSAGE_QUERIES[name], data_dir)


CAPTURE_JOBS = {name: getattr(capture_jobs, name) for name in CAPTURE_QUERIES}


@pytest.mark.parametrize("name", sorted(CAPTURE_QUERIES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_capture_queries(spark, name, folder):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{folder}"
    assert_matches(CAPTURE_JOBS[name](spark, data_dir), CAPTURE_QUERIES[name], data_dir)
