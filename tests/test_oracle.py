"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

import oracle
from cabmetrics.operators.sql import reference_names, reference_sql
from cabmetrics.plans import jobs

NAMES = reference_names()


@pytest.fixture(scope="module")
def duck(sf001):
    return oracle.duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, sf001, duck, name):
    sdf = getattr(jobs, name)(spark, sf001)
    scols, srows = oracle.rows_of_spark(sdf)
    dcols, drows = oracle.rows_of_duck(duck, reference_sql(name))
    assert scols == dcols
    assert oracle.diff(srows, drows) is None
