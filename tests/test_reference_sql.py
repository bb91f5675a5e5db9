"""Each query equals its reference SQL on the sf0.01 tables and the odd tables."""

import pytest

from strata import queries
from strata.plans.sql import available
from tests.oracle import assert_matches_reference

ORDERED = {"check_sales_amounts", "profile_country"}

NAMES = [n for n in available() if hasattr(queries, n)]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    assert_matches_reference(df, sf001, name, ordered=name in ORDERED)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, odd_dir, name):
    df = getattr(queries, name)(spark, odd_dir)
    assert_matches_reference(df, odd_dir, name, ordered=name in ORDERED)
