"""Each report with reference SQL returns the same rows as that SQL at sf0.01."""

import pytest

from reelpulse.plans import registry
from reelpulse.plans.reference_sql import reference_sql, reference_sql_names

from tests.compare import assert_same_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, sf001, duck_sf001, name):
    df = registry.job(name)(spark, sf001)
    assert_same_rows(df, duck_sf001, reference_sql(name), ignore=registry.UNFIXED_COLUMNS.get(name, ()))
