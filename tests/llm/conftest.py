import pytest

from goalmouth.operators.sizes import LOOKUP_LIMIT_SETTING


@pytest.fixture
def limit_lookups(spark):
    """Lower the lookup broadcast threshold, so that small tables exercise the non-broadcast path."""
    yield lambda threshold: spark.conf.set(LOOKUP_LIMIT_SETTING, str(threshold))
    spark.conf.unset(LOOKUP_LIMIT_SETTING)
