"""Every query that has reference SQL returns what the SQL returns, on the
regular tables and on the small copy with nulls, repeats and repeated keys."""

import os

import pytest

from opsight.plans import cache_advisor, ingest, latency, link_monitor, rule_assignment
from opsight.plans.sql import reference_sql

from tests.compare import assert_same

MODULES = [cache_advisor, rule_assignment, link_monitor, latency, ingest]
SQL = reference_sql()


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(name)(spark, data_dir), SQL[name], data_dir)
