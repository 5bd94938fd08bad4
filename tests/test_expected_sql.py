"""Every report with a expected-result statement returns the statement's rows, on the regular
test tables and on the small copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from martkit.jobs import analysis, builds, core, reports, streams
from martkit.plans.expected import expected_names, expected_sql
from tests.support import assert_same_rows

JOB_MODULES = [core, reports, analysis, builds, streams]


def _job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


NAMES = [n for n in expected_names() if _job(n) is not None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, data_root, name, scale):
    source_dir = os.path.join(data_root, scale)
    assert_same_rows(_job(name)(spark, source_dir), expected_sql(name), source_dir)
