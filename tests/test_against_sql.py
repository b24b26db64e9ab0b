"""Every job with expected-result SQL returns what the SQL returns, on the small tables
and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from brewlens.jobs import job
from brewlens.plans import oracles

from .compare import diff, duck


NAMES = sorted(oracles.oracle_queries())


@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, request, root_name, name):
    root = request.getfixturevalue(root_name)
    sql = oracles.oracle_queries()[name]
    problems = diff(job(name)(spark, root), duck(root), sql)
    assert not problems, "\n".join(problems)
