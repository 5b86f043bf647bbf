"""Each job with reference SQL returns exactly what the SQL states, on two table sets."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_frame
from redress import jobs
from redress.plans.oracle import REFERENCE_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = data_dir / folder
    df = getattr(jobs, name)(spark, str(path))
    assert_same_rows(df, duck_frame(path, REFERENCE_SQL[name]))
