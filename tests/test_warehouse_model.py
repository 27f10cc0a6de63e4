"""Every load, staging and report job returns what the row-at-a-time model works out."""

import pytest

from tests.compare import first_difference, normalised_rows, spark_rows
from tests.warehouse_model import JOBS
from tillhouse import jobs


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_model(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    found = spark_rows(getattr(jobs, name)(spark, folder))
    assert found
    difference = first_difference(found, normalised_rows(JOBS[name](folder)))
    assert difference is None, difference
