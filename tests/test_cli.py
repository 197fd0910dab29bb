"""The command-line runner finds jobs by name and writes results."""

import pytest

from licita.__main__ import find_job, main
from licita.plans import store


def test_find_job():
    assert find_job("find_state") is store.find_state
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_writes_result(spark, sf0001, tmp_dir):
    out = f"{tmp_dir}/state"
    assert main(["find_state", sf0001, "--write", out]) == 0
    assert spark.read.parquet(out).count() == store.find_state(spark, sf0001).count()
