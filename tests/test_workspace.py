"""Tables that jobs store on their way."""

import os

import pytest

from loglens.plans.workspace import scratch, shared_dir, stored


def test_scratch_tables_go_when_the_job_has_its_result_or_fails(spark):
    folder = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    with scratch(spark) as keep:
        result = stored(keep(spark.range(5), "numbers").groupBy().sum("id"), "total")
    assert [tuple(r) for r in result.collect()] == [(10,)]
    with pytest.raises(ZeroDivisionError), scratch(spark) as keep:
        keep(spark.range(5), "numbers")
        1 / 0
    assert {n.split("-")[0] for n in set(os.listdir(folder)) - before} == {"total"}
