"""The command line runs a published query and gates on failing data tests."""

import os
import tempfile

from ledgerlake.__main__ import main


def test_runs_and_writes(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="ledgerlake-cli-"), "net")
    assert main(["net_revenue", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_failing_tests_fail_the_run(spark, sf001):
    assert main(["quality_report", sf001]) == 0
    assert main(["quality_report", sf001, "--fail-on-test-failure"]) == 1
