"""The command-line runner finds jobs by name and writes their results."""

from __future__ import annotations

import os

import pytest

from ledgerstream.plans import analyses
from ledgerstream.run import main


def test_runner_writes_job_result(spark, tiny_dir, scratch):
    out = os.path.join(scratch, "volume")
    assert main(["transfer_volume_by_source_account", tiny_dir, out]) == 0
    written = spark.read.parquet(out)
    expected = analyses.transfer_volume_by_source_account(spark, tiny_dir)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))
