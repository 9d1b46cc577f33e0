"""The command-line runner lists jobs and writes a job's result."""

import os

from portflow.__main__ import jobs, main


def test_jobs_are_discovered():
    found = jobs()
    for name in ("berthing_fact", "monthly_port_throughput", "archives_to_warehouse", "catalog_years"):
        assert name in found


def test_main_writes_parquet(spark, sf0001, scratch):
    out = os.path.join(scratch, "out")
    assert main(["late_row_report", sf0001, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["file_year", "berth_year", "rows"]
