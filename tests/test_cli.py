import os

from ordermart.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == job_names() and "monthly_revenue" in names and len(names) >= 60


def test_runs_a_job_into_parquet(spark, small_tables, scratch_dir):
    out = os.path.join(scratch_dir, "monthly")
    assert main(["monthly_revenue", small_tables, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["order_year", "order_month"] and written.count() > 0
