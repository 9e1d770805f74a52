"""The command-line runner lists the jobs and runs one into a new folder."""

from salesmart.__main__ import jobs, main
from tests.conftest import data_root


def test_lists_every_job(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert all(name in out for name in jobs())
    assert len(jobs()) >= 80


def test_runs_a_job_to_parquet(spark, scratch):
    target = f"{scratch}/top"
    main(["run", "top_markets_net_sales", "--root", data_root("sf0.001"), "--param", "n=3", "--output", target])
    assert spark.read.parquet(target).count() <= 3
