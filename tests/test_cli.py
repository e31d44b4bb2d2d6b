"""The command-line entry point lists jobs and writes one job's result."""

from starhouse.__main__ import main
from starhouse.catalog import JOBS


def test_list_names_every_job(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_run_writes_the_result(spark, sf0001, tmp_path):
    target = str(tmp_path / "hours")
    main(["run", "plays_by_hour", sf0001, "--out", target])
    assert spark.read.parquet(target).count() == 24
