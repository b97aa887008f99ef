"""The command-line runner lists jobs and runs one."""

import tempfile

from hostelry.__main__ import main
from hostelry.plans.catalog import JOBS
from tests.conftest import data_root


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(JOBS)


def test_runs_a_job_into_a_folder(spark):
    out = tempfile.mkdtemp(prefix="hostelry-cli-") + "/result"
    assert main(["reservations_per_suite", data_root("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
