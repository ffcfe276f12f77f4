"""The command-line entry runs a job by name, writes its result and never overwrites."""

import pytest

from tests.compare import assert_same_rows
from touchline.__main__ import find_job, main
from touchline.plans import reports


def test_cli_writes_a_job_result(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    out = f"{scratch}/team_stats"
    main(["team_stats", root, "--out", out])
    assert_same_rows(spark.read.parquet(out).collect(), reports.team_stats(spark, root).collect())
    with pytest.raises(Exception):
        main(["team_stats", root, "--out", out])


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
