"""The streaming entry point's command line."""

import pytest

from tidewater.streaming import run


def test_help_lists_jobs_and_kafka_options(capsys):
    with pytest.raises(SystemExit) as exit_info:
        run.main(["--help"])
    assert exit_info.value.code == 0
    text = capsys.readouterr().out
    for word in ("token-throughput", "presence", "--min-partitions", "--max-offsets-per-trigger", "--root"):
        assert word in text


def test_unknown_job_is_rejected(capsys):
    with pytest.raises(SystemExit) as exit_info:
        run.main(["no-such-job", "--root", "/unused"])
    assert exit_info.value.code == 2
