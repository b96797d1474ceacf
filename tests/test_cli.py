"""The command-line runner."""

import os
import tempfile

from tickwire import cli
from tickwire.plans.pipelines import read_quote_history


def test_lists_every_named_job(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("quote_minute_bars", "quotes_to_keyed_table", "validate_messages", "mirror_topic"):
        assert f"{name}:" in out


def test_runs_a_job_and_writes_it(spark, sf001):
    out = tempfile.mkdtemp(prefix="tickwire-cli-") + "/bars"
    assert cli.main(["quote_minute_bars", sf001, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["symbol_id", "minute", "open", "high", "low", "close", "quotes"]
    assert written.count() > 0


def test_pipeline_resumes_on_its_checkpoint(spark, sf001):
    run = tempfile.mkdtemp(prefix="tickwire-cli-")
    arguments = ["quote_history", sf001, f"{run}/quotes", "--checkpoint", f"{run}/progress"]
    assert cli.main(arguments) == 0
    first = read_quote_history(spark, f"{run}/quotes").count()
    assert cli.main(arguments) == 0
    again = read_quote_history(spark, f"{run}/quotes")
    assert again.count() == first > 0
    assert os.listdir(f"{run}/progress/commits") and "1" not in os.listdir(f"{run}/progress/commits")
