import pytest

from riskloom import cli
from tests.support import read_report


def test_every_command_prints_help(capsys):
    other_commands = ["training-set", "train", "refit", "score", "explain", "query"]
    for command in (*cli.BATCH_JOBS, *cli.STREAMING_JOBS, *other_commands):
        with pytest.raises(SystemExit, match="0"):
            cli.main([command, "--help"])
        assert "--output" in capsys.readouterr().out


def test_downstream_job_reads_upstream_output(spark, data_dir, output):
    cli.main(
        [
            "clean-cards",
            "--payments",
            f"{data_dir}/card_payments.parquet",
            "--output",
            output,
        ]
    )
    cli.main(
        [
            "score",
            "--dataset",
            "card",
            "--tables",
            output,
            "--models",
            data_dir,
            "--output",
            output,
        ]
    )
    n_rows = read_report(spark, output, "clean_cards_rows").first()["clean_rows"]
    assert spark.read.parquet(f"{output}/card/scores.parquet").count() == n_rows


def test_query_prints_and_writes_results(spark, data_dir, output, capsys):
    cli.main(
        [
            "query",
            "class_balance",
            "--tables",
            data_dir,
            "--output",
            f"{output}/reports",
            "--format",
            "csv",
        ]
    )
    assert "class_weight" in capsys.readouterr().out
    assert read_report(spark, output, "class_balance").count() == 4


def test_missing_input_exits_with_error_message(spark, tmp_path, output, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            ["features", "--purchases", f"{tmp_path}/absent.csv", "--output", output]
        )
    assert "nothing found" in capsys.readouterr().err
