"""Test that each CLI command runs its job and writes output to the documented location."""

import pytest

from salesvane import cli


@pytest.fixture
def run(spark, shop_folder, tmp_path):
    def run_command(*args: str, output: str = "out") -> None:
        cli.main([*args, f"--input={shop_folder}", f"--output={tmp_path / output}"])

    return run_command


@pytest.mark.parametrize(
    ("words", "written"),
    [
        (["query", "territory_growth"], "."),
        (["validate"], "version=0"),
        (["fact"], "outcome=accepted/order_year=2020"),
        (["sketches"], "version=0"),
        (["merge"], "product_revenue/snapshots/version=1"),
        (
            ["history", "--cut-offs", "2021-12-31", "2022-12-31"],
            "changes/version=20221231",
        ),
        (["stream", "daily-revenue"], "table/changes/version=0"),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_command_writes_parquet_output(run, tmp_path, words, written):
    run(*words)
    assert list((tmp_path / "out" / written).glob("*.parquet"))


def test_fitted_model_scores_later_date(spark, run, tmp_path, caplog):
    run("fit", "lapse-risk", "--day=2022-01-01", output="model")
    run("score", "lapse-risk", "--day=2024-01-01", f"--fitted={tmp_path / 'model'}")
    assert "area_under_roc" in caplog.text
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_list_command_prints_query_descriptions(capsys):
    cli.main(["list"])
    assert "Report: an expansion budget" in capsys.readouterr().out
