import pytest

from cardloom import cli
from cardloom.learning.recipes import RARITY_FOREST


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_exposes_job_parameters_as_options(spark, odd_dir, out_dir):
    assert cli.main(["top_models", odd_dir, "--k", "2", "--result", out_dir]) == 0
    top_models = spark.read.parquet(out_dir).orderBy("model_rank").collect()
    assert [row.model_name for row in top_models] == ["Z", "z"]


def test_recipe_option_overrides_hyperparameters():
    argv = ["forest_train_evaluate", "data", "--recipe", '{"maxDepth": 12}']
    assert cli.build_parser().parse_args(argv).recipe == RARITY_FOREST.but(maxDepth=12)


def test_expected_error_prints_message_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert cli.main(["metadata_describe", str(tmp_path)]) == 1
    assert "Input not found" in capsys.readouterr().err


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.get_all_jobs())
