from unittest.mock import create_autospec

import pytest

from kibblefit.cli import JOBS, main
from kibblefit.plans import named_queries
from tests.support.tables import read_rows, write_csv_files


@pytest.mark.parametrize(
    "arguments", [[], ["query", "no_such_query", "."], *([job] for job in JOBS)]
)
def test_missing_or_invalid_arguments_exit_with_usage_error(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err


def test_job_prints_report(spark, small_tables, tmp_path, capsys):
    input_dir = write_csv_files(
        tmp_path / "in", read_rows(small_tables, "cereal_csv_lines")
    )
    main(["rating-regression", f"{input_dir}/*.csv", "--output", f"{tmp_path}/out"])
    assert "What-if food" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/out/predictions").count() > 0


@pytest.mark.parametrize(
    "arguments, expected",
    [
        (["register"], {}),
        (["owner-age", "--one-hot", "--seed", "3"], {"one_hot": True, "seed": 3}),
        (["regressor-comparison", "--skip-unknown"], {"skip_unknown": True}),
        (["regression-tuning", "--validation-share", "0.1"], {"validation_share": 0.1}),
    ],
)
def test_job_receives_only_specified_options(spark, monkeypatch, arguments, expected):
    mock_run = create_autospec(JOBS[arguments[0]].run)
    monkeypatch.setattr(JOBS[arguments[0]], "run", mock_run)
    main([*arguments, "in.csv"])
    mock_run.assert_called_once_with(spark, "in.csv", None, **expected)


def test_query_writes_result(spark, small_tables, tmp_path):
    main(["query", "dog_register_preview", small_tables, "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 20


def test_lists_all_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(named_queries()) and all(descriptions.values())
