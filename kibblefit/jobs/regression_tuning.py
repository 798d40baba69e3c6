"""Grid-search ninety linear regression configurations, skip failed trials and select the lowest test RMSE."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibblefit.domain import (
    ALL_FEATURES,
    DEFAULT_SEED,
    ELASTIC_NETS,
    LOSSES,
    MAX_ITERS,
    REG_PARAMS,
)
from kibblefit.jobs.cereal_intake import summarize_splits, assign_splits, ingest_cereals
from kibblefit.models.linear import evaluate_models, save_model
from kibblefit.models.tuning import argmin_with_tolerance, build_param_grid, run_trials
from kibblefit.operators.frames import create_local_df
from kibblefit.operators.splits import SPLIT_NAMES, TEST, TRAIN, VALIDATION
from kibblefit.report import Report
from kibblefit.sources.schemas import to_ddl

_PARAM_GRID_SCHEMA = "grid_pos int, max_iter int, loss string, reg_param double, elastic_net double, status string"


def run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    skip_unknown: bool = False,
    validation_share: float = 0.0,
) -> DataFrame:
    """Return one row per hyperparameter combination, and write the best model to ``<output>/model.json``.

    Selecting the model on the test split makes its test RMSE slightly optimistic. With ``validation_share``,
    it is selected on a validation split of that size instead, and the result includes ``validation_rmse``.
    """
    eval_splits, selection_split = (
        (SPLIT_NAMES, VALIDATION) if validation_share else ((TRAIN, TEST), TEST)
    )
    with Report(spark, "regression-tuning", output) as report:
        cereals = assign_splits(
            ingest_cereals(spark, source, ALL_FEATURES, report, skip_unknown),
            seed,
            validation_share,
        )
        splits = summarize_splits(cereals, ALL_FEATURES)
        report.figures(
            "Split", **{f"n_{split}": splits[split].moments.n for split in eval_splits}
        )

        grid = build_param_grid(MAX_ITERS, LOSSES, REG_PARAMS, ELASTIC_NETS)
        trials = run_trials(grid, *splits[TRAIN])
        metrics = {
            split: evaluate_models([trial.model for trial in trials], *splits[split])
            for split in eval_splits
        }
        trial_rmses = [
            {f"{split}_rmse": metrics[split][i].rmse for split in eval_splits}
            for i in range(len(grid))
        ]
        best_index = argmin_with_tolerance(
            [rmses[f"{selection_split}_rmse"] for rmses in trial_rmses]
        )
        report.lap(f"Tried {len(grid)} settings")

        rows = []
        for i, (params, _, failure) in enumerate(trials):
            if failure:
                report.figures("Skipped", **params._asdict(), reason=failure)
            rows.append(
                (
                    i + 1,
                    *params,
                    "failed" if failure else "ok",
                    *trial_rmses[i].values(),
                    i == best_index,
                )
            )
        result = create_local_df(
            spark,
            rows,
            f"{_PARAM_GRID_SCHEMA}, {to_ddl(dict.fromkeys(trial_rmses[0], 'double'))}, is_best boolean",
        )
        report.table("Settings", result.columns, rows)
        if best_index is None:
            report.note("No setting could be both fitted and judged.")
        else:
            report.figures(
                "Best setting",
                **trials[best_index].setting._asdict(),
                **trial_rmses[best_index],
            )
            save_model(spark, trials[best_index].model, f"{report.folder}/model.json")
    return result
