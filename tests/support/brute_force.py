"""Single-machine reference implementations of the models, computed directly from the input rows."""

import csv
import math
import re

import numpy as np

from kibblefit.domain import AGE_CLASS, AGE_INPUTS
from kibblefit.sources.schemas import CEREAL_CSV_LAYOUT, DOG_CSV_LAYOUT
from tests.support.tables import read_rows


def is_finite(row, columns):
    return all(row[name] is not None and math.isfinite(row[name]) for name in columns)


def deduplicate(rows):
    """Deduplicate redelivered feed rows by ID, which must be the first column."""
    return list({next(iter(row.values())): row for row in rows}.values())


def training(tables, features):
    return [
        row
        for row in read_rows(tables, "cereals")
        if is_finite(row, [*features, "rating"])
    ]


def holdout(tables, features):
    return [
        row
        for row in deduplicate(read_rows(tables, "cereal_submissions"))
        if is_finite(row, [*features, "rating"])
    ]


def xy(rows, features):
    x = np.array(
        [[row[name] for name in features] for row in rows], dtype=float
    ).reshape(len(rows), len(features))
    return x, np.array([row["rating"] for row in rows], dtype=float)


def csv_records(tables, name):
    """Parse a table of raw CSV lines into dicts of string values, skipping headers and blank lines."""
    columns = list(
        (DOG_CSV_LAYOUT if name == "dog_csv_lines" else CEREAL_CSV_LAYOUT).types
    )
    texts = [
        line["line_text"].removesuffix("\r")
        for line in read_rows(tables, name)
        if line["line_no"] != 1
    ]
    rows = csv.reader(text for text in texts if text.strip(" "))
    return [
        {
            column: cell or None
            for column, cell in zip(columns, cells + [""] * len(columns))
        }
        for cells in rows
    ]


def usable_cereal_lines(tables, features):
    def parse_number(text):
        return float(text) if text and re.fullmatch(r"[0-9eE.+-]+", text) else None

    numeric_columns = [*features, "rating"]
    records = csv_records(tables, "cereal_csv_lines")
    typed_rows = [
        {**row, **{name: parse_number(row[name]) for name in numeric_columns}}
        for row in records
    ]
    return [row for row in typed_rows if is_finite(row, numeric_columns)]


def least_squares(x, y, reg_param=0.0):
    """Return least-squares coefficients and intercept, augmenting the design matrix to apply the ridge penalty."""
    non_constant = np.ptp(x, axis=0) > 0
    coefficients = np.zeros(x.shape[1])
    if np.ptp(y) > 0 and non_constant.any():
        std_devs = x.std(axis=0)[non_constant]
        penalty = np.eye(len(std_devs)) * math.sqrt(len(y) * reg_param / y.std())
        design_matrix = np.vstack(
            [(x - x.mean(axis=0))[:, non_constant] / std_devs, penalty]
        )
        target = np.append(y - y.mean(), np.zeros(len(std_devs)))
        coefficients[non_constant] = (
            np.linalg.lstsq(design_matrix, target, rcond=1e-9)[0] / std_devs
        )
    return coefficients, y.mean() - x.mean(axis=0) @ coefficients


def predict(model, x):
    return x @ np.asarray(model[0]) + model[1]


def rmse(predicted, y):
    return math.sqrt(np.mean((np.asarray(predicted) - y) ** 2))


def r2(predicted, y):
    return 1 - rmse(predicted, y) ** 2 / y.var()


def huber_objective(x, y, reg_param, coefficients, intercept, sigma):
    z = np.abs(y - predict((coefficients, intercept), x)) / sigma
    loss = np.where(z <= 1.35, z**2, 2.7 * z - 1.35**2)
    return np.mean(sigma + sigma * loss) / 2 + reg_param / 2 * np.sum(
        (x.std(axis=0, ddof=1) * coefficients) ** 2
    )


def greedy_tree(x, y, queries, depth=5):
    """Fit a least-squares regression tree by exhaustive split search and return predictions for ``queries``."""
    splits = []
    for feature in range(x.shape[1] if depth else 0):
        order = np.argsort(x[:, feature])
        values, left_sums, n_left = (
            x[order, feature],
            np.cumsum(y[order])[:-1],
            np.arange(1, len(y)),
        )
        scores = left_sums**2 / n_left + (y.sum() - left_sums) ** 2 / (len(y) - n_left)
        splits += [
            (scores[i], feature, values[i : i + 2].mean())
            for i in np.flatnonzero(np.diff(values))
        ]
    predicted = np.full(len(queries), y.mean())
    if splits:
        _, feature, threshold = max(splits)
        for compare in (np.less_equal, np.greater):
            train_mask = compare(x[:, feature], threshold)
            query_mask = compare(queries[:, feature], threshold)
            predicted[query_mask] = greedy_tree(
                x[train_mask], y[train_mask], queries[query_mask], depth - 1
            )
    return predicted


def code_lists(dogs):
    def assign_codes(values):
        return {
            value: code
            for code, value in enumerate(
                sorted(values, key=lambda v: (v is None, v or ""))
            )
        }

    return {
        name: assign_codes({dog[name] for dog in dogs})
        for name in (*AGE_INPUTS, AGE_CLASS)
    }


def logistic_loss(train, test, codes):
    """Fit multinomial logistic regression on ordinal-encoded ``train`` and return mean cross-entropy on ``test``."""

    def encode(dogs):
        encoded = np.array([[codes[name][dog[name]] for name in codes] for dog in dogs])
        unique_rows, counts = np.unique(encoded, axis=0, return_counts=True)
        return (
            unique_rows[:, :-1].astype(float),
            unique_rows[:, -1],
            counts / counts.sum(),
        )

    x, y, sample_weight = encode(train)
    means = sample_weight @ x
    std_devs = np.sqrt(sample_weight @ (x - means) ** 2) + 1e-9

    def build_design_matrix(inputs):
        return np.column_stack([(inputs - means) / std_devs, np.ones(len(inputs))])

    def predict_proba(inputs):
        exp_logits = np.exp(build_design_matrix(inputs) @ params)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    one_hot = np.eye(len(codes[AGE_CLASS]))
    params = np.zeros((x.shape[1] + 1, len(one_hot)))
    for _ in range(600):
        params -= (
            1.5
            * build_design_matrix(x).T
            @ ((predict_proba(x) - one_hot[y]) * sample_weight[:, None])
        )
    x, y, sample_weight = encode(test)
    return -sample_weight @ np.log(predict_proba(x)[np.arange(len(y)), y])


def assert_near_rank(value, sorted_values, quantile, rel_error):
    """Assert that ``value`` is in ``sorted_values`` with a rank within ``rel_error * n + 1`` of ``quantile * n``."""
    n = len(sorted_values)
    first = np.searchsorted(sorted_values, value, "left") + 1
    last = np.searchsorted(sorted_values, value, "right")
    assert (
        first <= last
        and first <= quantile * n + rel_error * n + 1
        and last >= quantile * n - rel_error * n - 1
    )


def assert_summary_matches(summary, values, rel_error):
    """Assert that ``summary`` holds the count, mean, standard deviation, min, three quartiles and max of ``values``."""
    n, mean, std_dev, minimum, *quartiles, maximum = summary
    values = np.sort(np.array(values, dtype=float))
    assert (n, minimum, maximum) == (len(values), values[0], values[-1])
    assert math.isclose(mean, values.mean(), rel_tol=1e-9, abs_tol=1e-9)
    assert (
        std_dev is None
        if n == 1
        else math.isclose(std_dev, values.std(ddof=1), rel_tol=1e-9, abs_tol=1e-9)
    )
    for value, quantile in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
        assert_near_rank(value, values, quantile, rel_error)
