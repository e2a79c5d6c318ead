"""Shared test assertions and single-machine reference implementations."""

import contextlib
import csv
import io
import math
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq

from ebbline.sinks.reports import report_path


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def read_table_rows(data_dir, name):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def as_tuples(table):
    """Return the rows of a DataFrame or Arrow table as tuples."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both inputs contain the same rows in any order, within a floating-point tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows if isinstance(rows, list) else as_tuples(rows)),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame matches a DuckDB query in column names, types and rows. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    return actual.num_rows


def get_physical_plan(df):
    """Return the formatted physical plan of a DataFrame."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_scalable_plan(df):
    """Assert that the plan has no Cartesian or nested-loop joins, row-at-a-time Python UDFs or unpartitioned windows."""
    plan = get_physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )", plan
    )


def read_report_rows(output_dir, name):
    """Read a CSV report as dictionaries of strings, in file order."""
    rows = []
    files = sorted(Path(report_path(output_dir, name)).glob("*.csv"))
    assert files, f"there is no report {name}"
    for path in files:
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def pairwise_auc(scores, labels):
    """Compute ROC AUC as the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean(np.sign(differences)) + 1) / 2


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def fit_logistic_newton(design, targets, weights=1.0, l2_penalty=0.0):
    """Return the coefficients minimizing weighted log loss plus ``l2_penalty / 2`` times their squared L2 norm."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(200):
        probs = sigmoid(design @ coefficients)
        gradient = design.T @ (weights * (probs - targets)) + l2_penalty * coefficients
        hessian = (
            design.T * (weights * probs * (1 - probs))
        ) @ design + l2_penalty * np.eye(len(coefficients))
        coefficients -= np.linalg.lstsq(hessian, gradient)[0] / 2
    return coefficients


def fit_reference_baseline(train, features):
    """Fit a standardized, class-balanced logistic regression on a pandas DataFrame.

    Return the coefficients and a scoring function.
    """
    values = train[list(features)].fillna(0).to_numpy(float)
    labels = train["churned"].to_numpy(int)
    mean = values.mean(axis=0)
    scale = np.where(np.ptp(values, axis=0) > 0, values.std(axis=0), 1)

    def build_design_matrix(df):
        return np.c_[
            (df[list(features)].fillna(0).to_numpy(float) - mean) / scale,
            np.ones(len(df)),
        ]

    coefficients = fit_logistic_newton(
        build_design_matrix(train),
        labels,
        len(labels) / (2 * np.bincount(labels)[labels]),
        1.0,
    )
    return coefficients, lambda df: sigmoid(build_design_matrix(df) @ coefficients)


def assert_valid_risk_bands(scores):
    """Assert that the risk bands in a pandas DataFrame have the exact expected sizes and are ordered by score."""
    n_rows = len(scores)
    boundaries = [0, n_rows * 60 // 100, n_rows * 85 // 100, n_rows * 95 // 100, n_rows]
    sorted_scores = np.sort(scores["risk_score"])
    for band, start, end in zip(
        ["Low", "Medium", "High", "Critical"], boundaries, boundaries[1:]
    ):
        assert sorted(scores["risk_score"][scores["risk_band"] == band]) == list(
            sorted_scores[start:end]
        )


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        math.inf if math.isnan(value) else round(value, 6)
        for value in row
        if isinstance(value, float)
    ]


def _close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
