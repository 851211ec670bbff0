"""Fit small models on the driver and convert their coefficients to Spark expressions."""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from chalkline.functions.expressions import double, literal, explode_records
from chalkline.sources.schemas import column_types

_MAX_NEWTON_STEPS = 200


class ConvergenceError(RuntimeError):
    """Raised when an iterative solver fails to converge within its tolerance."""


def fit_logistic(cells: Iterable[Row], terms: Sequence[str]) -> dict[str, float]:
    """Fit an L2-regularized logistic regression using Newton's method.

    Minimizes the summed log loss plus half the sum of squared coefficients. Each cell holds a value
    for every term and the counts `trials` and `events`.
    """
    columns = (*terms, "trials", "events")
    sorted_rows = sorted([cell[name] for name in columns] for cell in cells)
    data = np.array(sorted_rows, dtype=float).reshape(-1, len(columns))
    design = data[:, :-2]
    trials = data[:, -2]
    events = data[:, -1]
    coefficients = np.zeros(len(terms))
    for _ in range(_MAX_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (trials * probability - events) + coefficients
        hessian = (
            design.T * (trials * probability * (1 - probability))
        ) @ design + np.eye(len(terms))
        step = np.linalg.solve(hessian, gradient)
        # Damp steps with a large change in log odds, where Newton's method would overshoot.
        max_change = np.abs(design @ step).max(initial=0.0)
        coefficients -= step / max(1.0, max_change)
        if max_change < 1e-8:
            return dict(zip(terms, coefficients.tolist(), strict=True))
    raise ConvergenceError(
        f"the logistic model still moves after {_MAX_NEWTON_STEPS} steps"
    )


def linear_predictor_expr(coefficients: Mapping[str, float]) -> str:
    """Return SQL for the sum of columns or expressions weighted by their coefficients."""
    products = (f"{double(value)} * ({term})" for term, value in coefficients.items())
    return f"({' + '.join(products)})"


def sigmoid_expr(log_odds: str) -> str:
    """Return SQL that converts log odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def create_literal_df(
    spark: SparkSession, schema: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame from SQL literals, avoiding Python workers on the executors."""
    types = column_types(schema)
    records = (
        {
            name: f"CAST({literal(value)} AS {data_type})"
            for (name, data_type), value in zip(types.items(), row, strict=True)
        }
        for row in rows or [[None] * len(types)]
    )
    return spark.range(1 if rows else 0, numPartitions=1).selectExpr(
        explode_records(records)
    )
