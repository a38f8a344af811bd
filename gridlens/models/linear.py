"""Fits linear models with Spark ML and stores them as tables of parameter names and values.

A model in this form can score rows with one generated SQL expression, can be queried like any other table, and
is defined even when the training set is empty.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from gridlens.functions.expressions import literal, aliased_columns
from gridlens.plans.publish import publish
from gridlens.schema import Table
from gridlens.sources.store import Store

Parameters = Mapping[str, float]

# Maps feature names to SQL expressions, which must never evaluate to null.
Features = Mapping[str, str]

# A small ridge penalty keeps coefficients from diverging with correlated features or separable classes.
_REG_PARAMS = {"gaussian": 1e-7, "binomial": 1e-3}


def clip_expr(expr: str, limit: float) -> str:
    """Build SQL that clips ``expr`` to +/- ``limit`` so data entry errors cannot dominate. Null becomes 0."""
    return f"least(greatest(coalesce({expr}, 0), -{limit}D), {limit}D)"


def fit_linear(
    df: DataFrame, features: Features, label: str, family: str = "gaussian"
) -> Parameters:
    """Fit a least-squares (gaussian) or logistic (binomial) model and return its ``intercept`` and coefficients.

    Constant features are dropped. If the label is constant, only the intercept is fitted. ``df`` is evaluated
    several times, so it should be cheap to compute.
    """
    columns = {
        name: f"CAST({expr} AS DOUBLE)"
        for name, expr in {**features, "label": label}.items()
    }
    train_df = df.select(*aliased_columns(**columns))
    stats = train_df.agg(
        *aliased_columns(
            n="count(*)",
            mean="coalesce(avg(label), 0)",
            **{c: f"min({c}) < max({c})" for c in columns},
        )
    ).collect()[0]
    varying_features = [name for name in features if stats[name]]
    if not (varying_features and stats.label):
        if family == "gaussian":
            return {"intercept": stats.mean}
        positives = stats.mean * stats.n
        return {"intercept": math.log((positives + 1) / (stats.n - positives + 1))}
    vectors_df = train_df.select(
        "label", array_to_vector(array(*varying_features)).alias("features")
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=_REG_PARAMS[family]
    ).fit(vectors_df)
    return {
        "intercept": model.intercept,
        **dict(zip(varying_features, map(float, model.coefficients))),
    }


def linear_score(model: Parameters, features: Features) -> str:
    """Build the SQL expression for the linear predictor: the intercept plus the weighted features."""
    terms = (
        f"{model[name]!r}D * CAST({expr} AS DOUBLE)"
        for name, expr in features.items()
        if name in model
    )
    return "(" + " + ".join([f"{model['intercept']!r}D", *terms]) + ")"


def _model_table(name: str) -> Table:
    return Table(name=name, columns={"parameter": "STRING", "value": "DOUBLE"})


def save_model(model: Parameters, output: Store, name: str) -> None:
    """Write a model to the output store, overwriting any existing model with the same name."""
    entries = ", ".join(
        f"{literal(parameter)}, {float(value)!r}D" for parameter, value in model.items()
    )
    params_df = output.spark.sql(
        f"SELECT stack({len(model)}, {entries}) AS (parameter, value)"
    )
    publish(output, {_model_table(name): params_df})


def load_model(output: Store, name: str) -> Parameters:
    return dict(output.snapshot().read(name).collect())
