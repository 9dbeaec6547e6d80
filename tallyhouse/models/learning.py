"""Generalised linear models whose features and predictions are plain column expressions."""

import warnings
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import compress

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, exp, expr, lit, try_divide

from tallyhouse.functions.aggregates import alias_columns
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.sizing import spread
from tallyhouse.sources.scratch import cached, materialize

# Just enough L2 regularisation to handle collinear features and perfectly separable labels.
_RIDGE = 1e-4
# Newton's method converges quadratically, so little is gained after a step this small.
_STEP_TOLERANCE = 0.01
_MAX_ITERATIONS = 50
# Label means that a family could fit only with an infinite intercept.
_DEGENERATE_MEANS = {"gaussian": (), "poisson": (0,), "binomial": (0, 1)}


@dataclass(frozen=True)
class LinearModel:
    """A linear model over mean-centred features, with coefficients keyed by column name."""

    baseline: float
    coefficients: Mapping[str, float]
    means: Mapping[str, float]

    def effect_of(self, features: Iterable[str]) -> Column:
        """Return the contribution of `features` to the linear predictor. Nulls contribute zero."""
        terms = [
            (_centred_feature_sql(name, self.means), self.coefficients[name])
            for name in features
        ]
        return expr(" + ".join(f"{value} * {weight!r}D" for value, weight in terms))

    def predictor(self) -> Column:
        """Return the linear predictor, on the scale of the model's link function."""
        return self.baseline + self.effect_of(self.coefficients)


def fit(
    df: DataFrame,
    features: Iterable[str],
    label: Column,
    family: str = "gaussian",
    offset: Column | None = None,
) -> LinearModel | None:
    """Fit a GLM on the rows with a non-null `label`, imputing null features with the mean.

    Returns None if the labels are degenerate: all null, a single class, or no events. Constant
    features get a coefficient of 0. Each iteration is one parallel pass that aggregates a small
    matrix. Warns if the fit does not converge.
    """
    features = list(features)
    targets = {
        "label": label.cast("double"),
        "offset": lit(0.0) if offset is None else offset,
    }
    train_df = df.select(*alias_columns(targets), *features).dropna(subset="label")
    row_count, mean_label, raw_means, has_variance = train_df.agg(
        F.count("*"),
        avg("label"),
        array(*map(avg, features)),
        array(*(F.min(name) < F.max(name) for name in features)),
    ).first()
    if mean_label is None or mean_label in _DEGENERATE_MEANS[family]:
        return None

    means = {name: float(mean or 0) for name, mean in zip(features, raw_means)}
    # Drop constant features: centring leaves rounding noise that the solver would scale up and fit.
    varying_features = list(compress(features, has_variance))
    centred_cols = [
        expr(_centred_feature_sql(name, means)) for name in varying_features
    ] or [lit(0.0)]
    estimator = GeneralizedLinearRegression(
        family=family,
        offsetCol="offset",
        regParam=_RIDGE,
        tol=_STEP_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    vector = array_to_vector(array(*centred_cols))
    # Every pass reads the cached vectors, which are many times the size of the stored rows.
    with cached(
        spread(train_df, row_count).select(*targets, vector.alias("features"))
    ) as vectors:
        model = estimator.fit(vectors)
    if model.summary.numIterations >= _MAX_ITERATIONS:
        warnings.warn(
            f"the {family} fit did not settle in {_MAX_ITERATIONS} steps", stacklevel=2
        )
    coefficients = dict(zip(varying_features, model.coefficients.toArray().tolist()))
    return LinearModel(
        model.intercept, dict.fromkeys(features, 0.0) | coefficients, means
    )


def fit_predict_probability(
    df: DataFrame, features: Iterable[str], label: Column
) -> Column:
    """Fit a logistic regression and return the probability of `label`, or 0.5 if a class is absent."""
    model = fit(df, features, label, "binomial")
    return 1 / (1 + exp(-model.predictor())) if model else lit(0.5)


def with_target_encoding(
    df: DataFrame, key: str, label: Column, output_col: str, smoothing: int = 50
) -> tuple[DataFrame, DataFrame]:
    """Target-encode `key` as the category's mean `label` minus the global mean.

    This turns a categorical column of any cardinality into one feature. Small groups are shrunk
    towards zero as if they had `smoothing` extra rows at the global mean. Returns two DataFrames:
    one for training, with leave-one-out encoding to prevent target leakage, and one for prediction.
    """
    target = label.cast("double")
    group_totals = df.groupBy(key).agg(
        F.sum(target).alias("_sum"), F.count(target).alias("_count")
    )
    group_totals = materialize(group_totals)
    joined_df = df.join(broadcast_if_small(group_totals), key, "left")
    (global_mean,) = group_totals.agg(
        try_divide(F.sum("_sum"), F.sum("_count"))
    ).first()

    def encode(total: Column, count: Column) -> DataFrame:
        encoding = coalesce(
            (total - count * lit(global_mean)) / (count + smoothing), lit(0)
        )
        return joined_df.select(*df.columns, encoding.alias(output_col))

    total, count = col("_sum"), col("_count")
    row_target = coalesce(target, lit(0))
    has_target = target.isNotNull().cast("int")
    return encode(total - row_target, count - has_target), encode(total, count)


def _centred_feature_sql(feature: str, means: Mapping[str, float]) -> str:
    return f"coalesce(`{feature}` - {means[feature]!r}D, 0)"
