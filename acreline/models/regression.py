"""Ridge-penalised linear and logistic regression on nullable numeric and categorical features of any cardinality.

Spark ML jointly fits the numeric features and the most frequent levels. All levels are then backfitted, regardless
of cardinality: each level's effect is estimated by aggregating the model's residuals, and joined back to the rows.
The two steps alternate until convergence, and no level is dropped.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    desc,
    exp,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from acreline.operators.joins import skew_join
from acreline.sources.workspace import materialized, release_materialized

LINEAR, LOGISTIC = "gaussian", "binomial"

# Maximum number of levels in the joint solver, whose matrix grows quadratically. Backfitting covers the rest.
JOINTLY_SOLVED_LEVELS = 300
# Regularisation strength in rows: a backfitted level with this many rows shrinks about halfway to the baseline.
PENALTY_ROWS = 1.0
# Backfitting stops at the first iteration that reduces the squared error by less than this fraction.
MIN_IMPROVEMENT = 0.02
# Floating-point summation order is non-deterministic, so predictions are rounded to keep them reproducible.
ROUNDING_DIGITS = 6

# Newton steps overshoot where probabilities are near 0 or 1, so each log-odds update is clipped to this.
_MAX_LOG_ODDS_STEP = 3.0


def safe_exp(value: Column | str) -> Column:
    """Return ``exp(value)``, clipping the input so that the result is a finite, positive double."""
    return exp(_clip(value, 700.0))


@dataclass(frozen=True)
class Features:
    """Model features by name. A null category is its own level; a null number becomes zero plus a missing flag."""

    categories: Mapping[str, Column]
    numbers: Mapping[str, Column]

    @property
    def level_names(self) -> list[str]:
        """The names of the categorical :meth:`columns`."""
        return [f"{name}_level" for name in self.categories]

    @property
    def number_names(self) -> list[str]:
        """The names of the numeric :meth:`columns`."""
        return [*self.numbers, *(f"{name}_missing" for name in self.numbers)]

    def columns(self) -> list[Column]:
        """Return non-null feature columns: each category as ``name=value``, and each number with its missing flag."""
        levels = [
            concat_ws("=", lit(name), value) for name, value in self.categories.items()
        ]
        numbers = [
            *map(zeroifnull, self.numbers.values()),
            *map(isnull, self.numbers.values()),
        ]
        values = [*levels, *(number.cast("double") for number in numbers)]
        return [
            value.alias(name)
            for name, value in zip(self.level_names + self.number_names, values)
        ]


def with_prediction(
    training_df: DataFrame, scoring_df: DataFrame, features: Features, family: str
) -> DataFrame:
    """Fit ``label`` on ``training_df`` and add ``prediction`` to ``scoring_df``; null if there is no training data.

    Every level seen in training has an effect, and an unseen one scores as the baseline. ``training_df`` is read
    several times, so it should come from a materialized table.
    """
    row_count, min_label, max_label = training_df.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return scoring_df.withColumn("prediction", lit(min_label).cast("double"))

    level_counts = (
        training_df.select(explode(array(*features.level_names)).alias("level"))
        .groupBy("level")
        .count()
    )
    top_levels = [
        row.level
        for row in level_counts.orderBy(desc("count"), "level").take(
            JOINTLY_SOLVED_LEVELS
        )
    ]
    vectorizer = CountVectorizerModel.from_vocabulary(
        top_levels, inputCol="levels", outputCol="indicators"
    )
    assembler = VectorAssembler(
        inputCols=["indicators", *features.number_names], outputCol="features"
    )
    glm = GeneralizedLinearRegression(
        family=family, offsetCol="offset", regParam=PENALTY_ROWS / row_count, tol=1e-4
    )
    effects: dict[str, DataFrame] = {}

    def encode(df: DataFrame) -> DataFrame:
        for level_col, effect_df in effects.items():
            df = skew_join(df, effect_df, level_col, "left")
        offset = sum(
            (zeroifnull(f"{level_col}_effect") for level_col in effects), lit(0.0)
        )
        inputs = df.withColumns(
            {"offset": offset, "levels": array(*features.level_names)}
        )
        return PipelineModel([vectorizer, assembler]).transform(inputs)

    model = glm.fit(encode(training_df))
    previous_mse = math.inf
    mse = _mean_squared_error(model.transform(encode(training_df)))
    while mse < (1 - MIN_IMPROVEMENT) * previous_mse:
        for level_col in features.level_names:
            stale_effects = [effects[level_col]] if level_col in effects else []
            effects[level_col] = materialized(
                _fit_level_effects(
                    model.transform(encode(training_df)), level_col, family
                )
            )
            release_materialized(*stale_effects)
        model = glm.fit(encode(training_df))
        previous_mse = mse
        mse = _mean_squared_error(model.transform(encode(training_df)))
    prediction = F.round("prediction", ROUNDING_DIGITS).alias("prediction")
    return model.transform(encode(scoring_df)).select(*scoring_df.columns, prediction)


def _fit_level_effects(
    predictions: DataFrame, level_col: str, family: str
) -> DataFrame:
    """Return each level's effect after one Newton step on its own rows, holding all other terms fixed."""
    effect_col = f"{level_col}_effect"
    prediction = col("prediction")
    effect = F.max(effect_col) if effect_col in predictions.columns else lit(0.0)
    hessian = count("*") if family == LINEAR else F.sum(prediction * (1 - prediction))
    step = (F.sum(col("label") - prediction) - PENALTY_ROWS * effect) / (
        hessian + PENALTY_ROWS
    )
    step = step if family == LINEAR else _clip(step, _MAX_LOG_ODDS_STEP)
    return predictions.groupBy(level_col).agg((effect + step).alias(effect_col))


def _mean_squared_error(predictions: DataFrame) -> float:
    return round(
        predictions.agg(avg((col("label") - col("prediction")) ** 2)).first()[0],
        ROUNDING_DIGITS,
    )


def _clip(value: Column | str, bound: float) -> Column:
    return when(isnotnull(value), greatest(lit(-bound), least(value, lit(bound))))
