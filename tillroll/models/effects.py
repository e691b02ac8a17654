"""An additive model on IDs: a global mean plus a regularized effect per product, vendor and so on.

ID cardinality is too high for a coefficient vector, so each factor's effects are stored as a table.
Effects of IDs with few examples are shrunk towards zero, and unseen IDs have zero effect.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from tillroll.operators.joins import lookup_join
from tillroll.sources.storage import materialize, create_scratch_folder


@dataclass(frozen=True)
class EffectsModel:
    """A global mean and, for each factor, a lookup table from its values to their ``effect``."""

    mean: float
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``, which is never null."""
        predictions = df.withColumn(output_col, lit(self.mean))
        for factor, effects_df in self.effects.items():
            predictions = (
                lookup_join(predictions, effects_df, factor, "left", like=df)
                .withColumn(output_col, col(output_col) + coalesce("effect", lit(0.0)))
                .drop("effect")
            )
        return predictions


def fit_effects(
    train_df: DataFrame,
    target: Column,
    shrinkage: Mapping[str, float],
    default: float = 0.0,
) -> EffectsModel:
    """Fit the factors sequentially, each to the residuals of the previous ones.

    Args:
        train_df: The training data. It is scanned once and aggregated per factor combination.
        target: The numeric value to predict.
        shrinkage: The regularization strength for each factor column, as the number of examples at
            which a value gets half its observed effect.
        default: The mean to use when there is no training data.
    """
    scratch_dir = create_scratch_folder(train_df.sparkSession, "effects")
    totals = train_df.groupBy(*shrinkage).agg(
        F.sum(target).alias("total"), count("*").alias("n")
    )
    group_stats = materialize(totals, scratch_dir)
    mean = group_stats.agg(try_divide(F.sum("total"), F.sum("n"))).first()[0]
    model = EffectsModel(default if mean is None else mean, {})
    for factor, strength in shrinkage.items():
        residual_sum = F.sum(col("total") - col("n") * col("predicted"))
        effects = (
            model.predict(group_stats.filter(col(factor).isNotNull()), "predicted")
            .groupBy(factor)
            .agg((residual_sum / (F.sum("n") + strength)).alias("effect"))
        )
        model = EffectsModel(
            model.mean, {**model.effects, factor: materialize(effects, scratch_dir)}
        )
    return model
