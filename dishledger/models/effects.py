"""Additive models: a baseline plus one learned effect per category, such as a restaurant or an hour.

Features can have one category per user, so effects are stored as DataFrames. They are fitted by
aggregation and applied by joins, and never have to fit in a single process. Each effect is shrunk
towards zero by pseudo-observations at the global average; unseen categories have zero effect.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dishledger.operators.lookups import lookup_table


class AdditiveModel(NamedTuple):
    baseline: float
    effects: Mapping[str, DataFrame]

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a `score` column: the baseline plus the effect of each of the row's categories."""
        scored = rows
        for feature, effects in self.effects.items():
            scored = scored.join(
                effects.toDF(feature, f"_effect_{feature}"), feature, "left"
            )
        terms = [
            f"{self.baseline!r}D",
            *(f"coalesce(_effect_{feature}, 0)" for feature in self.effects),
        ]
        return scored.selectExpr(*rows.columns, f"{' + '.join(terms)} AS score")

    def probability(self, rows: DataFrame) -> DataFrame:
        """Add a `probability` column, interpreting the model's score as log odds."""
        return self.score(rows).selectExpr(
            "* EXCEPT (score)", "1 / (1 + exp(-score)) AS probability"
        )


def fit_log_odds(
    train_df: DataFrame, label: str, shrinkage: Mapping[str, int]
) -> AdditiveModel:
    """Fit naive Bayes for a boolean label. A category's effect is its shift in log odds from the baseline.

    `shrinkage` maps each feature column to its smoothing pseudo-count.
    """
    positives, negatives = train_df.selectExpr(
        f"count_if({label}) + 1", f"count_if(NOT {label}) + 1"
    ).first()
    base_rate = positives / (positives + negatives)
    baseline = math.log(positives / negatives)
    effects = {}
    for feature, pseudo_count in shrinkage.items():
        odds = f"(count_if({label}) + {pseudo_count * base_rate!r}D) / (count_if(NOT {label}) + {pseudo_count * (1 - base_rate)!r}D)"
        effects[feature] = lookup_table(
            train_df.groupBy(feature).agg(expr(f"ln({odds}) - {baseline!r}D"))
        )
    return AdditiveModel(baseline, effects)


def fit_means(
    train_df: DataFrame,
    target: str,
    shrinkage: Mapping[str, int],
    default_baseline: float,
) -> AdditiveModel:
    """Fit a stagewise regression: each feature, in the given order, is fitted to the residuals of the previous ones.

    `default_baseline` is used when there is no training data.
    """
    mean = train_df.selectExpr(
        f"try_divide({_deterministic_sum_sql(target)}, count(*))"
    ).first()[0]
    model = AdditiveModel(default_baseline if mean is None else mean, {})
    for feature, pseudo_count in shrinkage.items():
        effect = expr(
            f"{_deterministic_sum_sql(f'{target} - score')} / (count(*) + {pseudo_count})"
        )
        effects = lookup_table(
            model.score(train_df).groupBy(feature).agg(effect.alias("effect"))
        )
        model = model._replace(effects={**model.effects, feature: effects})
    return model


def _deterministic_sum_sql(value: str) -> str:
    """Return SQL that sums doubles as decimals, so that the result does not depend on partitioning."""
    return f"double(sum(CAST({value} AS decimal(18,9))))"
