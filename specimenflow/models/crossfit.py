"""Cross-fitting: every row is predicted by a model that was trained without it.

Rows are assigned to folds, and each fold's model is trained on all the other folds. The models are
fitted together as groups of one DataFrame, so all five need only one pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, col, explode, expr, lit, pmod, xxhash64

from specimenflow.operators.joins import join_group_summary
from specimenflow.storage.scratch import materialize

FOLDS = 5


def assign_fold(key: Column | str) -> Column:
    """Return a deterministic ``fold`` column by hashing ``key``."""
    return pmod(xxhash64(key), lit(FOLDS)).cast("int").alias("fold")


def replicate_to_other_folds(df: DataFrame) -> DataFrame:
    """Copy each row into every other fold's training set, setting ``fold`` to that fold."""
    other_folds = array_remove(lit(list(range(FOLDS))), col("fold"))
    return df.withColumn("fold", explode(other_folds))


@dataclass(frozen=True)
class Term:
    """A model term with one effect per combination of values of ``features``.

    ``damping`` is a pseudocount of zero-effect rows that shrinks each effect towards zero.
    """

    features: tuple[str, ...]
    damping: int


@dataclass(frozen=True)
class AdditiveModel:
    """A model that sums one learned effect per term. Null is treated as its own category."""

    effects: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        terms: Sequence[Term],
        effect_fn: Callable[[int], Column],
    ) -> AdditiveModel:
        """Fit the terms sequentially, each to the residuals of the previous terms.

        ``counts`` is the training data aggregated by fold and features. ``effect_fn`` takes a
        term's damping and returns the aggregate expression that corrects a group's ``score``.
        """
        # The counts are small but are scored once per fold and term, so spread them over all cores.
        num_partitions = counts.sparkSession.sparkContext.defaultParallelism
        training_df = replicate_to_other_folds(
            materialize(counts.repartition(num_partitions, *counts.columns))
        )
        model = cls()
        for term in terms:
            groups = model.score(training_df).groupBy("fold", *term.features)
            term_effects = materialize(
                groups.agg(effect_fn(term.damping).alias("_effect"))
            )
            model = cls((*model.effects, term_effects))
        return model

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` from the model for each row's fold. Unseen values contribute zero."""
        df = df.withColumn("score", lit(0))
        for term_effects in self.effects:
            df = (
                join_group_summary(df, term_effects, term_effects.columns[:-1])
                .withColumn("score", expr("score + coalesce(_effect, 0)"))
                .drop("_effect")
            )
        return df
