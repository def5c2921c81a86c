"""Ridge logistic regression on categorical and small count features, fitted to pre-aggregated rows.

Rows with identical features carry the same information, so they are aggregated first. The optimizer then
iterates over a table whose size does not grow with the cohort.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwatch.operators.rows import explode_literals
from graftwatch.scratch import stage, transient_scratch
from graftwatch.sources.store import TableSet

MAX_GRADIENT = 1e-3
"""Convergence tolerance for the largest absolute partial derivative of the loss per trial."""

_INTERCEPT = "intercept"
_ALL_LEVELS = 2**31 - 1


@dataclass(frozen=True)
class ModelTerms:
    """The terms of the linear predictor, excluding the intercept.

    Attributes:
        factors: Groups of categorical columns. Each combination of a group's values, including nulls, has an effect.
        counters: Columns of small counts. Each has one effect, which is multiplied by the count.
    """

    factors: Sequence[Sequence[str]]
    counters: Sequence[str] = ()

    def of_row(self) -> Column:
        """Return the names of the effects that apply to a row, with each counter repeated by its count."""
        levels = (
            F.to_json(F.struct(*factor), {"ignoreNullFields": "false"})
            for factor in self.factors
        )
        counter_terms = (
            F.array_repeat(F.lit(name), F.col(name)) for name in self.counters
        )
        return F.concat(F.array(F.lit(_INTERCEPT), *levels), *counter_terms)


@dataclass(frozen=True)
class RateModel:
    """A logistic model of the probability of a positive outcome. Levels unseen in training have no effect."""

    terms: ModelTerms
    effects: dict[str, float]

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        terms: ModelTerms,
        trials_col: str,
        positives_col: str,
        penalty: float = 1.0,
        prior_trials: float = 1.0,
    ) -> Self:
        """Minimise the log loss over all trials plus ``penalty`` times half the sum of the squared effects.

        Args:
            prior_trials: The weight of a pseudo-observation split evenly between both labels. It keeps the
                intercept finite when there are no trials, or all have the same outcome.

        Raises:
            ArithmeticError: The optimizer did not converge.
        """
        weight = F.when(F.col("label") == 1, F.col(positives_col)).otherwise(
            F.col(trials_col) - F.col(positives_col)
        )
        outcomes = counts.withColumn("label", explode_literals([0.0, 1.0])).select(
            terms.of_row().alias("terms"), "label", weight.alias("weight")
        )
        prior = counts.sparkSession.range(2).select(
            F.lit([_INTERCEPT]), "id", F.lit(prior_trials / 2)
        )
        with transient_scratch():
            training = stage(outcomes.union(prior).hint("rebalance"))
            total_weight = training.agg(F.sum("weight")).first()[0]
            encoder = CountVectorizer(
                inputCol="terms", outputCol="features", vocabSize=_ALL_LEVELS
            ).fit(training)
            model = LogisticRegression(
                weightCol="weight",
                regParam=penalty / total_weight,
                standardization=False,
                maxIter=300,
                tol=1e-9,
            ).fit(encoder.transform(training))
            error = (
                F.col("weight")
                * (vector_to_array(F.col("probability"))[1] - F.col("label"))
            ).alias("error")
            errors = model.transform(encoder.transform(training)).select(
                F.explode("terms").alias("term"), error
            )
            gradients = errors.groupBy("term").sum("error").collect()
        effects = dict(
            zip(encoder.vocabulary, model.coefficients.toArray().tolist(), strict=True)
        )
        gradient = (
            max(abs(grad + penalty * effects[term]) for term, grad in gradients)
            / total_weight
        )
        if not gradient <= MAX_GRADIENT:
            raise ArithmeticError(
                f"The rate model has not converged: its gradient is still {gradient:.2g}"
            )
        effects[_INTERCEPT] += model.intercept
        return cls(terms, effects)

    @classmethod
    def load(cls, table_set: TableSet) -> Self:
        fields = json.loads(table_set.read("model").first()["json"])
        return cls(ModelTerms(**fields["terms"]), fields["effects"])

    def save(self, table_set: TableSet) -> None:
        one_row = table_set.spark.range(1, numPartitions=1)
        table_set.replace(
            model=one_row.select(F.lit(json.dumps(asdict(self))).alias("json"))
        )

    def log_odds(self, terms: ModelTerms | None = None) -> Column:
        """Return the intercept plus a row's effects, optionally restricted to a subset of the model's ``terms``."""
        effects = F.from_json(F.lit(json.dumps(self.effects)), "map<string, double>")
        names = (terms or self.terms).of_row()
        return F.aggregate(
            names,
            F.lit(0.0),
            lambda acc, name: acc + F.zeroifnull(F.try_element_at(effects, name)),
        )

    def rate(self) -> Column:
        """Return a row's predicted probability of a positive outcome."""
        return 1 / (1 + F.exp(-self.log_odds()))
