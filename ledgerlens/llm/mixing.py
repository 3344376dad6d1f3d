"""Mixing documents to target weights when domains are soft.

A classifier fitted to a labelled table gives every document a probability
for each domain.  Each document then gets a nonnegative rate, the expected
number of times it is used, such that the expected tokens of every domain
match the targets.  The rates solve a least-squares problem by projected
gradient descent; each round is one aggregation over the documents, and only
one number per domain returns to the driver.  DataFrame operations only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import hash_sample

#: Words are hashed into this many features; the classifier weighs only those that tell domains apart best.
FEATURES, TELLING = 1 << 16, 2_000


def words_and_signs(text: Column) -> Column:
    """Every lower-cased word and every run of other signs in ``text``; none for null."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+|[^\p{L}\s]+"), F.lit(0))
    return F.array_distinct(found)


def token_count(text: Column) -> Column:
    """Words of ``text``, the unit in which domains are weighed; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


@dataclass
class DomainClassifier:
    """Logistic regression over hashed words; ``domains`` names its classes in order."""

    domains: list[str]
    model: PipelineModel | None

    def posteriors(self, docs: DataFrame, text: str = "text", name: str = "posteriors") -> DataFrame:
        """``docs`` plus ``name``: the probability of each domain.  Without any domain the array is empty."""
        if self.model is None:
            return docs.withColumn(name, F.array().cast("array<double>"))
        scored = self.model.transform(docs.withColumn("_words", words_and_signs(F.col(text))))
        return scored.select(*docs.columns, vector_to_array("_probability").alias(name))


def learn_domains(docs: DataFrame, labelled: DataFrame, domain: str = "domain", key: str = "doc_id",
                  text: str = "text", sample: int = 20_000) -> DomainClassifier:
    """Fit the classifier to the documents that ``labelled`` (``key, domain``) names.

    About ``sample`` of its rows are used, chosen by a hash of the key, so
    fitting costs the same at every size and the chosen keys are few enough
    to broadcast.  Rows with a null key or domain, or without a document, are
    not used.  The penalty keeps only words that clearly tell domains apart.
    """
    usable = labelled.where(F.col(key).isNotNull() & F.col(domain).isNotNull())
    chosen = usable.where(hash_sample(F.col(key), sample, usable.count()))
    chosen = chosen.select(key, F.col(domain).alias("_domain")).limit(2 * sample)
    texts = docs.select(key, text).join(F.broadcast(chosen), key)
    texts = texts.select("_domain", words_and_signs(F.col(text)).alias("_words"))
    texts = texts.repartition(docs.sparkSession.sparkContext.defaultParallelism).persist()
    domains = sorted(row[0] for row in texts.select("_domain").distinct().collect())
    if not domains:
        return DomainClassifier([], None)
    numbered = texts.withColumn("_label", (F.array_position(F.array(*map(F.lit, domains)), F.col("_domain")) - 1)
                                .cast("double"))
    model = Pipeline(stages=[
        HashingTF(inputCol="_words", outputCol="_all", numFeatures=FEATURES, binary=True),
        UnivariateFeatureSelector(featuresCol="_all", outputCol="_features", labelCol="_label").setFeatureType(
            "categorical").setLabelType("categorical").setSelectionThreshold(TELLING),
        LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability",
                           rawPredictionCol="_raw", predictionCol="_prediction", family="multinomial",
                           regParam=0.0005, elasticNetParam=1.0, standardization=False, maxIter=40)]).fit(numbered)
    texts.unpersist()
    return DomainClassifier(domains, model)


def _solve(matrix: list[list[float]], right: list[float]) -> list[float]:
    """Solution of a small symmetric system; directions without any tokens are left alone."""
    return np.linalg.lstsq(np.array(matrix), np.array(right), rcond=1e-9)[0].tolist()


def rate_after(posteriors: Column, steps: list[list[float]]) -> Column:
    """The rate of a document with these domain probabilities after the given gradient steps, starting from 1."""
    taken = F.lit(1.0)
    for step in steps:
        slope = sum((F.get(posteriors, F.lit(k)) * g for k, g in enumerate(step)), F.lit(0.0))
        taken = F.greatest(F.lit(0.0), taken - slope)
    return taken


def fit_rates(docs: DataFrame, targets: list[float], tokens: str = "tokens", posteriors: str = "posteriors",
              rounds: int = 40, tolerance: float = 1e-3) -> list[list[float]]:
    """Gradient steps after which expected tokens per domain match ``targets`` (see :func:`rate_after`).

    Minimises the squared distance between expected and target tokens over
    nonnegative rates.  A document's gradient is measured per token and the
    distance in units of each domain's own spread, which makes a step length
    of 1 safe.  Ends when every target is met within ``tolerance`` of all
    tokens, or when ``rounds`` no longer bring it closer: targets that the
    documents cannot meet are approached as far as possible.
    """
    size = len(targets)
    at = [F.get(F.col(posteriors), F.lit(k)) for k in range(size)]
    squares = docs.agg(*[F.coalesce(F.sum(F.col(tokens) * at[i] * at[j]), F.lit(0.0))
                         for i in range(size) for j in range(size)]).first()
    matrix = [list(squares[i * size:(i + 1) * size]) for i in range(size)]
    steps: list[list[float]] = []
    for _ in range(rounds):
        rate = rate_after(F.col(posteriors), steps)
        sums = docs.select(tokens, *[a.alias(f"p{k}") for k, a in enumerate(at)], rate.alias("rate")).agg(
            *[F.coalesce(F.sum(F.col(tokens) * F.col("rate") * F.col(f"p{k}")), F.lit(0.0)) for k in range(size)]).first()
        missed = [have - want for have, want in zip(sums, targets)]
        if max(map(abs, missed)) <= tolerance * sum(targets):
            break
        steps.append(_solve(matrix, missed))
    return steps
