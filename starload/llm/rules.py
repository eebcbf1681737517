"""A quality classifier made of a few readable rules.

Trees are grown on statistics of labelled texts, and every path from a root
is a rule: a conjunction of conditions such as `symbols > 0.1 and words > 20`.
A logistic regression with an L1 penalty weighs the rules and sets most
weights to zero. What remains is compiled into one Spark column expression,
so scoring needs no model object and no Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.words import WORD
from starload.llm.work import written

# Labelled rows the model learns from at most; the cost of learning does not grow with the corpus.
TRAINING_ROWS = 40_000


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; those of an empty or null text are 0."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / chars
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    n = F.greatest(F.size("__words"), F.lit(1))
    return {
        "__words": words,
        "__n_words": F.size("__words").cast("double"),
        "__word_length": F.length(text) / n,
        "__distinct_words": F.size(F.array_distinct("__words")) / n,
        "__symbols": share(r"[^\p{L}\p{N}\s.,;:'\"?!()-]+"),
        "__capitals": share(r"[^\p{Lu}]+") * -1 + 1,
        "__digits": share(r"[^\p{N}]+") * -1 + 1,
        "__shouts": share(r"[^!?]+") * -1 + 1,
        "__stops": share(r"[^.]+") * -1 + 1,
    }


FEATURES = [f"__{x}" for x in "n_words word_length distinct_words symbols capitals digits shouts stops".split()]


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics as columns, whose names begin with two underscores."""
    columns = statistics(F.col(text))
    return docs.withColumn("__words", columns.pop("__words")).withColumns(columns).drop("__words")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature.strip('_')} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleModel:
    """Rules with their weights; the score is the logistic function of their sum."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of label 1 from the feature columns."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(0.0)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda x: -abs(x[1]))
        return "\n".join([f"{self.intercept:+.3f}", *(f"{w:+.3f} if {' and '.join(map(str, r))}" for r, w in ranked)])


def holds(rule: Rule) -> Column:
    out = rule[0].column()
    for condition in rule[1:]:
        out = out & condition.column()
    return out


def _paths(node, features: list[str], above: Rule = ()) -> list[Rule]:
    """Every path from the root to a node below it; ``node`` is one of Spark's tree nodes."""
    rules = [above] if above else []
    if node.subtreeDepth():
        name, threshold = features[node.split().featureIndex()], node.split().threshold()
        rules += _paths(node.leftChild(), features, (*above, Condition(name, False, threshold)))
        rules += _paths(node.rightChild(), features, (*above, Condition(name, True, threshold)))
    return rules


def fit(
    labelled: DataFrame,
    features: list[str] = FEATURES,
    label: str = "label",
    key: str = "doc_id",
    trees: int = 8,
    depth: int = 3,
    penalty: float = 0.002,
    rows: int = TRAINING_ROWS,
    seed: int = 1,
) -> RuleModel:
    """Learn from labelled rows with the feature columns; a null label takes no part.

    At most about ``rows`` rows are used, chosen by a hash of the key. With a
    single label in the data, or none, the score is constant: that label, or
    one half.
    """
    known = labelled.where(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("label"), *features)
    total, positive = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if positive in (0, total):
        return RuleModel(0.0 if not total else 20.0 if positive else -20.0, {})
    chosen = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1_000_000)) < min(1.0, rows / total) * 1_000_000
    sample = written(known.where(chosen).coalesce(4), "rule-training")
    forest = RandomForestClassifier(
        featuresCol="x", numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="0.6", minInstancesPerNode=5
    ).fit(sample.select("label", array_to_vector(F.array(*features)).alias("x")))
    rules = list(dict.fromkeys(r for t in forest.trees for r in _paths(t._call_java("rootNode"), features)))
    if not rules:
        return RuleModel(math.log(positive / (total - positive)), {})
    met = sample.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("x"))
    lasso = LogisticRegression(featuresCol="x", regParam=penalty, elasticNetParam=1.0, maxIter=40, standardization=False)
    model = lasso.fit(met)
    weights = {r: float(w) for r, w in zip(rules, model.coefficients) if w}
    return RuleModel(float(model.intercept), weights)
