"""Mixing a corpus to target weights when the domain of most documents is only known by prediction.

A classifier trained on a labelled table gives every document a probability for each domain.  The rates
at which documents are used are then fitted, so that the tokens expected of each domain meet its target.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.tables import checkpointed

_SHARES = 1_000_000


def _part(doc_id: Column) -> Column:
    """A fixed number from 0 to 999,999 for each document."""
    return F.pmod(F.xxhash64(doc_id), F.lit(_SHARES))


def _words() -> Column:
    """The words of a text in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s"), "")


def _terms() -> Column:
    """What is learned from a text: its whole words without the punctuation after them, and the first five characters of each.

    Whole words tell apart what begins alike; beginnings share what is learned about the forms and compounds of a word.
    """
    words = _words()
    return F.concat(F.transform(words, lambda w: F.concat(F.lit("="), F.rtrim(w, F.lit(".,;:!?")))), F.transform(words, lambda w: F.left(w, F.lit(5))))


def telling_terms(train: DataFrame, size: int) -> list[str]:
    """The ``size`` terms whose spread over the domains of ``train (domain, terms)`` is furthest from chance, by chi-square."""
    sizes = train.groupBy("domain").count().collect()
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["domain"], r["count"] / sum(r["count"] for r in sizes))))
    counts = train.select("domain", F.explode(F.array_distinct("terms")).alias("term")).groupBy("term", "domain").agg(F.count("*").alias("n"))
    told = counts.groupBy("term").agg((F.sum(F.col("n") ** 2 / share[F.col("domain")]) / F.sum("n") - F.sum("n")).alias("told"))
    return [r["term"] for r in told.orderBy(F.desc("told"), "term").limit(size).collect()]


def fit_domains(documents: DataFrame, labelled: DataFrame, max_labelled: int = 10_000, vocabulary: int = 5000) -> PipelineModel:
    """Multinomial logistic regression from the words of a text to its ``domain`` in ``labelled (doc_id, domain)``.

    Only the ``vocabulary`` most telling terms count, and the absolute size of their coefficients is penalised, so that
    the few words that mark a domain decide, however long a text is.  About ``max_labelled`` labelled documents are
    used, chosen by a hash of doc_id before any join.
    """
    labelled = labelled.where("domain IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    chosen = min(_SHARES, int(_SHARES * max_labelled / max(1, labelled.count())))
    few = [df.where(_part(F.col("doc_id")) < chosen) for df in (documents.select("doc_id", "text"), labelled)]
    train = checkpointed(few[0].join(few[1], "doc_id").select("domain", _terms().alias("terms")))
    stages = [CountVectorizerModel.from_vocabulary(telling_terms(train, vocabulary) or [""], "terms", "features").setBinary(True),
              StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc"),
              LogisticRegression(family="multinomial", regParam=3e-3, elasticNetParam=1.0, maxIter=30)]
    return Pipeline(stages=stages).fit(train)


def memberships(documents: DataFrame, model: PipelineModel) -> DataFrame:
    """``doc_id, n_tokens, membership``: the words of every document and its probability of each domain."""
    counter, _, classifier = model.stages
    table = classifier.transform(counter.transform(documents.select("doc_id", F.size(_words()).cast("long").alias("n_tokens"), _terms().alias("terms"))))
    return table.select("doc_id", "n_tokens", vector_to_array("probability").alias("membership"))


@dataclass(frozen=True)
class Mix:
    """Fitted rates as a function of membership: ``rate`` starts at 1 and takes every step in turn."""

    domains: list[str]
    steps: list[list[float]]
    max_rate: float
    targets: list[float]
    reached: list[float]

    def rate(self) -> Column:
        rate: Column = F.lit(1.0)
        for step in self.steps:
            move = sum((F.col("membership")[i] * F.lit(x) for i, x in enumerate(step)), F.lit(0.0))
            rate = F.greatest(F.lit(0.0), rate - move)
            if self.max_rate < float("inf"):
                rate = F.least(F.lit(self.max_rate), rate)
        return rate


def fit_rates(members: DataFrame, domains: list[str], weights: dict[str, float], total: float | None = None, max_rate: float = float("inf"),
              rounds: int = 25, tolerance: float = 1e-4) -> Mix:
    """Non-negative least squares for the rate of every document, by projected gradients.

    With tokens n, membership p and rate x, domain d is expected to give ``sum(n * x * p[d])`` tokens.  The
    squared distance of these sums from ``weights[d] * total`` is measured in the metric in which a full step is
    safe (the inverse of ``sum(n * p * p')``).  One round is one aggregation over all documents, whose few sums give
    the next step; rates are never stored, as they follow from the steps.  Rounds end when the targets are met or
    the sums no longer move, as when ``max_rate`` keeps a target out of reach.  ``total`` defaults to all tokens.
    """
    size = len(domains)
    n, p = F.col("n_tokens").cast("double"), [F.col("membership")[i] for i in range(size)]
    first = members.agg(*(F.sum(n * p[i]) for i in range(size)), *(F.sum(n * p[i] * p[j]) for i in range(size) for j in range(size))).first()
    if first[0] is None:
        return Mix(domains, [], max_rate, [0.0] * size, [0.0] * size)
    reached, metric = np.array(first[:size]), np.array(first[size:]).reshape(size, size)
    share = np.array([weights.get(d, 0.0) for d in domains])
    if not share.sum():
        raise ValueError(f"none of the domains {domains} has a positive weight")
    total = reached.sum() if total is None else total
    targets, inverse = share / share.sum() * total, np.linalg.pinv(metric, rcond=1e-9, hermitian=True)
    mix = Mix(domains, [], max_rate, targets.tolist(), reached.tolist())
    for _ in range(rounds):
        if np.abs(reached - targets).max() <= tolerance * max(total, 1):
            break
        mix = Mix(domains, [*mix.steps, (inverse @ (reached - targets)).tolist()], max_rate, targets.tolist(), [])
        before, rate = reached, F.col("rate")
        reached = np.array(members.select("n_tokens", "membership", mix.rate().alias("rate")).agg(*(F.sum(n * rate * p[i]) for i in range(size))).first())
        if np.abs(reached - before).max() <= tolerance * max(total, 1):
            break
    return Mix(mix.domains, mix.steps, max_rate, targets.tolist(), reached.tolist())


def mix_to_weights(documents: DataFrame, labelled: DataFrame, weights: dict[str, float], total: float | None = None,
                   max_rate: float = float("inf"), max_labelled: int = 10_000) -> DataFrame:
    """How often to use each document so that predicted domains get their target share of all words.

    ``labelled`` gives the ``domain`` of some doc_ids, ``weights`` the target of each domain (0 if missing).  Returns
    ``doc_id, n_tokens, membership`` (in alphabetical order of the domains), ``rate``, ``copies``: the rate rounded up or
    down by a fixed draw for each doc_id, so that a rerun chooses alike, and ``totals``, the same in every row: each
    ``domain`` with the words it should get (``target``) and is expected to get (``reached``).  A null or empty text has no words and the rate
    that its membership gives.  Repeated rows get equal rates.  Without labelled documents of two domains or more,
    membership and totals are null and every rate is 1.
    """
    known = labelled.where("domain IS NOT NULL").join(documents.select("doc_id"), "doc_id", "left_semi").select("domain").distinct().limit(2).count()
    if known < 2:
        return documents.select("doc_id", F.size(_words()).cast("long").alias("n_tokens"),
                                F.lit(None).cast("array<double>").alias("membership"), F.lit(1.0).alias("rate"), F.lit(1).cast("long").alias("copies"),
                                F.lit(None).cast("array<struct<domain:string,target:double,reached:double>>").alias("totals"))
    model = fit_domains(documents, labelled, max_labelled)
    members = checkpointed(memberships(documents, model))
    mix = fit_rates(members, model.stages[1].labels, weights, total, max_rate)
    rated = members.withColumn("rate", mix.rate())
    draw = F.coalesce(_part(F.xxhash64("doc_id")), F.lit(0)) / _SHARES
    totals = (F.struct(F.lit(d).alias("domain"), F.lit(t).alias("target"), F.lit(r).alias("reached")) for d, t, r in zip(mix.domains, mix.targets, mix.reached, strict=True))
    return rated.withColumns({"copies": F.floor(F.col("rate") + draw + 1e-9).cast("long"), "totals": F.array(*totals)})
