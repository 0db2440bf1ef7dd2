"""Document quality by hierarchical empirical Bayes over hosts and their paths.

A classifier trained on labelled documents gives each document evidence of its own.  The mean
evidence of a host is shrunk towards the global mean, and that of a path towards its host's: the
fewer documents a site has, the more.  How strongly is estimated from the sites themselves, by
the spread of their means beyond what chance explains.  A document's probability combines its own
evidence with its path's prior.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

TRAINING_ROWS = 20_000
STEPS, RATE, PENALTY = 500, 0.05, 1e-4
LETTERS_KEPT = re.compile(rb"[^A-Za-z\x80-\xff]+")
SIGNS_KEPT = re.compile(rb"[\w\s.,'\x80-\xff-]+")
PIECE = 1 << 20


def evidence(text: str | None) -> list[float]:
    """Shares that tell prose from junk: letters, capitals, digits, signs, repeated and long words, line length."""
    raw = (text or "").encode()
    words = raw.split()
    n = len(words) or 1
    pieces = [raw[i:i + PIECE] for i in range(0, len(raw), PIECE)]
    letters = sum(len(LETTERS_KEPT.sub(b"", p)) for p in pieces)
    signs = sum(len(SIGNS_KEPT.sub(b"", p)) for p in pieces)
    capitals = len(raw) - len(raw.translate(None, bytes(range(65, 91))))
    digits = len(raw) - len(raw.translate(None, b"0123456789"))
    return [np.log1p(len(words)) / 10, letters / n / 10, capitals / (letters or 1), digits / n, min(signs / n, 3.0),
            len(set(words)) / n, len(set(words)) / n**0.8 / 3, (raw.count(b"\n") + 1) / n, raw.count(b".") / n]


def fit_classifier(x: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Logistic regression with squares of the evidence; the last weight is the bias."""
    x, weights = expand(x), np.zeros(2 * x.shape[1] + 1)
    if not len(x):
        return weights
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - good) / len(x) + PENALTY * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def expand(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, x**2, np.ones(len(x))])


def shrunk(sites: DataFrame, prior: Column) -> DataFrame:
    """Add each site's ``posterior``: its mean evidence, pulled to ``prior`` with the strength that its level shows.

    By the method of moments, the strength is the variance within sites over the variance between them.
    """
    level = sites.agg(F.sum(F.col("n") * (F.col("mean") - prior) ** 2).alias("between"), F.sum("n").alias("n"),
                      F.count("*").alias("sites"), F.sum(F.col("n") * F.col("within")).alias("within")).first()
    within = (level.within or 0.0) / (level.n or 1)
    between = max((level.between or 0.0) - level.sites * within, 0.0) / (level.n or 1)
    strength = within / max(between, 1e-4) + 1.0
    return sites.withColumn("posterior", (F.col("n") * F.col("mean") + strength * prior) / (F.col("n") + strength))


def site_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, own, host_posterior, path_posterior, quality, kept)``: one row per input row.

    ``own`` is the classifier's probability from the text, ``quality`` the combined one, and ``kept``
    whether it reaches ``threshold``.  The classifier is fitted on at most ``TRAINING_ROWS`` labelled
    documents (``quality`` 0 or 1, others ignored); site means cover all documents.  Null and empty
    texts are judged like any other.  A null host or path is a site of its own.  Without labels, every
    document has 0.5.  Repeated rows each return a row.
    """
    read = materialize(docs.select("doc_id", F.struct(host.alias("host")).alias("host"), F.struct(host.alias("host"), path.alias("path")).alias("path"),
                                   F.pandas_udf(lambda s: pd.Series([evidence(t) for t in s]), "array<double>")("text").alias("x")), "evidence")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("good"))
    sample = read.join(known, "doc_id").select("doc_id", "x", "good").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).toPandas()
    x = np.array(sample["x"].tolist(), float).reshape(len(sample), -1 if len(sample) else len(evidence("")))
    weights = fit_classifier(x, sample["good"].to_numpy(float))

    @F.pandas_udf("double")
    def probability(batch: pd.Series) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-np.clip(expand(np.stack(batch)) @ weights, -30, 30)))) if len(batch) else pd.Series([], dtype=float)

    own = materialize(read.select("doc_id", "host", "path", probability("x").alias("own")), "own-evidence")
    measures = F.count("*").alias("n"), F.avg("own").alias("mean"), F.coalesce(F.var_samp("own"), F.lit(0.0)).alias("within")
    everywhere = float(own.agg(F.avg("own")).first()[0] or 0.5)
    hosts = shrunk(own.groupBy("host").agg(*measures), F.lit(everywhere)).select("host", F.col("posterior").alias("host_posterior"))
    paths = own.groupBy("path").agg(*measures).withColumn("host", F.struct("path.host")).join(hosts, "host")
    paths = shrunk(paths, F.col("host_posterior")).select("path", "host_posterior", F.col("posterior").alias("path_posterior"))

    def logit(p: Column) -> Column:
        inside = F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9))
        return F.log(inside / (1 - inside))

    odds = logit(F.col("own")) + logit(F.col("path_posterior")) - logit(F.lit(everywhere))
    quality = 1 / (1 + F.exp(-odds))
    return (own.join(paths, "path").select("doc_id", "own", "host_posterior", "path_posterior", quality.alias("quality"))
            .withColumn("kept", F.col("quality") >= threshold))
