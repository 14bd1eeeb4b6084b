"""Toxic spans by a linear-chain conditional random field over the words of a text.

Only whole documents are labelled, so words are labelled first: a word of a toxic document counts
as toxic if it, or one of its beginnings, is far more common in toxic documents than in others. A
two-state chain is fitted to these labels by pseudo-likelihood. Forward-backward marginals
then tell how likely each word of a text is toxic; a document's score is the chance that any is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfeed.llm.common import stored

#: Labelled rows the field is fitted on, about.
SAMPLE_ROWS = 20_000
BEGINNINGS = (5, 4)
#: Documents' worth of doubt in each word's share, toxic documents it must be in, and how
#: telling (natural logarithm of the odds ratio) a word must be to matter and to count as toxic.
DOUBT = 3.0
LEAST_DOCUMENTS = 3
MATTERS = 1.5
TOXIC = 3.0
#: What is toxic in a document is about as telling as its most telling word.
NEAR_BEST = 1.0
WORDS_HELD = 500_000
EDGES = ".,;:!?\"'()[]{}<>*_-…»«“”„¡¿"


def parts_of(word: str) -> list[str]:
    """What is looked up for a word: itself and its beginnings."""
    return [word, *(word[:n] + "*" if len(word) >= n else "" for n in BEGINNINGS)]


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


class ToxicSpans:
    """The fitted field: ``lexicon`` has log odds ratios, ``weights`` one for each looked-up part."""

    def __init__(self, lexicon: dict[str, float], bias: float, weights: list[float], link: float):
        self.lexicon, self.bias, self.weights, self.link = lexicon, bias, weights, link
        self._power = lru_cache(maxsize=100_000)(self._power_of)

    def __reduce__(self):
        return ToxicSpans, (self.lexicon, self.bias, self.weights, self.link)

    def evidence(self, word: str) -> float | None:
        """Log odds that the word adds, or None if nothing is known of it."""
        found = [self.lexicon.get(part, 0.0) for part in parts_of(word.strip(EDGES))]
        return float(np.dot(found, self.weights)) if any(found) else None

    def _power_of(self, n: int) -> tuple[float, float, float, float]:
        """The chain over n words of which nothing is known, up to a factor."""
        step = np.array([[1.0, math.exp(self.bias)], [1.0, math.exp(self.bias + self.link)]])
        result = np.eye(2)
        while n:
            if n & 1:
                result = result @ step / (result @ step).max()
            step = step @ step
            step /= step.max()
            n >>= 1
        return tuple(result.ravel().tolist())

    def marginals(self, places: list[int], evidence: list[float], n_words: int) -> list[float]:
        """The chance of each given word to be toxic; all other words are unknown ones."""
        link = math.exp(self.link)
        ahead, clean, toxic, last = [], 1.0, 0.0, -1
        for place, value in zip(places, evidence, strict=True):
            a, b, c, d = self._power(place - last - 1)
            clean, toxic = clean * a + toxic * c, clean * b + toxic * d
            odds = math.exp(min(self.bias + value, 50))
            clean, toxic = clean + toxic, (clean + toxic * link) * odds
            clean, toxic, last = clean / (clean + toxic), toxic / (clean + toxic), place
            ahead.append((clean, toxic))
        result, clean, toxic, last = [], 1.0, 1.0, n_words
        for place, value, (f_clean, f_toxic) in zip(places[::-1], evidence[::-1], ahead[::-1],
                                                    strict=True):
            a, b, c, d = self._power(last - place - 1)
            clean, toxic = a * clean + b * toxic, c * clean + d * toxic
            result.append(f_toxic * toxic / (f_clean * clean + f_toxic * toxic))
            odds = math.exp(min(self.bias + value, 50))
            clean, toxic = clean + odds * toxic, clean + odds * link * toxic
            clean, toxic, last = clean / (clean + toxic), toxic / (clean + toxic), place
        return result[::-1]


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            words = {word.strip(EDGES) for word in words_of(text.as_py())}
            counts[toxic].update({part for word in words for part in parts_of(word) if part})
    parts = list(counts[0].keys() | counts[1].keys())
    for at in range(0, len(parts), 100_000):
        some = parts[at:at + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(some, pa.string()), *(pa.array([c[part] for part in some], pa.int64())
                                            for c in counts)], ["part", "clean", "toxic"])


def sampled(labels: DataFrame) -> DataFrame:
    """Up to ``SAMPLE_ROWS`` labels as they are, of more a random share of about that many."""
    share = min(1.0, SAMPLE_ROWS / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) < int(share * 2**53))


def train(docs: DataFrame, labels: DataFrame) -> ToxicSpans:
    """Fit the field on the whole texts of a sample of the labelled documents.

    ``labels`` has ``toxic`` (0 or 1) by ``doc_id``; null labels and texts are left out. Only the
    sampled labels, a bounded number, travel to where the texts are.
    """
    labels = labels.select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic")).dropna()
    rows = docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sampled(labels)), "doc_id").select("text", "toxic").dropna()
    sample = stored(rows, "toxicity-sample")
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return ToxicSpans({}, -10.0, [1.0] * (1 + len(BEGINNINGS)), 0.0)
    prior = n[1] / (n[0] + n[1])
    telling = F.log((F.col("toxic") + DOUBT * prior) / (F.col("clean") + DOUBT * (1 - prior))
                    * ((1 - prior) / prior))
    lexicon = sample.mapInArrow(_count_parts, "part string, clean long, toxic long").groupBy(
        "part").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(
        F.col("toxic") >= LEAST_DOCUMENTS).select("part", telling.alias("telling")).where(
        F.col("telling") >= MATTERS)
    return _fit(sample, {r["part"]: r["telling"] for r in lexicon.toLocalIterator()})


def _fit(sample: DataFrame, lexicon: dict[str, float]) -> ToxicSpans:
    """Logistic regression of each word's label on its parts and its neighbours' labels."""
    n_parts = 1 + len(BEGINNINGS)
    shared = sample.sparkSession.sparkContext.broadcast(lexicon)

    def cases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(),
                                   strict=True):
                found = [tuple(round(shared.value.get(part, 0.0), 1) for part in
                               parts_of(word.strip(EDGES))) for word in words_of(text.as_py())]
                least = max(TOXIC, max(map(max, found), default=0) - NEAR_BEST)
                label = [0, *(int(toxic and max(x) >= least) for x in found), 0]
                counts.update((*x, a + b, y) for x, a, y, b in
                              zip(found, label, label[1:], label[2:], strict=False))
        if counts:
            columns = [*zip(*counts, strict=True), tuple(counts.values())]
            yield pa.RecordBatch.from_arrays([pa.array(map(float, c), pa.float64()) for c in columns],
                                             names)

    names = [*(f"x{i}" for i in range(n_parts)), "beside", "label", "n"]
    seen = sample.mapInArrow(cases, ", ".join(f"{c} double" for c in names)).groupBy(
        *names[:-1]).agg(F.sum("n").alias("n")).toPandas().to_numpy(float)
    x, y, n = np.column_stack([np.ones(len(seen)), seen[:, :-2]]), seen[:, -2], seen[:, -1]
    beta = np.zeros(x.shape[1])
    beta[0] = -5
    penalty = np.diag([1e-6, *[1.0] * (x.shape[1] - 1)])
    for _ in range(40):
        chance = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (n * (y - chance)) - penalty @ beta
        curve = (x * (n * chance * (1 - chance))[:, None]).T @ x + penalty + 1e-6 * np.eye(len(beta))
        step = np.linalg.solve(curve, slope)
        beta += step * min(1, 3 / (np.abs(step).max() + 1e-9))
    return ToxicSpans(lexicon, float(beta[0]), beta[1:-1].tolist(), float(beta[-1]))


def score(text: Column, model: ToxicSpans, spark) -> Column:
    """A struct for each text: ``score`` (0 to 1) and ``spans``, the offsets (in characters, end
    exclusive) of words more likely toxic than not. An empty or null text scores zero."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, spans array<struct<start int, end int>>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, known = shared.value, {}
        for texts in batches:
            rows = []
            for text in texts:
                words = words_of(text)
                if len(known) > WORDS_HELD:
                    known.clear()
                known.update((word, model.evidence(word)) for word in words if word not in known)
                values = list(map(known.__getitem__, words))
                places = [i for i, value in enumerate(values) if value is not None]
                chances = model.marginals(places, [values[i] for i in places], len(words))
                toxic = {i for i, chance in zip(places, chances, strict=True) if chance >= 0.5}
                spans = [{"start": m.start(), "end": m.end()} for i, m in
                         enumerate(re.finditer(r"\S+", text)) if i in toxic] if toxic else []
                rows.append((1 - math.prod(1 - chance for chance in chances), spans))
            yield pd.DataFrame(rows, columns=["score", "spans"])

    return of(text)
