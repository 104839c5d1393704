"""Toxicity scores from a counterfactually regularised linear classifier.

Features are words and the beginnings of words, which also catch inflected and
compounded forms.  In training, every text that mentions a group is repeated with
the group's term swapped for another one, and the model pays for any change of
its score.  It therefore cannot lean on who is mentioned, which lowers false
positives on neutral mentions.

Training takes a bounded sample of labelled documents; scoring reads every text
whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.shingles import HASH_BITS, find_words, mix, text_chunks
from matchlytics.llm.storage import stored

# Terms within a set can stand for each other in most sentences.
IDENTITY_TERMS = (
    ("women", "men"),
    ("gay", "lesbian", "straight", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "refugees", "locals"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)
SAMPLE = 20_000  # labelled documents used for training, at most
FEATURES = 512  # features in the model, at most
BEGINNINGS = (4, 5)  # bytes
LEAST_DOCUMENTS = 5  # with a feature, for it to be used


class Model(NamedTuple):
    """Sorted feature hashes, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def text_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(index of the first text, number of texts, text of each feature, feature), repeats included."""
    for first, data, ends in text_chunks(column):
        if not len(data):
            yield first, len(ends) - 1, np.zeros(0, np.int64), np.zeros(0, np.uint64)
            continue
        words = find_words(_without_marks(data), ends)
        owner = np.repeat(np.arange(len(ends) - 1), np.diff(words.at))
        whole = words.hashes()
        parts = [mix(words.hashes(size) + np.uint64(size)) for size in BEGINNINGS]
        features = np.concatenate([whole, *parts]) >> np.uint64(64 - HASH_BITS)
        yield first, len(ends) - 1, np.tile(owner, 1 + len(parts)), features


def _without_marks(data: np.ndarray) -> np.ndarray:
    """Bytes with ASCII punctuation replaced by blanks."""
    return np.where(_MARK[data], np.uint8(32), data)


_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def counterfactual(text: str) -> str | None:
    """``text`` with each identity term swapped for another of its set; None if it has none.

    Which other one depends on the text's length, so that over many texts every
    term is compared with every other.
    """

    def swap(match: re.Match) -> str:
        terms, place = _PLACE[match[0].lower()]
        return terms[(place + 1 + len(text) % (len(terms) - 1)) % len(terms)]

    swapped, many = _TERM.subn(swap, text)
    return swapped if many else None


_PLACE = {term: (terms, i) for terms in IDENTITY_TERMS for i, term in enumerate(terms)}
_TERM = re.compile(rf"\b({'|'.join(sorted(_PLACE))})\b", re.IGNORECASE)


def choose_features(sample: DataFrame) -> np.ndarray:
    """The features that tell toxic from other documents best, by chi-squared, and all identity terms."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for first, size, owner, feature in text_features(batch.column("text")):
                if len(feature):
                    # Sort by document to see each feature once, then by feature and label to count.
                    pair = np.sort(owner.astype(np.uint64) << np.uint64(HASH_BITS) | feature)
                    pair = pair[np.flatnonzero(np.diff(pair, prepend=~pair[:1]))]
                    label = toxic[first : first + size].astype(np.uint64)[pair >> np.uint64(HASH_BITS)]
                    found = np.sort((pair & np.uint64((1 << HASH_BITS) - 1)) << np.uint64(1) | label)
                    starts = np.flatnonzero(np.diff(found >> np.uint64(1), prepend=~found[:1]))
                    counts = [np.add.reduceat(found & np.uint64(1), starts), np.diff(starts, append=len(found))]
                    columns = [(found[starts] >> np.uint64(1)).view(np.int64), *(c.astype(np.int64) for c in counts)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["feature", "toxic", "all"])

    totals = sample.agg(F.sum("toxic"), F.count("*")).first()
    toxic_share = (totals[0] or 0) / max(1, totals[1])
    expected = F.col("all") * toxic_share
    best = (
        sample.mapInArrow(distinct, "feature long, toxic long, all long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
        .where(F.col("all") >= LEAST_DOCUMENTS)
        .orderBy(F.desc(F.pow(F.col("toxic") - expected, 2) / (expected + 1e-9)), "feature")
        .limit(FEATURES)
        .collect()
    )
    return np.unique(np.concatenate([np.array([r["feature"] for r in best], np.int64).view(np.uint64), term_features()]))


def term_features() -> np.ndarray:
    """The features that are the identity terms themselves."""
    return next(text_features(pa.array([" ".join(_PLACE)])))[3][: len(_PLACE)]


def known_features(column: pa.Array, features: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Like :func:`text_features` for a model's features only: their positions, each once per text."""
    slots = np.zeros(1 << 20, bool)
    slots[features & np.uint64(len(slots) - 1)] = True
    for first, size, owner, feature in text_features(column):
        maybe = np.flatnonzero(slots[feature & np.uint64(len(slots) - 1)])
        at = np.minimum(np.searchsorted(features, feature[maybe]), len(features) - 1)
        real = features[at] == feature[maybe]
        pairs = np.unique(owner[maybe][real] * len(features) + at[real])
        yield first, size, pairs // len(features), pairs % len(features)


def fit(rows: list[tuple[int, list[int], list[int] | None]], features: np.ndarray, fairness: float = 10.0) -> Model:
    """Logistic regression on (toxic, features, features of the counterfactual) with a fixed number of steps.

    ``fairness`` weighs the squared change of the log-odds under the counterfactual.
    """
    toxic = np.array([r[0] for r in rows], float)
    if not len(features) or not len(rows):
        return Model(features, np.zeros(len(features)), 0.0)
    x = np.zeros((len(rows), len(features)), np.float32)
    for i, row in enumerate(rows):
        x[i, row[1]] = 1
    swapped = [i for i, row in enumerate(rows) if row[2] is not None]
    change = x[swapped].copy()
    for i, row in enumerate(swapped):
        change[i, rows[row][2]] -= 1
    weights, intercept = np.zeros(len(features), np.float32), float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1)))
    first, second, rate = np.zeros(len(features) + 1), np.zeros(len(features) + 1), 0.1
    for step in range(1, 401):
        error = 1 / (1 + np.exp(-(x @ weights + intercept))) - toxic
        slope = x.T @ error.astype(np.float32) / len(rows) + 1e-4 * weights
        if len(swapped):
            slope += 2 * fairness * change.T @ (change @ weights) / len(swapped)
        slope = np.append(slope, error.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, intercept = weights - move[:-1].astype(np.float32), intercept - float(move[-1])
    return Model(features, weights, intercept)


def train(docs: DataFrame, labels: DataFrame, fairness: float = 10.0) -> Model:
    """Fit on at most ``SAMPLE`` of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) covers."""
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(SAMPLE)
    )
    # No more than SAMPLE rows of two numbers.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "labelled_sample")
    features = choose_features(sample)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lists(texts: pa.Array) -> list[list[int]]:
            out: list[list[int]] = [[] for _ in range(len(texts))]
            for first, _, owner, at in known_features(texts, features):
                for i, f in zip((owner + first).tolist(), at.tolist()):
                    out[i].append(f)
            return out

        terms = set(np.searchsorted(features, term_features()).tolist())
        for batch in batches:
            texts, own = batch.column("text"), lists(batch.column("text"))
            other = [None if terms.isdisjoint(f) else counterfactual(t.as_py()) for t, f in zip(texts, own)]
            changed = [c if t is not None else None for t, c in zip(other, lists(pa.array(other, pa.string())))]
            arrays = [batch.column("toxic"), pa.array(own, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(changed, pa.list_(pa.int32()))], ["toxic", "own", "swapped"])

    rows = sample.mapInArrow(describe, "toxic int, own array<int>, swapped array<int>").collect()
    return fit([tuple(r) for r in rows], features, fairness)


def _scores(column: pa.Array, model: Model) -> np.ndarray:
    odds = np.full(len(column), model.intercept)
    for first, size, owner, at in known_features(column, model.features):
        odds[first : first + size] += np.bincount(owner, model.weights[at], minlength=size)
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher for toxic) of each row of ``docs`` (doc_id, text).

    Null and empty texts get the score of a text without known features.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(_scores(batch.column("text"), model))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def reject_toxic(docs: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column("text"), model) < limit))

    return docs.mapInArrow(keep, docs.schema)
