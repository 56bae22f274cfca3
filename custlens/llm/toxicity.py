"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear classifier on hashed words and word beginnings, fitted in numpy by non-negative
positive-unlabelled learning: unlabelled text is not taken for clean; the risk on it is
corrected by the share of toxic documents it must hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import sampled_texts
from .hashing import LETTER, Words, text_chunks

CELLS = 1 << 20
DOCUMENTS_AT_ONCE = 256
# Whole words, and beginnings that tell related words in languages that compound or inflect.
PREFIXES = (None, 4, 5, 6)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, cells): one row of feature cells for each distinct word of a document, case ignored."""
    words = Words(data, offsets, LETTER)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    whole = words.hashes()
    _, first = np.unique(doc.astype(np.uint64) << np.uint64(40) | whole >> np.uint64(24), return_index=True)
    cells = [whole if n is None else words.hashes(n) ^ np.uint64(n << 50) for n in PREFIXES]
    return doc[first], np.stack([(x[first] >> np.uint64(44)).astype(np.int32) for x in cells], 1)


def distinct_cells(doc: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, cell) of the distinct cells of each document, in order."""
    pairs = np.unique(np.repeat(doc.astype(np.int64), cells.shape[1]) * CELLS + cells.reshape(-1))
    return (pairs // CELLS).astype(np.int32), (pairs % CELLS).astype(np.int32)


def fit_non_negative(doc: np.ndarray, cells: np.ndarray, toxic: np.ndarray, prior: float,
                     steps: int = 200, rate: float = 0.05, noise: float = 4.0) -> ToxicityModel:
    """Minimise prior * E_toxic[loss(1)] + max(0, E_unlabelled[loss(0)] - prior * E_toxic[loss(0)]).

    Where the second part would fall below zero, the classifier has begun to learn the
    unlabelled examples by heart, and the step goes the other way on that part. Each cell
    pays for its weight as much as chance alone would move its gradient, ``noise`` standard
    deviations, so most cells get none. ``doc`` is in ascending order; few documents are
    unfolded at once, as the driver holds this.
    """
    n, n_toxic, n_other = len(toxic), int(toxic.sum()), int((~toxic).sum())
    parts = [distinct_cells(doc[a:b], cells[a:b]) for a, b in pairwise(np.searchsorted(doc, [*range(0, n, DOCUMENTS_AT_ONCE), n]).tolist())]
    held = sum(np.bincount(cell[~toxic[owner]], minlength=CELLS) for owner, cell in parts) / n_other
    price = noise * np.sqrt((held + 1 / n_other) * (prior ** 2 / n_toxic + 1 / n_other))
    share_p, share_u = toxic / n_toxic, ~toxic / n_other

    def gradient(z: np.ndarray) -> np.ndarray:
        p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
        as_clean = np.logaddexp(0, z)
        rest = ((share_u - prior * share_p) * as_clean).sum()
        on_rest = (share_u - prior * share_p) * p
        return prior * share_p * (p - 1) + on_rest if rest >= 0 else -on_rest

    b = np.log(prior / (1 - prior))
    first, error = np.zeros(CELLS), gradient(np.full(n, b))
    for owner, cell in parts:
        np.add.at(first, cell, error[owner])
    telling = np.abs(first) > price
    doc, cell = (np.concatenate(x).astype(np.int64) for x in zip(*[(owner[telling[cell]], cell[telling[cell]]) for owner, cell in parts]))
    used, column = np.unique(cell, return_inverse=True)
    w, m, v = np.zeros(len(used)), np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        error = gradient(np.bincount(doc, w[column], n) + b)
        found = np.append(np.bincount(column, error[doc], len(used)), error.sum())
        m += 0.1 * (found - m)
        v += 0.01 * (found ** 2 - v)
        pace = rate / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-4)
        move = pace * m / (1 - 0.9 ** step)
        w, b = w - move[:-1], b - move[-1]
        w = np.sign(w) * np.maximum(np.abs(w) - pace[:-1] * price[used] / 4, 0)
    weights = np.zeros(CELLS, "f4")
    weights[used] = w
    return ToxicityModel(weights, float(b))


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_texts: int = 2048, unlabelled_texts: int = 4096, chars: int = 20_000,
                 key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel | None:
    """Fit on up to so many confirmed toxic and unlabelled documents, passages of ``chars`` characters of each.

    The class prior is the toxic share of ``labels``. Labels of clean documents serve for
    nothing else. Null keys, labels and texts are left out, and rows that share a key count
    once; without a toxic and an unlabelled example, as in empty tables, there is no model.
    """
    known = labels.select(F.col(key).alias("k"), F.col(toxic).alias("y")).where("k is not null and y is not null")
    prior = known.agg(F.avg(F.col("y").cast("double"))).first()[0]
    confirmed = sampled_texts(docs, known.where("y = 1"), toxic_texts, chars, key, text)
    others = sampled_texts(docs, docs.select(F.col(key).alias("k"), F.lit(0).alias("y")), unlabelled_texts, chars, key, text)
    if not confirmed or not others:
        return None
    docs_of, cells = [], []
    for first, _, data, offsets in text_chunks(pa.array([t for _, t in confirmed + others], pa.large_string())):
        doc, found = text_features(data, offsets)
        docs_of.append(doc + first)
        cells.append(found)
    is_toxic = np.arange(len(confirmed) + len(others)) < len(confirmed)
    return fit_non_negative(np.concatenate(docs_of), np.concatenate(cells), is_toxic, min(max(prior, 1e-3), 0.5))


def toxicity_of(model: ToxicityModel | None, text: Column) -> Column:
    """Score from 0 to 1 of a whole text; null and empty texts get the score of a text without words, and 0 without a model."""
    held = None if model is None else text_broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.zeros(len(texts))
            if held is not None:
                model = held.value
                for first, last, data, offsets in text_chunks(texts):
                    doc, cells = text_features(data, offsets)
                    z = np.bincount(doc, model.weights[cells].sum(1, dtype="f8"), last - first) + model.bias
                    found[first:last] = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
            yield pa.array(found)

    return score(text)


def text_broadcast(model: ToxicityModel):
    from pyspark.sql import SparkSession

    return SparkSession.active().sparkContext.broadcast(model)
