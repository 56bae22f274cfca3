"""Language identification with a byte convolutional network trained on labelled text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import send_few_texts
from .common import sampled_texts
from .hashing import LOWER

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
DIMENSIONS = 6
UNKNOWN = "und"
BATCH_WINDOWS = 64


@dataclass
class ByteNetwork:
    """Byte vectors, filters of several widths side by side, and a softmax layer.

    ``filters`` has a row for each byte place of the widest filter and each dimension;
    narrower filters are zero in the rows beyond their width (``mask``).
    """

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    mask: np.ndarray

    @staticmethod
    def fresh(languages: list[str], seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        mask = np.concatenate([np.repeat(np.arange(max(WIDTHS)) < w, DIMENSIONS)[:, None] * np.ones(FILTERS) for w in WIDTHS], 1).astype("f4")
        n = FILTERS * len(WIDTHS)
        normal = lambda *shape: rng.standard_normal(shape, "f4")
        return ByteNetwork(languages, normal(256, DIMENSIONS) * 0.5, normal(*mask.shape) * 0.3 * mask, np.zeros(n, "f4"),
                           normal(n, len(languages)) * 0.1, np.zeros(len(languages), "f4"), mask)

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """The vectors of the bytes under the widest filter, at each place of each window."""
        held = np.ascontiguousarray(self.vectors[windows])
        n, size, d = held.shape
        a, b, c = held.strides
        wide = max(WIDTHS)
        return np.lib.stride_tricks.as_strided(held, (n, size - wide + 1, wide * d), (a, b, c))

    def features(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(largest response of each filter in each window, all responses, patches)."""
        patches = self.patches(windows)
        flat = patches.reshape(-1, patches.shape[2])
        responses = (flat @ self.filters).reshape(len(windows), patches.shape[1], -1)
        return np.maximum(responses.max(1) + self.bias, 0), responses, flat

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return softmax(self.features(windows)[0] @ self.output + self.output_bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def byte_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(windows, number of windows of each text): whole texts in lower-case bytes, the last window padded."""
    held = [x.encode() for x in texts]
    counts = np.array([-(-len(x) // WINDOW) for x in held], np.int64)
    data = b"".join(x.ljust(n * WINDOW, b" ") for x, n in zip(held, counts.tolist()))
    return LOWER[np.frombuffer(data, np.uint8)].reshape(-1, WINDOW), counts


def train(texts: list[str], labels: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 5) -> ByteNetwork | None:
    """Fit the network to the windows of labelled texts by Adam on the cross-entropy; None without texts."""
    languages = sorted(set(labels))
    if not languages:
        return None
    windows, counts = byte_windows(texts)
    target = np.repeat([languages.index(x) for x in labels], counts)
    share = np.bincount(target, minlength=len(languages)) / max(1, len(target))
    network, rng = ByteNetwork.fresh(languages, seed), np.random.default_rng(seed)
    names = ("vectors", "filters", "bias", "output", "output_bias")
    moments = {name: [np.zeros_like(getattr(network, name)) for _ in range(2)] for name in names}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(windows))
        for first in range(0, len(order), batch):
            chosen = order[first:first + batch]
            x, y = windows[chosen], target[chosen]
            found, responses, patches = network.features(x)
            error = softmax(found @ network.output + network.output_bias)
            error[np.arange(len(y)), y] -= 1
            error *= (1 / np.sqrt(share[y]) / len(y))[:, None].astype("f4")
            back = (error @ network.output.T) * (found > 0)
            best = responses.argmax(1)
            under = patches.reshape(len(x), responses.shape[1], -1)[np.arange(len(x))[:, None], best]
            filters = np.einsum("nf,nfd->df", back, under) * network.mask
            to_bytes = np.einsum("nf,df->nfd", back, network.filters).reshape(*best.shape, -1, DIMENSIONS)
            vectors = np.zeros_like(network.vectors)
            for place in range(max(WIDTHS)):
                np.add.at(vectors, x[np.arange(len(x))[:, None], best + place], to_bytes[:, :, place])
            step += 1
            pace = rate * (1 - epoch / epochs)
            for name, gradient in zip(names, (vectors, filters, back.sum(0), found.T @ error, error.sum(0))):
                m, v = moments[name]
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient ** 2 - v)
                value = getattr(network, name)
                value -= (pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype("f4")
    return network


def predict(network: ByteNetwork | None, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """(language, score) of each text: the mean of its windows' probabilities, over the whole text."""
    readable = np.array([any(map(str.isalpha, x or "")) for x in texts], bool)
    names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if network is None or not readable.any():
        return names.tolist(), scores
    windows, counts = byte_windows([x for x, ok in zip(texts, readable) if ok])
    found = np.concatenate([network.probabilities(windows[i:i + BATCH_WINDOWS]) for i in range(0, len(windows), BATCH_WINDOWS)])
    mean = np.add.reduceat(found.astype("f8"), np.cumsum(counts) - counts) / counts[:, None]
    names[readable] = np.array(network.languages, object)[mean.argmax(1)]
    scores[readable] = np.minimum(mean.max(1), 1.0)
    return names.tolist(), scores


def fit_language_network(labelled: DataFrame, per_language: int = 384, chars: int = 1024,
                         key: str = "doc_id", text: str = "text", language: str = "lang") -> ByteNetwork | None:
    """Train on up to ``per_language`` documents of each language, on passages of ``chars`` characters spread over each.

    Rows with a null key, text or language are left out, and rows that share a key count
    once. Without any other row, as in an empty table, there is no network.
    """
    rows = sampled_texts(labelled, labelled.select(F.col(key).alias("k"), F.col(language).alias("y")), per_language, chars, key, text)
    rows = [(label, text) for label, text in rows if any(map(str.isalpha, text))]
    return train([text for _, text in rows], [label for label, _ in rows])


def language_of(network: ByteNetwork | None, text: Column) -> Column:
    """Column of (lang_pred, score): the network's language for a whole text.

    ``und`` with score 0 if the text is null or has no letter, or if there is no network.
    Each row is judged by its own text, so repeated rows get the same answer.
    """

    @F.arrow_udf("lang_pred string, score double")
    def named(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [predict(network, texts.slice(i, 64).to_pylist()) for i in range(0, len(texts), 64)]
            names, scores = [x for p in parts for x in p[0]], [x for p in parts for x in p[1]]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return named(text)


def in_known_language(docs: DataFrame, unusual: float = 0.001, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """The documents written in one of the languages that ``docs`` labels.

    Left out are texts without letters, and texts whose score lies below that of all but a
    share ``unusual`` of the documents whose label the network confirms. Confirmed documents
    stay whatever their score. The floor is taken over all documents; they are scored again
    for the choice, which costs less than another copy of the texts.

    Returns rows of ``docs`` with all their columns; repeated rows stay or go together.
    Without labelled languages to learn from, all documents stay.
    """
    send_few_texts(docs.sparkSession)
    network = fit_language_network(docs, key=key, text=text, language=language)
    if network is None:
        return docs
    scored = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"), language_of(network, F.col(text)).alias("found"))
    name, score = F.col("found.lang_pred"), F.col("found.score")
    confirmed = F.coalesce(name == F.col("own")[language], F.lit(False))
    # Not with where(confirmed): Spark would run the network for the filter and once more for the score, in two processes a task.
    floor = scored.agg(F.percentile_approx(F.when(confirmed, score), F.lit(unusual), F.lit(100_000))).first()[0] or 0.0
    return scored.where((name != UNKNOWN) & (confirmed | (score >= floor))).select("own.*")
