"""Text quality as a calibrated probability.

Words get vectors by random indexing: every form has a fixed sparse random
index vector, and a word's vector gathers the index vectors of its neighbours
over the sampled texts. A word the sample lacks takes the vector of its shape
(``Word,`` has the shape ``Xx,``), which is learned the same way. Each word also
keeps a share of its own index vector. A document pools the mean of its word
vectors and the mean product of adjacent ones; the latter shows a text that
repeats itself. A two-layer network turns that into a logit, and a temperature
fitted on texts kept apart makes it a probability.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.llm.batches import limit_batch_bytes
from talentflow.llm.sampling import labelled_sample

DIMENSIONS = 48
HIDDEN = 24
NEIGHBOURS = 2
#: Number of index vectors that words share by their hash.
INDEX_VECTORS = 4096
#: Most words whose places a task remembers at a time.
REMEMBERED = 500_000
_RUNS = (re.compile(r"[^\W\d_a-zß-öø-ÿ]{2,}"), re.compile(r"[^\W\d_A-Z]+"), re.compile(r"\d+"), re.compile(r"([^\w\s])\1+"))


def word_shape(word: str) -> str:
    """The form of a word with runs of capitals, small letters and digits as one sign each."""
    if word.isalpha():
        return "#x" if word.islower() else "#Xx" if word.istitle() else "#X" if word.isupper() else "#xX"
    shape = _RUNS[0].sub("X", word)
    shape = _RUNS[1].sub("x", shape)
    shape = _RUNS[2].sub("9", shape)
    return "#" + _RUNS[3].sub(r"\1\1", shape)[:12]


def _index_number(form: str) -> int:
    return zlib.crc32(form.encode("utf-8", "replace")) % INDEX_VECTORS


def _index_vectors() -> np.ndarray:
    """Sparse random vectors: eight places of each hold 1 or -1."""
    rng = np.random.default_rng(3)
    vectors = np.zeros((INDEX_VECTORS, DIMENSIONS), np.float32)
    places = rng.random(vectors.shape).argsort(axis=1)[:, :8]
    np.put_along_axis(vectors, places, rng.choice([-1.0, 1.0], places.shape).astype(np.float32), axis=1)
    return vectors


INDEX = _index_vectors()


class _Places(dict):
    """For each word the row of its learned vector (or its shape's), and the number of its index vector."""

    def __init__(self, rows: dict[str, int]):
        super().__init__()
        self.rows = rows

    def __missing__(self, word: str) -> int:
        row = self.rows.get(word)
        if row is None:
            row = self.rows.get(word_shape(word), 0)
        if len(self) > REMEMBERED:
            self.clear()
        place = self[word] = row * INDEX_VECTORS + _index_number(word)
        return place


@dataclass
class QualityModel:
    """Word and shape vectors, the two layers, feature scales, and the temperature."""

    rows: dict[str, int] = field(default_factory=lambda: {"": 0})
    vectors: np.ndarray = field(default_factory=lambda: np.zeros((1, DIMENSIONS), np.float32))
    layers: list[np.ndarray] = field(default_factory=list)
    scale: tuple[np.ndarray, np.ndarray] | None = None
    temperature: float = 1.0
    prior: float = 0.5

    def __post_init__(self):
        self._places = _Places(self.rows)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_places"}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.__post_init__()

    def pool(self, texts: list[str | None]) -> np.ndarray:
        """Mean word vector and mean product of adjacent word vectors of each text."""
        out = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
        for i, text in enumerate(texts):
            words = (text or "").split()
            if not words:
                continue
            place = np.fromiter(map(self._places.__getitem__, words), np.int64, len(words))
            found = np.take(self.vectors, place // INDEX_VECTORS, axis=0)
            found += 0.5 * np.take(INDEX, place % INDEX_VECTORS, axis=0)
            out[i, :DIMENSIONS] = found.mean(axis=0)
            if len(words) > 1:
                out[i, DIMENSIONS:] = np.einsum("nd,nd->d", found[1:], found[:-1]) / (len(words) - 1)
        return out

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        mean, spread = self.scale
        return np.tanh((pooled - mean) / spread @ w1 + b1) @ w2 + b2

    def score(self, texts: list[str | None]) -> np.ndarray:
        if not self.layers:
            return np.full(len(texts), self.prior)
        return 1 / (1 + np.exp(-np.clip(self.logits(self.pool(texts)) / self.temperature, -30, 30)))


def _learn_vectors(texts: list[str], at_least: int = 10) -> tuple[dict[str, int], np.ndarray]:
    """Vectors of the shapes, and of words seen at least so often, from their neighbours; row 0 is no word's."""
    counts = Counter(w for t in texts for w in t.split())
    rows = {"": 0}
    row_of, shape_of, sign_of = {}, {}, {}
    for word, n in counts.items():
        shape_of[word] = rows.setdefault(word_shape(word), len(rows))
        row_of[word] = rows.setdefault(word, len(rows)) if n >= at_least else 0
        sign_of[word] = (_index_number(word_shape(word)), _index_number(word))
    total = np.zeros((len(rows), DIMENSIONS), np.float32)
    for text in texts:
        words = text.split()
        signs = INDEX[np.array([sign_of[w] for w in words], dtype=int).reshape(-1, 2)].sum(axis=1)
        around = signs.copy()
        for k in range(1, NEIGHBOURS + 1):
            around[k:] += signs[:-k]
            around[:-k] += signs[k:]
        for rows_of in (row_of, shape_of):  # a word's neighbours also count for its shape
            np.add.at(total, np.array([rows_of[w] for w in words], dtype=int), around)
    total[0] = 0
    return rows, total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-6)


def fit(texts: list[str | None], labels: list[int], class_counts: dict, epochs: int = 120, seed: int = 11) -> QualityModel:
    """Fit vectors, network and temperature on labelled texts (1 is good, 0 is poor).

    ``class_counts`` holds how many rows of each label there are in all; the
    sample is weighted to them. With one label only, or none, every text
    scores that label's share.
    """
    total = sum(class_counts.values())
    prior = class_counts.get(1, 0) / total if total else 0.5
    if len(set(labels)) < 2:
        return QualityModel(prior=prior)
    rng = np.random.default_rng(seed)
    y = np.array(labels, dtype=np.float32)
    weight = np.where(y == 1, class_counts[1] / (y == 1).sum(), class_counts[0] / (y == 0).sum()).astype(np.float32)
    apart = rng.random(len(y)) < 0.2
    apart[[np.flatnonzero(y == k)[0] for k in (0, 1)]] = False
    model = QualityModel(*_learn_vectors([t or "" for t, a in zip(texts, apart) if not a]), prior=prior)
    x = model.pool(texts)
    mean, spread = x[~apart].mean(axis=0), x[~apart].std(axis=0) + 1e-3
    model.scale = (mean, spread)
    width = x.shape[1]
    model.layers = [(rng.standard_normal((width, HIDDEN)) / np.sqrt(width)).astype(np.float32), np.zeros(HIDDEN, np.float32),
                    (rng.standard_normal(HIDDEN) / np.sqrt(HIDDEN)).astype(np.float32), np.zeros(1, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.layers]
    own, step = np.flatnonzero(~apart), 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(own), max(1, len(own) // 128)):
            step += 1
            z = (x[batch] - mean) / spread
            hidden = np.tanh(z @ model.layers[0] + model.layers[1])
            error = 1 / (1 + np.exp(-np.clip(hidden @ model.layers[2] + model.layers[3], -30, 30))) - y[batch]
            error *= weight[batch] / weight[batch].sum()
            back = np.outer(error, model.layers[2]) * (1 - hidden ** 2)
            for p, (m, v), g in zip(model.layers, moments, (z.T @ back + 1e-4 * model.layers[0], back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True))):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
    if apart.any():
        logits = model.logits(x[apart])
        loss = lambda t: float(np.average(np.logaddexp(0, np.where(y[apart] == 1, -logits, logits) / t), weights=weight[apart]))
        model.temperature = min(np.geomspace(0.5, 8, 40), key=loss)
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = 1500, text: str = "text", label: str = "quality",
                      key: str = "doc_id") -> QualityModel:
    """Fit on the texts of at most ``per_label`` rows of each label (0 or 1); other labels teach nothing.

    The rows are drawn from ``labels`` alone; then only their texts are read.
    """
    drawn, counts = labelled_sample(labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(label, key), label, key, per_label)
    place = {r[key]: (i, r[label]) for i, r in enumerate(drawn)}
    keys = docs.sparkSession.createDataFrame([(k,) for k in place], labels.select(key).schema)
    texts = docs.select(key, text).join(F.broadcast(keys), key).collect()  # 2 x per_label keys at most
    rows = sorted(((*place[r[key]], r[text]) for r in texts), key=lambda r: (r[0], r[2] or ""))
    return fit([t for _, _, t in rows], [y for _, y, _ in rows], counts)


def quality_of(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good; null and empty texts get the score of a text without words."""
    limit_batch_bytes()

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()), dtype="float64")

    return score(text)


def score_quality(docs: DataFrame, model: QualityModel, keep_from: float = 0.3, text: str = "text") -> DataFrame:
    """The rows with ``score`` and ``predicted`` (1 from ``keep_from`` up); columns of these names are replaced."""
    own = [c for c in docs.columns if c not in ("score", "predicted")]
    return (docs.select(*own, quality_of(F.col(text), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= keep_from).cast("int")))
