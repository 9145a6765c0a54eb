"""Language identification with a convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes. In each window, filters of
several widths slide over byte embeddings, the strongest answer of each filter
is kept (max pooling), and a softmax layer gives a probability per language.
The probabilities of a text's windows are averaged by their length. The
network is fitted with NumPy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.llm.batches import limit_batch_bytes
from talentflow.llm.sampling import labelled_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
UNDETERMINED = "und"


@dataclass
class ByteConvNet:
    """The fitted network: languages, byte embeddings, filters by width, and the softmax layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def __post_init__(self):
        self._tables = None

    def __getstate__(self):
        return {**self.__dict__, "_tables": None}

    def _lookup(self) -> list[list[np.ndarray]]:
        """Answers of each filter to every pair of bytes, by width: a filter is
        linear, so its answer is a sum of one table row per one or two bytes."""
        if self._tables is None:
            self._tables = []
            for w, filt in zip(WIDTHS, self.filters):
                single = [self.embedding @ filt[j * EMBEDDING:(j + 1) * EMBEDDING] for j in range(w)]
                tables = [(single[j][:, None, :] + single[j + 1][None, :, :]).reshape(65536, FILTERS)
                          for j in range(0, w - 1, 2)]
                self._tables.append(tables + ([single[-1]] if w % 2 else []))
        return self._tables

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """The strongest answer of every filter in each window of bytes."""
        one = windows.astype(np.intp)
        two = (one[:, :-1] << 8) | one[:, 1:]
        parts = []
        for w, tables in zip(WIDTHS, self._lookup()):
            n = WINDOW - w + 1
            answer = np.take(tables[0], two[:, :n], axis=0, mode="clip")
            for j, table in enumerate(tables[1:], 1):
                pairs = two if len(table) > 256 else one
                answer += np.take(table, pairs[:, 2 * j:2 * j + n], axis=0, mode="clip")
            parts.append(_strongest(answer))
        return np.maximum(np.concatenate(parts, axis=1) + self.bias, 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([_softmax(self.pooled(windows[i:i + 128]) @ self.out + self.out_bias)
                               for i in range(0, len(windows), 128)])

    def classify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its averaged probability."""
        known = np.array([t is not None and _has_letter(t) for t in texts], dtype=bool)
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if not known.any() or not self.languages:
            return names, scores
        windows, owner, weight = _windows([t for t, k in zip(texts, known) if k])
        mean = np.zeros((int(known.sum()), len(self.languages)))
        np.add.at(mean, owner, self.probabilities(windows) * weight[:, None])
        mean /= mean.sum(axis=1, keepdims=True)
        best = mean.argmax(axis=1)
        for i, row in enumerate(np.flatnonzero(known)):
            names[row], scores[row] = self.languages[best[i]], min(1.0, mean[i, best[i]])
        return names, scores


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _strongest(answers: np.ndarray) -> np.ndarray:
    """Maximum over the middle axis, by halves (far faster than a reduction over so short rows)."""
    while (n := answers.shape[1]) > 1:
        answers = np.maximum(answers[:, :(n + 1) // 2], answers[:, n // 2:])
    return answers[:, 0]


def _has_letter(text: str) -> bool:
    return text.isalpha() or any(map(str.isalpha, text))


def _windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts in rows of WINDOW bytes (the last row of a text is
    filled with zeros), the text of each row, and its number of text bytes."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    size = np.array([len(b) for b in raw])
    rows = -(-size // WINDOW)
    flat = np.frombuffer(b"".join(b.ljust(r * WINDOW, b"\0") for b, r in zip(raw, rows)), dtype=np.uint8)
    owner = np.repeat(np.arange(len(raw)), rows)
    first = np.repeat(np.cumsum(rows) - rows, rows)
    weight = np.minimum(WINDOW, size[owner] - (np.arange(len(owner)) - first) * WINDOW)
    return flat.reshape(-1, WINDOW), owner, weight.astype(float)


def fit(texts: list[str], labels: list[str], windows_per_text: int = 3, epochs: int = 4, seed: int = 7) -> ByteConvNet:
    """Fit the network by Adam on windows spread over each text."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    x, owner, weight = _windows(texts) if texts else (np.zeros((0, WINDOW), np.uint8), np.zeros(0, int), np.zeros(0))
    order = rng.permutation(len(x))
    rank = pd.Series(owner[order]).groupby(owner[order]).cumcount().to_numpy() if len(x) else order
    chosen = order[rank < windows_per_text]
    x, y = x[chosen], np.array([languages.index(v) for v in labels], dtype=int)[owner[chosen]]
    short = rng.random(len(x)) < 0.3  # short texts exist too: blank the rest of some windows
    x = np.where(short[:, None] & (np.arange(WINDOW) >= rng.integers(12, WINDOW, len(x))[:, None]), 0, x)
    scale = lambda *s: (rng.standard_normal(s) / np.sqrt(s[0])).astype(np.float32)
    net = ByteConvNet(languages, rng.standard_normal((256, EMBEDDING)).astype(np.float32) * 0.5,
                      [scale(w * EMBEDDING, FILTERS) for w in WIDTHS], np.zeros(len(WIDTHS) * FILTERS, np.float32),
                      scale(len(WIDTHS) * FILTERS, max(1, len(languages))), np.zeros(max(1, len(languages)), np.float32))
    params = [net.embedding, *net.filters, net.bias, net.out, net.out_bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs if len(languages) > 1 else 0):
        for batch in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            step += 1
            for p, (m, v), g in zip(params, moments, _gradients(net, x[batch], y[batch])):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.004 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
    return net


def _gradients(net: ByteConvNet, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy, in the order of the parameters."""
    n = len(x)
    embedded = net.embedding[x]
    pooled, places = [], []
    for w, filt in zip(WIDTHS, net.filters):
        spread = np.concatenate([embedded[:, j:WINDOW - w + 1 + j] for j in range(w)], axis=2)
        answer = spread @ filt
        places.append(answer.argmax(axis=1))
        pooled.append(answer.max(axis=1))
    raw = np.concatenate(pooled, axis=1) + net.bias
    hidden = np.maximum(raw, 0)
    d_logit = _softmax(hidden @ net.out + net.out_bias)
    d_logit[np.arange(n), y] -= 1
    d_logit /= n
    d_raw = (d_logit @ net.out.T) * (raw > 0)
    d_embedding, d_filters = np.zeros_like(net.embedding), []
    for k, (w, filt) in enumerate(zip(WIDTHS, net.filters)):
        g = d_raw[:, k * FILTERS:(k + 1) * FILTERS]
        at = places[k][:, :, None] + np.arange(w)  # the bytes each filter answered to most
        seen = x[np.arange(n)[:, None, None], at]
        d_filters.append(np.einsum("nf,nfe->ef", g, net.embedding[seen].reshape(n, FILTERS, w * EMBEDDING)))
        back = g[:, :, None, None] * filt.T.reshape(FILTERS, w, EMBEDDING)[None]
        np.add.at(d_embedding, seen.ravel(), back.reshape(-1, EMBEDDING))
    return [d_embedding, *d_filters, d_raw.sum(axis=0), hidden.T @ d_logit, d_logit.sum(axis=0)]


def fit_language_model(labelled: DataFrame, per_language: int = 600, text: str = "text", lang: str = "lang",
                       key: str = "doc_id") -> ByteConvNet:
    """Fit on at most ``per_language`` labelled texts of each language.

    Rows without a language or without a letter in the text teach nothing.
    """
    usable = labelled.filter(F.col(text).rlike(r"\p{L}")).select(text, lang, key)
    rows, _ = labelled_sample(usable, lang, key, per_language)
    return fit([r[text] for r in rows], [r[lang] for r in rows])


def language_of(text: Column, model: ByteConvNet) -> Column:
    """struct(lang, score) of a text column: a learned language, or ``und`` with
    score 0 for a null text or one without any letter."""
    limit_batch_bytes()

    @F.pandas_udf("lang string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.classify(texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})

    # So marked, texts are not classified again for a filter on the result.
    return classify.asNondeterministic()(text)


def identify_languages(docs: DataFrame, model: ByteConvNet, text: str = "text") -> DataFrame:
    """The rows with ``lang_pred`` and ``score``; columns of these names are replaced."""
    own = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return (docs.select(*own, language_of(F.col(text), model).alias("_language"))
            .select(*own, F.col("_language.lang").alias("lang_pred"), F.col("_language.score").alias("score")))
