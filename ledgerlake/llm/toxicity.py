"""Tag toxic words with a linear-chain conditional random field and score documents by them."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import map_texts

TRAINING_ROWS = 500  # labelled documents of each class that the tagger is fitted on, at most
_WORD = re.compile(r"[^\W\d_]+")
_WINDOW = 24  # words of a training sequence
_REMEMBERED = 400_000


def _features(word: str) -> list[str]:
    """The word itself and its first four and five letters, in lower case."""
    word = word.lower()
    return ["=" + word, *[word[:n] for n in (4, 5) if len(word) > n]]


@dataclass
class Tagger:
    """A chain over two states, 1 for toxic. The scores are natural logarithms."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray  # [from, to]

    def emission(self, word: str) -> float | None:
        known = [self.weights[f] for f in _features(word) if f in self.weights]
        return sum(known) + self.bias if known else None


def _token_labels(texts: list[tuple[list[str], int]]) -> set[str]:
    """Features that mark toxic words: those found in toxic documents far more often than
    chance allows for so many features, and the best one of each toxic document without any."""
    counts = (Counter(), Counter())
    total = [0, 0]
    for words, label in texts:
        total[label] += 1
        counts[label].update({f for w in set(words) for f in _features(w)})
    share = total[1] / sum(total)

    def surprise(f: str) -> float:
        a, b = counts[1][f], counts[0][f]
        p = a / (a + b)
        if p <= max(share, 0.8):
            return 0.0
        return 2 * (a * math.log(p / share) + (b * math.log((1 - p) / (1 - share)) if b else 0))

    gains = {f: surprise(f) for f, n in counts[1].items() if n > 1}
    marked = {f for f, g in gains.items() if g > 2 * math.log(len(gains) + 1) + 6}
    for words, label in texts:
        found = {f for w in set(words) for f in _features(w)} if label else set()
        if label and not found & marked:
            best = max(found, key=lambda f: (gains.get(f, 0), f), default="")
            if gains.get(best, 0) > 8:
                marked.add(best)
    return marked


def fit_tagger(texts: list[tuple[str, int]], *, steps: int = 100) -> Tagger | None:
    """Fit the chain on documents labelled 0 or 1; None if no word tells the classes apart.

    Words of toxic documents that carry a marking feature are labelled 1 and all others 0.
    The weights then maximise the likelihood of these labels, with a small quadratic penalty.
    """
    split = [(_WORD.findall(t), y) for t, y in texts]
    marked = _token_labels(split) if {y for _, y in split} == {0, 1} else set()
    if not marked:
        return None
    toxic_words = {w for words, y in split if y for w in set(words) if marked & set(_features(w))}
    names = {f: i + 1 for i, f in enumerate(sorted({f for w in toxic_words for f in _features(w)}))}
    ids = {w: [names.get(f, 0) for f in _features(w)] + [0] * 3 for words, _ in split for w in set(words)}
    rows, labels = [], []
    for words, y in split:
        hits = [i for i, w in enumerate(words) if any(ids[w])]
        at = -1
        for i in hits or [len(words) // 2]:
            if i >= at and len(words):
                part = words[max(i - 8, 0) :][:_WINDOW]
                at = max(i - 8, 0) + _WINDOW
                pad = _WINDOW - len(part)
                rows.append(np.array([ids[w][:3] for w in part] + [[0] * 3] * pad, np.int32))
                labels.append(np.array([bool(y) and w in toxic_words for w in part] + [False] * pad, np.int8))
    x, y = np.stack(rows), np.stack(labels).astype(np.int32)
    theta = np.zeros(len(names) + 1 + 1 + 4)  # weights (0: none), bias, moves
    theta[-5] = -2.0
    squares = np.full(len(theta), 1e-6)
    for _ in range(steps):
        gradient = _gradient(theta, x, y) - 1e-3 * theta
        squares += gradient**2
        theta += 0.5 * gradient / np.sqrt(squares)
        theta[0] = 0
    return Tagger({f: float(theta[i]) for f, i in names.items()}, float(theta[-5]), theta[-4:].reshape(2, 2))


def _gradient(theta: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Of the mean log-likelihood of the label sequences, by forward-backward."""
    n, length, _ = x.shape
    emit = np.exp(np.clip(np.stack([np.zeros((n, length)), theta[x].sum(2) + theta[-5]], 2), -30, 30))
    moves = np.exp(theta[-4:].reshape(2, 2))
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        a = (ahead[:, t - 1] @ moves) * emit[:, t]
        ahead[:, t] = a / a.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        b = (behind[:, t + 1] * emit[:, t + 1]) @ moves.T
        behind[:, t] = b / b.sum(1, keepdims=True)
    marginal = ahead * behind
    marginal = marginal[..., 1] / marginal.sum(2)
    off = y - marginal
    gradient = np.bincount(x.ravel(), np.repeat(off.ravel(), x.shape[2]), len(theta))
    gradient[-5] = off.sum()
    pairs = ahead[:, :-1, :, None] * moves * (emit[:, 1:] * behind[:, 1:])[:, :, None, :]
    pairs /= pairs.sum((2, 3), keepdims=True)
    seen = np.bincount((2 * y[:, :-1] + y[:, 1:]).ravel(), minlength=4)
    gradient[-4:] = seen - pairs.sum((0, 1)).ravel()
    return gradient / n


def toxic_marginals(tagger: Tagger, emissions: list[tuple[int, float]], length: int) -> list[float]:
    """Probability of state 1 at the given places (index, score) of a text of ``length`` words.

    All other words have the same score, so the chain passes a run of them in one step, by a
    power of its matrix; the result is that of visiting every word.
    """
    plain = np.exp(tagger.moves + np.array([0.0, tagger.bias]))
    powers = [np.eye(2)]
    for _ in range(64):  # by then the power no longer changes but for its scale
        step = powers[-1] @ plain
        powers.append(step / step.sum())
    moves = np.exp(tagger.moves)
    ahead, forward, last = None, [], -1
    for i, e in emissions:
        gap = i - last - 1
        if ahead is None:
            before = np.array([1.0, math.exp(tagger.bias)]) @ powers[min(gap - 1, 64)] if gap else None
            here = before @ moves if gap else np.ones(2)
        else:
            here = ahead @ powers[min(gap, 64)] @ moves
        ahead = here * [1.0, math.exp(min(e, 30))]
        ahead = ahead / ahead.sum()
        forward.append(ahead)
        last = i
    behind, found, following = np.ones(2), [], length
    for (i, e), a in zip(reversed(emissions), reversed(forward), strict=True):
        behind = powers[min(following - i - 1, 64)] @ (behind if following == length else moves @ behind)
        both = a * behind
        found.append(float(both[1] / both.sum()))
        behind = behind / behind.sum() * [1.0, math.exp(min(e, 30))]
        following = i
    return found[::-1]


def score_toxicity(
    documents: DataFrame, labels: DataFrame, *, threshold: float = 0.7, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Score every whole text: doc_id, score (chance that any word is toxic), predicted (1 from
    ``threshold`` on) and spans (first and end character of each word tagged toxic).

    The tagger is fitted on at most ``training_rows`` documents of each class of ``labels``
    (doc_id, toxic), chosen by a hash of doc_id. Null labels are ignored. Without labels of
    both classes, or without words that tell them apart, every score is 0.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    by_hash = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == y).orderBy(by_hash, "doc_id").limit(training_rows) for y in (0, 1)]
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    tagger = fit_tagger([(r.text or "", int(r.toxic)) for r in sample.collect()])
    emissions = _Emissions(tagger)

    def score(doc_id: int, raw: bytes) -> dict:
        text = raw.decode("utf-8", "replace")
        words = _WORD.findall(text) if tagger else []
        if len(emissions) > _REMEMBERED:
            emissions.clear()
        scores = list(map(emissions.__getitem__, words))
        known = [(i, e) for i, e in enumerate(scores) if e is not None]
        clean, spans = 1.0, []
        if known:
            marginals = toxic_marginals(tagger, known, len(words))
            clean = math.prod(1 - m for m in marginals)
            toxic = {i for (i, _), m in zip(known, marginals, strict=True) if m >= 0.5}
            if toxic:
                places = (m.span() for i, m in enumerate(_WORD.finditer(text)) if i in toxic)
                spans = [{"first": a, "end": b} for a, b in places]
        value = min(1.0, max(0.0, 1 - clean))
        return {"doc_id": doc_id, "score": value, "predicted": int(value >= threshold), "spans": spans}

    return map_texts(documents, score, "doc_id long, score double, predicted int, spans array<struct<first: int, end: int>>")


class _Emissions(dict):
    """Score of each word seen so far."""

    def __init__(self, tagger: Tagger | None):
        super().__init__()
        self.tagger = tagger

    def __missing__(self, word: str) -> float | None:
        self[word] = self.tagger.emission(word)
        return self[word]

    def __reduce__(self):
        return _Emissions, (self.tagger,)
