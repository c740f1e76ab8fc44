"""Document quality by a generalised additive model with pairwise interactions.

A few measurements of a text are cut into bins.  Shallow trees, boosted in turn
for one measurement at a time, add up to a lookup table for each; the pairs of
measurements that explain most of what is left get tables of their own.  A
document's score is the sum of one entry from every table.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shelfrank.llm.text import free_name, utf8

#: Labelled documents that the model is fitted on, chosen by a hash of their id.
TRAINING_DOCS = 10_000
#: Bins of a measurement, in the tables of pairs, and pairs kept.
BINS, PAIR_BINS, PAIRS = 48, 8, 6
#: Boosting rounds at most, the share of each tree that is added, and rounds without gain before the end.
ROUNDS, RATE, PATIENCE = 400, 0.1, 20

FEATURES = ("words", "word length", "short words", "long words", "different words", "commonest word", "symbols", "punctuation",
            "digits", "capitals", "other alphabets", "words with a capital", "repeated lines", "words in a line")


def _bytes(*groups: str) -> np.ndarray:
    held = np.zeros(256, bool)
    held[list("".join(groups).encode())] = True
    return held


_SPACE, _SYMBOL, _MARK = _bytes(" \t\n\v\f\r"), _bytes("#*$%&|<>{}[]=_~^\\@+/"), _bytes(".,;:!?\"'()-")
_DIGIT, _CAPITAL = _bytes("0123456789"), _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def measure(text: bytes) -> list[float]:
    """The measurements named in ``FEATURES`` of one text; all 0 without a word."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    data = np.frombuffer(text, np.uint8)
    held = np.bincount(data, minlength=256)
    letters, count = held[~_SPACE].sum(), len(words)
    lengths = np.fromiter(map(len, words), np.int64, count)
    held_words = Counter(words)
    capital = _CAPITAL[data]
    starts = capital & np.concatenate([[True], _SPACE[data[:-1]]])
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [float(np.log1p(count)), lengths.mean(), (lengths < 4).mean(), (lengths > 12).mean(), len(held_words) / count,
            max(held_words.values()) / count, held[_SYMBOL].sum() / letters, held[_MARK].sum() / letters, held[_DIGIT].sum() / letters,
            capital.sum() / letters, held[128:].sum() / letters, starts.sum() / count, 1 - len(set(lines)) / len(lines),
            float(np.log1p(count / len(lines)))]


def _steps(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A shallow tree over ordered bins: the step that each bin gets."""
    out, parts = np.zeros(len(gradient)), [(0, len(gradient))]

    def gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return g * g / (h + 1)

    while len(parts) < leaves:
        best = None
        for part in parts:
            g, h = gradient[slice(*part)], weight[slice(*part)]
            left, right = (g.cumsum()[:-1], h.cumsum()[:-1]), (g.sum() - g.cumsum()[:-1], h.sum() - h.cumsum()[:-1])
            if len(g) > 1:
                gains = gain(*left) + gain(*right) - gain(g.sum(), h.sum())
                at = int(gains.argmax())
                if gains[at] > 1e-9 and (best is None or gains[at] > best[0]):
                    best = gains[at], part, part[0] + at + 1
        if best is None:
            break
        _, part, cut = best
        parts.remove(part)
        parts += [(part[0], cut), (cut, part[1])]
    for part in parts:
        out[slice(*part)] = gradient[slice(*part)].sum() / (weight[slice(*part)].sum() + 1)
    return out


def _pair_steps(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree that cuts both measurements once: the step of each cell, and its gain."""
    best = 0.0, None
    g, h = (np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for x in (gradient, weight))
    for a in range(1, len(gradient)):
        for b in range(1, len(gradient)):
            corners = [(slice(0, a), slice(0, b)), (slice(0, a), slice(b, None)), (slice(a, None), slice(0, b)), (slice(a, None), slice(b, None))]
            parts = [(x[a, b], x[a, -1] - x[a, b], x[-1, b] - x[a, b], x[-1, -1] - x[a, -1] - x[-1, b] + x[a, b]) for x in (g, h)]
            total = sum(gradient_ ** 2 / (weight_ + 1) for gradient_, weight_ in zip(*parts, strict=True))
            if total > best[0]:
                best = total, list(zip(corners, *parts, strict=True))
    out = np.zeros_like(gradient)
    for corner, gradient_, weight_ in best[1] or ():
        out[corner] = gradient_ / (weight_ + 1)
    return out, best[0]


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


class AdditiveModel:
    """Lookup tables whose sum is the log-odds of label 1, fitted by cyclic boosting."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        self.base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
        self.tables = [np.zeros(len(edges) + 1) for edges in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        if 0 < y.sum() < len(y):
            bins, checked = self._bins(x), np.arange(len(y)) % 5 == 0
            margin = self._boost(bins, y, np.full(len(y), self.base), checked, self._main_steps)
            gains = {pair: _pair_steps(*self._cells(bins, pair, y - _chance(margin), _chance(margin) * (1 - _chance(margin)), ~checked))[1]
                     for pair in combinations(range(len(bins)), 2)}
            self.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]}
            self._boost(bins, y, margin, checked, self._pair_round)

    def _bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, column, side="right") for edges, column in zip(self.edges, x.T, strict=True)]

    def _coarse(self, bins: list[np.ndarray], feature: int) -> np.ndarray:
        return bins[feature] * PAIR_BINS // len(self.tables[feature])

    def _cells(self, bins, pair, gradient, weight, rows) -> tuple[np.ndarray, np.ndarray]:
        cell = (self._coarse(bins, pair[0]) * PAIR_BINS + self._coarse(bins, pair[1]))[rows]
        return tuple(np.bincount(cell, value[rows], PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS) for value in (gradient, weight))

    def _main_steps(self, bins, y, margin, rows) -> None:
        for table, column in zip(self.tables, bins, strict=True):
            chance = _chance(margin)
            step = RATE * _steps(*(np.bincount(column[rows], value[rows], len(table)) for value in (y - chance, chance * (1 - chance))))
            table += step
            margin += step[column]

    def _pair_round(self, bins, y, margin, rows) -> None:
        for pair, table in self.pairs.items():
            chance = _chance(margin)
            step = RATE * _pair_steps(*self._cells(bins, pair, y - chance, chance * (1 - chance), rows))[0]
            table += step
            margin += step[self._coarse(bins, pair[0]), self._coarse(bins, pair[1])]

    def _boost(self, bins, y, margin, checked, one_round) -> np.ndarray:
        """Rounds over all tables until the rows kept aside gain nothing; returns the margins."""
        held = [*self.tables, *self.pairs.values()]
        best = None
        for number in range(ROUNDS):
            chance = np.clip(_chance(margin[checked]), 1e-9, 1 - 1e-9)
            loss = -(y[checked] * np.log(chance) + (1 - y[checked]) * np.log(1 - chance)).sum()
            if best is None or loss < best[0] - 1e-6:
                best = loss, number, [table.copy() for table in held], margin.copy()
            elif number - best[1] >= PATIENCE:
                break
            one_round(bins, y, margin, ~checked)
        for table, value in zip(held, best[2], strict=True):
            table[...] = value
        return best[3]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of measurements."""
        bins = self._bins(x)
        margin = self.base + sum(table[column] for table, column in zip(self.tables, bins, strict=True))
        for (a, b), table in self.pairs.items():
            margin = margin + table[self._coarse(bins, a), self._coarse(bins, b)]
        return _chance(margin)


def _measured(texts: pa.Array) -> np.ndarray:
    return np.array([measure(text) for text in utf8(texts)], np.float64).reshape(-1, len(FEATURES))


class QualityModel:
    """Learns from ``labels`` (doc_id, quality 0 or 1) what separates good documents.

    At most ``training_docs`` labelled documents are used, chosen by a hash of
    their id.  Labels other than 0 and 1 and rows without a doc_id are ignored; a
    document labelled both ways counts as good.  Without any label every score
    is 0.5; with one kind of label only, all scores are equal.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS):
        known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
        chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs))

        @F.arrow_udf("array<double>")
        def measured(texts: pa.Array) -> pa.Array:
            return pa.array(_measured(texts).tolist(), pa.list_(pa.float64()))

        rows = docs.select("doc_id", "text").join(chosen, "doc_id").select(F.xxhash64("doc_id").alias("at"), "quality", measured("text").alias("x"))
        rows = sorted(map(tuple, rows.collect()))  # the same order, and so the same model, on every run
        self.model = AdditiveModel(np.array([x for *_, x in rows]).reshape(-1, len(FEATURES)), np.array([y for _, y, _ in rows], np.float64)) \
            if rows else None

    def score(self, text: Column) -> Column:
        """The probability that a text is good; null is an empty text."""
        model = self.model

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(model.score(_measured(texts)) if model else np.full(len(texts), 0.5))

        return score.asNondeterministic()(text)


def keep_good(docs: DataFrame, model: QualityModel, limit: float = 0.3) -> DataFrame:
    """``docs``, all columns, without the documents that score under ``limit``."""
    name = free_name(docs, "quality_score")
    return docs.withColumn(name, model.score(F.col("text"))).where(F.col(name) >= limit).select(*docs.columns)
