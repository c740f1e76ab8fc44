"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One binary classifier over byte n-grams
predicts each bit, and a text gets the language whose codeword costs the least
loss over all bits, better classifiers counting more.  A few wrong bits still
lead to the right codeword; a close call is flagged as ambiguous.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shelfrank.llm.text import LOWER_ALNUM, utf8
from shelfrank.llm.toxicity import fit_logistic

#: Documents that the classifiers are fitted on, chosen by a hash of their id.
TRAINING_DOCS = 6_000
#: Different n-grams told apart (a power of two), and bytes in each.
SLOTS, GRAM = 1 << 15, 3
UNKNOWN = "und"
_LETTERS = bytes(32 if 48 <= b <= 57 else LOWER_ALNUM[b] for b in range(256))
_CHUNK = 1 << 20


def ngrams(text: bytes) -> np.ndarray:
    """The slots of the different n-grams of a text, ascending."""
    plain = np.frombuffer(b" " + b" ".join(text.translate(_LETTERS).split()) + b" ", np.uint8)
    found = np.empty(0, np.uint32)
    for at in range(0, max(len(plain) - GRAM + 1, 0), _CHUNK):
        part = plain[at:at + _CHUNK + GRAM - 1].astype(np.uint32)
        size = len(part) - GRAM + 1
        code = part[:size]
        for shift in range(1, GRAM):
            code = (code << np.uint32(8)) | part[shift:shift + size]
        slots = (code * np.uint32(2654435761)) >> np.uint32(33 - SLOTS.bit_length())
        found = np.union1d(found, slots) if len(found) else np.unique(slots)
    return found


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 for each language; columns split the languages in different ways.

    Up to five languages get every split there is, more get the best of many
    random codes, judged by its two closest rows.
    """
    if languages <= 5:
        splits = range(1, max(2 ** (languages - 1), 2))
        return np.array([[1 if split >> language & 1 else -1 for split in splits] for language in range(languages)])
    rng, best = np.random.default_rng(0), None
    bits = int(10 * np.ceil(np.log2(languages)))
    for _ in range(200):
        code = rng.choice([-1, 1], (languages, bits))
        code = code[:, np.abs(code.sum(0)) < languages]
        product = code @ code.T - 2 * bits * np.eye(languages)
        if best is None or product.max() < best[0]:
            best = product.max(), code
    return best[1]


def _has_letter(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or any(map(str.isalpha, text.decode("utf-8", "ignore")))


class LanguageModel:
    """Bit classifiers and codewords, fitted on (doc_id, text, lang) rows."""

    def __init__(self, docs: DataFrame, training_docs: int = TRAINING_DOCS):
        known = docs.where("lang is not null and text is not null and doc_id is not null")
        chosen = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)
        rows = known.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")

        @F.arrow_udf("array<int>")
        def grams(texts: pa.Array) -> pa.Array:
            return pa.array([ngrams(text).astype(np.int32) for text in utf8(texts)], pa.list_(pa.int32()))

        held = rows.select("lang", F.explode(grams("text")).alias("slot")).groupBy("lang", "slot").count().collect()
        sizes = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
        self.languages = sorted(sizes)
        self.code = codewords(len(self.languages)) if sizes else np.zeros((0, 1))
        self.slopes, self.trust = np.ones((self.code.shape[1], 2)), np.ones(self.code.shape[1])
        counts = np.zeros((len(self.languages), SLOTS))
        place = {language: number for number, language in enumerate(self.languages)}
        for row in held:
            counts[place[row.lang], row.slot] = row["count"]
        totals = np.array([sizes[language] for language in self.languages], np.float64)

        def odds(side: np.ndarray) -> np.ndarray:
            return np.log((side.astype(float) @ counts + 0.5) / (side @ totals + 1))

        # One column for each bit: how much more often its languages hold an n-gram than the others.
        self.weights = np.array([odds(bit > 0) - odds(bit < 0) for bit in self.code.T], np.float32).T.copy()
        if len(self.languages) > 1:
            seen = rows.select("lang", self._column(F.col("text"), "array<double>", lambda text: self._margins(text).tolist())
                               .alias("margins")).collect()
            self._weigh(np.array([row.margins for row in seen]), np.array([place[row.lang] for row in seen]))

    def _weigh(self, margins: np.ndarray, language: np.ndarray) -> None:
        """Puts the bits on one scale, and trusts each as far as it was right."""
        for bit in range(self.code.shape[1]):
            truth = self.code[language, bit] > 0
            self.slopes[bit] = fit_logistic(margins[:, [bit]], truth.astype(float), 1e-2)
            right = (margins[:, bit] * self.slopes[bit, 0] + self.slopes[bit, 1] > 0) == truth
            self.trust[bit] = max(2 * right.mean() - 1, 0.01)

    def _margins(self, text: bytes) -> np.ndarray:
        found = self.weights[ngrams(text)]
        return found.mean(0, dtype=np.float64) if len(found) else np.zeros(self.weights.shape[1])

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language of a text and how likely it is against the others."""
        if not self.languages or not _has_letter(text):
            return UNKNOWN, 0.0
        margins = self._margins(text) * self.slopes[:, 0] + self.slopes[:, 1]
        loss = np.logaddexp(0, -self.code * margins) @ self.trust
        chance = np.exp(loss.min() - loss)
        best = int(loss.argmin())
        return self.languages[best], float(chance[best] / chance.sum())

    @staticmethod
    def _column(text: Column, kind: str, each) -> Column:
        @F.arrow_udf(kind)
        def of(texts: pa.Array) -> pa.Array:
            return pa.array([each(value) for value in utf8(texts)])

        return of.asNondeterministic()(text)


def identify(docs: DataFrame, model: LanguageModel, sure: float = 0.9) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for every row of ``docs``.

    A null text and a text without letters are ``und`` with score 0.  A
    prediction with a score under ``sure`` is flagged as ambiguous.
    """
    def named(text: bytes) -> dict:
        language, score = model.predict(text)
        return {"lang_pred": language, "score": score}

    found = model._column(F.col("text"), "lang_pred string, score double", named)
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id", "found.*", (F.col("found.score") < sure).alias("ambiguous"))
