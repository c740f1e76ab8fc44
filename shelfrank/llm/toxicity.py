"""Toxicity by a weighted finite-state grammar over the words of a clause.

Words become symbols: an insult (with a weight), a threat, a target, an object
pronoun, a negation, reported speech, or any other word.  Small transducers read
the symbols of a clause and say what an insult or a threat counts there: more
when it is aimed at somebody, less after a negation or in reported speech.
Their composition is one table that walks a clause word by word.

The insults are learned from labelled documents as word beginnings, because
many languages build words from a telling first part.  A logistic curve over
the clause scores of a document, fitted on the same rows, gives its score.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shelfrank.llm.text import LOWER_ALNUM, free_name, utf8

#: Labelled documents that the model is fitted on, chosen by a hash of their id.
TRAINING_DOCS = 10_000
#: Word beginnings kept, and the evidence (log-likelihood ratio) each needs.
LEXICON_SIZE, EVIDENCE = 5_000, 30.0
PREFIXES = range(3, 13)

WORDS = {
    "threat": "kill hurt destroy shoot stab töten umbringen verletzen tuer frapper détruire matar golpear destruir",
    "target": "you your yours u they them he she him her du dir ihr sie tu toi vous ils elles tú ti usted ustedes ellos ellas",
    # Forms that are never the subject, so they may stand before the threat.
    "object": "dich euch ihn te os",
    "negation": "not never isn aren don cannot without nicht kein keine nie jamais aucun sans nunca jamás sin",
    # What a cut at the apostrophe leaves of a word ("isn't").
    "rest": "t s re ll ve",
    "report": "said says wrote quoted called reported sagte schrieb zitierte disait écrit cité dijo escribió citó",
}
_CLASS = {word.encode(): name for name, words in WORDS.items() for word in words.split()}
#: Lower-cases like ``alnum_words`` but ends clauses with a line break.
_CLAUSES = bytes(10 if chr(b) in ".!?;:\n" else LOWER_ALNUM[b] for b in range(256))


@dataclass(frozen=True)
class Transducer:
    """States with moves (state, symbol) -> (next state, output). A missing move stays, with the output ``otherwise``."""
    moves: dict
    otherwise: float
    start: str = "-"

    def states(self) -> set[str]:
        return {self.start} | {state for state, _ in self.moves} | {after for after, _ in self.moves.values()}


SYMBOLS = ("insult", "threat", "target", "object", "negation", "report", "rest", "other")

# What counts: these outputs add up.
#: The first insult of a clause counts in full, further ones half.
INSULT = Transducer({("-", "insult"): ("more", 1.0), ("more", "insult"): ("more", 0.5)}, 0.0)
#: A threat counts once its target follows within three words ("kill you"), or if an object stands before it ("dich töten").
THREAT = Transducer({("-", "threat"): ("3", 0.1), ("-", "object"): ("aimed", 0.0), ("aimed", "threat"): ("aimed", 3.0)} | {
    (state, symbol): ("-", 3.0) if symbol in ("target", "object") else ("3", 0.1) if symbol == "threat" else (after, 0.0)
    for state, after in (("3", "2"), ("2", "1"), ("1", "-")) for symbol in SYMBOLS if symbol != "rest"}, 0.0)

# What changes it: these outputs are factors.
TARGET = Transducer({("-", symbol): ("aimed", 1.0) for symbol in ("target", "object")} | {("aimed", "insult"): ("aimed", 1.5)}, 1.0)
#: A negation reaches the next two words; one that meets a threat reaches its target.
NEGATION = Transducer({("-", "negation"): ("2", 1.0), ("threat", "target"): ("-", 0.3), ("threat", "object"): ("-", 0.3)} | {
    (state, symbol): ("threat" if symbol == "threat" else after, 0.3 if symbol in ("insult", "threat") else 1.0)
    for state, after in (("2", "1"), ("1", "-")) for symbol in SYMBOLS if symbol not in ("negation", "rest")}, 1.0)
REPORT = Transducer({("-", "report"): ("told", 1.0)} | {("told", symbol): ("told", 0.5) for symbol in SYMBOLS}, 1.0)


def compose(counting: tuple[Transducer, ...], changing: tuple[Transducer, ...]) -> tuple[dict, tuple]:
    """One table for all parts read side by side: (states, symbol) -> (next states, what the symbol counts)."""
    table, parts = {}, counting + changing
    for states in product(*(sorted(part.states()) for part in parts)):
        for symbol in SYMBOLS:
            moves = [part.moves.get((state, symbol), (state, part.otherwise)) for part, state in zip(parts, states, strict=True)]
            outputs = [output for _, output in moves]
            counts = sum(outputs[:len(counting)]) * float(np.prod(outputs[len(counting):]))
            table[states, symbol] = tuple(after for after, _ in moves), counts
    return table, tuple(part.start for part in parts)


class Grammar:
    """Scores clauses with a lexicon of word beginnings (UTF-8) and their weights."""

    def __init__(self, lexicon: dict[bytes, float]):
        self.lexicon = lexicon
        self.lengths = sorted({len(stem) for stem in lexicon})
        self.table, self.start = compose((INSULT, THREAT), (TARGET, NEGATION, REPORT))
        self.weights: dict[bytes, float] = {}

    def weight(self, word: bytes) -> float:
        """The weight of an insult; 0 for other words. Remembers a bounded number of words."""
        found = self.weights.get(word)
        if found is None:
            if len(self.weights) > 500_000:
                self.weights.clear()
            stems = (self.lexicon.get(word[:size]) for size in self.lengths)
            found = self.weights[word] = max((x for x in stems if x), default=0.0)
        return found

    def clause(self, words: list[bytes]) -> float:
        state, total = self.start, 0.0
        for word in words:
            weight = self.weight(word)
            symbol = "insult" if weight else _CLASS.get(word, "other")
            state, factor = self.table[state, symbol]
            total += factor * (weight or 1.0)
        return total

    def features(self, text: bytes) -> list[float]:
        """Of a document: the sum and the maximum of its clause scores, and the sum for each 100 words."""
        total, most, count = 0.0, 0.0, 0
        for clause in text.translate(_CLAUSES).split(b"\n"):
            words = clause.split()
            count += len(words)
            if any(map(self.weight, words)) or any(_CLASS.get(word) == "threat" for word in words):
                score = self.clause(words)
                total, most = total + score, max(most, score)
        return [float(np.log1p(total)), float(np.log1p(most)), float(np.log1p(100 * total / max(count, 1)))]


def _labelled(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(text, toxic) of at most ``most`` labelled documents; each text once, toxic if any copy is."""
    rows = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))


def _beginnings(texts: Column) -> Column:
    @F.arrow_udf("array<string>")
    def of(texts: pa.Array) -> pa.Array:
        out = []
        for text in utf8(texts):
            words = {word.decode() for word in text.translate(LOWER_ALNUM).split()}
            out.append(list({word[:size] for word in words for size in PREFIXES if size <= len(word)}))
        return pa.array(out, pa.list_(pa.string()))

    return of(texts)


def learn_lexicon(rows: DataFrame) -> dict[bytes, float]:
    """Word beginnings that mark toxic documents, with their log-odds."""
    toxic, clean = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    if not toxic or not clean:
        return {}
    stems = rows.select(F.explode(_beginnings(F.col("text"))).alias("stem"), "toxic").groupBy("stem").agg(
        F.sum("toxic").alias("bad"), F.count("*").alias("held"))
    base, share = toxic / (toxic + clean), F.col("bad") / F.col("held")
    # Twice the log-likelihood ratio of the stem's own share of toxic documents against the overall share.
    good = F.col("held") - F.col("bad")
    evidence = 2 * (F.col("bad") * F.log(share / base)
                    + F.when(good > 0, good * F.log((1 - share) / (1 - base))).otherwise(0.0))
    found = (stems.where("2 * bad > held").withColumn("evidence", evidence).where(F.col("evidence") >= EVIDENCE)
             .orderBy(F.desc("evidence"), "stem").limit(LEXICON_SIZE).collect())
    bad = {row.stem: row.bad for row in found}
    longer = {stem[:-1] for stem, count in bad.items() if count >= 0.9 * bad.get(stem[:-1], np.inf)}
    kept = {stem for stem in bad if stem not in longer}  # "idiot" rather than "idi"
    odds = {row.stem: np.log((row.bad + 0.5) / (toxic + 1)) - np.log((row.held - row.bad + 0.5) / (clean + 1)) for row in found}
    return {stem.encode(): float(odds[stem]) for stem in sorted(kept)
            if odds[stem] > 0 and not any(stem[:size] in kept for size in range(1, len(stem)))}


def fit_logistic(features: np.ndarray, target: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression; the last one is the constant."""
    x = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([penalty] * features.shape[1] + [1e-3])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (target - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


class ToxicityModel:
    """A lexicon and the curve from clause scores to a probability."""

    def __init__(self, docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS):
        rows = _labelled(docs, labels, training_docs)
        self.lexicon = learn_lexicon(rows)
        self.weights = np.array([0.0, 0.0, 0.0, -3.0])
        if self.lexicon:
            found = sorted(rows.select(self._column(F.col("text"), curve=False).alias("x"), "toxic").collect())
            self.weights = fit_logistic(np.array([row.x for row in found]), np.array([row.toxic for row in found]))

    def _column(self, text: Column, curve: bool) -> Column:
        lexicon, weights = self.lexicon, self.weights
        ready: list[Grammar] = []

        def features(texts: pa.Array) -> np.ndarray:
            if not ready:  # once in each task
                ready.append(Grammar(lexicon))
            return np.array([ready[0].features(value) for value in utf8(texts)], np.float64).reshape(-1, 3)

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            margin = features(texts) @ weights[:-1] + weights[-1]
            return pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))), pa.float64())

        @F.arrow_udf("array<double>")
        def raw(texts: pa.Array) -> pa.Array:
            return pa.array(features(texts).tolist(), pa.list_(pa.float64()))

        return (score if curve else raw).asNondeterministic()(text)

    def score(self, text: Column) -> Column:
        """The probability that a text is toxic; null is an empty text."""
        return self._column(text, curve=True)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """``docs``, all columns, without the documents that score ``limit`` or more."""
    name = free_name(docs, "toxicity")
    return docs.withColumn(name, model.score(F.col("text"))).where(F.col(name) < limit).select(*docs.columns)
