"""License notices in documents: phrases, and blocks that contain a license template.

A block of text holds a template when enough of the template's different words
occur in it, among them those that tell the license apart (its name, its version,
"noncommercial"), and none that belongs to another license.  Blocks are the
lines, and all runs of words a little longer than the template, across line
ends, as notices are often wrapped.  Templates are found by an exact
set-similarity join: words are ranked from rare to frequent over the whole
corpus; a block that holds enough of a template must share one of its few
rarest words, be long enough, and have enough known words left from the first
shared one on.  Only blocks that pass are counted in full.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shelfrank.llm.text import LOWER_ALNUM, alnum_words, utf8

#: Phrases whose words stand side by side, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Share of a template's different words that a block must hold.
CONTAINMENT = 0.8


@dataclass(frozen=True)
class Template:
    """A notice, those of its words that a block must hold, and words that show another license."""

    label: str
    text: str
    must: str = ""
    never: str = ""


TEMPLATES = (
    Template("mit", "Released under the MIT License", "mit"),
    Template("mit", "Permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission granted software"),
    Template("apache-2", "Licensed under the Apache License, Version 2.0", "apache 2"),
    Template("gpl-2", "This work is licensed under the GNU General Public License, version 2", "gnu general 2", "lesser library affero"),
    Template("gpl-3", "This work is licensed under the GNU General Public License, version 3", "gnu general 3", "lesser affero"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc", "nd sa"),
    Template("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
             "commons attribution noncommercial", "noderivatives noderivs sharealike"),
    Template("cc-by", "Licensed under CC BY 4.0", "cc by", "nc nd sa"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
             "commons attribution", "noncommercial noderivatives noderivs sharealike"),
    Template("bsd", "Redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution source binary"),
    Template("all-rights-reserved", "All rights reserved", "all rights reserved"),
)


class TemplateIndex:
    """Templates by the rarest words that a block containing them must share."""

    def __init__(self, templates: Sequence[Template], frequency: dict[bytes, int], containment: float):
        self.templates = []
        self.prefixes: dict[bytes, list[int]] = defaultdict(list)
        split = [alnum_words(template.text.encode()) for template in templates]
        known = sorted({word for words in split for word in words}, key=lambda word: (frequency.get(word, 0), word))
        #: Place of each word of the templates from rare to frequent.
        self.rank, self.known = {word: place for place, word in enumerate(known)}, known
        for template, text in zip(templates, split, strict=True):
            words = sorted(set(text), key=self.rank.get)
            if not words:
                continue
            needed = ceil(containment * len(words) - 1e-9)
            for word in words[:len(words) - needed + 1]:
                self.prefixes[word].append(len(self.templates))
            must, never = (frozenset(alnum_words(x.encode())) for x in (template.must, template.never))
            self.templates.append((template.label, frozenset(words), needed, ceil(len(text) / containment - 1e-9), must, never))

    def candidates(self, block: set[bytes]) -> Iterator[int]:
        """The numbers of the templates that the prefix, length and positional filters let through."""
        shared, tried = sorted(self.rank[word] for word in self.rank.keys() & block), set()
        for at, place in enumerate(shared):
            for number in self.prefixes.get(self.known[place], ()):
                # Seen before, or too few known words from the first shared one on.
                if number not in tried and len(shared) - at >= self.templates[number][2]:
                    yield number
                tried.add(number)

    def match(self, lines: list[list[bytes]]) -> dict[str, float]:
        """The labels of the templates in a text's lines or runs of words, with the largest share of words found."""
        text = [word for line in lines for word in line]
        found: dict[str, float] = {}

        def hold(number: int, shared: int) -> None:
            label, words, needed, *_ = self.templates[number]
            if shared >= needed:
                found[label] = max(found.get(label, 0.0), shared / len(words))

        # No block holds a template that the whole text does not.
        whole = {number for number in self.candidates(set(text)) if len(self.templates[number][1].intersection(text)) >= self.templates[number][2]}
        for number in whole:
            _, words, _, run, must, never = self.templates[number]
            hold(number, most_in_run(text, words, run, must, never))
        for block in map(set, lines if whole else ()):
            for number in whole.intersection(self.candidates(block)):
                _, words, _, _, must, never = self.templates[number]
                if must <= block and not never & block:
                    hold(number, len(words & block))
        return found


def most_in_run(text: list[bytes], words: frozenset[bytes], run: int,
                must: frozenset[bytes] = frozenset(), never: frozenset[bytes] = frozenset()) -> int:
    """The largest number of different ``words`` in a run of up to ``run`` words with all of ``must`` and none of ``never``."""
    inside: Counter = Counter()
    held: deque[int] = deque()
    most = 0
    for at in [at for at, word in enumerate(text) if word in words or word in never]:
        if text[at] in never:
            inside.clear()
            held.clear()
            continue
        held.append(at)
        inside[text[at]] += 1
        while held[0] <= at - run:
            gone = text[held.popleft()]
            inside[gone] -= 1
            if not inside[gone]:
                del inside[gone]
        if len(inside) > most and inside.keys() >= must:
            most = len(inside)
    return most


def word_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of a small vocabulary occurs in all texts."""
    @F.arrow_udf("array<struct<word:string,n:bigint>>")
    def count(texts: pa.Array) -> pa.Array:
        totals: Counter = Counter()
        for text in utf8(texts):
            totals.update(filter(vocabulary.__contains__, alnum_words(text)))
        # One list for the whole batch: the other rows add nothing.
        rows = [[{"word": word.decode(), "n": n} for word, n in totals.items()]] + [[]] * (len(texts) - 1)
        return pa.array(rows[:len(texts)], pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())])))

    pairs = docs.select(F.explode(count("text")).alias("pair"))
    return {row.word.encode(): row.n for row in pairs.groupBy("pair.word").agg(F.sum("pair.n").alias("n")).collect()}


_LINES = bytes(10 if b == 10 else LOWER_ALNUM[b] for b in range(256))
_RESULT = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())])


def phrase_places(words: list[bytes], phrases: list[tuple[list[bytes], str]]) -> list[tuple[int, str]]:
    """(first word, label) for each place where a phrase stands."""
    found, present = [], set(words)
    for phrase, label in phrases:
        if not present.issuperset(phrase):
            continue
        at = -1
        for _ in range(words.count(phrase[0])):
            at = words.index(phrase[0], at + 1)
            if words[at:at + len(phrase)] == phrase:
                found.append((at, label))
    return found


def license_notices(docs: DataFrame, phrases: dict[str, str] | None = None,
                    templates: Sequence[Template] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_words, and what license notices it holds.

    n_base counts the places of phrases, first_word and last_word are the
    smallest and largest word number where one starts; base_labels are the
    labels of phrases, labels those of phrases and templates.  score is the
    largest share of a template found, 1 with a phrase and 0 without either.
    A null text is empty; rows that repeat come back repeated.
    """
    chosen = [(alnum_words(text.encode()), label) for text, label in (phrases or PHRASES).items()]
    vocabulary = {word for template in templates for word in alnum_words(template.text.encode())}
    index = TemplateIndex(templates, word_frequencies(docs, vocabulary), containment)

    @F.arrow_udf("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels array<string>, "
                 "labels array<string>, score double")
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for text in utf8(texts):
            plain = text.translate(_LINES)
            words = plain.split()
            places = phrase_places(words, chosen)
            found = {label: 1.0 for _, label in places}
            base = sorted(found)
            if not index.prefixes.keys().isdisjoint(words):
                for label, share in index.match([line.split() for line in plain.split(b"\n")]).items():
                    found[label] = max(found.get(label, 0.0), share)
            starts = [at for at, _ in places]
            out.append((len(words), len(places), min(starts, default=None), max(starts, default=None),
                        base, sorted(found), max(found.values(), default=0.0)))
        columns = list(zip(*out, strict=True)) or [[]] * 7
        return pa.StructArray.from_arrays(
            [pa.array(values, field.type) for values, field in zip(columns, _RESULT, strict=True)], fields=list(_RESULT))

    found: Column = find.asNondeterministic()("text")
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
