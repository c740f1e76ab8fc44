"""License templates: the right license, and the same result as without filters."""

import numpy as np
import pytest

from shelfrank.llm.licenses import TEMPLATES, Template, TemplateIndex
from shelfrank.llm.text import alnum_words

INDEX = TemplateIndex(TEMPLATES, {}, 0.8)


def lines(text):
    return [alnum_words(line.encode()) for line in text.split("\n")]


@pytest.mark.parametrize("text,labels", [
    ("Licensed under CC BY 4.0", {"cc-by"}), ("Licensed under CC BY-NC 4.0.", {"cc-by-nc"}), ("Licensed under CC BY-SA 4.0", set()),
    ("This work is licensed under the GNU General Public License, version 2.", {"gpl-2"}),
    ("This work is licensed under the GNU General Public License, version 3.", {"gpl-3"}),
    ("It is licensed under the GNU Lesser General Public License, version 3.", set()),
    ("This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License", {"cc-by-nc"}),
    ("This work is licensed under a Creative Commons Attribution 4.0 International\nLicense", {"cc-by"}),
    ("He was released on bail under the condition that his driving license be withdrawn", set()),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that", {"bsd"}),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
     "documentation files, to deal in the Software without restriction", {"mit"}),
    ("Licensed under CC BY 4.0\nLicensed under CC BY-NC 4.0", {"cc-by", "cc-by-nc"}), ("", set())])
def test_notices_get_the_right_label(text, labels):
    assert set(INDEX.match(lines(text))) == labels


def brute(templates, text, containment):
    """Every line, and every run of words up to the longest allowed."""
    found, words = {}, [word for line in text for word in line]
    for template in templates:
        own = alnum_words(template.text.encode())
        must, never = (set(alnum_words(x.encode())) for x in (template.must, template.never))
        run = int(np.ceil(len(own) / containment - 1e-9))
        blocks = text + [words[at:at + size] for at in range(len(words)) for size in range(1, run + 1)]
        for block in map(set, blocks):
            share = len(set(own) & block) / len(set(own))
            if share >= containment - 1e-9 and must <= block and not never & block:
                found[template.label] = max(found.get(template.label, 0), share)
    return found


def test_filters_lose_nothing_and_reject_something():
    rng, rejected, hits = np.random.default_rng(8), 0, 0
    for _ in range(400):
        templates = []
        for n in range(4):
            words = rng.choice(list("abcdefgh"), rng.integers(1, 7))
            templates.append(Template(f"t{n}", " ".join(words), " ".join(words[:rng.integers(0, 2)]),
                                      " ".join(rng.choice(list("abcdefgh"), rng.integers(0, 2)))))
        text = [[word.encode() for word in rng.choice(list("abcdefghxyz"), rng.integers(0, 8))] for _ in range(3)]
        frequency = {word.encode(): int(rng.integers(0, 9)) for word in "abcdefgh"}
        index = TemplateIndex(templates, frequency, 0.75)
        expected = brute(templates, text, 0.75)
        assert index.match(text) == pytest.approx(expected)
        hits += len(expected)
        for block in map(set, text):
            sharing = {number for word in block for number in index.prefixes.get(word, ())}
            rejected += len(sharing - set(index.candidates(block)))
    assert hits > 100 and rejected > 100
