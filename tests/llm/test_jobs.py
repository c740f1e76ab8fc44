"""The text jobs on a small made-up extract folder: every derived column against plain Python."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfrank.llm import jobs

RNG = np.random.default_rng(12)
VOCABULARY = ["".join(RNG.choice(list("abdegiklmnorstu"), 2 + n % 6)) for n in range(300)]


def prose(count):
    return " ".join(RNG.choice(VOCABULARY, count))


PASSAGE = prose(30)
TEXTS = {
    1: prose(90), 2: f"{prose(30)}\n{PASSAGE}\n{prose(30)}", 3: f"{PASSAGE} {PASSAGE}", 4: None, 5: "", 6: " \n\t ",
    7: "Released under the MIT License. Under the\nMIT license; CC-BY-NC. Apache license, version 2", 8: "no " * 400,
    9: "a@b.c, x.y@mail.example.org.; 10.0.0.255 1.2.3.400 4111 1111 1111 1111 +1 (212) 555-0100 a@b",
    10: "Żółw # $ % é\nline\nline\n\nline", 11: prose(90) + " #|#", 12: f"{prose(80)} you grobnik, grobnik",  # a made-up insult
    13: "4111-1111-1111-1112 999.1.1.1.1 +1234 +12345678901234567890", 14: "漢字 " * 60}
BENCHMARK = [(1, PASSAGE), (2, "line line line"), (3, None), (4, ""), (5, "ŻÓŁW"), (6, PASSAGE.upper())]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("extract"))
    rows = [(n, text, "aa", "web", len(text or "")) for n, text in TEXTS.items()]
    rows += [(100 + n, prose(40) + (" you grobnik" if n % 4 == 0 else ""), "aa", "web", 0) for n in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(100 + n, int(n % 5 > 0), int(n % 4 == 0)) for n in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(BENCHMARK, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_measurements(spark, folder):
    found = by_id(jobs.quality_verdicts(spark, folder))
    for doc_id, text in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {at + k for at in range(len(words) - 2) if windows[tuple(words[at:at + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (row.kept and failed)


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + at % 2), 10)) for at, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_digest(spark, folder):
    def size(match):
        return len(re.sub("[^0-9]", "", match))

    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) < 256 for part in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= size(m) <= 19 and luhn(re.sub("[^0-9]", "", m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= size(m) <= 15)}
    found = by_id(jobs.personal_data_spans(spark, folder))
    for doc_id, text in TEXTS.items():
        spans = [(m.start(), rank, m.end(), kind) for rank, (kind, (form, keep)) in enumerate(kinds.items())
                 for m in re.finditer(form, text or "") if keep(m[0])]
        listed = ",".join(f"{kind}:{start}:{stop}" for start, _, stop, kind in sorted(spans))
        row, counts = found[doc_id], Counter(kind for *_, kind in spans)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(counts[kind] for kind in kinds)
        assert row.base_sha256 == sha(listed) and set(filter(None, listed.split(","))) <= set(row.spans.split(","))


def test_benchmark_digest(spark, folder):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    found = by_id(jobs.benchmark_contamination(spark, folder))
    for doc_id, text in TEXTS.items():
        words, hit, items = split.findall(lower(text)), set(), set()
        for item, passage in BENCHMARK:
            own = split.findall(lower(passage))
            size = min(13, len(own))
            windows = {tuple(own[at:at + size]) for at in range(len(own) - size + 1)} if own else set()
            places = [at for at in range(len(words) - size + 1) if tuple(words[at:at + size]) in windows]
            hit |= {at + k for at in places for k in range(size)}
            items |= {str(item)} if places else set()
        row = found[doc_id]
        assert (row.n_words, row.n_hit, row.n_items) == (len(words), len(hit), len(items))
        assert row.items_sha256 == sha(",".join(sorted(items))) and row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_repeated_strings_digest(spark, folder):
    found, seen = by_id(jobs.repeated_strings(spark, folder)), set()
    everything = {row.doc_id: row.text for row in jobs.read(spark, folder, "documents").collect()}
    for doc_id, text in sorted(everything.items()):
        data = (text or "").encode()
        strings = [data[at:at + 50] for at in range(len(data) - 49)]
        gone = {at + k for at, string in enumerate(strings) if string in seen for k in range(50)}
        seen.update(strings)
        kept = bytes(b for at, b in enumerate(data) if at not in gone)
        row = found[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), len(gone), sum(at - 1 not in gone for at in gone))
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_license_phrases(spark, folder):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    found = by_id(jobs.license_scan(spark, folder))
    for doc_id, text in TEXTS.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()]
        starts, labels = [at for at, _ in places], sorted({label for _, label in places})
        row = found[doc_id]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1


@pytest.mark.parametrize("job,limit", [(jobs.toxicity_scores, 0.5), (jobs.quality_scores, 0.3)])
def test_scored_documents(spark, folder, job, limit):
    found = by_id(job(spark, folder))
    assert len(found) == 200 + len(TEXTS)
    for doc_id, row in found.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= limit)


def test_languages_of_held_out_documents(spark, folder):
    found = by_id(jobs.languages(spark, folder))
    assert {doc_id for doc_id, row in found.items() if row.lang_pred == "und"} == {4, 5, 6, 13}
    assert all(row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id, row in found.items())
