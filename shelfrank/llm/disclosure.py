"""Removing personal data, and the words that give away whose it is.

Identifiers (e-mail and IP addresses, card and phone numbers) are found by
their form.  Words that stand near one identifier in several places, and
hardly anywhere else in the corpus, reveal it even once it is gone.  How much a
word reveals is measured in bits: the information the word gives about the
identifier, as a share of all there is to know about it.  Words over one limit
are replaced by a general term, words over a higher one are removed.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from shelfrank.llm.text import free_name, saved

#: Words taken on either side of an identifier.
CONTEXT = 8
#: Different contexts in which a word must stand near the same identifier.
SUPPORT = 3
#: Shares of an identifier's information from which a word is generalised, and removed.
GENERALISE, REMOVE = 0.6, 0.9
#: Share of the documents with a word that must hold the identifier for the word to reveal it.
TOGETHER = 0.5
#: Rows up to which a table of words is sent to every executor; a longer one is joined by shuffle.
BROADCAST_ROWS = 500_000

# The repeated groups are possessive: the same matches, but without recursion on long runs.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_OCTETS = r"^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})){3}$"
_WORD = r"[\p{L}\p{N}]+"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled, sum to a multiple of ten."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, F.translate(d, "0123456789", "0246813579")).otherwise(d).cast("int"))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _is_card(match: Column) -> Column:
    return F.length(_digits(match)).between(14, 19) & _luhn(_digits(match))


#: Name, form, a quick test that a text may hold the form, and the test of a match.
KINDS: list[tuple[str, str, str, Callable[[Column], Column]]] = [
    ("email", EMAIL, "@", lambda match: F.lit(True)),
    ("ip", IP, r"[0-9]\.[0-9]", lambda match: match.rlike(_OCTETS)),
    ("card", CARD, r"[0-9][\x20-]?[0-9]", _is_card),
    ("phone", PHONE, r"\+[0-9]", lambda match: F.length(_digits(match)).between(10, 15)),
]
_SPANS = "array<struct<start:int,rank:int,stop:int,kind:string>>"


def _spans(text: Column, rank: int, kind: str, form: Column, keep: Callable[[Column], Column]) -> Column:
    """The places (code points, end exclusive) of the leftmost matches that pass ``keep``."""
    pieces = F.arrays_zip(F.split(text, form, -1).alias("gap"), F.regexp_extract_all(text, form, F.lit(0)).alias("match"))

    def add(sofar: Column, piece: Column) -> Column:
        start = sofar.at + F.length(piece.gap)
        stop = start + F.coalesce(F.length(piece.match), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"), F.lit(kind).alias("kind"))
        kept = F.when(piece.match.isNotNull() & keep(piece.match), F.concat(sofar.spans, F.array(span)))
        return F.struct(stop.alias("at"), F.coalesce(kept, sofar.spans).cast(_SPANS).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(pieces, empty, add, lambda end: end.spans)


def identifiers(text: Column) -> Column:
    """The identifiers of a text as an array of (start, rank, stop, kind), kind by kind."""
    return F.concat(*(
        F.when(text.rlike(hint), _spans(text, rank, kind, F.lit(form), keep)).otherwise(F.array().cast(_SPANS))
        for rank, (kind, form, hint, keep) in enumerate(KINDS)))


def _contexts(found: DataFrame) -> DataFrame:
    """(doc_id, entity, place, term): the words around each identifier; place tells contexts apart."""
    near = 16 * CONTEXT  # characters that hold the words
    one = found.select("doc_id", "text", F.explode("spans").alias("span"))

    def cut(start: Column, stop: Column) -> Column:
        return F.substring("text", start + 1, stop - start)

    start, stop = F.col("span.start"), F.col("span.stop")
    before = F.regexp_extract_all(cut(F.greatest(start - near, F.lit(0)), start), F.lit(_WORD), F.lit(0))
    after = F.regexp_extract_all(cut(stop, stop + near), F.lit(_WORD), F.lit(0))
    words = F.concat(F.slice(before, F.greatest(F.size(before) - CONTEXT + 1, F.lit(1)), CONTEXT),
                     F.slice(after, 1, CONTEXT))
    named = one.select("doc_id", F.lower(cut(start, stop)).alias("entity"),
                       F.transform(words, F.lower).alias("words"))
    return named.select("doc_id", "entity", F.xxhash64("words").alias("place"),
                        F.explode(F.array_distinct("words")).alias("term"))


def _sized(frame: DataFrame) -> DataFrame:
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def _words(text: str) -> Column:
    """The different words of a text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)))


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(term, share) for words near an identifier that reveal at least GENERALISE of it.

    Copies of one passage count as one piece of evidence.  A word's own
    frequency is the number of documents of the corpus that hold it.  At
    least the share TOGETHER of these must hold the identifier, too: what a word
    reveals is measured against the size of the corpus, so in a large one even
    words that seldom stand beside an identifier would seem to reveal it.
    """
    contexts = saved(_contexts(found))
    total = docs.count()
    documents = F.count_distinct("doc_id")
    entities = contexts.groupBy("entity").agg((F.log2(F.lit(float(total))) - F.log2(documents)).alias("bits"))
    pairs = contexts.groupBy("entity", "term").agg(F.count_distinct("place").alias("places"), documents.alias("together"))

    def share(holding: str) -> Column:
        """log2(P(entity | term) / P(entity)) as a share of -log2(P(entity))."""
        return 1 + F.log2(F.least(F.col("together") / F.col(holding), F.lit(1.0))) / F.col("bits")

    def reveals(holding: str) -> Column:
        return (F.col("together") >= TOGETHER * F.col(holding)) & (share(holding) >= GENERALISE)

    # A word is in at least the documents that hold it near any identifier: most pairs can go on that count.
    near = contexts.groupBy("term").agg(documents.alias("near"))
    pairs = saved(pairs.where(F.col("places") >= SUPPORT).join(near, "term").join(entities, "entity")
                  .where((F.col("bits") > 0) & reveals("near")))
    # Every word is counted before the join: tasks add up their own words first, so common ones stay cheap.
    counts = docs.select(F.explode(_words("text")).alias("term")).groupBy("term").agg(F.count("*").alias("holding"))
    return (pairs.join(counts, "term").where(reveals("holding")).select("term", share("holding").alias("share"))
            .groupBy("term").agg(F.max("share").alias("share")))


def with_spans(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with one more column: the spans of personal data of each text, sorted by start."""
    base = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", identifiers(F.col("text")).alias("spans")).where(F.size("spans") > 0)
    # A word reveals an identifier wherever it stands, also in documents without the identifier.
    row_key = F.xxhash64("doc_id", "text")
    terms = saved(docs.select(row_key.alias("row_key"), F.explode(_words("text")).alias("term"))
                  .join(_sized(saved(revealing_terms(docs, base))), "term"))
    key, general, removed = (free_name(docs, x) for x in ("disclosing_doc", "general_terms", "removed_terms"))

    def listed(wanted: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(wanted, F.col("term")))), "|")

    by_doc = terms.groupBy(F.col("row_key").alias(key)).agg(
        listed(F.col("share") < REMOVE).alias(general), listed(F.col("share") >= REMOVE).alias(removed))
    if terms.count() <= BROADCAST_ROWS:
        by_doc = F.broadcast(by_doc)
    text = F.coalesce("text", F.lit(""))

    def extra(column: str, rank: int, kind: str) -> Column:
        form = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col(column), F.lit(r")(?![\p{L}\p{N}])"))
        return F.when(F.length(column) > 0, _spans(text, rank, kind, form, lambda match: F.lit(True))).otherwise(
            F.array().cast(_SPANS))

    spans = F.concat(identifiers(text), extra(general, 4, "term"), extra(removed, 5, "name"))
    return (docs.join(by_doc, row_key == by_doc[key], "left")
            .withColumn(name, F.array_sort(spans)).drop(key, general, removed))


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``.

    ``spans`` lists (start, rank, stop, kind), in code points with the end
    exclusive.  A null text is empty.  A word that reveals an identifier is
    listed in every document that holds it, with the identifier or without.
    """
    name = free_name(docs, "spans")
    return with_spans(docs.select("doc_id", "text"), name).select("doc_id", F.col(name).alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs``, all columns and rows, with personal data in ``text`` replaced.

    Identifiers become ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``, words
    that partly reveal one become ``[TERM]``, and those that reveal it go.
    """
    name = free_name(docs, "spans")

    def add(sofar: Column, span: Column) -> Column:
        label = F.when(span.kind == "name", "").otherwise(F.concat(F.lit("["), F.upper(span.kind), F.lit("]")))
        between = F.substring("text", sofar.at + 1, F.greatest(span.start - sofar.at, F.lit(0)))
        new = F.when(span.stop > sofar.at, F.concat(sofar.parts, F.array(between, label))).otherwise(sofar.parts)
        return F.struct(F.greatest(span.stop, sofar.at).alias("at"), new.alias("parts"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rebuilt = F.aggregate(name, empty, add, lambda end: F.concat(
        F.array_join(end.parts, ""), F.substring("text", end.at + 1, F.length("text"))))
    frame = with_spans(docs, name).withColumn("text", F.when(F.size(name) > 0, rebuilt).otherwise(F.col("text")))
    return frame.select(*docs.columns)
