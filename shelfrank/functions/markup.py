"""Reading XML texts inside tasks: catalogue records and rendered notices.

Element prefixes, the kind of quotes and line breaks between elements make no
difference, and entities become their characters.  Each function returns NULL
for a text that is NULL or not well-formed.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections.abc import Iterator
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def parse(text: str | None) -> Element | None:
    """The root element of a text, names without prefixes."""
    if text is None:
        return None
    builder, parser = TreeBuilder(), expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler = lambda name, attributes: builder.start(name.rpartition(":")[2], attributes)
    parser.EndElementHandler = lambda name: builder.end(name.rpartition(":")[2])
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        return None
    return builder.close()


def _text(element: Element | None) -> str | None:
    """All text in an element; NULL if it is missing or empty."""
    return None if element is None else "".join(element.itertext()) or None


def _subfields(record: Element, tag: str) -> Iterator[str | None]:
    """The texts of all subfields ``a`` in fields ``tag``."""
    return (_text(part) for field in record.iter("datafield") if field.get("tag") == tag
            for part in field.iter("subfield") if part.get("code") == "a")


def _subfield(record: Element, tag: str) -> str | None:
    return next(_subfields(record, tag), None)


def title_and_author(marc: Column) -> Column:
    """``(title, author)`` of a MARC record."""
    @F.arrow_udf("title string, author string")
    def of(texts: pa.Array) -> pa.Array:
        records = map(parse, texts.to_pylist())
        rows = [None if r is None else {"title": _subfield(r, "245"), "author": _subfield(r, "100")} for r in records]
        return pa.array(rows, pa.struct([("title", pa.string()), ("author", pa.string())]))

    return of(marc)


def _plain(text: str | None) -> str:
    """Only letters and digits, in lower case and without accents."""
    lower = unicodedata.normalize("NFD", text or "").lower()
    return "".join(c for c in lower if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def _edition_keys(marc: str | None) -> list[str] | None:
    record = parse(marc)
    if record is None:
        return None
    first_words = ((text or "").split()[:1] for text in _subfields(record, "020"))
    keys = {f"isbn {isbn}" for words in first_words for word in words if (isbn := word.replace("-", "").upper())}
    title, author = _plain(_subfield(record, "245")), _plain(_subfield(record, "100"))
    dates = next((_text(field) for field in record.iter("controlfield") if field.get("tag") == "008"), None) or ""
    if title and re.fullmatch("[0-9]{4}", year := dates[7:11]):
        kind = (_text(next(record.iter("leader"), None)) or "")[6:7]
        keys.add(f"edition {kind} {year} {title} {author}")
    return sorted(keys)


def edition_keys(marc: Column) -> Column:
    """What records of one edition share: each ISBN, and title, author, year and type together."""
    @F.arrow_udf("array<string>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(map(_edition_keys, texts.to_pylist()), pa.list_(pa.string()))

    return of(marc)


_ITEM = ["type", "name", "email", "title", "barcode"]


def _items(data: str | None) -> list[dict] | None:
    file = parse(None if data is None else f"<file>{data}</file>")
    if file is None:
        return None
    around = {item: notice for notice in file.iter("notice") for item in notice.iter("item")}
    rows = []
    for number, item in enumerate(file.iter("item"), 1):
        notice = around.get(item)
        patron = None if notice is None else notice.find(".//patron")
        named = [None if patron is None else _text(patron.find(f".//{part}")) for part in ("name", "email")]
        values = [None if notice is None else notice.get("type") or None, *named, _text(item.find(".//title")), _text(item.find(".//barcode"))]
        due = _text(item.find(".//due"))
        try:
            due = dt.date.fromisoformat(due) if due and _DATE.fullmatch(due) else None
        except ValueError:
            due = None
        rows.append({"item": number, **dict(zip(_ITEM, values, strict=True)), "due": due})
    return rows


def notified_items(data: Column) -> Column:
    """The items of a rendered notice: an array of ``(item, type, name, email, title, barcode, due)``."""
    kind = pa.struct([("item", pa.int32()), *((name, pa.string()) for name in _ITEM), ("due", pa.date32())])

    @F.arrow_udf(f"array<struct<item:int,{','.join(f'{name}:string' for name in _ITEM)},due:date>>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(map(_items, texts.to_pylist()), pa.list_(kind))

    return of(data)
