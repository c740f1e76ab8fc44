"""Published lists and notice items: texts are read as XML, whatever its spelling."""

import datetime as dt

import pytest
from builders import bucket, call_number, catalog, copy, frame, item, record

from shelfrank.functions.markup import parse
from shelfrank.operators.duplicates import duplicate_records
from shelfrank.operators.notices import notice_items


def field(tag, text, code="a"):
    return f'<datafield tag="{tag}"><subfield code="{code}">{text}</subfield></datafield>'


def test_notice_items_survive_a_damaged_notice(spark):
    """Made-up notices."""
    good = ("<notice type='bill'><item><title>A &lt; B</title><barcode/><due>2016-06-30</due></item><patron><name>Ann</name></patron>"
            "<item><due>2016-02-30</due></item></notice><notice><item><title>C</title><due>soon</due></item></notice>")
    outputs = frame(spark, "event_output", [dict(id=n, data=data) for n, data in enumerate((good, "<notice><item>", None, "no items"), 1)])
    day = dt.datetime(2016, 6, 1, 3)
    events = frame(spark, "trigger_event", [dict(id=n, event_def=d, template_output=o, run_time=day)
                                            for n, (d, o) in enumerate(((1, 1), (1, 1), (2, 1), (1, 2), (1, 3), (1, 4), (1, 9)))])
    items, damaged = notice_items(events, outputs)
    rows = sorted(tuple(r) for r in items.collect())
    assert [r[4:] for r in rows if r[0] == 1] == [("bill", "Ann", None, "A < B", None, dt.date(2016, 6, 30)),
                                                   ("bill", "Ann", None, None, None, None), (None, None, None, "C", None, None)]
    assert [r[:4] for r in rows] == [(d, day.date(), 1, n) for d in (1, 2) for n in (1, 2, 3)]
    assert [tuple(r) for r in damaged.collect()] == [(2, "<notice><item>")]


def test_texts_that_are_not_xml():
    assert parse("<a><b></a>") is None and parse("") is None and parse(None) is None and parse("<x:a y='1'/>").get("y") == "1"


def marc(title="", author="", isbns=(), year="1999", kind="a"):
    return (f"<record><leader>00000n{kind}m a2200000 a 4500</leader><controlfield tag='008'>990101s{year}    xxu</controlfield>"
            + "".join(field("020", isbn) for isbn in isbns) + field(100, author) + field(245, title) + "</record>")


def test_duplicate_records_share_an_isbn_or_an_edition(spark):
    texts = {1: marc("Été, 1", "Łem, S."), 2: marc("Éte\u0301 1", "Łem S", ["978-0-1 (pbk.)"]), 3: marc("other", "x", ["97801"]),
             4: marc("Été 1", "Łem S", year="uuuu"), 5: marc("Été 1", "Łem S", kind="g"), 6: marc("!", isbns=["-", " "]), 7: marc("?"),
             8: marc("alone"), 9: marc("Alone", "--"), 10: "<record>", 11: None, 12: marc("Été 1", "Łem S"), 13: marc("z", isbns=["7x"])}
    texts |= {20 + n: marc(f"chain {n}", isbns=[f"c{n}", f"c{n + 1}"]) for n in range(40)}
    cat = catalog(spark, record_entry=[{**record(n), "marc": text, "deleted": n == 12} for n, text in texts.items()])
    found = {(r.record, r.original, r.records) for r in duplicate_records(cat).collect()}
    assert found == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (8, 8, 2), (9, 8, 2)} | {(20 + n, 20, 40) for n in range(40)}
