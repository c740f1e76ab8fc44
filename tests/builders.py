"""Tiny hand-made catalogues for rule tests.

Defaults describe one ordinary situation: copy ``n`` sits on call number
``n`` of record ``n``; flags are true; the shelf is 'Adult Fiction'; the
modifier is 'Book'; the record is a 2016 non-serial; everything is in the
one library system 10 with branches 100 and 101.
"""

from __future__ import annotations

import datetime as dt

from shelfrank.sources.catalog import SCHEMAS, catalog_from_frames

AS_OF = "2016-07-01 00:00:00"


def marc(level: str = "m", year: str = "2016") -> str:
    return (f"<record><leader>00000na{level} a2200000 a 4500</leader>"
            f"<controlfield tag=\"008\">160101s{year}    xxu</controlfield></record>")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def org_units():
    return [dict(id=1, parent_ou=None, ou_type=1, shortname="C", name="C", opac_visible=True),
            dict(id=10, parent_ou=1, ou_type=2, shortname="S", name="S", opac_visible=True),
            dict(id=100, parent_ou=10, ou_type=3, shortname="B0", name="B0", opac_visible=True),
            dict(id=101, parent_ou=10, ou_type=3, shortname="B1", name="B1", opac_visible=True)]


def location(id=1, name="Adult Fiction", owning_lib=100, **flags):
    return dict(id=id, name=name, owning_lib=owning_lib, opac_visible=flags.get("opac_visible", True),
                holdable=flags.get("holdable", True), circulate=flags.get("circulate", True))


def copy(id, call_number=None, created="2016-06-01 10:00:00", circ_lib=100, location=1,
         modifier="Book", **flags):
    return dict(id=id, barcode=f"b{id}", call_number=call_number if call_number is not None else id,
                circ_lib=circ_lib, location=location, circ_modifier=modifier, status=0,
                create_date=ts(created) if created else None,
                opac_visible=flags.get("opac_visible", True), holdable=flags.get("holdable", True),
                circulate=flags.get("circulate", True), deleted=False)


def call_number(id, record=None, owning_lib=100):
    return dict(id=id, record=record if record is not None else id, owning_lib=owning_lib,
                label=f"cn{id}", create_date=ts("2016-01-01 00:00:00"), deleted=False)


def record(id, level="m", year="2016", text=None):
    return dict(id=id, marc=text if text is not None else marc(level, year),
                create_date=ts("2016-01-01 00:00:00"), edit_date=ts("2016-01-01 00:00:00"),
                deleted=False)


def loan(id, copy, start="2016-06-25 10:00:00", checkin=None, circ_lib=100):
    return dict(id=id, usr=1, target_copy=copy, circ_lib=circ_lib, xact_start=ts(start),
                due_date=ts(start), checkin_scan_time=ts(checkin) if checkin else None,
                create_time=ts(start))


def bucket(id, description, owner=1):
    return dict(id=id, owner=owner, name=f"list {id}", btype="staff", description=description,
                pub=True, create_time=ts("2016-01-01 00:00:00"))


def user(id, home_ou):
    return dict(id=id, home_ou=home_ou, usrname=f"u{id}", active=True,
                create_date=ts("2015-01-01 00:00:00"))


def item(id, bucket, record):
    return dict(id=id, bucket=bucket, target_biblio_record_entry=record, pos=None,
                create_time=ts("2016-01-01 00:00:00"))


def catalog(spark, **tables):
    """A catalogue of the given rows; missing tables get the defaults or no rows."""
    defaults = {"org_unit": org_units(), "copy_location": [location()], "usr": [user(1, 100)]}
    frames = {}
    for name in SCHEMAS:
        rows = tables.get(name, defaults.get(name, []))
        frames[name] = frame(spark, name, rows)
    return catalog_from_frames(spark, frames)
