"""Reading the library extracts with fixed schemas.

Each table is read from ``<source>/<name>.parquet`` (a file or a folder of
part files).  The stored schema is checked against the expected one before
anything is computed: a missing column or a column of another type stops the
job, because a silently mistyped column would change list membership.
Extra columns are allowed and ignored.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


# Expected columns of every extract, in stored order.  Times are library-local
# timestamps without zone.
SCHEMAS: dict[str, T.StructType] = {
    "org_unit": _schema(("id", _I), ("parent_ou", _I), ("ou_type", _I), ("shortname", _S),
                        ("name", _S), ("opac_visible", _B)),
    "copy_location": _schema(("id", _I), ("name", _S), ("owning_lib", _I), ("opac_visible", _B),
                             ("holdable", _B), ("circulate", _B)),
    "usr": _schema(("id", _L), ("home_ou", _I), ("usrname", _S), ("active", _B),
                   ("create_date", _TS)),
    "bucket": _schema(("id", _L), ("owner", _L), ("name", _S), ("btype", _S), ("description", _S),
                      ("pub", _B), ("create_time", _TS)),
    "bucket_item": _schema(("id", _L), ("bucket", _L), ("target_biblio_record_entry", _L),
                           ("pos", _I), ("create_time", _TS)),
    "record_entry": _schema(("id", _L), ("marc", _S), ("create_date", _TS), ("edit_date", _TS),
                            ("deleted", _B)),
    "call_number": _schema(("id", _L), ("record", _L), ("owning_lib", _I), ("label", _S),
                           ("create_date", _TS), ("deleted", _B)),
    "copies": _schema(("id", _L), ("barcode", _S), ("call_number", _L), ("circ_lib", _I),
                      ("location", _I), ("circ_modifier", _S), ("status", _I),
                      ("create_date", _TS), ("opac_visible", _B), ("holdable", _B),
                      ("circulate", _B), ("deleted", _B)),
    "circulation": _schema(("id", _L), ("usr", _L), ("target_copy", _L), ("circ_lib", _I),
                           ("xact_start", _TS), ("due_date", _TS), ("checkin_scan_time", _TS),
                           ("create_time", _TS)),
    "trigger_event": _schema(("id", _L), ("event_def", _I), ("target", _L), ("state", _S),
                             ("run_time", _TS), ("template_output", _L)),
    "event_output": _schema(("id", _L), ("create_time", _TS), ("is_error", _B), ("data", _S)),
}

TABLES = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """A stored table lacks an expected column or stores it with another type."""


def check_schema(name: str, actual: T.StructType, expected: T.StructType | None = None) -> None:
    expected = expected or SCHEMAS[name]
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in expected.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name} ({f.dataType.simpleString()})")
        elif stored[f.name] != f.dataType:
            problems.append(f"column {f.name} is {stored[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one extract, check its stored schema and return the expected columns."""
    df = spark.read.parquet(table_path(source, name))
    check_schema(name, df.schema)
    return df.select(*[f.name for f in SCHEMAS[name].fields])


@dataclass
class Catalog:
    """The extracts one refresh reads, as lazily loaded DataFrames."""

    spark: SparkSession
    source: str | None = None
    tables: dict[str, DataFrame] = field(default_factory=dict)
    # The expanded organisation tree, once something has asked for it.
    closure: DataFrame | None = None
    # The same as columns, if the tree is small.
    pairs: pa.Table | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self.tables:
            if self.source is None:
                raise KeyError(f"table {name} was not given")
            self.tables[name] = read_table(self.spark, self.source, name)
        return self.tables[name]

    def with_table(self, name: str, df: DataFrame) -> "Catalog":
        """A catalog that uses ``df`` in place of the stored table ``name``."""
        tables = dict(self.tables)
        tables[name] = df
        return replace(self, tables=tables, closure=None if name == "org_unit" else self.closure,
                       pairs=None if name == "org_unit" else self.pairs)


def load_catalog(spark: SparkSession, source: str) -> Catalog:
    """Catalog over Parquet extracts in the folder ``source``."""
    return Catalog(spark, source)


def catalog_from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Catalog:
    """Catalog over DataFrames built elsewhere, checked like stored tables."""
    checked = {}
    for name, df in frames.items():
        check_schema(name, df.schema)
        checked[name] = df.select(*[f.name for f in SCHEMAS[name].fields])
    return Catalog(spark, None, checked)
