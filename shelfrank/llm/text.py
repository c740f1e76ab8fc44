"""Word splitting on UTF-8 bytes, and small DataFrame helpers shared by the text operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.session import shared_dir

_UPPER = range(ord("A"), ord("Z") + 1)
#: Lower-cases A-Z and leaves every other byte alone.
LOWER = bytes(b + 32 if b in _UPPER else b for b in range(256))
#: The same, with every ASCII character that is not a letter or digit turned into a space.
LOWER_ALNUM = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER)

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def space_words(text: bytes) -> list[bytes]:
    """Lower-cased words between ASCII white space."""
    return text.translate(LOWER).split()


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters."""
    return text.translate(LOWER_ALNUM).split()


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null becomes empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def free_name(frame: DataFrame, wanted: str) -> str:
    """A column name that the frame does not use yet."""
    taken = {name.lower() for name in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def saved(frame: DataFrame) -> DataFrame:
    """The frame written to the shared checkpoint folder, without its lineage.

    The shuffle files it took are dropped at once rather than when the driver
    next collects garbage, so that steps do not add up on the executors' disks.
    """
    spark = frame.sparkSession
    shared_dir(spark)  # sets the folder where the session has none
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        return frame.select("*").checkpoint()  # a new frame, which takes the setting
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
