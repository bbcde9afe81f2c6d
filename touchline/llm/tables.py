"""What the text operators share: the documents table, words, and rows carried through an operator."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.runtime import shared_root

#: One or more of the characters that separate words: space, tab, line feed, VT, FF, carriage return.
SPACES = "[\\x20\\x09-\\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def pinned(rows: DataFrame) -> DataFrame:
    """``rows``, written once to the shared checkpoint folder.

    For tables that carry whole documents: with ``spark.cleaner.referenceTracking.cleanCheckpoints``,
    Spark removes them when nothing refers to them any more.
    """
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def remove_own(spark: SparkSession, folder: str) -> None:
    """Removes a folder that the calling operator has made in this run and no longer reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def words(text: Column) -> Column:
    """The words of a text in order; a missing text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def utf8(text: Column) -> Column:
    """The bytes of a text; a missing text is empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def carried(docs: DataFrame, replaced: list[str]) -> Column:
    """All columns of a row as one struct, so that an operator's own columns never clash with them.

    ``replaced`` names the columns that the operator returns itself; it replaces input columns of
    those names.
    """
    return F.struct(*[docs[f"`{name}`"] for name in docs.columns if name not in replaced]).alias("row")
