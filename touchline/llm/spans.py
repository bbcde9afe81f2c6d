"""Marked spans of text: where they are, of what kind, and whether a fixed rule or a model found them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Span(NamedTuple):
    """Code points from ``start`` to before ``end``."""

    start: int
    kind: str
    end: int
    by_rule: bool = True


_FIELDS = [("kind", T.StringType()), ("start", T.IntegerType()), ("end", T.IntegerType()), ("by_rule", T.BooleanType())]
SPANS = T.ArrayType(T.StructType([T.StructField(name, kind) for name, kind in _FIELDS]))
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_rule", pa.bool_())]))


def mark_spans(docs: DataFrame, text: str, find: Callable[[], Callable[[str], list[Span]]]) -> DataFrame:
    """``docs`` with an array ``spans`` of what ``find()`` finds in ``text``; a missing text is empty.

    ``find`` is called once in each task and returns the function for single texts.
    """
    rows = docs.select(
        F.struct(*[docs[f"`{name}`"] for name in docs.columns if name != "spans"]).alias("row"), docs[text].alias("text")
    )

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_in = find()
        for batch in batches:
            found = [[span._asdict() for span in find_in(value.as_py() or "")] for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, _ARROW)], ["row", "spans"])

    schema = T.StructType([rows.schema["row"], T.StructField("spans", SPANS)])
    return rows.mapInArrow(mark, schema).select("row.*", "spans")


def count_of(kind: str) -> Column:
    """How many spans of ``kind`` the rules found."""
    return F.size(F.filter("spans", lambda span: span["by_rule"] & (span["kind"] == kind))).cast("long")


def listed(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def by_rule() -> Column:
    return F.filter("spans", lambda span: span["by_rule"])


def add_found(rules: list[Span], found: list[Span], kinds: list[str]) -> list[Span]:
    """All spans by start and kind; those that a model found count only beside the rules' spans."""
    free, taken = [], sorted((span.start, span.end) for span in rules)
    for span in found:
        if not any(start < span.end and span.start < end for start, end in taken):
            free.append(span)
    return sorted([*rules, *free], key=lambda span: (span.start, kinds.index(span.kind)))
