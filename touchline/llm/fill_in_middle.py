"""Fill-in-middle transformation: texts cut at two line ends, with the middle moved to the end.

A model trained on such texts learns to write what belongs between two given parts. Where a text is cut
and which of two orders it gets depend on its id alone, so a rerun gives the same result.

Whole Arrow batches go through one pipeline of array functions: the texts are split into lists of lines,
flattened with the row that each line belongs to, numbered within their row, filtered by the part they
fall in, gathered into lists again, and joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm import tables
from touchline.llm.batches import text_slices

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
ADDED = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "string"}


class Marks(NamedTuple):
    """What stands before each part of a text in its new order."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def draws(doc_id: Column, seed: int, count: int = 4) -> list[Column]:
    """Repeatable whole numbers below 2**32 for each id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(count)]


def _joined(units: pa.Array, parents: np.ndarray, chosen: np.ndarray, rows: int) -> pa.Array:
    """For each row the ``chosen`` ones of its units as one text."""
    ends = np.append(0, np.cumsum(np.bincount(parents[chosen], minlength=rows)))
    return pc.binary_join(pa.ListArray.from_arrays(ends.astype(np.int32), units.filter(pa.array(chosen))), "")


def _rearranged(batch: pa.RecordBatch, rate: int, suffix_first: int, marks: Marks) -> list[pa.Array]:
    text = batch.column("text").cast(pa.string()).fill_null("")
    lines = pc.split_pattern(text, "\n")
    parts, parents = lines.flatten(), pc.list_parent_indices(lines).to_numpy(zero_copy_only=False)
    lengths = pc.list_value_length(lines).to_numpy(zero_copy_only=False)
    nth = np.arange(len(parts)) - (np.cumsum(lengths) - lengths)[parents]
    last = nth == lengths[parents] - 1
    units = pc.binary_join_element_wise(parts, pc.if_else(pa.array(last), "", "\n"), "")
    ends_open = pc.not_equal(parts.filter(pa.array(last)), "").to_numpy(zero_copy_only=False)
    count = lengths - 1 + ends_open

    one, two, use, order = (batch.column(f"draw_{k}").to_numpy(zero_copy_only=False) for k in range(4))
    cuts = np.sort([one % (count + 1), two % (count + 1)], axis=0)
    begins, stops = nth >= cuts[0][parents], nth >= cuts[1][parents]
    prefix, middle, suffix = (_joined(units, parents, chosen, len(batch)) for chosen in (~begins, begins & ~stops, stops))

    plain = pc.or_(pc.equal(text, ""), pa.array(use % 100 >= rate))
    for mark in marks:
        plain = pc.or_(plain, pc.match_substring(text, mark))
    suffix_leads = pa.array(order % 100 < suffix_first)
    form = pc.if_else(plain, PLAIN, pc.if_else(suffix_leads, SUFFIX_FIRST, PREFIX_FIRST))
    before = pc.if_else(suffix_leads, marks.suffix, marks.prefix), pc.if_else(suffix_leads, suffix, prefix)
    after = pc.if_else(suffix_leads, marks.prefix, marks.suffix), pc.if_else(suffix_leads, prefix, suffix)
    moved = pc.binary_join_element_wise(*before, *after, marks.middle, middle, "")
    chars = [pc.if_else(plain, None, pc.utf8_length(part)).cast(pa.int64()) for part in (prefix, middle)]
    return [pa.array(count, pa.int64()), form, *chars, pc.if_else(plain, text, moved)]


def move_middles(
    docs: DataFrame,
    rate: int = 100,
    suffix_first: int = 50,
    seed: int = 7,
    marks: Marks = Marks(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """``docs`` with ``output`` in place of the text, its ``form``, its number ``n`` of lines, and the code
    points of its prefix and middle.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of those with the suffix ahead of
    the prefix (``spm``), the others with the prefix first (``psm``). Empty texts and those that hold a mark
    stay as they are (``plain``). A missing text is empty, and all rows without an id share their draws.
    Texts of any length are rearranged whole. Repeated rows give equal results, an empty table an empty one.
    """
    rows = docs.select(
        tables.carried(docs, [text, *ADDED]), docs[text].alias("text"), *[value.alias(f"draw_{k}") for k, value in enumerate(draws(docs[doc_id], seed))]
    )

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("row"), *_rearranged(batch, rate, suffix_first, marks)], ["row", *ADDED])

    schema = T.StructType([rows.schema["row"]])
    for name, kind in ADDED.items():
        schema.add(name, kind)
    return rows.mapInArrow(rearrange, schema).select("row.*", *ADDED)


def original(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that was rearranged into ``output``: a text with marks of its own is never rearranged."""

    def between(first: str, second: str) -> tuple[Column, Column, Column]:
        rest = F.substr(output, F.lit(len(first) + 1))
        tail = F.substring_index(rest, second, -1)
        return F.substring_index(rest, second, 1), F.substring_index(tail, marks.middle, 1), F.substring_index(tail, marks.middle, -1)

    prefix, suffix, middle = between(marks.prefix, marks.suffix)
    late_suffix, early_prefix, own_middle = between(marks.suffix, marks.prefix)
    return (
        F.when(form == PREFIX_FIRST, F.concat(prefix, middle, suffix))
        .when(form == SUFFIX_FIRST, F.concat(early_prefix, own_middle, late_suffix))
        .otherwise(output)
    )


def documents_with_middle_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` rearranged: its form, the sizes of its parts, and digests of the new and the rebuilt text."""
    moved = move_middles(tables.documents(spark, tables_dir).select("doc_id", "text"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(original(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
