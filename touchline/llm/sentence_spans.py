"""Removing sentences that an earlier text already has, by hashes of sliding sentence spans.

A span starts at every sentence and takes in the next ones until it has at least ``SENTENCES`` sentences
and ``WORDS`` words. Another ends at every sentence and reaches back until it has as many, so a repeated
passage is covered up to its last sentence, however short. A text that is too short for either is a span
as a whole, and so is a single sentence of ``LONG_SENTENCE`` words or more. All spans of all documents are
hashed and counted together. Where a span occurs more than once, its first occurrence stays, and the
sentences of every other occurrence go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm import tables
from touchline.llm.shingles import mixed, merged, powers, split_words, text_slices, without
from touchline.runtime import materialize, new_run_dir

SENTENCES = 2
WORDS = 20
#: Words from which a sentence is a span by itself.
LONG_SENTENCE = 50
CUT = ["n_sentences", "n_removed", "n_spans"]
_STEP = 0xA0761D6478BD642F
_BACK = pow(_STEP, -1, 1 << 64)
_CLOSES = np.isin(np.arange(256), [ord(mark) for mark in ".!?"])


def sentence_starts(data: np.ndarray, words) -> np.ndarray:
    """The index of each sentence's first word, in some texts at once, and the number of words.

    A sentence ends with a word that ends in a full stop, an exclamation or question mark, at a line
    end, or with its text.
    """
    lines = np.cumsum(data == 10)
    closed = _CLOSES[data[words.stops - 1]][:-1] | (lines[words.starts[1:]] > lines[words.stops[:-1] - 1])
    begins = np.append(True, closed)[: len(words.starts)]
    begins[words.first[words.first < len(begins)]] = True
    return np.append(np.flatnonzero(begins), len(begins))


def _span_edges(starts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First sentence of each span, and the one after its last, for sentence starts and texts' first sentences."""
    number = np.arange(len(starts) - 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    opening, closing = first[text], first[text + 1]
    stop = np.maximum(number + SENTENCES, np.searchsorted(starts, starts[:-1] + WORDS))
    onward = stop <= closing
    begin = np.minimum(number + 1 - SENTENCES, np.searchsorted(starts, starts[1:] - WORDS, "right") - 1)
    back = (begin >= opening) | (number + 1 == closing)  # the last one takes the whole text if need be
    long = number[np.diff(starts) >= LONG_SENTENCE]
    begins = np.concatenate([number[onward], np.maximum(begin, opening)[back], long])
    stops = np.concatenate([stop[onward], number[back] + 1, long + 1])
    return np.divmod(np.unique(begins * len(starts) + stops), len(starts))


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each span: its hash, document, and first and last sentence."""
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            words = split_words(data, offsets)
            if not len(words.starts):
                continue
            starts = sentence_starts(data, words)
            first = np.searchsorted(starts, words.first)  # each text's first sentence
            number, stop = _span_edges(starts, first)
            text = np.searchsorted(first, number, "right") - 1
            sums = np.zeros(len(words.starts) + 1, np.uint64)
            np.cumsum(words.hashes * powers(_STEP, len(words.hashes)), out=sums[1:])
            begin, end = starts[number], starts[stop]
            hashes = mixed((sums[end] - sums[begin]) * powers(_BACK, len(sums))[begin]) + (end - begin).astype(np.uint64)
            documents = batch.select(["id", "number"]).take(pa.array(row + text))
            columns = [pa.array(hashes.astype(np.int64)), *documents.columns]
            columns += [pa.array((x - first[text]).astype(np.int32)) for x in (number, stop)]
            yield pa.RecordBatch.from_arrays(columns, names=["hash", "id", "number", "begin", "end"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated sentences."""
    for batch in batches:
        texts, counts = [], []
        ranges = batch.column("ranges")
        for row, data, offsets in text_slices(batch.column("text")):
            words = split_words(data, offsets)
            starts = sentence_starts(data, words) if len(words.starts) else np.zeros(1, np.int64)
            first = np.searchsorted(starts, words.first)
            for k in range(len(offsets) - 1):
                text = data[offsets[k] : offsets[k + 1]].tobytes()
                found = ranges[row + k].as_py() or []
                spans = merged(np.array([(x["begin"], x["end"]) for x in found], np.int64).reshape(-1, 2))
                edges = np.append(words.starts[starts[first[k] : first[k + 1]]] - offsets[k], len(text))
                texts.append(without(text, edges[spans]).decode() if len(spans) else text.decode())
                counts.append((int(first[k + 1] - first[k]), int((spans[:, 1] - spans[:, 0]).sum()), len(spans)))
        columns = [batch.column("row"), pa.array(texts, pa.string())]
        columns += [pa.array(values, pa.int64()) for values in (zip(*counts, strict=True) if counts else [[]] * 3)]
        yield pa.RecordBatch.from_arrays(columns, names=["row", "text", *CUT])


def drop_repeated_sentences(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with repeated spans cut out of ``text``, and ``n_sentences``, ``n_removed`` and ``n_spans``.

    Of equal spans the one in the document with the smallest ``doc_id`` stays (a missing id is
    smallest), and in one document the earliest. Of repeated rows, one keeps its text. Spans are equal if their
    words are, without regard to the case of A to Z or to white space. A missing text comes back empty.
    An empty table gives an empty result.
    """
    folder = new_run_dir(docs.sparkSession, "sentence-spans")
    rows = docs.select(
        F.struct(*[docs[f"`{name}`"] for name in docs.columns if name not in [text, *CUT]]).alias("row"),
        docs[doc_id].alias("id"),
        docs[text].alias("text"),
        F.monotonically_increasing_id().alias("number"),
    )
    rows = materialize(rows, f"{folder}/documents")
    kind = T.StructType().add("hash", T.LongType()).add("id", rows.schema["id"].dataType).add("number", T.LongType())
    spans = rows.select("id", "number", "text").mapInArrow(
        _spans, kind.add("begin", T.IntegerType()).add("end", T.IntegerType())
    )
    place = F.struct("id", "number", "begin")
    repeated = spans.groupBy("hash").agg(F.count("*").alias("times"), F.min(place).alias("first")).where("times > 1")
    repeated = materialize(repeated.select("hash", "first"), f"{folder}/repeated")
    later = spans.join(repeated, "hash").where(~place.eqNullSafe(F.col("first")))
    ranges = later.groupBy("number").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    found = rows.join(materialize(ranges, f"{folder}/ranges"), "number", "left").select("row", "text", "ranges")
    result = T.StructType([found.schema["row"], T.StructField("text", T.StringType())])
    for name in CUT:
        result.add(name, T.LongType())
    return found.mapInArrow(_cut, result).select("row.*", F.col("text").alias(text), *CUT)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` without the sentences that an earlier document has, and what was cut."""
    docs = tables.documents(spark, tables_dir).select("doc_id", "text")
    return drop_repeated_sentences(docs).select("doc_id", *CUT, "text")
