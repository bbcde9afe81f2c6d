"""Removing byte strings that occur more than once in a corpus, with suffix arrays.

Every string of ``LENGTH`` bytes has an anchor: the place in it where a shorter substring has the
smallest hash. Equal strings have equal anchors, so only texts around equal anchors need comparing.
The starts that share an anchor, with the bytes that their strings cover, make a stretch.

1. Stretches are counted by anchor; those with an anchor of their own repeat nothing.
2. Equal stretches repeat as a whole.
3. The different stretches of an anchor are joined into blocks of text, and each block gets a suffix
   array. Strings that repeat are neighbours there with a common prefix of ``LENGTH`` bytes or more.
4. What the repeated strings cover is cut out of the documents.

The suffix array is built in two stages: only suffixes smaller than their successors are sorted
directly, and the others are put in order by scanning the buckets of first bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm import tables
from touchline.llm.shingles import INVERSE, byte_sums, merged, mixed, powers, text_slices, without
from touchline.runtime import materialize, new_run_dir

LENGTH = 200
#: Length of the substrings whose hashes choose the anchor.
ANCHOR = 64
#: About how many bytes a suffix array covers.
BLOCK_BYTES = 2_000_000
#: Anchors with more different stretches than this are compared string by string instead.
MOST_STRETCHES = 4_000
CUT = ["n_bytes", "n_removed", "n_spans"]
_PLACE_BITS = np.uint64(31)


def _hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[end] - sums[begin]) * powers(INVERSE, len(sums))[begin])


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, first start, number of starts, anchor hash and content hash of each stretch."""
    starts_each = np.maximum(np.diff(offsets) - length + 1, 0)
    if not starts_each.sum():
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    anchor = min(ANCHOR, length)
    sums = byte_sums(data)
    places = np.arange(len(data) - anchor + 1)
    least = (_hashes(sums, places, places + anchor) >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
    width, reach = length - anchor + 1, 1
    while reach < width:  # least[i] is the smallest of the next `reach` values
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchors = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(starts_each)), starts_each)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(starts_each) - starts_each, starts_each) + offsets[text]
    place = anchors[begin]
    first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])))
    count = np.diff(np.append(first, len(text)))
    text, begin, place = text[first], begin[first], place[first]
    content = _hashes(sums, begin, begin + count + length - 1) + count.astype(np.uint64)
    return text, begin - offsets[text], count, _hashes(sums, place, place + anchor).astype(np.int64), content.astype(np.int64)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes of ``text`` (bytes), in the order of their first ``depth`` bytes or more."""
    size = len(text)
    if not size:
        return np.zeros(0, np.int64)
    # A suffix is smaller than its successor if the next different byte is larger; the end is smallest.
    change = np.flatnonzero(text[1:] != text[:-1])
    runs = np.diff(np.concatenate([[-1], change, [size - 1]]))
    small = np.repeat(np.append(text[change] < text[change + 1], False), runs)

    direct = _sorted_directly(text, np.flatnonzero(small), depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([size - 1]))
    order = []
    for byte in range(256):
        induced = []
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(wave):
            induced.append(wave)
            before = wave[wave > 0] - 1
            wave = before[text[before] == byte]
        bucket = np.concatenate([*induced, direct[bounds[byte] : bounds[byte + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[~small[before] & (text[before] > byte)]
        before = before[np.argsort(text[before], kind="stable")]
        for part in np.split(before, np.flatnonzero(np.diff(text[before])) + 1):
            if len(part):
                waiting[text[part[0]]].append(part)
    return np.concatenate(order).astype(np.int64)


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; past the end there are zeros."""
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    words = np.zeros(len(text), np.uint64)
    for k in range(8):
        words = words << np.uint64(8) | padded[k : k + len(text)]
    return words


def _sorted_directly(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the suffixes there: by eight bytes, then those still tied by the next eight."""
    words = np.append(_words(text), np.uint64(0))
    order, tied, group = starts.copy(), np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for skip in range(0, depth, 8):
        if not len(tied):
            break
        keys = words[np.minimum(order[tied] + skip, len(text))]
        ranks = np.lexsort((keys, group))
        order[tied], keys, group = order[tied][ranks], keys[ranks], group[ranks]
        new = np.append(True, (keys[1:] != keys[:-1]) | (group[1:] != group[:-1]))
        group = np.cumsum(new)
        several = ~(new & np.append(new[1:], True))
        tied, group = tied[several], group[several]
    return order


def repeated_starts(text: np.ndarray, usable: np.ndarray, length: int) -> np.ndarray:
    """Which starts have a string of ``length`` bytes that another usable start has too."""
    order = suffix_array(text, length)
    order = order[usable[order]]
    words = _words(text)
    one, two = order[:-1], order[1:]
    for skip in [*range(0, length - 7, 8), length - 8]:
        same = words[one + skip] == words[two + skip]
        one, two = one[same], two[same]
    found = np.zeros(len(text), bool)
    found[one] = found[two] = True
    return found


def _ranges(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]])))
    return [(int(a), int(b)) for a, b in edges.reshape(-1, 2)]


def _compare_blocks(length: int):
    """Finds the repeated starts of a block of stretches with a suffix array."""

    def compare(block: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_buffer(), np.uint8) for x in block.column("bytes")]
        ends = np.cumsum([len(part) for part in parts])
        usable = np.ones(ends[-1], bool)
        for end in ends:
            usable[end - length + 1 : end] = False
        found = repeated_starts(np.concatenate(parts), usable, length)
        ranges = [_ranges(found[end - len(part) : end]) for part, end in zip(parts, ends, strict=True)]
        ranges = [[{"begin": a, "end": b} for a, b in own] for own in ranges]
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        return pa.table([block.column("anchor"), block.column("content"), pa.array(ranges, kind)], ["anchor", "content", "ranges"])

    return compare


_RANGES = "array<struct<begin:int,end:int>>"


def _single_strings(length: int):
    """Every string of a stretch by itself, as two hashes."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, data in zip(*(batch.column(n) for n in ("anchor", "content", "bytes")), strict=True):
                own = np.frombuffer(data.as_buffer(), np.uint8)
                begin = np.arange(len(own) - length + 1)
                one = _hashes(byte_sums(own), begin, begin + length)
                two = _hashes(byte_sums(own ^ np.uint8(0x5A)), begin, begin + length)
                same = [np.full(len(begin), x.as_py(), np.int64) for x in (anchor, content)]
                columns = [*same, begin.astype(np.int32), one.astype(np.int64), two.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor", "content", "begin", "one", "two"])

    return split


def _repeats_by_stretch(stretches: DataFrame, docs: DataFrame, length: int, folder: str) -> DataFrame:
    """``anchor``, ``content`` and the ``ranges`` of starts in them that repeat; ``stretches`` share anchors."""
    sample = F.min(F.struct("id", "mark", "begin", "count")).alias("sample")
    kinds = stretches.groupBy("anchor", "content").agg(F.count("*").alias("times"), sample)
    kinds = materialize(kinds, f"{folder}/kinds")
    whole = F.array(F.struct(F.lit(0).alias("begin"), F.col("sample.count").alias("end")))
    copied = kinds.where("times > 1").select("anchor", "content", whole.alias("ranges"))

    varied = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("times").alias("least"))
    varied = varied.where("kinds > 1 and least = 1").select("anchor", "kinds")
    wanted = kinds.join(varied, "anchor").select("anchor", "content", "times", "kinds", "sample.*")
    by_text = wanted.groupBy("id", "mark").agg(
        F.collect_list(F.struct("anchor", "content", "times", "kinds", "begin", "count")).alias("wanted")
    )
    texts = docs.select("id", "mark", "bytes").join(by_text, ["id", "mark"]).dropDuplicates(["id", "mark"])
    pieces = texts.select("bytes", F.explode("wanted").alias("own")).select(
        "own.*", F.expr(f"substring(bytes, own.begin + 1, own.count + {length - 1})").alias("bytes")
    )
    pieces = materialize(pieces.select("anchor", "content", "times", "kinds", "bytes"), f"{folder}/pieces")

    few = pieces.where(F.col("kinds") <= MOST_STRETCHES)
    blocks = 1 + (few.agg(F.sum(F.length("bytes"))).first()[0] or 0) // BLOCK_BYTES
    blocks = max(blocks, docs.sparkSession.sparkContext.defaultParallelism)
    block = F.pmod(F.xxhash64("anchor"), F.lit(blocks)).alias("block")
    compared = few.select(block, "anchor", "content", "bytes").groupBy("block")
    compared = compared.applyInArrow(_compare_blocks(length), f"anchor long, content long, ranges {_RANGES}")

    strings = pieces.where(F.col("kinds") > MOST_STRETCHES).select("anchor", "content", "bytes")
    strings = strings.mapInArrow(_single_strings(length), "anchor long, content long, begin int, one long, two long")
    twice = strings.groupBy("one", "two").agg(F.count("*").alias("times")).where("times > 1").select("one", "two")
    many = strings.join(twice, ["one", "two"]).groupBy("anchor", "content")
    many = many.agg(F.collect_list(F.struct("begin", (F.col("begin") + 1).alias("end"))).alias("ranges"))
    # A stretch that has copies is covered already.
    once = pieces.where("times = 1").select("anchor", "content")
    return copied.unionByName(compared.unionByName(many).where("size(ranges) > 0").join(once, ["anchor", "content"]))


def cut_repeats(docs: DataFrame, length: int = LENGTH, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``kept``, the bytes of ``text`` that no repeated string covers, and what was cut.

    A string of ``length`` bytes (64 at least) repeats if it also starts anywhere else, in the same
    document or another. Strings are judged on the input, overlaps count, and every occurrence goes.
    Adds ``n_bytes``, ``n_removed`` and ``n_spans``, the number of runs cut. ``text`` itself is not
    returned. A missing text is empty. An empty table gives an empty result.
    """
    folder = new_run_dir(docs.sparkSession, "suffix-repeats")
    rows = docs.select(
        F.struct(*[docs[f"`{name}`"] for name in docs.columns if name not in [text, "kept", *CUT]]).alias("row"),
        docs[doc_id].cast("string").alias("id"),
        F.coalesce(docs[text], F.lit("")).alias("text"),
    )
    # Rows are known by id and text, so equal rows share their repeats.
    rows = rows.withColumns({"mark": F.xxhash64("text"), "id": F.coalesce("id", F.lit(""))})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                own, begin, count, anchor, content = _stretches(data, offsets, length)
                documents = batch.select(["id", "mark"]).take(pa.array(row + own))
                columns = [*documents.columns, *(pa.array(x.astype(np.int32)) for x in (begin, count)), pa.array(anchor), pa.array(content)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "mark", "begin", "count", "anchor", "content"])

    found = rows.select("id", "mark", "text").mapInArrow(
        find, "id string, mark long, begin int, count int, anchor long, content long"
    )
    found = materialize(found, f"{folder}/found")
    shared = found.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    stretches = materialize(found.join(materialize(shared, f"{folder}/anchors"), "anchor"), f"{folder}/stretches")
    source = rows.select("id", "mark", F.col("text").cast("binary").alias("bytes"))
    repeats = materialize(_repeats_by_stretch(stretches, source, length, folder), f"{folder}/repeats")

    covered = stretches.join(repeats, ["anchor", "content"]).select("id", "mark", "begin", F.explode("ranges").alias("own"))
    covered = covered.select(
        "id", "mark", F.struct((F.col("begin") + F.col("own.begin")).alias("begin"), (F.col("begin") + F.col("own.end") + length - 1).alias("end")).alias("range")
    )
    covered = materialize(covered.groupBy("id", "mark").agg(F.collect_set("range").alias("ranges")), f"{folder}/ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for value, own in zip(batch.column("text"), batch.column("ranges"), strict=True):
                data = value.as_py().encode()
                spans = merged(np.array([(x["begin"], x["end"]) for x in own.as_py() or []], np.int64).reshape(-1, 2))
                kept.append(without(data, spans))
                counts.append((len(data), len(data) - len(kept[-1]), len(spans)))
            columns = [batch.column("row"), pa.array(kept, pa.binary())]
            columns += [pa.array(values, pa.int64()) for values in (zip(*counts, strict=True) if counts else [[]] * 3)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "kept", *CUT])

    marked = rows.join(covered, ["id", "mark"], "left").select("row", "text", "ranges")
    result = T.StructType([marked.schema["row"], T.StructField("kept", T.BinaryType())])
    for name in CUT:
        result.add(name, T.LongType())
    return marked.mapInArrow(cut, result).select("row.*", "kept", *CUT)


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document of ``documents`` without 200-byte strings that occur twice."""
    cut = cut_repeats(tables.documents(spark, tables_dir).select("doc_id", "text"))
    return cut.select("doc_id", *CUT, F.sha2("kept", 256).alias("kept_sha256"))
