"""Packing token sequences by minimum bin slack.

A packed sequence holds a fixed number of tokens. For each one, the longest piece left is put in, and a
subset-sum over the lengths still available, as a bitset of reachable totals, finds the fullest
combination for the rest. Only the lengths matter, and there are no more of them than tokens in a
sequence, so the plan is made from a histogram whose size doesn't depend on the number of documents:
a combination is used as often as its lengths last, then the next is sought.

Spark tokenizes the documents, counts the lengths and looks up every piece's place in the plan. A
piece's rank among those of its length is its rank in its task plus the counts of earlier tasks.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from touchline.llm import tables
from touchline.runtime import materialize, new_run_dir

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
MARK = "<|endoftext|>"
_LONG_SPACE = re.compile(r"\s{100000}")
#: How byte-level BPE splits a text before merging; runs never give characters back.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a file with a base64 token and its id on each line.

    The string that ends a text in the vocabulary has the id after all others.
    """
    pairs = map(bytes.split, ranks.splitlines())
    ids = {base64.b64decode(token): int(number) for token, number in pairs}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={MARK: len(ids)})


def encoder(ranks: bytes, definition: str) -> Callable[[str], list[int]]:
    """Gives the ids of a text. ``definition`` describes the same vocabulary to a slower library, which
    alone can split texts with very long white space."""
    fast, slow = tokenizer(ranks), lru_cache(1)(lambda: Tokenizer.from_str(definition))

    def encode(text: str) -> list[int]:
        if _LONG_SPACE.search(text):
            return slow().encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def token_pieces(
    docs: DataFrame,
    vocabulary: str | None = None,
    size: int = SEQUENCE_TOKENS,
    text: str = "text",
    doc_id: str = "doc_id",
    with_ids: bool = False,
) -> DataFrame:
    """The documents as pieces of at most ``size`` tokens, each document closed by the end-of-text id.

    Longer documents are cut so that only their first piece is short. Columns: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32`` over the little-endian ids, on request the ``ids``, and
    (``task``, ``nth``), the piece's rank among those of its length in its task. A missing text is
    empty, and texts of any length are tokenized whole. ``vocabulary`` is the path of a rank file, beside which
    the same vocabulary lies as ``.json``; without it, the folder is taken from TOKENIZER_DIR.
    """
    path = Path(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    files = docs.sparkSession.sparkContext.broadcast((path.read_bytes(), path.with_suffix(".json").read_text("utf-8")))
    id_type = docs.schema[doc_id].dataType
    fields = [("doc_id", id_type), ("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType())]
    fields += [("ids_crc32", T.LongType()), ("task", T.IntegerType()), ("nth", T.LongType())]
    fields += [("ids", T.ArrayType(T.IntegerType()))] if with_ids else []
    schema = T.StructType([T.StructField(name, kind) for name, kind in fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(*files.value)
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            rows, pieces, starts, lengths, sums, nths, ids = [], [], [], [], [], [], []
            for row, value in enumerate(batch.column(1)):
                tokens = np.array([*encode(value.as_py() or ""), END_OF_TEXT], "<u4")
                ends = range(len(tokens) % size or size, len(tokens) + 1, size)
                for piece, end in enumerate(ends):
                    own = tokens[max(0, end - size) : end]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(end - len(own))
                    lengths.append(len(own))
                    sums.append(zlib.crc32(own))
                    nths.append(seen[len(own)])
                    seen[len(own)] += 1
                    if with_ids:
                        ids.append(own.astype(np.int32))
            columns = [batch.column(0).take(pa.array(rows, pa.int64()))]
            columns += [pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())]
            columns += [pa.array(sums, pa.int64()), pa.array([task] * len(rows), pa.int32()), pa.array(nths, pa.int64())]
            columns += [pa.array(ids, pa.list_(pa.int32()))] if with_ids else []
            yield pa.RecordBatch.from_arrays(columns, names=[name for name, _ in fields])

    return docs.select(docs[doc_id], docs[text]).mapInArrow(cut, schema)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Which available lengths add up to the most that fits in ``room``, and how many of each."""
    reached, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, pack = min(counts[length], room // length), 1
        while left > 0:
            take = min(pack, left)
            steps.append((length, take, reached))
            reached |= (reached << length * take) & ((1 << room + 1) - 1)
            left, pack = left - take, pack * 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def packing_plan(counts: dict[int, int], size: int) -> list[tuple[int, dict[int, int]]]:
    """How many sequences to fill with which lengths: (sequences, {length: pieces in each})."""
    left, plan = {length: count for length, count in counts.items() if count}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        content = fullest({n: c for n, c in left.items() if c}, size - longest)
        left[longest] += 1
        content[longest] = content.get(longest, 0) + 1
        times = min(left[length] // pieces for length, pieces in content.items())
        for length, pieces in content.items():
            left[length] -= pieces * times
            if not left[length]:
                del left[length]
        plan.append((times, content))
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first rank, pieces in a sequence, first sequence, offset there)."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: dict[int, int] = {}
    first = 0
    for times, content in plan:
        offset = 0
        for length in sorted(content, reverse=True):
            rank, pieces = ranks.get(length, 0), content[length]
            places.setdefault(length, []).append((rank, pieces, first, offset))
            ranks[length], offset = rank + times * pieces, offset + length * pieces
        first += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of at most ``size`` tokens.

    ``pieces`` is a written table from ``token_pieces``. Repeated rows are packed like any others; an
    empty table gives an empty result.
    """
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_task.select("task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("earlier"))
    histogram = {row["length"]: row["pieces"] for row in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = _places(packing_plan(histogram, size))

    ranked = pieces.join(earlier, ["task", "length"]).withColumn("rank", F.col("earlier") + F.col("nth"))
    ranked = ranked.drop("task", "nth", "earlier")
    columns = [name for name in ranked.columns if name != "rank"]
    schema = T.StructType([ranked.schema[name] for name in columns])
    schema.add("sequence_id", T.LongType()).add("offset", T.LongType())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(name).to_numpy() for name in ("length", "rank"))
            sequences, offsets = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for length in np.unique(lengths):
                own, rows = lengths == length, places[int(length)]
                first, pieces_each, sequence, offset = rows[np.searchsorted(rows[:, 0], ranks[own], "right") - 1].T
                sequences[own] = sequence + (ranks[own] - first) // pieces_each
                offsets[own] = offset + (ranks[own] - first) % pieces_each * length
            packed = [*(batch.column(name) for name in columns), pa.array(sequences), pa.array(offsets)]
            yield pa.RecordBatch.from_arrays(packed, names=schema.names)

    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS, **options) -> DataFrame:
    """Tokenizes ``docs`` and packs them into as few sequences of ``size`` tokens as it can."""
    folder = new_run_dir(docs.sparkSession, "sequence-packing")
    return pack_pieces(materialize(token_pieces(docs, vocabulary, size, **options), f"{folder}/pieces"), size)


def documents_in_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of ``documents`` goes in training sequences of 2,048 tokens."""
    packed = pack_documents(tables.documents(spark, tables_dir))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
