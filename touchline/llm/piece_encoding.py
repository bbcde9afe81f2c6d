"""Encoding text into the ids of a SentencePiece BPE model, and back.

Byte-pair encoding merges neighbours by priority, but its result can be found without merging anything.
The encoding of a text without its last piece is the same as before, less that piece. So each prefix
of a text has exactly one piece that can come last: among the pieces that end there, it is the one that
may stand after the last piece of the prefix before it. Two pieces may stand side by side if encoding
their joint text gives these two again. An automaton finds the pieces that end at each place, a table
keeps the last one of every prefix, and the ids are read off it backwards.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from touchline.llm import tables
from touchline.llm.batches import text_slices

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Words remembered in a worker with their ids, and the longest such word.
REMEMBERED, LONGEST = 1 << 18, 40
#: Characters of a long text that are split into words at once.
STRETCH = 1 << 20
_WORD_BEGINS = re.compile(rf"(?<!{SPACE}){SPACE}")


def _number(value: int) -> bytes:
    return value.to_bytes(4, "little")


class State(NamedTuple):
    """A text while it is merged: the score of its next merge, and its outer parts before that."""

    next_score: float
    first: str
    last: str


class PieceEncoder(dict):
    """Words with their ids as little-endian 32-bit numbers; a word not met before is encoded."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        size, own = self.library.get_piece_size(), self.library
        special = (own.is_control, own.is_unknown, own.is_byte)
        self.ids = {own.id_to_piece(k): k for k in range(size) if not any(test(k) for test in special)}
        self.scores = {piece: own.get_score(k) for piece, k in self.ids.items()}
        self.written = {piece: _number(k) for piece, k in self.ids.items()}
        self.written_bytes = [_number(own.piece_to_id(f"<0x{k:02X}>")) for k in range(256)]
        self.merges = {piece: self.merging(piece) for piece in self.ids}
        self.pieces_ending = ahocorasick.Automaton()
        for piece, states in self.merges.items():
            if states[-1].first == piece:
                self.pieces_ending.add_word(piece, (len(piece), piece))
        self.pieces_ending.make_automaton()
        self.side_by_side = lru_cache(REMEMBERED)(self._side_by_side)
        # Where no piece has a space behind another character, none reaches from one word into the next.
        self.words_apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        joined = set().union(*(piece for piece in self.ids if len(piece) > 1))
        alone = "".join(sign for sign in map(chr, range(1 << 14)) if sign.isspace() and sign not in joined)
        self.words = re.compile(rf"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]")

    def merging(self, text: str) -> list[State]:
        """How a short text is merged: the best pair first, of equal ones the leftmost."""
        parts, states = list(text), []
        while True:
            pairs = [(-self.scores[own], k) for k in range(len(parts) - 1) if (own := parts[k] + parts[k + 1]) in self.scores]
            if not pairs:
                return [*states, State(-inf, parts[0], parts[-1])]
            score, best = min(pairs)
            states.append(State(-score, parts[0], parts[-1]))
            parts[best : best + 2] = [parts[best] + parts[best + 1]]

    def _side_by_side(self, left: str, right: str) -> bool:
        """Whether both pieces are complete before a merge across their border would be the best one."""
        lefts, rights = iter(self.merges[left]), iter(self.merges[right])
        one, two = next(lefts), next(rights)
        while True:
            across = self.scores.get(one.last + two.first, -inf)
            if across > one.next_score and across >= two.next_score:
                return False
            if one.next_score >= two.next_score:
                if one.next_score == -inf:
                    return True
                one = next(lefts)
            else:
                two = next(rights)

    def _ids(self, text: str) -> bytes:
        last: list[str | None] = [None] * (len(text) + 1)  # None after a character that no piece has
        fits, done = self.side_by_side, -1
        for place, (size, piece) in self.pieces_ending.iter(text):
            if place != done:
                before = last[place + 1 - size]
                if before is None or fits(before, piece):
                    last[place + 1], done = piece, place
        found, end = [], len(text)
        while end:
            piece = last[end]
            if piece is None:
                found += [self.written_bytes[byte] for byte in reversed(text[end - 1].encode())]
                end -= 1
            else:
                found.append(self.written[piece])
                end -= len(piece)
        return b"".join(reversed(found))

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, between the ids for its begin and its end."""
        text, found, first = self.library.normalize(text), [], 0
        while first < len(text):
            begins = _WORD_BEGINS.search(text, first + STRETCH) if self.words_apart else None
            stop = begins.start() if begins else len(text)
            own = text[first:stop]
            found += map(self.__getitem__, self.words.findall(own) if self.words_apart else [own])
            first = stop
        found = [_number(self.library.bos_id()), *found, _number(self.library.eos_id())]
        return np.frombuffer(b"".join(found), "<u4")


@lru_cache(1)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a worker."""
    return PieceEncoder(model)


def read_model(model: str | None = None) -> bytes:
    """The model file at ``model``; without a path, that of the folder in TOKENIZER_DIR."""
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` in place of the text, and ``ids_sha256`` over them as little-endian 32-bit numbers.

    A missing text is empty and has only the begin and end ids. Characters that no piece has become bytes.
    Texts of any length are encoded whole, in time proportional to their length. Repeated rows give equal
    results, an empty table an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model))
    rows = docs.select(tables.carried(docs, [text, "ids", "ids_sha256"]), docs[text].alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in text_slices(batches):
            found = [own.encode(value.as_py() or "") for value in batch.column("text")]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate(found).astype(np.int32))
            digests = pa.array([hashlib.sha256(one).hexdigest() for one in found])
            yield pa.RecordBatch.from_arrays([batch.column("row"), ids, digests], ["row", "ids", "ids_sha256"])

    schema = T.StructType([rows.schema["row"]]).add("ids", T.ArrayType(T.IntegerType())).add("ids_sha256", "string")
    return rows.mapInArrow(encode, schema).select("row.*", "ids", "ids_sha256")


def decode_pieces(encoded: DataFrame, model: str | None = None, ids: str = "ids") -> DataFrame:
    """``encoded`` with the text of its ids as ``text``; missing ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_model(model))
    rows = encoded.select(tables.carried(encoded, ["text"]), encoded[ids].alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder(shared.value).library
        for batch in batches:
            ids = batch.column("ids").fill_null([])
            ends, numbers = ids.offsets.to_numpy(), ids.values.to_numpy()
            texts = [library.decode(numbers[first:end].tolist()) for first, end in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return rows.mapInArrow(decode, T.StructType([rows.schema["row"]]).add("text", "string")).select("row.*", "text")


def documents_as_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of ids of every document of ``documents``, and digests of the ids and of the text decoded from them."""
    encoded = encode_pieces(tables.documents(spark, tables_dir).select("doc_id", "text"))
    counted = encoded.withColumn("n_tokens", F.size("ids").cast("long"))
    return decode_pieces(counted).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
