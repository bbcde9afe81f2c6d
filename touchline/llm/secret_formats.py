"""Secrets in text: fixed rules, and automata that have learned what credentials look like.

The rules find assignments to names such as ``password``, access key ids and long hexadecimal strings. The
credentials that they find in a sample of the corpus train one probabilistic automaton. Other strings
train two more, one with digits and one without, since words would leave numbers little room in a common
sample. A string that the rules miss is marked if the first automaton finds it far more likely than
either of the others does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import tables
from touchline.llm.automata import Automaton
from touchline.llm.spans import Span, add_found, by_rule, count_of, listed, mark_spans
from touchline.runtime import materialize, new_run_dir

KINDS = ["assign", "access", "hex", "format"]
#: The most strings of each sort that the automata learn from.
SAMPLE = 1_000
#: How much likelier a string must be as a credential, as a natural logarithm.
MARGIN = 7.0
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Strings that are long enough for a credential.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=@-])[A-Za-z0-9+/_.=-]{8,}+(?!@)")
_DIGIT = re.compile("[0-9]")
_SORTS = ["secret", "digits", "letters"]
#: Longer strings are scored each time, so that the scores kept stay small.
_LONGEST_KEPT = 64
_CLASSES = str.maketrans(
    {**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"), **dict.fromkeys("ghijklmnopqrstuvwxyz", "z")}
    | {**dict.fromkeys("ABCDEF", "A"), **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "Z")}
)
_SYMBOLS = 11  # five classes and the signs + / _ . = -


def rule_spans(text: str) -> list[Span]:
    """What the fixed rules find, by start and kind. A match that is too short is not tried again."""
    spans = []
    if ":" in text or "=" in text:
        spans += [Span(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [Span(m.start(), "access", m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [Span(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _secret_values(text: str, spans: list[Span]) -> Iterator[str]:
    for span in spans:
        own = text[span.start : span.end]
        yield _ASSIGN.fullmatch(own)[2] if span.kind == "assign" else own


def _sample(docs: DataFrame, text: str, most: int) -> list[list[str]]:
    """At most ``most`` credentials, other strings with digits, and others without, from all over the corpus."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for value in batch.column(0):
                own = value.as_py() or ""
                spans = rule_spans(own)
                found.update(("secret", secret) for secret in _secret_values(own, spans))
                for match in _CANDIDATE.finditer(own):
                    if not any(span.start < match.end() and match.start() < span.end for span in spans):
                        found.add(("digits" if _DIGIT.search(match[0]) else "letters", match[0]))
            columns = zip(*sorted(found), strict=True) if found else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in columns], ["sort", "value"])

    found = docs.select(docs[text]).mapInArrow(cut, "sort string, value string")
    found = found.select("sort", F.substring("value", 1, 200).alias("value")).distinct()
    found = materialize(found, f"{new_run_dir(docs.sparkSession, 'secret-formats')}/strings")
    some = [found.where(F.col("sort") == sort).orderBy(F.xxhash64("value"), "value").limit(most) for sort in _SORTS]
    rows = reduce(DataFrame.unionByName, some).collect()
    return [[row["value"] for row in rows if row["sort"] == sort] for sort in _SORTS]


def classes(value: str) -> str:
    """``value`` with each letter and digit replaced by its class."""
    return value.translate(_CLASSES)


def mark_secrets(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> DataFrame:
    """``docs`` with ``spans``: the secrets in ``text`` by kind, start and end.

    Spans of the rules always stay; strings that the automata find (kind ``format``) are added where they
    overlap none of those. The automata learn from at most ``sample`` strings of each sort. Without any
    credential there, only the rules apply. Missing and empty texts have no spans; an empty table gives
    an empty result.
    """
    samples = _sample(docs, text, sample)
    credential, *ordinary = (Automaton([classes(value) for value in values]) for values in samples)

    def finder():
        def scored(own: str) -> bool:
            usual = max(automaton.log_likelihood(own, _SYMBOLS) for automaton in ordinary)
            return credential.log_likelihood(own, _SYMBOLS) - usual > MARGIN

        known = lru_cache(100_000)(scored)

        def likely(value: str) -> bool:
            return (known if len(value) <= _LONGEST_KEPT else scored)(classes(value))

        def find(value: str) -> list[Span]:
            found = [Span(m.start(), "format", m.end(), False) for m in _CANDIDATE.finditer(value) if samples[0] and likely(m[0])]
            return add_found(rule_spans(value), found, KINDS)

        return find

    return mark_spans(docs, text, finder)


def documents_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document of ``documents``: counts, a digest of the rules' spans, and all spans."""
    marked = mark_secrets(tables.documents(spark, tables_dir).select("doc_id", "text"))
    counts = [count_of(kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return marked.select("doc_id", *counts, F.sha2(listed(by_rule()), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
