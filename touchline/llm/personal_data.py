"""Personal data in text: fixed rules, and a semi-Markov model for what their formats miss.

The rules find e-mail addresses, IP addresses, payment cards and international phone numbers. The model
learns from a sample of the corpus in which the rules have labelled the entities, and adds spans that
look like them as a whole. It reads only the parts of a text with digits or at-signs; elsewhere no
entity can begin or end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import tables
from touchline.llm.semi_markov import Lattice, Tagger, train
from touchline.llm.spans import Span, add_found, by_rule, count_of, listed, mark_spans

KINDS = ["email", "ip", "card", "phone"]
#: The most excerpts of the corpus that the model learns from.
SAMPLE = 400
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORTH_READING = re.compile(r"[0-9@]")
#: Neighbouring words with digits or at-signs; a word may also be a bracketed or signed part of a number.
_EXCERPT = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\x20[^\s0-9@]*+[0-9@]\S*+)*+")


def valid_card(digits: str) -> bool:
    """The Luhn check: every second digit from the right doubled, all digits summed, divisible by ten."""
    doubled = (int(digit) * (1 + place % 2) for place, digit in enumerate(reversed(digits)))
    return sum(value - 9 if value > 9 else value for value in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def rule_spans(text: str) -> list[Span]:
    """What the fixed rules find, by start and kind. A match that fails its check is not tried again."""
    if not _WORTH_READING.search(text):
        return []
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            spans.append(Span(start, "email", end))
        at = text.find("@", max(at + 1, end))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            spans.append(Span(match.start(), "ip", match.end()))
    for match in _CARD.finditer(text):
        if 14 <= len(digits := _digits(match[0])) <= 19 and valid_card(digits):
            spans.append(Span(match.start(), "card", match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= len(_digits(match[0])) <= 15:
            spans.append(Span(match.start(), "phone", match.end()))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _features(text: str, start: int, end: int) -> list[str]:
    """What is known of a span as a whole."""
    own = text[start:end]
    digits = _digits(own)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", "9", own))
    before, after = text[start - 1 : start], text[end : end + 1]
    parts = [len(part) for part in re.findall("[0-9]+", own)]
    return [
        "any",
        f"shape {shape}",
        f"digits {min(len(digits), 20)}",
        f"parts {parts[:5]}",
        f"begins {own[0] if not own[0].isalnum() else '9' if own[0].isdigit() else 'a'}",
        f"signs {''.join(sorted(set(re.sub(r'[^@.+() -]', '', own))))}",
        f"card {14 <= len(digits) <= 19 and valid_card(digits)}",
        f"cut {before.isalnum()} {after.isalnum()} {after == '@'} {before == '@'}",
    ]


def excerpts(text: str) -> Iterator[tuple[int, str]]:
    """The parts of ``text`` in which the model looks, with their places."""
    for match in _EXCERPT.finditer(text):
        yield match.start(), match[0]


def fit(samples: list[str]) -> np.ndarray | None:
    """The model's weights from excerpts that the rules label; None if they have no entity."""
    examples = []
    for text in samples:
        taken, labels = 0, set()
        for span in rule_spans(text):
            if span.start >= taken:
                labels.add((span.start, span.end, 1 + KINDS.index(span.kind)))
                taken = span.end
        examples.append((Lattice(text, len(KINDS), _features), labels))
    return train(examples) if any(labels for _, labels in examples) else None


def _sample(docs: DataFrame, text: str, most: int) -> list[str]:
    """At most ``most`` excerpts from all over the corpus, the same ones on every run."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {part[:200] for value in batch.column(0) for _, part in excerpts(value.as_py() or "")}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["part"])

    parts = docs.select(docs[text]).where(F.col(text).rlike("[0-9@]")).mapInArrow(cut, "part string")
    return [row["part"] for row in parts.distinct().orderBy(F.xxhash64("part"), "part").limit(most).collect()]


def mark_personal_data(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> DataFrame:
    """``docs`` with ``spans``: the personal data in ``text`` by kind, start and end.

    Spans of the rules always stay; the model's are added where they overlap none of those. The model
    learns from at most ``sample`` excerpts. Without any labelled entity there, only the rules apply.
    Texts of any length are read whole, also where all of it is numbers. Missing and empty texts have no spans; an empty table gives an empty result.
    """
    weights = fit(_sample(docs, text, sample))

    def finder():
        tagger = None if weights is None else Tagger(weights, len(KINDS), _features)

        def find(value: str) -> list[Span]:
            rules, found = rule_spans(value), []
            if tagger is not None and _WORTH_READING.search(value):
                for place, part in excerpts(value):
                    found += [Span(place + a, KINDS[kind - 1], place + b, False) for a, b, kind in tagger.entities(part)]
            return add_found(rules, found, KINDS)

        return find

    return mark_spans(docs, text, finder)


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document of ``documents``: counts, a digest of the rules' spans, and all spans."""
    marked = mark_personal_data(tables.documents(spark, tables_dir).select("doc_id", "text"))
    counts = [count_of(kind).alias(f"n_{kind}") for kind in KINDS]
    return marked.select("doc_id", *counts, F.sha2(listed(by_rule()), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
