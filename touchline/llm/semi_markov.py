"""A semi-Markov conditional random field for entities in text.

The model cuts a line of tokens into segments. A segment is one token outside any entity or a whole
entity of up to ``LONGEST`` tokens, and it is scored by features of the span as a whole, such as its
shape, its number of digits or its check digit. Dynamic programming over the places where segments
end finds the best cut, which fixes boundaries and types together; the same recursion with sums gives
the gradient for training.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import inf

import numpy as np

LONGEST = 16
BUCKETS = 1 << 14
_TOKENS = re.compile(r"[^\W\d_]+|[0-9]+|\s+|.", re.S)
_INSIDE = re.compile("[0-9@]")


class Lattice:
    """The candidate segments of a text, with their features."""

    def __init__(self, text: str, kinds: int, features: Callable[[str, int, int], list[str]]):
        marks = [match.span() for match in _TOKENS.finditer(text)]
        self.edges = [start for start, _ in marks] + [len(text)]
        self.segments: list[tuple[int, int, int]] = []  # first token, end, kind; kind 0 is no entity
        numbers: list[list[int]] = []
        for first, (start, _) in enumerate(marks):
            self.segments.append((first, first + 1, 0))
            numbers.append([_number(name) for name in _outside(text[start])])
            for stop in _candidates(text, marks, first):
                names = features(text, start, marks[stop][1])
                for kind in range(1, kinds + 1):
                    self.segments.append((first, stop + 1, kind))
                    numbers.append([_number(f"{kind} {name}") for name in names])
        width = max((len(own) for own in numbers), default=0)
        self.features = np.array([own + [BUCKETS] * (width - len(own)) for own in numbers], np.int64).reshape(-1, width)
        self.ending: list[list[int]] = [[] for _ in self.edges]
        for index, (_, end, _) in enumerate(self.segments):
            self.ending[end].append(index)
        self.begin = np.array([first for first, _, _ in self.segments], np.int64)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return weights[self.features].sum(axis=1)


@lru_cache(1 << 16)
def _number(name: str) -> int:
    """A feature's place in the weights, the same in every process."""
    value = 2166136261
    for byte in name.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return (value ^ value >> 15) % BUCKETS


def _candidates(text: str, marks: list[tuple[int, int]], first: int) -> Iterator[int]:
    """The last tokens of the entities that may begin with token ``first``."""
    start = marks[first][0]
    if text[start].isalnum() or text[start] in "+(":
        for stop in range(first, min(first + LONGEST, len(marks))):
            end = marks[stop][1]
            if text[end - 1].isalnum() and _INSIDE.search(text, start, end):
                yield stop


def _outside(sign: str) -> list[str]:
    """The features of a token outside any entity, from its first character."""
    return [f"outside {'9' if sign.isdigit() else 'a' if sign.isalpha() else sign}", "outside"]


class Tagger:
    """Finds the best cut of a text under fixed weights.

    Segments are scored as they come up, and of each place only its best cut is kept, so a text of any
    length takes time and memory in proportion.
    """

    def __init__(self, weights: np.ndarray, kinds: int, features: Callable[[str, int, int], list[str]]):
        self.weights, self.features = weights.tolist(), features
        self.by_kind = lru_cache(1 << 16)(lambda name: [self.weights[_number(f"{kind} {name}")] for kind in range(1, kinds + 1)])

    def entities(self, text: str) -> list[tuple[int, int, int]]:
        """The entities of the best cut: (start, end, kind) in code points."""
        marks = [match.span() for match in _TOKENS.finditer(text)]
        best, via = [-inf] * (len(marks) + 1), [(0, 0)] * (len(marks) + 1)
        best[0] = 0.0
        for first, (start, _) in enumerate(marks):
            score = best[first] + sum(self.weights[_number(name)] for name in _outside(text[start]))
            if score > best[first + 1]:
                best[first + 1], via[first + 1] = score, (first, 0)
            for stop in _candidates(text, marks, first):
                scores = [sum(own) for own in zip(*map(self.by_kind, self.features(text, start, marks[stop][1])))]
                score = best[first] + max(scores)
                if score > best[stop + 1]:
                    best[stop + 1], via[stop + 1] = score, (first, 1 + scores.index(max(scores)))
        found, place = [], len(marks)
        while place:
            first, kind = via[place]
            if kind:
                found.append((marks[first][0], marks[place - 1][1], kind))
            place = first
        return found[::-1]


def _expected(lattice: Lattice, weights: np.ndarray) -> np.ndarray:
    """The probability of each segment."""
    scores, size = lattice.scores(weights), len(lattice.edges)
    ahead, behind = np.zeros(size), np.full(size, -np.inf)
    for end in range(1, size):
        own = lattice.ending[end]
        ahead[end] = np.logaddexp.reduce(ahead[lattice.begin[own]] + scores[own])
    behind[-1] = 0.0
    for end in range(size - 1, 0, -1):
        own = lattice.ending[end]
        np.logaddexp.at(behind, lattice.begin[own], behind[end] + scores[own])
    ends = np.array([end for _, end, _ in lattice.segments])
    return np.exp(ahead[lattice.begin] + scores + behind[ends] - ahead[-1])


def train(examples: list[tuple[Lattice, set[tuple[int, int, int]]]], rounds: int = 6, rate: float = 0.5) -> np.ndarray:
    """Weights that make the labelled cuts likely, by adaptive gradient steps over the examples in turn."""
    weights, seen = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-3)
    for _ in range(rounds):
        for lattice, entities in examples:
            truth, inside = np.zeros(len(lattice.segments)), set()
            for start, end, _ in entities:
                inside.update(range(start, end))
            for index, (first, end, kind) in enumerate(lattice.segments):
                own = (lattice.edges[first], lattice.edges[end], kind)
                truth[index] = own in entities if kind else own[0] not in inside
            change = np.zeros(BUCKETS + 1)
            np.add.at(change, lattice.features, (truth - _expected(lattice, weights))[:, None])
            change[BUCKETS] = 0.0
            seen += change**2
            weights += rate * change / np.sqrt(seen) - 1e-4 * weights
    weights[BUCKETS] = 0.0
    return weights
