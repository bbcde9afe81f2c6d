"""Probabilistic automata inferred from example strings by state merging.

The examples form a prefix tree whose states count how many strings pass, go on with each symbol, and
end. Starting from the root, every new state is compared with those kept so far. States whose
counts could come from the same distribution, and whose successors could too, are merged. What is left
is a small automaton with loops that gives a probability to strings it has never seen.
"""

from __future__ import annotations

from math import log, sqrt


class Automaton:
    """States with counts; state 0 is the start. Symbols are single characters."""

    def __init__(self, examples: list[str], doubt: float = 0.005):
        """``doubt`` is the chance of keeping two states apart though they are alike."""
        self.passed, self.ended, self.moves = [0], [0], [{}]
        for text in examples:
            self._add(text)
        self.bound = sqrt(0.5 * log(2 / doubt))
        if examples:
            self._merge_all()

    def _add(self, text: str) -> None:
        state = 0
        self.passed[0] += 1
        for symbol in text:
            if symbol not in self.moves[state]:
                self.moves[state][symbol] = [len(self.passed), 0]
                self.passed.append(0)
                self.ended.append(0)
                self.moves.append({})
            move = self.moves[state][symbol]
            move[1] += 1
            state = move[0]
            self.passed[state] += 1
        self.ended[state] += 1

    def _alike(self, a: int, b: int) -> bool:
        """Whether the counts of two states, and of all that follow, are compatible."""
        pairs, seen = [(a, b)], set()
        while pairs:
            a, b = pairs.pop()
            if (a, b) in seen:
                continue
            seen.add((a, b))
            n, m = self.passed[a], self.passed[b]
            apart = self.bound * (1 / sqrt(n) + 1 / sqrt(m))
            if abs(self.ended[a] / n - self.ended[b] / m) > apart:
                return False
            for symbol in {*self.moves[a], *self.moves[b]}:
                one, two = self.moves[a].get(symbol), self.moves[b].get(symbol)
                if abs((one[1] if one else 0) / n - (two[1] if two else 0) / m) > apart:
                    return False
                if one and two:
                    pairs.append((one[0], two[0]))
        return True

    def _fold(self, kept: int, tree: int) -> None:
        """Adds the counts of a subtree to a kept state and what follows it."""
        pairs = [(kept, tree)]
        while pairs:
            kept, tree = pairs.pop()
            self.passed[kept] += self.passed[tree]
            self.ended[kept] += self.ended[tree]
            for symbol, (state, count) in self.moves[tree].items():
                if symbol in self.moves[kept]:
                    self.moves[kept][symbol][1] += count
                    pairs.append((self.moves[kept][symbol][0], state))
                else:
                    self.moves[kept][symbol] = [state, count]

    def _merge_all(self) -> None:
        kept = [0]
        while True:
            known = set(kept)
            new = [(state, symbol, move) for state in kept for symbol, move in self.moves[state].items() if move[0] not in known]
            if not new:
                return
            _, _, move = max(new, key=lambda item: self.passed[item[2][0]])
            alike = next((state for state in kept if self._alike(state, move[0])), None)
            if alike is None:
                kept.append(move[0])
            else:
                tree, move[0] = move[0], alike
                self._fold(alike, tree)

    def log_likelihood(self, text: str, symbols: int) -> float:
        """The log probability of ``text``; ``symbols`` is how many there are, for moves never seen."""
        state, total = 0, 0.0
        for symbol in text:
            move = self.moves[state].get(symbol)
            total += log(((move[1] if move else 0) + 0.1) / (self.passed[state] + 0.1 * (symbols + 1)))
            state = move[0] if move else 0
        return total + log((self.ended[state] + 0.1) / (self.passed[state] + 0.1 * (symbols + 1)))
