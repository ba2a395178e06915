"""Token counts by a finite-state transducer compiled from a BPE vocabulary.

Byte-pair merging is deterministic, and a sequence of tokens is the one that
merging gives exactly if each two neighbours in it are what merging makes of
their joined bytes. So the last token of every prefix follows from the last
tokens of shorter ones, and all that matters of a prefix is which of its suffixes
can still grow into a token, and what came before each. That is a finite state.
States and transitions are compiled when a text first needs them; a transition
carries the number of tokens that its byte adds (or takes back, when it merges
what came before).

Counts of chunks compose: a chunk is summed up as the text before its first sure
boundary, the count between boundaries and the text after its last, which
determines how it acts on any state that it may be entered in. Long texts are cut
anywhere, and their chunks' maps are combined in pairs, as in a prefix scan.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.llm.byte_bpe import SPLIT_PATTERN

#: Compiled states or counted words after which these start afresh.
MOST_KEPT = 1_000_000
BOUNDARY = re.compile(r"(?<=\S)(?=[ \n\t\r])")


def byte_letters() -> dict[str, int]:
    """The printable letters that byte-level vocabularies write bytes as."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Transducer:
    """Reads a word byte by byte; the sum of its outputs is the number of tokens."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        self.made = {a + b: i for i, (a, b) in enumerate(merges)}
        self.trie: list[dict[int, int]] = [{}]
        self.tokens: list[bytes | None] = [None]
        for token in [bytes([b]) for b in range(256)] + [a + b for a, b in merges]:
            node = 0
            for b in token:
                if b not in self.trie[node]:
                    self.trie[node][b] = len(self.trie)
                    self.trie.append({})
                    self.tokens.append(None)
                node = self.trie[node][b]
            self.tokens[node] = token
        self.restart()

    def restart(self) -> None:
        self.neighbours: dict[tuple[bytes | None, bytes], bool] = {}
        #: A state: the last token, and for each open suffix its trie node, the
        #: token before it and the tokens up to it, relative to those so far.
        self.states: list[tuple] = [(None, ())]
        self.numbers = {self.states[0]: 0}
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def fit(self, before: bytes | None, token: bytes) -> bool:
        """Whether merging leaves the two tokens as they are side by side.

        Going back in time, the later made of the two tokens at the seam is
        taken apart; they would have been merged with each other if their pair
        comes before the merge that last consumed one of them. Of equal merges,
        the one further left comes first.
        """
        known = self.neighbours.get((before, token))
        if known is None:
            # At the start of a word, the seam is the one inside the token itself.
            left, right = (before, token) if before is not None else self.parts.get(token, (b"", b""))
            until, known = self.made.get(token, 0) if before is None else len(self.ranks), True
            while known:
                known = self.ranks.get((left, right), len(self.ranks)) >= until
                made = self.made.get(left, -1), self.made.get(right, -1)
                if max(made) < 0:
                    break
                if made[0] > made[1]:
                    until, left = made[0], self.parts[left][1]
                else:
                    until, right = made[1] + 1, self.parts[right][0]
            self.neighbours[before, token] = known
        return known

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """Compiles the transition: (next state, tokens added)."""
        last, waiting = self.states[state]
        grown = [(self.trie[node][byte], before, count) for node, before, count in (*waiting, (0, last, 0))
                 if byte in self.trie[node]]
        token, added = next((self.tokens[node], count + 1) for node, before, count in grown
                            if self.tokens[node] and self.fit(before, self.tokens[node]))
        after = (token, tuple((node, before, count - added) for node, before, count in grown if self.trie[node]))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
            self.moves.append({})
        self.moves[state][byte] = (self.numbers[after], added)
        return self.moves[state][byte]

    def count(self, word: bytes) -> int:
        if len(self.states) > MOST_KEPT:
            self.restart()
        state = total = 0
        for byte in word:
            state, added = self.moves[state].get(byte) or self.step(state, byte)
            total += added
        return total


class ChunkMap(NamedTuple):
    """What a chunk does to the count, whatever was read before it.

    Without a sure boundary inside, ``count`` is None and ``head`` the chunk.
    """

    head: str
    count: int | None = None
    tail: str = ""


class Counter:
    """Counts the tokens of texts as the vocabulary's own library does."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.transducer = Transducer([(raw(a), raw(b)) for a, b in pairs])
        self.split = regex.compile(SPLIT_PATTERN)
        special = [re.escape(t["content"]) for t in model.get("added_tokens", []) if t["special"]]
        self.special = re.compile("|".join(special)) if special else None
        self.known: dict[str, int] = {}

    def words(self, text: str) -> int:
        total, known = 0, self.known
        if len(known) > MOST_KEPT:
            known.clear()
        for word in self.split.findall(text):
            n = known.get(word)
            if n is None:
                n = known[word] = self.transducer.count(word.encode("utf-8", "replace"))
            total += n
        return total

    def map_of(self, chunk: str) -> ChunkMap:
        first = BOUNDARY.search(chunk)
        if not first:
            return ChunkMap(chunk)
        last = first.start()
        for width in (256, len(chunk)):
            ends = [m.start() for m in BOUNDARY.finditer(chunk, max(last, len(chunk) - width))]
            if ends:
                last = ends[-1]
                break
        return ChunkMap(chunk[:first.start()], self.words(chunk[first.start():last]), chunk[last:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two chunks in a row."""
        if a.count is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.count is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self.words(a.tail + b.head) + b.count, b.tail)

    def count(self, text: str | None, chunk: int = 1 << 16) -> int:
        """Tokens of a whole text; strings of special tokens count as one each."""
        total = 0
        parts = self.special.split(text or "") if self.special else [text or ""]
        for part in parts:
            if len(part) <= chunk:
                total += self.words(part)
                continue
            maps = [self.map_of(part[i:i + chunk]) for i in range(0, len(part), chunk)]
            while len(maps) > 1:
                maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
            total += self.words(maps[0].head) + (maps[0].count or 0) + self.words(maps[0].tail)
        return total + len(parts) - 1


@lru_cache(maxsize=1)
def counter(vocabulary: str) -> Counter:
    return Counter(vocabulary)


def count_tokens(text: Column, vocabulary: str) -> Column:
    """Column of token counts (long) by a vocabulary in the JSON format of the tokenizers library; null texts have none."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = counter(vocabulary)
        for texts in batches:
            yield pd.Series([own.count(t) for t in texts], dtype="int64")
    return count(text)
