"""Counting word pieces without building them.

Greedy tokenisation cuts a word into the longest vocabulary piece at its front, then goes on with the rest. The
vocabulary is a trie. Where the next byte has no branch, a failure link leads to the node for what is left of the
matched bytes once all pieces that are then certain have been cut off, and the number of those pieces is stored with
the link. So each byte is read once, and the words of many texts walk the trie side by side.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from repsheet.llm.tables import corpus_table, texts_of
from repsheet.llm.words import LOWER, slices, words

LONG = 200  # bytes; longer words walk alone
WORD_END = "</w>"


@dataclass
class PieceCounter:
    """A trie stored as one array of branches: node ``s`` has a branch for byte ``c`` if ``owner[base[s] + c] == s``."""

    base: np.ndarray
    owner: np.ndarray
    child: np.ndarray
    fail: np.ndarray
    popped: np.ndarray  # pieces cut off when the failure link is taken
    left: np.ndarray  # pieces in what is matched when the word ends

    def count(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of pieces of each word ``data[start:end]``."""
        length = end - start
        order = np.argsort(-np.minimum(length, LONG + 1).astype(np.int16), kind="stable")
        start, length = start[order], length[order]
        total, state = np.zeros(len(start), np.int64), np.zeros(len(start), np.int32)
        long = int((length > LONG).sum())
        for i in range(long):
            total[i] = self._count_one(data[start[i]:start[i] + length[i]])
        longest = int(length[long]) if long < len(length) else 0
        going = np.searchsorted(-length[long:], -np.arange(longest), "left") + long
        for k in range(longest):
            at = slice(long, going[k])
            byte, now = data[start[at] + k], state[at]
            edge = self.base[now] + byte
            stuck = np.flatnonzero(self.owner[edge] != now)
            while len(stuck):
                total[long + stuck] += self.popped[now[stuck]]
                now[stuck] = self.fail[now[stuck]]
                edge[stuck] = self.base[now[stuck]] + byte[stuck]
                stuck = stuck[self.owner[edge[stuck]] != now[stuck]]
            state[at] = self.child[edge]
        total += self.left[state]
        out = np.empty_like(total)
        out[order] = total
        return out

    def _count_one(self, word: np.ndarray) -> int:
        total, now = 0, 0
        base, owner, child, fail, popped = self.base.item, self.owner.item, self.child.item, self.fail.item, self.popped.item
        for byte in word.tobytes():
            while owner(base(now) + byte) != now:
                total += popped(now)
                now = fail(now)
            now = child(base(now) + byte)
        return total + int(self.left[now])


def piece_counter(vocabulary: Iterable[bytes]) -> PieceCounter:
    """Build the trie. Every single byte counts as a piece, whether listed or not, so that no word is unknown."""
    branches: list[dict[int, int]] = [{}]
    piece = [False]
    for entry in [*(bytes([c]) for c in range(256)), *vocabulary]:
        node = 0
        for byte in entry:
            to = branches[node].get(byte)
            if to is None:
                to = branches[node][byte] = len(branches)
                branches.append({})
                piece.append(False)
            node = to
        piece[node] = True
    n = len(branches)
    fail, popped, left = np.zeros(n, np.int32), np.zeros(n, np.int32), np.zeros(n, np.int32)
    level = [0]
    while level:
        below = []
        for u in level:
            for byte, v in branches[u].items():
                below.append(v)
                if piece[v]:
                    popped[v] = 1
                else:
                    z, count = int(fail[u]), int(popped[u])
                    while byte not in branches[z]:
                        count += int(popped[z])
                        z = int(fail[z])
                    fail[v], popped[v] = branches[z][byte], count
                left[v] = popped[v] + left[fail[v]]
        level = below
    # place the branches of each node where all their slots are free, the nodes with most branches first
    free = np.ones(2 * n + 1024, bool)
    base, owner, child = np.zeros(n, np.int32), np.full(len(free), -1, np.int32), np.zeros(len(free), np.int32)
    low = 0
    for s in sorted(range(n), key=lambda s: -len(branches[s])):
        own = np.fromiter(branches[s], np.int64, len(branches[s]))
        if not len(own):
            continue
        while not free[low]:
            low += 1
        at, width = max(0, low - int(own.min())), 512
        while True:
            room = np.ones(width, bool)
            for byte in own:
                part = free[at + byte:at + byte + width]
                room[:len(part)] &= part
                room[len(part):] = False
            if room.any():
                break
            at, width = at + width, min(2 * width, 1 << 16)
            if at + width + 256 > len(free):
                free = np.append(free, np.ones(len(free), bool))
                owner, child = np.append(owner, np.full(len(owner), -1, np.int32)), np.append(child, np.zeros(len(child), np.int32))
        base[s] = at + int(room.argmax())
        free[base[s] + own] = False
        owner[base[s] + own] = s
        child[base[s] + own] = list(branches[s].values())
    reach = int(base.max()) + 256
    if reach > len(owner):
        owner, child = np.append(owner, np.full(reach - len(owner), -1, np.int32)), np.append(child, np.zeros(reach - len(child), np.int32))
    return PieceCounter(base, owner[:reach], child[:reach], fail, popped, left)


def vocabulary_of(path: str) -> list[bytes]:
    """The pieces in a ``tokenizers`` JSON file of a byte-level vocabulary, without their mark for the word's end."""
    with open(path, encoding="utf-8") as file:
        entries = json.load(file)["model"]["vocab"]
    # such files write the printable bytes as themselves and the others, in order, as the characters from 256 on
    shown = [c for c in range(256) if 33 <= c <= 126 or 161 <= c <= 172 or 174 <= c <= 255]
    byte_of = {chr(c): c for c in shown} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in shown)}
    plain = {entry.removesuffix(WORD_END) for entry in entries if not (entry.startswith("<|") and entry.endswith("|>"))}
    return sorted(bytes(byte_of[c] for c in entry) for entry in plain if entry and all(c in byte_of for c in entry))


def _count(batches: Iterator[pa.RecordBatch], counter: PieceCounter) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            found = words(part["text"])
            sums = np.append(0, np.cumsum(counter.count(LOWER[found.data], found.start, found.end)))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(found.counts()), pa.array(np.diff(sums[found.first]))],
                ["doc_id", "n_words", "n_tokens"])


def token_counts(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Count the greedy longest-match pieces of each text.

    Texts are cut into words at ASCII white space, and A-Z is lower-cased. A byte that starts no listed piece is a
    piece of its own.

    :param docs: has ``doc_id`` and ``text``; other columns are ignored.
    :param vocabulary: the pieces, as UTF-8 bytes; a piece may stand anywhere in a word.
    :return: for each row of ``docs``: ``doc_id``, ``n_words`` and ``n_tokens``. A text that is null, empty or white
        space has none.
    """
    counter = docs.sparkSession.sparkContext.broadcast(piece_counter(vocabulary))  # as large as the vocabulary
    return texts_of(docs).mapInArrow(lambda it: _count(it, counter.value), "doc_id bigint, n_words bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, location: str, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of each document under the vocabulary file (default: the lower-case one in ``TOKENIZER_DIR``)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(corpus_table(spark, location, "documents"), vocabulary_of(path))
