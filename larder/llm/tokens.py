"""Token counts of texts under a word-piece vocabulary, without the pieces.

Greedy longest-match segmentation runs as an automaton: the vocabulary's trie,
where a node that can't go on has a failure link to the node for what is left
after the pieces it must give up, and the number of those pieces is known
beforehand.  Every byte is read once, whatever the pieces' lengths.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOCABULARY = "byte_bpe_50k.json"
REMEMBERED = 300_000  # words whose counts a task keeps at hand
WORD_START = b" "


@dataclass
class PieceAutomaton:
    """``step`` maps node * 256 + byte to the next node; node 0 is the root.
    ``fail`` and ``popped`` give a node's failure link and the pieces given up
    on the way; -1 marks a node from which no piece fits.  ``closing`` counts
    the pieces of a word that ends in the node."""

    step: dict[int, int]
    fail: list[int]
    popped: list[int]
    closing: list[int]

    def count(self, word: bytes) -> int:
        """Pieces of one word; a word that the vocabulary can't spell is one."""
        step, fail, popped, node, pieces = self.step, self.fail, self.popped, 0, 0
        for byte in word:
            while (after := step.get(node << 8 | byte)) is None:
                pieces += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = after
        return pieces + self.closing[node] if self.closing[node] >= 0 else 1


def build_automaton(pieces: Iterable[bytes]) -> PieceAutomaton:
    """Trie of the pieces with failure links, level by level."""
    step: dict[int, int] = {}
    whole, parents = {0: False}, [(0, 0)]
    for piece in pieces:
        node = 0
        for byte in piece:
            key = node << 8 | byte
            if key not in step:
                step[key] = len(parents)
                whole[len(parents)] = False
                parents.append((node, byte))
            node = step[key]
        whole[node] = node > 0
    depth = [0] * len(parents)
    for node in range(1, len(parents)):
        depth[node] = depth[parents[node][0]] + 1
    fail, popped, closing = [-1] * len(parents), [0] * len(parents), [0] + [-1] * (len(parents) - 1)
    for node in sorted(range(1, len(parents)), key=depth.__getitem__):
        if whole[node]:
            fail[node], popped[node] = 0, 1
        else:
            parent, byte = parents[node]
            at, given = fail[parent], popped[parent]
            while at >= 0 and (at << 8 | byte) not in step:
                given += popped[at]
                at = fail[at]
            if at >= 0:
                fail[node], popped[node] = step[at << 8 | byte], given
        if fail[node] >= 0 and closing[fail[node]] >= 0:
            closing[node] = popped[node] + closing[fail[node]]
    return PieceAutomaton(step, fail, popped, closing)


def byte_pieces(path: str) -> list[bytes]:
    """Pieces of a byte-level vocabulary file, in which printable characters
    stand for the bytes and a leading space marks the start of a word."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content.get("added_tokens", ())}
    return [bytes(byte_of[c] for c in piece) for piece in content["model"]["vocab"] if piece not in special]


def token_count(text: str | Column, automaton: PieceAutomaton) -> Column:
    """Number of word pieces in a text column; null and empty texts have none.
    Words are split at white space and begin with the word-start mark."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[bytes, int] = {}

        def pieces(word: bytes) -> int:
            found = known.get(word)
            if found is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                found = known[word] = automaton.count(WORD_START + word)
            return found

        for batch in batches:
            yield pd.Series([sum(map(pieces, t.encode("utf-8", "replace").split())) if t else 0 for t in batch], dtype="int64")

    return count(text)


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Word pieces of every document: ``doc_id, n_tokens``.  The vocabulary file
    defaults to the byte-level one in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    automaton = build_automaton(byte_pieces(path))
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", token_count("text", automaton).alias("n_tokens"))
