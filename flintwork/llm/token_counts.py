"""Token counts of greedy longest-match tokenization, in time linear in the text.

The vocabulary forms a trie. When a word leaves the trie, the automaton pops the tokens that
greedy matching would have taken by then and goes on from the node of what is left, so no
character is read twice. Only the number of popped tokens is kept at each node: lengths come
out without building a single piece.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintwork.llm.byte_pairs import read_ranks
from flintwork.llm.storage import map_rows, vocabulary_file
from flintwork.llm.words import BYTE_LEVEL_PATTERN, WordMemory, per_worker, splitter
from flintwork.session import read_table

ROOT = 0


class LongestMatchCounter:
    """Counts the tokens of words under a vocabulary of byte strings.

    A byte with no token of its own counts as one token where greedy matching gets stuck on it.
    """

    def __init__(self, vocabulary: Iterable[bytes]):
        tokens = {token for token in vocabulary if token} | {bytes([byte]) for byte in range(256)}
        # An edge from ``node`` by ``byte`` is stored under node * 256 + byte.
        self.edges: dict[int, int] = {}
        ends, nodes = set(), 1
        for token in tokens:
            node = ROOT
            for byte in token:
                edge = node << 8 | byte
                if edge not in self.edges:
                    self.edges[edge] = nodes
                    nodes += 1
                node = self.edges[edge]
            ends.add(node)
        self.failure, self.popped = [ROOT] * nodes, [0] * nodes
        self._link(ends)

    def _link(self, ends: set[int]) -> None:
        """Failure link and popped tokens of each node, shorter prefixes first."""
        children: dict[int, list[tuple[int, int]]] = {}
        for edge, child in self.edges.items():
            children.setdefault(edge >> 8, []).append((edge & 255, child))
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children.get(parent, ()):
                queue.append(node)
                if node in ends:
                    self.popped[node] = 1
                    continue
                # Not a token, so its parent is not the root and has popped at least one.
                count, rest = self.popped[parent], self.failure[parent]
                while (rest << 8 | byte) not in self.edges:
                    count += self.popped[rest]
                    rest = self.failure[rest]
                self.popped[node], self.failure[node] = count, self.edges[rest << 8 | byte]

    def count(self, word: bytes) -> int:
        """Number of greedy longest-match tokens of ``word``."""
        edges, failure, popped = self.edges, self.failure, self.popped
        node = total = 0
        for byte in word:
            following = edges.get(node << 8 | byte)
            while following is None:
                total += popped[node]
                node = failure[node]
                following = edges.get(node << 8 | byte)
            node = following
        while node:
            total += popped[node]
            node = failure[node]
        return total


def count_tokens(docs: DataFrame, content: bytes) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_words`` and ``n_tokens`` of every row's whole ``text``.

    ``content`` is a rank file, of which only the tokens matter. Words are the matches of the
    byte-level split pattern. Null text counts as empty and has no tokens; other columns are ignored.
    """

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        def build() -> WordMemory:
            counter = LongestMatchCounter(read_ranks(content))
            return WordMemory(lambda word: counter.count(word.encode()))

        split, tokens = splitter(BYTE_LEVEL_PATTERN), per_worker(f"counts {zlib.crc32(content)}", build)
        for doc_id, text in rows:
            words = split(text or "")
            yield doc_id, len((text or "").encode()), len(words), sum(tokens.of(words))

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), count,
                    "doc_id long, n_bytes long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy token counts of all documents."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"))
