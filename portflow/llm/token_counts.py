"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie over bytes.  Each node has a failure link and the
number of tokens that are complete once matching fails there, both worked out
when the trie is built.  A word is then counted in one pass over its bytes, with
no step back, whatever the vocabulary.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.llm.common import byte_of_symbol

#: Word counts a worker remembers, about 60 MB.
REMEMBERED_WORDS = 400_000


def byte_vocabulary(tokenizer_json: str) -> list[bytes]:
    """The tokens of a byte-level ``tokenizer.json`` as bytes, without special tokens."""
    content = json.loads(tokenizer_json)
    byte = byte_of_symbol()
    special = {t["content"] for t in content.get("added_tokens", [])}
    return [bytes(byte[c] for c in token) for token in content["model"]["vocab"] if token not in special]


class LongestMatch:
    """Counts the longest-match tokens of byte strings.

    ``vocabulary`` must hold every single byte that occurs; a byte it lacks
    counts as one token of its own.
    """

    def __init__(self, vocabulary: list[bytes]):
        self.edges: dict[int, int] = {}  # node * 256 + byte -> node; the root is 0
        parent, last, whole = [0], [0], [False]
        for token in sorted({*vocabulary, *(bytes([b]) for b in range(256))} - {b""}):
            node = 0
            for byte in token:
                step = self.edges.get(node * 256 + byte)
                if step is None:
                    step = self.edges[node * 256 + byte] = len(parent)
                    parent.append(node)
                    last.append(byte)
                    whole.append(False)
                node = step
            whole[node] = True
        depth = [0] * len(parent)
        for node in range(1, len(parent)):  # parents come first
            depth[node] = depth[parent[node]] + 1
        self.fail, self.popped = [0] * len(parent), [0] * len(parent)
        for node in sorted(range(1, len(parent)), key=depth.__getitem__):
            if whole[node]:
                self.popped[node] = 1
                continue
            # The longest token at the start of this node's string is that of its parent.
            state, count, key = self.fail[parent[node]], self.popped[parent[node]], last[node]
            while (step := self.edges.get(state * 256 + key)) is None:
                count += self.popped[state]
                state = self.fail[state]
            self.fail[node], self.popped[node] = step, count

    def count(self, word: bytes) -> int:
        edges, fail, popped = self.edges, self.fail, self.popped
        state = total = 0
        for byte in word:
            while (step := edges.get(state * 256 + byte)) is None:
                total += popped[state]
                state = fail[state]
            state = step
        while state:
            total += popped[state]
            state = fail[state]
        return total


class _WordCounts(dict):
    def __init__(self, matcher: LongestMatch):
        super().__init__()
        self.matcher = matcher

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = self.matcher.count(b" " + word.encode())
        return found


def token_counts(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_words, n_tokens) for every document, over its whole text.

    Words are separated by white space, and each is matched with one space before
    it, as byte-level vocabularies write words.  Null and empty texts have no
    words and no tokens.  Repeated rows are counted each; other columns are
    ignored; an empty table gives no rows.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one file of a few MB

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _WordCounts(LongestMatch(byte_vocabulary(shipped.value)))
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1).to_pylist():
                own = (text or "").split()
                words.append(len(own))
                tokens.append(sum(map(counts.__getitem__, own)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(count, "doc_id long, n_words long, n_tokens long")
