"""Token counts under a unigram vocabulary, shared between words by a trie.

The best split of a word into tokens is found by dynamic programming over its bytes: the
forward score of a position is the best sum of token scores that leads there.  It depends
on the bytes before it alone, so words that begin alike share it.  Distinct words are
entered into a trie whose nodes keep forward scores and token counts; only new
nodes are computed, and a word's count is read at the node where it ends.
"""

from __future__ import annotations

from math import log

import regex
from pyspark.sql import Column, SparkSession

from eventide.llm.byte_pairs import SPLIT
from eventide.llm.texts import per_text

# Trie nodes a task keeps before it starts afresh; bounds its memory.
MOST_NODES = 1_000_000


def unigram_scores(tokens: list[bytes]) -> dict[bytes, float]:
    """Log probabilities by Zipf's law over the vocabulary's order.

    Single bytes come first in a byte-level vocabulary because they are its
    alphabet, not because they are frequent, so they rank last here.
    """
    order = [t for t in tokens if len(t) > 1] + [t for t in tokens if len(t) == 1]
    total = log(sum(1 / place for place in range(1, len(order) + 1)))
    return {token: -log(place) - total for place, token in enumerate(order, 1)}


class TokenTrie:
    """Trie of words with the forward score and token count of every prefix."""

    def __init__(self, scores: dict[bytes, float]):
        self.scores = scores
        self.longest = max(map(len, scores))
        self.clear()

    def clear(self) -> None:
        self.children: dict[int, int] = {}
        self.best, self.tokens = [0.0], [0]

    def count(self, word: bytes) -> int:
        """Tokens in the best split of ``word``, which is entered if it is new."""
        node, path = 0, [0]
        for end, byte in enumerate(word, 1):
            key = node << 8 | byte
            node = self.children.get(key, 0)
            if not node:
                node = self.children[key] = len(self.best)
                score, before = max(
                    (self.best[path[start]] + value, path[start])
                    for start in range(max(0, end - self.longest), end)
                    if (value := self.scores.get(word[start:end])) is not None)
                self.best.append(score)
                self.tokens.append(self.tokens[before] + 1)
            path.append(node)
        return self.tokens[node]


def token_count_column(spark: SparkSession, vocabulary: list[bytes], text: Column) -> Column:
    """Struct ``(n_pretokens, n_tokens)`` of whole texts; null and empty texts have none.

    ``vocabulary`` lists the tokens from most to least frequent and holds every byte.
    """
    scores = spark.sparkContext.broadcast(unigram_scores(vocabulary))

    def setup():
        trie, split = TokenTrie(scores.value), regex.compile(SPLIT).findall
        known: dict[str, int] = {}

        def count(texts):
            words_of, tokens_of = [], []
            for text in texts:
                words = split(text or "")
                if len(trie.best) > MOST_NODES:
                    trie.clear()
                    known.clear()
                for word in set(words).difference(known):
                    known[word] = trie.count(word.encode())
                words_of.append(len(words))
                tokens_of.append(sum(map(known.__getitem__, words)))
            return {"n_pretokens": words_of, "n_tokens": tokens_of}
        return count

    return per_text(spark, setup, "n_pretokens bigint, n_tokens bigint")(text)
