"""Byte-level BPE encoding and decoding by replaying the merges over many words at once.

The distinct words of a batch form a small corpus.  An inverted index maps each
mergeable token pair, named by the rank of the token it makes, to the positions
where it stands.  Merges are applied in rank order to all their positions, and
only the two neighbours of a merged token enter the index anew, so no word is
scanned again for each merge.  Words already encoded by the task are looked up.
"""

from __future__ import annotations

import base64
import heapq
from hashlib import sha256

import numpy as np
import regex
from pyspark.sql import Column, SparkSession

from eventide.llm.texts import per_text

# Split pattern that belongs to the byte-level vocabularies: contractions,
# letters, numbers, other symbols (each with one leading space), white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Encoded words a task remembers; beyond, those not used for longest go.
REMEMBERED_WORDS = 100_000

# Positions whose pairs are looked up together at the start of a replay.
POSITIONS_AT_ONCE = 300_000


def load_vocabulary(path: str) -> list[bytes]:
    """Tokens by id from a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class MergeReplay:
    """Encodes words with the vocabulary's merges, lowest rank first, leftmost first."""

    def __init__(self, tokens: list[bytes]):
        ids = {token: i for i, token in enumerate(tokens)}
        self.size = len(tokens)
        self.first = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        merges = sorted((ids[token[:cut]] * self.size + ids[token[cut:]], i)
                        for i, token in enumerate(tokens) for cut in range(1, len(token))
                        if token[:cut] in ids and token[cut:] in ids)
        self.pairs, self.made = np.array(merges, np.int64).reshape(-1, 2).T.copy()
        self.made = self.made.astype(np.int32)
        # Tokens that can form a token of lower rank with a neighbour.
        left, right = np.divmod(self.pairs, self.size)
        self.early = set(left[self.made < left].tolist()) | set(right[self.made < right].tolist())

    def _made(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair makes; -1 for none, also next to a word's end."""
        pair = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.made[at], -1)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the number of ids of each word."""
        if not words:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        # A stop (-1) before, between and after the words keeps them apart.
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        stops = np.concatenate([[0], np.cumsum(lengths + 1)])
        word_of = np.repeat(np.arange(len(words) + 1, dtype=np.int32), np.append(lengths + 1, 1))
        token = np.full(stops[-1] + 1, -1, np.int32)
        inner = np.ones(len(token), bool)
        inner[stops] = False
        token[inner] = self.first[np.frombuffer(b"".join(words), np.uint8)]
        before = np.arange(-1, len(token) - 1, dtype=np.int32)
        after = before + np.int32(2)

        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def note(at: np.ndarray) -> None:
            """Enter the pairs that begin at these positions into the index."""
            made = self._made(token[at], token[after[at]])
            at, made = at[made >= 0], made[made >= 0]
            order = np.argsort(made, kind="stable")
            at, made = at[order], made[order]
            cuts = np.flatnonzero(np.diff(made)) + 1
            for rank, spots in zip(made[np.append(0, cuts)].tolist() if len(made) else (),
                                   np.split(at, cuts)):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(queue, rank)
                index[rank].append(spots)

        first = np.flatnonzero(inner).astype(np.int32)
        for start in range(0, len(first), POSITIONS_AT_ONCE):
            note(first[start:start + POSITIONS_AT_ONCE])
        while queue:
            rank = heapq.heappop(queue)
            spots = np.unique(np.concatenate(index.pop(rank)))
            # Skip pairs of which a part was merged with another neighbour.
            spots = spots[token[spots] >= 0]
            spots = spots[self._made(token[spots], token[after[spots]]) == rank]
            if len(spots) > 1:
                # Of pairs that overlap, as in "aaa", every other one merges, from the left.
                follows = np.append(False, after[spots[:-1]] == spots[1:])
                if follows.any():
                    place = np.arange(len(spots))
                    spots = spots[(place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0]
                if rank in self.early:
                    # A neighbour may form a lower rank, which goes before a second pair of the word.
                    _, leading = np.unique(word_of[spots], return_index=True)
                    if len(leading) < len(spots):
                        index[rank] = [np.delete(spots, leading)]
                        heapq.heappush(queue, rank)
                        spots = spots[leading]
            gone = after[spots]
            token[spots], token[gone] = rank, -2
            after[spots] = after[gone]
            before[after[spots]] = spots
            note(np.concatenate([spots, before[spots]]))
        kept = token >= 0
        return token[kept], np.bincount(word_of[kept], minlength=len(words))


class Encoder:
    """Splits texts into words and packs their token ids."""

    def __init__(self, replay: MergeReplay, split: str = SPLIT):
        self.replay = replay
        self.words = regex.compile(split).findall
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null and empty give none."""
        # Splitting twice keeps only the distinct words of all texts at hand, for a single replay.
        known = self._learn({word for text in texts for word in self.words(text or "")})
        return [b"".join(map(known.__getitem__, self.words(text or ""))) for text in texts]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Packed ids of these words at least, encoding those not yet known in one replay."""
        if len(self.known) > REMEMBERED_WORDS // 2:
            self.known, self.before = {}, self.known
        known, before = self.known, self.before
        new = []
        for word in words.difference(known):
            if word in before:
                known[word] = before[word]
            else:
                new.append(word)
        if new:
            ids, counts = self.replay.encode([word.encode() for word in new])
            packed, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
            known.update(zip(new, map(packed.__getitem__, map(slice, [0, *ends], ends))))
        return known


def decode(tokens: list[bytes], ids: bytes | None) -> bytes:
    """Bytes that packed token ids stand for; null gives none."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encode_column(spark: SparkSession, vocabulary: list[bytes], text: Column) -> Column:
    """Struct ``(ids, decoded_sha256)`` of whole texts; null counts as empty.

    ``ids`` are packed as little-endian unsigned 32-bit integers, and ``decoded_sha256`` is the digest, in
    hex, of the bytes that they decode to.  Both come from one Python step, so that a task needs one worker.  The merge
    tables are built once and sent to the workers as arrays.
    """
    shared = spark.sparkContext.broadcast((MergeReplay(vocabulary), vocabulary))

    def setup():
        replay, tokens = shared.value
        encoder = Encoder(replay)

        def encode(texts):
            ids = encoder.encode(texts)
            return {"ids": ids, "decoded_sha256": [sha256(decode(tokens, packed)).hexdigest() for packed in ids]}
        return encode

    return per_text(spark, setup, "ids binary, decoded_sha256 string")(text)


def decode_column(spark: SparkSession, vocabulary: list[bytes], ids: Column) -> Column:
    """Bytes that packed token ids stand for; null gives no bytes."""
    tokens = spark.sparkContext.broadcast(vocabulary)

    def setup():
        return lambda packed: {"data": [decode(tokens.value, ids) for ids in packed]}

    return per_text(spark, setup, "data binary")(ids)["data"]
