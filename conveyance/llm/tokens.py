"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pieces by a pattern, and each piece's bytes are merged pair by
pair, the pair with the lowest rank first and the leftmost of equal ones.  A segment
tree over the byte positions holds the rank and position of each pair of neighbours
that the vocabulary knows, with the least of them at its root.  A merge changes three
of its leaves, so a piece of n bytes takes about n log n steps, however long it is.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.session import ship_package

#: Letters, numbers, other signs (each with one space before it) and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters and numbers added after Unicode 16.  Vocabularies are used with tables of that version, where they are signs.
NEWER_CHARACTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F")
#: Pieces whose ids a task remembers, at about this number.
REMEMBERED_PIECES = 200_000
#: Pieces up to this many bytes are merged together; longer ones are rare, and merged one by one.
SHORT_PIECE = 64
PORTION_CHARACTERS = 1_000_000
_NO_PAIR = 1 << 62
_POSITION = (1 << 32) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with a base64 token and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: its own rank if the vocabulary holds it whole, else those that its merges lead to."""
    if piece in ranks:
        return [ranks[piece]]
    n, pairs = len(piece), len(piece) - 1
    join = ranks.get
    # Node i has the children 2i and 2i + 1, and the pair that starts at a byte has the leaf pairs + byte.  A leaf holds
    # the rank of what the pair joins to, then its position.  The loops are written out, as most of the time goes here.
    tree = [_NO_PAIR] * pairs
    for at in range(pairs):
        rank = join(piece[at:at + 2])
        tree.append(_NO_PAIR if rank is None else rank << 32 | at)
    for node in range(pairs - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    end = list(range(1, n + 1))  # by the start of a live token
    start = list(range(-1, n))  # of the live token before it
    while tree[1] != _NO_PAIR:
        at = tree[1] & _POSITION
        gone = end[at]
        stop = end[at] = end[gone]
        start[stop] = at
        rank = join(piece[at:end[stop]]) if stop < n else None
        changed = [(at, _NO_PAIR if rank is None else rank << 32 | at)]
        if stop < n:
            changed.append((gone, _NO_PAIR))
        if at:
            before = start[at]
            rank = join(piece[before:stop])
            changed.append((before, _NO_PAIR if rank is None else rank << 32 | before))
        for leaf, key in changed:
            node = pairs + leaf
            tree[node] = key
            while node > 1:
                beside = tree[node ^ 1]
                if beside < key:
                    key = beside
                node >>= 1
                if tree[node] == key:
                    break
                tree[node] = key
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


class PairRanks:
    """What two neighbouring tokens join to, looked up for whole arrays of ids."""

    def __init__(self, ranks: dict[bytes, int]):
        halves = [(ranks.get(token[:cut]), ranks.get(token[cut:]), rank)
                  for token, rank in ranks.items() for cut in range(1, len(token))]
        known = np.array([pair for pair in halves if None not in pair], np.int64).reshape(-1, 3)
        keys = known[:, 0] << 32 | known[:, 1]
        order = np.argsort(keys)
        # a last entry that no pair has, so that each search ends on an entry
        self.keys, self.ranks = np.append(keys[order], -1), np.append(known[order, 2], 0)
        self.bytes = np.array([ranks.get(bytes([n]), 0) for n in range(256)], np.int64)

    def keys_at(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The tree's entry for each pair: rank and position, or that of no pair."""
        wanted = left << 32 | right
        place = np.searchsorted(self.keys[:-1], wanted)
        return np.where(self.keys[place] == wanted, self.ranks[place] << 32 | at, _NO_PAIR)


def merge_together(pieces: list[bytes], pairs: PairRanks) -> list[list[int]]:
    """Ids of many short pieces, as ``merge_pairs`` finds them, with a merge in each piece at every step.

    Row n of each array belongs to piece n.  No piece is a whole token.
    """
    lengths = np.array(list(map(len, pieces)))
    width = 1 << int(lengths.max() - 1).bit_length()
    places = np.arange(width)
    ids = pairs.bytes[np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8)].reshape(-1, width)
    live = places < lengths[:, None]
    end, start = (np.tile(np.arange(first, first + width + 1), (len(pieces), 1)) for first in (1, -1))
    tree = np.full((len(pieces), 2 * width), _NO_PAIR)
    tree[:, width:-1] = np.where(live[:, 1:], pairs.keys_at(ids[:, :-1], ids[:, 1:], places[:-1]), _NO_PAIR)
    low = width
    while low > 1:
        tree[:, low // 2:low] = np.minimum(tree[:, low:2 * low:2], tree[:, low + 1:2 * low:2])
        low //= 2
    row = np.flatnonzero(tree[:, 1] != _NO_PAIR)
    while len(row):
        best = tree[row, 1]
        at = best & _POSITION
        ids[row, at] = joined = best >> 32
        gone = end[row, at]
        live[row, gone] = False
        end[row, at] = stop = end[row, gone]
        start[row, stop] = at
        before = start[row, at]
        after = pairs.keys_at(joined, ids[row, np.minimum(stop, width - 1)], at)
        ahead = pairs.keys_at(ids[row, before], joined, before)
        # a token without one before it writes the entry of the token that is gone once more
        node = width + np.stack([gone, at, np.where(at > 0, before, gone)])
        tree[row, node] = np.stack([np.full(len(row), _NO_PAIR), np.where(stop < lengths[row], after, _NO_PAIR),
                                    np.where(at > 0, ahead, _NO_PAIR)])
        while node[0, 0] > 1:
            node >>= 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        row = row[tree[row, 1] != _NO_PAIR]
    flat, ends = ids[live].tolist(), live.sum(axis=1).cumsum().tolist()
    return [flat[first:last] for first, last in zip([0, *ends], ends, strict=False)]


class BytePairCodec:
    """Turns texts into token ids and back by one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self._pieces = regex.compile(pattern)
        self._newer = re.compile(f"[{NEWER_CHARACTERS}]")
        self._later = re.compile("[\u0558-\U0010FFFF]")  # a quick look that spares most texts the one for all ranges
        older = {r"[^\s\p{L}\p{N}]": rf"(?:[^\s\p{{L}}\p{{N}}]|[{NEWER_CHARACTERS}])",
                 r"\p{L}+": rf"(?:(?![{NEWER_CHARACTERS}])\p{{L}})+", r"\p{N}+": rf"(?:(?![{NEWER_CHARACTERS}])\p{{N}})+"}
        for part, instead in older.items():
            pattern = pattern.replace(part, instead)
        self._careful_pieces = regex.compile(pattern)
        self._known: dict[str, list[int]] = {}

    @cached_property
    def _pairs(self) -> PairRanks:
        return PairRanks(self.ranks)

    def _split(self, text: str) -> list[str]:
        careful = self._later.search(text) and self._newer.search(text)
        return (self._careful_pieces if careful else self._pieces).findall(text)

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of pieces not met before, or not lately."""
        if len(self._known) > REMEMBERED_PIECES:
            self._known.clear()
        by_width: dict[int, list[str]] = {}
        for piece in pieces - self._known.keys():
            whole = piece.encode()
            if whole in self.ranks or len(whole) > SHORT_PIECE:
                self._known[piece] = merge_pairs(whole, self.ranks)
            else:
                by_width.setdefault((len(whole) - 1).bit_length(), []).append(piece)
        for alike in by_width.values():
            self._known.update(zip(alike, merge_together([piece.encode() for piece in alike], self._pairs), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, as unsigned 32-bit integers."""
        split = [self._split(text) for text in texts]
        self._learn(set(chain.from_iterable(split)))
        found = [np.fromiter(chain.from_iterable(map(self._known.__getitem__, pieces)), "<u4") for pieces in split]
        for piece in [piece for piece in self._known if len(piece) > SHORT_PIECE]:
            del self._known[piece]
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _portions(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in turn, some at a time: few enough to hold all their pieces, enough to merge many at once."""
    portion, size = [], 0
    for value in texts:
        portion.append((value.as_py() or b"").decode("utf-8", "replace"))
        size += len(portion[-1])
        if size >= PORTION_CHARACTERS:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The key, n_tokens and ids of each row's whole text.

    ``ids`` is binary: little-endian unsigned 32-bit integers one after another, as
    training readers map them.  A null text counts as empty and has no tokens.
    Bytes that aren't UTF-8 are read as U+FFFD.  Special tokens in a text are
    ordinary text.  Repeated rows and null keys give a row each; the key may have any name.
    """
    ship_package(docs.sparkSession)
    key_type = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(ranks, pattern)
        for batch in batches:
            ids = [found for texts in _portions(batch.column(1)) for found in codec.encode(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, ids), pa.int64()), pa.array((i.tobytes() for i in ids), pa.binary())],
                ["cv_key", "n_tokens", "ids"])

    rows = docs.select(F.col(key).alias("cv_key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(encode, f"cv_key {key_type}, n_tokens long, ids binary").withColumnRenamed("cv_key", key)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", into: str = "decoded") -> DataFrame:
    """The rows of ``encoded`` with the bytes that their ids stand for, as binary column ``into``.

    ``ids`` has the form that ``encode_texts`` writes; null gives null.  A column that is named like ``into`` is replaced.
    """
    ship_package(encoded.sparkSession)
    packed, kept = encoded.columns.index(ids), [n for n, name in enumerate(encoded.columns) if name != into]
    fields = [f"`{encoded.columns[n]}` {encoded.schema[n].dataType.simpleString()}" for n in kept]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(ranks)
        for batch in batches:
            found = [None if row is None else codec.decode(np.frombuffer(row, "<u4"))
                     for row in batch.column(packed).to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], pa.array(found, pa.binary())],
                                             [*[batch.schema.names[n] for n in kept], into])

    return encoded.mapInArrow(decode, ", ".join([*fields, f"`{into}` binary"]))


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 digests of each document's token ids and of the bytes decoded from them.

    ``vocabulary`` is a file of ranks; the default is the multilingual one in the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = decode_ids(encode_texts(spark.read.parquet(f"{root}/documents.parquet"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
