"""Finding secrets in text, with false positives removed by a random forest.

Long strings with digits are candidates, and so is whatever is assigned to a
password, secret, token or key.  Each is described by its length, how its
characters follow each other, how much of it common words cover, where the text
comes from and the words before it.  A forest trained on findings that people have
labelled tells secrets from numbers, identifiers and the like.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyance.session import cut_lineage, ship_package

CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{12,}")
#: A value of any length and characters after a name that holds one of the words, in quotes or up to the next space.
ASSIGNED = re.compile(r"""(?i)(?:passw(?:or)?d|secret|token|key)[\w-]{0,40}["'\]]{0,2}[ \t]*[:=]+>?[ \t]*"""
                      r"""(?:"((?:\\.|[^"\\\n])+)"|'((?:\\.|[^'\\\n])+)'|["']?([^\s"']\S*))""")
_WORD = re.compile(r"[^\W\d_]+")
#: Words that the dictionary keeps, the most frequent of three to six letters.
DICTIONARY_WORDS = 2_000
NEIGHBOURS, PLACES = 16, 8


def candidate_values(text: str) -> list[tuple[int, str]]:
    """Start and value of every candidate in order; a long string within an assigned value is one of its own."""
    found = {match.start(): match.group() for match in CANDIDATE.finditer(text)}
    for match in ASSIGNED.finditer(text):
        value = match.group(match.lastindex)
        if match.lastindex == 3:  # what follows a bare value belongs to the sentence or the code around it
            value = value.rstrip("\"',;.)]}") or value
        found[match.start(match.lastindex)] = value
    return sorted(found.items())


def common_words(docs: DataFrame, size: int = DICTIONARY_WORDS) -> dict[str, int]:
    """The most frequent short words of all texts, with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(0):
                counts.update((text.as_py() or "").lower().split())
            kept = [(word, n) for word, n in counts.items() if 3 <= len(word) <= 6 and word.isalpha()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    top = (docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(size))
    return {row["word"]: row["n"] for row in top.collect()}


def transitions(words: dict[str, int]) -> dict[str, float]:
    """How likely a letter follows another in ordinary words, as a logarithm, for each pair seen."""
    pairs, firsts = Counter(), Counter()
    for word, n in words.items():
        for a, b in zip(word, word[1:], strict=False):
            pairs[a + b] += n
            firsts[a] += n
    return {pair: math.log(n / firsts[pair[0]]) for pair, n in pairs.items()}


def _bucket(text: str, size: int) -> list[float]:
    at = blake2b(text.encode(), digest_size=2).digest()
    return [float(n == int.from_bytes(at, "big") % size) for n in range(size)]


def describe(value: str, before: str, place: str, words: dict[str, int], follows: dict[str, float]) -> list[float]:
    """A candidate's features; ``before`` is the text in front of it and ``place`` the path or source."""
    low, n = value.lower(), len(value)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in value]
    counts = Counter(value)
    covered = [False] * n
    for size in range(3, 7):
        for at in range(n - size + 1):
            if low[at:at + size] in words:
                covered[at:at + size] = [True] * size
    last = _WORD.findall(before.lower())[-1:] or [""]
    return [float(n), kinds.count("d") / n, kinds.count("u") / n, sum(c in "0123456789abcdef" for c in value) / n,
            sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
            -sum(k / n * math.log2(k / n) for k in counts.values()),
            sum(follows.get(low[at:at + 2], -8.0) for at in range(n - 1)) / max(1, n - 1), sum(covered) / n,
            float(before[-1:] in "=:\"'"), *_bucket(last[0], NEIGHBOURS), *_bucket(place, PLACES)]


def candidates(docs: DataFrame, words: dict[str, int], key: str = "doc_id", place: str = "source") -> DataFrame:
    """Every candidate: the key, start (in code points), value and features."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((words, transitions(words)))
    key_type = docs.schema[key].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, follows = shared.value
        for batch in batches:
            rows, starts, values, features = [], [], [], []
            for row, (text, where) in enumerate(zip(batch.column(0), batch.column(2).to_pylist(), strict=True)):
                text = text.as_py() or ""
                for start, value in candidate_values(text):
                    rows.append(row)
                    starts.append(start)
                    values.append(value)
                    features.append(describe(value, text[max(0, start - 40):start], where or "", words, follows))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(pa.array(rows)), pa.array(starts, pa.int32()), pa.array(values),
                     pa.array(features, pa.list_(pa.float64()))], [key, "start", "value", "features"])

    return docs.select("text", F.col(key).alias("cv_key"), F.col(place).cast("string").alias("cv_place")).mapInArrow(
        find, f"`{key}` {key_type}, start int, value string, features array<double>")


def train_filter(labelled: DataFrame, trees: int = 30, depth: int = 6) -> RandomForestClassificationModel:
    """A forest from findings with features and secret (0 or 1); both must occur."""
    rows = labelled.select(array_to_vector("features").alias("features"), F.col("secret").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11).fit(rows)


def find_secrets(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", place: str = "source",
                 least: float = 0.5) -> DataFrame:
    """Candidates that the forest holds for secrets: the key, start, length, value_sha256 and score.

    ``labelled`` has the key, start and secret (0 or 1) of findings in ``docs``.  The
    values themselves are not returned.  If the labels hold no candidate, or only one
    kind, nothing can be told apart and all candidates are returned with a null score.
    Findings can overlap.  Null and empty texts hold none; repeated rows repeat their findings.
    """
    found = cut_lineage(candidates(docs, common_words(docs), key, place))
    known = cut_lineage(found.join(labelled.select(key, "start", "secret"), [key, "start"]))
    shown = [F.col(key), F.col("start"), F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256")]
    if known.select("secret").distinct().count() < 2:
        return found.select(*shown, F.lit(None).cast("double").alias("score"))
    scored = train_filter(known).transform(found.withColumn("features", array_to_vector("features")))
    return scored.withColumn("score", vector_to_array("probability")[1]).filter(F.col("score") >= least).select(*shown, "score")
