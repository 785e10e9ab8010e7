"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled text.  They share a body of
ordinary text; the toxic one adds the wording found in toxic documents only, the
ordinary one the wording found in ordinary documents only.  Windows of a text are
compressed with each, and the bytes that the toxic dictionary saves tell how
toxic a window reads.  A document's score is the share of toxic documents among
the labelled ones whose two most toxic windows save as much, made to rise throughout.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.llm.shingles import shingle_set
from conveyance.session import ship_package

WINDOW, STEP = 64, 48
DICTIONARY_BYTES = 16_384
#: Labelled documents of each class that training reads at most, chosen by a hash of their key.
TRAINING_DOCUMENTS = 4_000
#: Standard errors by which wording must be more common in one class than in the other.
CONTRAST = 8.0
#: Smallest hashed shingles by which near copies among the training texts are known.
SKETCH_SIZE = 32
_GAP = re.compile(rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def windows(text: bytes) -> list[bytes]:
    """Overlapping windows over the whole text, in lower case."""
    text = text.lower()
    return [text[at:at + WINDOW] for at in range(0, max(1, len(text) - WINDOW + STEP), STEP)]


def without_near_copies(texts: list[bytes]) -> list[bytes]:
    """The texts but for those that share half of their sketch of three-word shingles with an earlier one."""
    kept: list[bytes] = []
    holders: defaultdict[int, list[int]] = defaultdict(list)
    for text in texts:
        sketch = shingle_set(text.lower(), 3)[:SKETCH_SIZE].tolist()
        shared = Counter(n for value in sketch for n in holders[value])
        if 2 * max(shared.values(), default=0) < max(1, len(sketch)):
            for value in sketch:
                holders[value].append(len(kept))
            kept.append(text)
    return kept


def distinctive_words(own: list[bytes], other: list[bytes]) -> list[bytes]:
    """Words that documents of ``own`` use more than those of ``other``, the most telling last.

    A document counts for a word only if it uses it between two neighbours that no
    earlier document had, so that copied passages count once; near copies are left out.
    """
    own, other = without_near_copies(own), without_near_copies(other)
    counts = []
    for texts in (own, other):
        used, count = set(), Counter()
        for text in texts:
            words = _GAP.split(text.lower())
            new = set(zip(words, words[1:], words[2:], strict=False)) - used
            used |= new
            count.update({word for _, word, _ in new})
        counts.append(count)
    n_own, n_other = max(1, len(own)), max(1, len(other))
    scored = []
    for word, n in counts[0].items():
        both = (n + counts[1][word]) / (n_own + n_other)
        error = np.sqrt(both * (1 - both) * (1 / n_own + 1 / n_other)) or 1.0
        contrast = (n / n_own - counts[1][word] / n_other) / error
        if n >= 5 and word and contrast >= CONTRAST:
            scored.append((contrast, word))
    return [word for _, word in sorted(scored)]


@dataclass
class ToxicityModel:
    """Both dictionaries, and the score for each number of bytes that a text's two most toxic windows save."""

    toxic: bytes
    ordinary: bytes
    curve: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        plain = zstandard.ZstdCompressionParameters.from_level(
            6, source_size=WINDOW, dict_size=DICTIONARY_BYTES, min_match=4, write_content_size=False, write_dict_id=False)
        return [zstandard.ZstdCompressor(compression_params=plain, dict_data=zstandard.ZstdCompressionDict(
            data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for data in (self.toxic, self.ordinary)]


def most_saved(text: bytes, toxic: zstandard.ZstdCompressor, ordinary: zstandard.ZstdCompressor) -> int:
    """Bytes, 0 to WINDOW, that the toxic dictionary saves in the two windows where it saves most."""
    saved = sorted(len(ordinary.compress(part)) - len(toxic.compress(part)) for part in windows(text))
    return min(sum(max(0, n) for n in saved[-2:]), WINDOW)


def rising_shares(hits: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The shares hits / totals, with neighbours pooled until they never fall."""
    pools: list[list[float]] = []
    for hit, total in zip(hits, totals, strict=True):
        pools.append([float(hit), float(total), 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.concatenate([np.full(int(n), hit / total if total else 0.0) for hit, total, n in pools])


def train_toxicity(toxic: list[bytes], ordinary: list[bytes], toxic_share: float = 0.5) -> ToxicityModel:
    """Train from labelled texts.  ``toxic_share`` is the share of toxic
    texts to expect.  If a class has no texts, every text gets the other's score."""
    # windows at even steps through all ordinary texts, from their starts to their ends
    room = (DICTIONARY_BYTES - 4096) // (WINDOW + 1)
    step = max(1, -(-sum(len(text) // STEP + 1 for text in ordinary) // room))
    body = b" ".join(islice(chain.from_iterable(map(windows, ordinary)), 0, None, step))
    model = ToxicityModel(b" ".join([*distinctive_words(toxic, ordinary), body])[-DICTIONARY_BYTES:] or b"        ",
                          b" ".join([*distinctive_words(ordinary, toxic), body])[-DICTIONARY_BYTES:] or b"        ",
                          np.full(WINDOW + 1, float(bool(toxic) and not ordinary)))
    if toxic and ordinary:
        tools = model.compressors()
        counts = [np.bincount([most_saved(text, *tools) for text in texts], minlength=WINDOW + 1)
                  for texts in (toxic, ordinary)]
        hits, rest = toxic_share * counts[0] / len(toxic), (1 - toxic_share) * counts[1] / len(ordinary)
        model.curve = rising_shares(hits, hits + rest)
    return model


def held_out(key: str) -> Column:
    """Rows never learned from: a fifth, chosen by the CRC-32 of the key's decimal text."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(True))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on at most ``most`` labelled documents of each class that are not held out."""
    texts = []
    for value in (1, 0):
        chosen = (labels.filter((F.col("toxic") == value) & ~held_out(key)).select(key).distinct()
                  .orderBy(F.xxhash64(key), key).limit(most))
        rows = docs.join(F.broadcast(chosen), key, "left_semi").filter("text is not null")
        texts.append([row[0].encode() for row in rows.select("text", key).orderBy(key).toLocalIterator()])
    share = labels.filter(F.col("toxic").isin(0, 1) & ~held_out(key)).agg(F.avg("toxic")).first()[0]
    return train_toxicity(*texts, toxic_share=share or 0.5)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) for the whole text; a null text scores as an empty one.  An own column score is replaced."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [name for name in docs.columns if name != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, curve = shared.value.compressors(), shared.value.curve
        for batch in batches:
            scores = [curve[most_saved((text.as_py() or "").encode(), *tools)] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*names, "score"])

    rows = docs.select(*names)
    return rows.mapInArrow(score, rows.limit(0).schema.add("score", "double"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_toxicity(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))
