"""Finding benchmark items in documents, small edits included.

An item with an error budget of k edits is split into k + 1 pieces.  A passage
within k edits leaves at least one piece untouched, so exact hits of pieces,
found by one automaton for all items, lead to every such passage.  Each hit is
then verified by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.session import ship_package

#: One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 20
#: Items shorter than this say too little to be a leak.
MIN_CHARS = 20
#: Characters of the items that are sent to the executors at once; more items take more passes.
BLOCK_CHARS = 8_000_000


def normalised(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """The item in edits + 1 pieces of nearly equal length, each with its offset."""
    cuts = [len(item) * n // (edits + 1) for n in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def closest(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to any part of ``text``, and where the first such part ends."""
    size = len(item)
    at: dict[str, int] = {}
    for n, char in enumerate(item):
        at[char] = at.get(char, 0) | 1 << n
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best, end = size, 0
    for n, char in enumerate(text, 1):
        same = at.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
        if plus & top:
            score += 1
        elif minus & top:
            score -= 1
        plus, minus = plus << 1, minus << 1
        up, down = (minus | ~(diagonal | plus)) & full, plus & diagonal & full
        if score < best:
            best, end = score, n
    return best, end


def _blocks(items: DataFrame, key: str, block_chars: int, min_chars: int) -> Iterator[list[tuple[object, str]]]:
    block, size = [], 0
    for row in items.select(key, "text").toLocalIterator():
        text = normalised(row["text"])
        if len(text) < max(1, min_chars):
            continue
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((row[key], text))
        size += len(text)
    if block:
        yield block


def benchmark_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id",
                       chars_per_edit: int = CHARS_PER_EDIT, block_chars: int = BLOCK_CHARS,
                       min_chars: int = MIN_CHARS) -> DataFrame:
    """Every pair of a document and an item that a passage of it matches: both keys and the edits needed.

    Texts are compared in lower case with single spaces.  An item of n characters
    may differ by n // chars_per_edit edits.  Null or empty texts match nothing,
    items under ``min_chars`` characters are left out, and repeated documents or items
    each give their own rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("text", F.col(key).alias("cv_key"))
    doc_type, item_type = docs.schema[key].dataType, items.schema[item_key].dataType
    schema = f"`{key}` {doc_type.simpleString()}, `{item_key}` {item_type.simpleString()}, edits int"
    arrow_type = items.select(item_key).limit(0).toArrow().schema.field(0).type
    found = spark.createDataFrame([], schema)
    for block in _blocks(items, item_key, block_chars, min_chars):
        shared = spark.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known, starts = shared.value, {}
            for n, (_, text) in enumerate(known):
                for offset, piece in pieces(text, len(text) // chars_per_edit):
                    starts.setdefault(piece, []).append((n, offset))
            automaton = ahocorasick.Automaton()
            for piece, places in starts.items():
                automaton.add_word(piece, (len(piece), places))
            automaton.make_automaton()
            for batch in batches:
                rows, ids, edits = [], [], []
                for row, value in enumerate(batch.column(0)):
                    text = normalised(value.as_py())
                    best: dict[int, int] = {}
                    for end, (length, places) in automaton.iter(text):
                        for n, offset in places:
                            if best.get(n) == 0:
                                continue
                            item = known[n][1]
                            budget, begin = len(item) // chars_per_edit, end + 1 - length - offset
                            if text.startswith(item, max(begin, 0)):
                                best[n] = 0
                                continue
                            part = text[max(0, begin - budget):begin + len(item) + budget]
                            distance, _ = closest(item, part)
                            if distance <= budget:
                                best[n] = min(distance, best.get(n, budget))
                    rows += [row] * len(best)
                    ids += [known[n][0] for n in best]
                    edits += best.values()
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(1).take(pa.array(rows)), pa.array(ids, arrow_type), pa.array(edits, pa.int32())],
                        [key, item_key, "edits"])

        found = found.union(texts.mapInArrow(scan, schema))
    return found


def without_benchmark_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id") -> DataFrame:
    """Documents that hold no passage of an item; a document whose key is null always stays."""
    leaks = benchmark_passages(docs, items, key).select(F.col(key).alias("cv_key")).distinct()
    return docs.join(leaks, F.col(key) == F.col("cv_key"), "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, item_id and edits for every document that holds a passage of the benchmark table."""
    return benchmark_passages(spark.read.parquet(f"{root}/documents.parquet"),
                              spark.read.parquet(f"{root}/benchmark.parquet"))
