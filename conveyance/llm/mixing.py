"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents, in a shuffled but repeatable order, form one stream of
words that is cut into blocks of equal size.  Slots of the mix are points of the
van der Corput sequence: a point falls in the span that a source's share takes
of all cumulated shares, which spreads every source evenly over any stretch of
the mix.  A source's slots are ranked, and the slot of rank r takes the block
r of its stream, starting over when the stream ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conveyance.llm.numbering import bucket_bits, content_hash, running_totals, shuffled_bucket, tie_break
from conveyance.session import cut_lineage

BLOCK_WORDS = 1024
#: Slots that one row unfolds to at once, so that a large source is unfolded by many tasks.
_SPAN = 65_536


def count_words(text: Column) -> Column:
    """Words separated by ASCII whitespace; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, max_repeats: float = 2.0,
                   weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` has source and source_size, one row for each source.  Sources in
    order of their name (null last) weigh ``weights``, over and over.  They share
    ``share`` times all words by weight; a source stops at ``max_repeats`` times
    its size and the others take the rest by weight.  Adds source_no and target.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = (sizes.withColumn("source_no", F.row_number().over(named) - 1)
            .withColumn("weight", F.element_at(cycle, F.col("source_no") % len(weights) + 1))
            .withColumn("most", F.col("source_size") * max_repeats))
    # Sources that reach their limit first come first: the k-th is stopped if its limit is below
    # what it would get of the words left by those before it.
    full_first = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, everything = full_first.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rows = (rows.withColumn("left", F.sum("source_size").over(everything) * share
                            - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            .withColumn("left_weight", F.sum("weight").over(everything)
                        - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("level", F.greatest(F.col("left"), F.lit(0.0)) / F.col("left_weight"))
            .withColumn("open", F.col("most") > F.col("level") * F.col("weight")))
    level = F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), F.col("source_no"), F.col("level"))))
    rows = rows.withColumn("common", level.over(everything)["level"])
    target = F.when(F.col("common").isNull(), F.col("most")).otherwise(
        F.least(F.col("most"), F.col("common") * F.col("weight")))
    return rows.select("source_no", "source", "source_size", target.alias("target"))


def schedule(quotas: DataFrame, n_slots: int) -> DataFrame:
    """Slots of the mix: source_no, position (order in the mix) and rank among the source's slots.

    ``quotas`` has source_no and slots; ``n_slots`` is their sum.  With 2^b
    points, at least as many as slots, the i-th point is i with its b bits
    reversed.  Each of these numbers occurs once, so a source whose share spans
    s numbers gets exactly s slots.  Points beyond the last share give no slot.
    """
    bits = max(1, (max(1, n_slots) - 1).bit_length())
    shares = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    spans = (quotas.filter("slots > 0")
             .withColumn("first", F.coalesce(F.sum("slots").over(shares), F.lit(0)))
             .withColumn("span", F.explode(F.expr(f"sequence(0L, (slots - 1) div {_SPAN})")))
             .select("source_no", (F.col("first") + F.col("span") * _SPAN).alias("from"),
                     (F.col("first") + F.least(F.col("slots"), (F.col("span") + 1) * _SPAN) - 1).alias("to")))
    points = (spans.repartition("source_no", "from")
              .select("source_no", F.explode(F.sequence("from", "to")).alias("point")))
    backwards = F.reverse(F.lpad(F.bin("point"), bits, "0"))
    slots = points.select("source_no", F.conv(backwards, 2, 10).cast("long").alias("position"))
    stretch = F.shiftright("position", max(0, bits - bucket_bits(n_slots)))
    return running_totals(slots, {"rank": F.lit(1)}, stretch, [F.col("position")], by="source_no")


def mix_documents(docs: DataFrame, key: str = "doc_id", share: float = 1.5, max_repeats: float = 2.0,
                  block_words: int = BLOCK_WORDS, seed: int = 29) -> tuple[DataFrame, DataFrame]:
    """Mix documents by source; returns (documents, pieces).

    ``docs`` has the key, source and size (words).  The first result adds
    source_no, source_size, target and ordinal (place in the source's shuffled
    stream) to every row.  The second has a row for each stretch of a document
    that a slot takes: source_no, ordinal, position in the mix, pass (0, 1, ...
    as the stream repeats), first_word and words.  The last block is cut so that
    a source gives its target, rounded down.  Documents without words are in no
    piece; a null source is a source; repeated rows are documents of their own.
    """
    sources = cut_lineage(source_targets(
        docs.groupBy("source").agg(F.sum("size").alias("source_size")), share, max_repeats))
    whole, blocks = F.floor("target"), F.ceil(F.col("source_size") / block_words)
    # each pass ends with a block that may be short, so slots are counted by pass
    passes = F.coalesce(F.floor(F.try_divide(whole, F.col("source_size"))), F.lit(0))
    quotas = sources.select("source_no", (passes * blocks + F.ceil(
        (whole - passes * F.col("source_size")) / block_words)).alias("slots"))
    n_slots = quotas.agg(F.sum("slots")).first()[0] or 0
    n_docs = docs.count()
    keyed = (docs.withColumn("cv_hash", content_hash(docs, key, seed)).withColumnRenamed("source", "cv_source")
             .join(sources, F.col("cv_source").eqNullSafe(F.col("source"))).drop("cv_source"))
    placed = running_totals(keyed, {"start": F.col("size"), "ordinal": F.lit(1)},
                            shuffled_bucket(F.col("cv_hash"), bucket_bits(n_docs)),
                            [F.col("cv_hash"), F.col(key), tie_break(docs)], by="source_no")
    placed = cut_lineage(placed.drop("cv_hash"))
    block = (placed.filter("size > 0")
             .withColumn("block", F.explode(F.expr(
                 f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
             .withColumn("from", F.greatest("start", F.col("block") * block_words))
             .withColumn("to", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words))
             .select("source_no", "block", "ordinal", "source_size", whole.alias("whole"), "start", "from", "to"))
    slots = (schedule(quotas, n_slots).join(sources.select("source_no", blocks.alias("blocks")), "source_no")
             .select("source_no", "position", F.expr("rank % blocks").alias("block"),
                     F.expr("rank div blocks").alias("pass")))
    left = F.col("whole") - F.col("pass") * F.col("source_size") - F.col("from")
    pieces = (block.join(slots, ["source_no", "block"])
              .withColumn("words", F.least(F.col("to") - F.col("from"), left))
              .filter("words > 0")
              .select("source_no", "ordinal", "position", "pass", (F.col("from") - F.col("start")).alias("first_word"),
                      "words"))
    return placed, pieces


def mixed_documents(docs: DataFrame, key: str = "doc_id", **options: float) -> DataFrame:
    """``docs`` (with source and text) as the mix takes them, by whole documents.

    A document comes once for each pass over its source's stream that takes at
    least half of its words.  One without words is in no block and always comes once.
    All columns are kept, whatever their names.
    """
    packed = docs.select(F.col(key).alias("cv_key"), "source", count_words(F.col("text")).alias("size"),
                         F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("cv_row"))
    placed, pieces = mix_documents(packed, "cv_key", **options)
    passes = (pieces.groupBy("source_no", "ordinal", "pass").agg(F.sum("words").alias("words")))
    rows = placed.join(passes, ["source_no", "ordinal"], "left").filter("size = 0 or 2 * words >= size")
    return rows.select("cv_row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document.

    Columns: doc_id, size, source_size, target (of the document's source) and
    taken (words taken, repeats counted; 0 for a document without words).
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    placed, pieces = mix_documents(cut_lineage(docs))
    taken = pieces.groupBy("source_no", "ordinal").agg(F.sum("words").alias("taken"))
    return placed.join(taken, ["source_no", "ordinal"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
