"""Tokens, resampling and clustering against plain versions, on small tables made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

from conveyance.llm import clustering, resampling, tokens

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def ranks():
    return tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Odd rows too: null, empty and very long texts, repeated rows, and a column named like a result."""
    rng = random.Random(4)

    def words(n):
        return " ".join("".join(rng.choices("abcdeé 'Ж7\n.", k=rng.randint(1, 9))) for _ in range(n))

    texts = [None, "", " \n\t ", "one", "It's the Year 2024's  END  \n", "a" * 5_000, words(20_000), "<|endoftext|>", " \x1c\x85x",
             *[words(rng.randint(1, 60)) for _ in range(120)], *["the same twenty words " * 8] * 2]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(n, text, n) for n, text in enumerate(texts)] + [(5, texts[5], 5)]
    spark.createDataFrame(rows, "doc_id long, text string, score long").write.parquet(f"{folder}/documents.parquet")
    items = [(1, words(30)), (2, None), (3, words(50))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_merges_give_the_ids_of_the_tokenizer_library(ranks, library):
    rng, codec = random.Random(2), tokens.BytePairCodec(ranks)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 90)))
             for alphabet in ("ab", "abcdefgh etaoin", "0123456789 -", "\x00\x1c \u3000\n\t", "漢字かな交じり", "жизнь эта", "é́ß\U0001F600")
             for _ in range(150)]
    texts += ["".join(rng.choices("acgt", k=30_000)), " " * 300, ""]
    assert [ids.tolist() for ids in codec.encode(texts)] == [library.encode_ordinary(text) for text in texts]
    pieces = ["".join(rng.choices("etaoin", k=rng.randint(2, 30))).encode() for _ in range(500)]
    pieces = [piece for piece in pieces if piece not in ranks]
    assert tokens.merge_together(pieces, codec._pairs) == [tokens.merge_pairs(piece, ranks) for piece in pieces]


def test_characters_newer_than_the_vocabulary_are_signs(ranks, library):
    texts = ["ab\u0558 c", " \U0003D000!x", "1\U00011DE0 2", "ab\u0559"]
    codec = tokens.BytePairCodec(ranks)
    assert [ids.tolist() for ids in codec.encode(texts)] == [library.encode_ordinary(text) for text in texts]


def test_document_tokens_are_those_of_the_library_and_decode_exactly(spark, root, library):
    want = Counter()
    for row in spark.read.parquet(f"{root}/documents.parquet").collect():
        ids = library.encode_ordinary(row.text or "")
        want[row.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
             hashlib.sha256((row.text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, tokens.document_tokens(spark, root).collect())) == want


def test_decoding_keeps_other_columns(spark, ranks):
    docs = spark.createDataFrame([(None, "one two", 3)], "ids string, text string, decoded long")
    encoded = tokens.encode_texts(docs, ranks, key="text").withColumnRenamed("text", "decoded")
    assert [tuple(row) for row in tokens.decode_ids(encoded, ranks).drop("ids").collect()] == [(2, b"one two")]


def plain_resample(docs, items):
    """Ranks by sorting, after the definition."""
    def found(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def counts(texts):
        return Counter(zlib.crc32(word.encode()) % 10_000 for text in texts for word in found(text))

    s, t = counts(text for _, text in docs), counts(items)
    n_s, n_t = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, text in docs:
        words = found(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (n_s + 10_000) / ((s[b] + 1) * (n_t + 10_000))))
                 for b in (zlib.crc32(word.encode()) % 10_000 for word in words)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((row for row in rows if row[1] >= 20), key=lambda row: (-row[3], row[0]))
    drawn = able[:10 * len(able) // 100]
    return Counter((*row, drawn.index(row) + 1 if row in drawn else None) for row in rows)


def test_resampling_matches_its_definition(spark, root):
    docs = [(row.doc_id, row.text) for row in spark.read.parquet(f"{root}/documents.parquet").collect()]
    items = [row.text for row in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    want = plain_resample(docs, items)
    got = resampling.benchmark_like_documents(spark, root)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == want
    assert sum(rank is not None for *_, rank in want) > 5


def test_runs_of_words_are_hashed_as_joined_text():
    buckets, n_words = resampling.feature_buckets("A b-c".encode(), 3)
    assert n_words == 3
    assert buckets.tolist() == [zlib.crc32(run) % 10_000 for run in (b"a", b"b", b"c", b"a b", b"b c", b"a b c")]


def test_radix_sort_orders_by_all_digits_and_keeps_ties(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_BITS", 4)
    rng = random.Random(6)
    values = [(rng.choice([-5, 0, 7, 1 << 40, -(1 << 63), (1 << 63) - 1]), rng.randint(-3, 3), n) for n in range(300)]
    rows = resampling.cut_lineage(spark.createDataFrame(values, "a long, b long, n long").coalesce(1))
    got = resampling.radix_sorted(rows, ["a", "b"]).orderBy("position").collect()
    assert [row.position for row in got] == list(range(300))
    assert [(row.a, row.b, row.n) for row in got] == sorted(values)


def plain_clusters(rows):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda row: hashlib.sha256(f"3:{row[0]}".encode()).hexdigest())[:8]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(10):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n], strict=True)] if n in groups else c
                     for n, c in enumerate(centroids)]
    final, inertia = [(i, *nearest(v)[::-1]) for i, v in kept], Counter()
    for _, cluster, distance in final:
        inertia[cluster] += distance
    return sorted((i, n, d, inertia[n], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
                  for i, n, d in final)


@pytest.mark.parametrize("n_rows", [0, 5, 260])
def test_clusters_match_plain_k_means(spark, tmp_path, n_rows):
    rng = random.Random(8)
    middles = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [(n, [x + rng.gauss(0, 0.3) for x in rng.choice(middles)]) for n in range(n_rows)]
    rows += [(n + 1_000, rows[0][1]) for n in range(min(n_rows, 20))]
    odd = [(2_000, None), (2_001, []), (2_002, [1.0] * 63), (2_003, [None] + [1.0] * 63), (2_004, [math.nan] * 64), (2_005, [math.inf] * 64)]
    path = str(tmp_path)
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").write.parquet(f"{path}/embeddings.parquet")
    got = clustering.embedding_clusters(spark, path)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows)


def test_bounds_never_rule_out_the_nearest_and_spare_comparisons():
    rng = np.random.default_rng(1)
    middles = rng.integers(-1_000, 1_000, (20, 16))
    vectors = middles[rng.integers(0, 20, 3_000)] + rng.integers(-60, 60, (3_000, 16))
    space = clustering.SimplexProjection(np.vstack([middles[:6], middles[:1], middles[6:9]]))
    assert len(space.pivots) == 9
    possible = clustering.possible_centroids(space.apexes(vectors), space.apexes(middles))
    exact = np.stack([clustering.squared_distances(vectors, c) for c in middles], axis=1)
    assert possible[np.arange(3_000), exact.argmin(axis=1)].all()
    assert possible.mean() < 0.5


def test_empty_tables_give_empty_results(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokens.decode_ids(tokens.encode_texts(docs, ranks), ranks).count() == 0
    assert resampling.resample(docs, docs).count() == 0
