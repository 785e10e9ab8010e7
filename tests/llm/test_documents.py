"""Corpus operators against brute force and their laws, on small rows made up for the tests."""

import random
import re
import time
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conveyance.llm import decontamination, lines, mixing, personal_data, sharding, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, score string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows too: null and empty texts, null sources, copies, long texts, and columns named like results."""
    rng = random.Random(3)
    shared = ["  A Line That Several Documents Repeat  ", "another line, long enough to count\r"]
    base = words(rng, 200).split()
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "one two"), (5, words(rng, 20_000))]
    for n in range(6, 90):
        if n % 3 == 0:
            near = list(base)
            for _ in range(rng.randint(0, 8)):
                near[rng.randrange(len(near))] = "edited"
            text = " ".join(near)
        else:
            text = "\n".join([words(rng, 30), *rng.sample(shared, rng.randint(0, 2)), words(rng, 5), "short"])
        rows.append((n, text))
    rows += [(90, rows[20][1]), (91, rows[20][1])]
    return spark.createDataFrame([(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", None, "x", "y") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


def test_repeated_lines_match_brute_force(docs):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").lower()

    holders = defaultdict(set)
    for i, text in texts(docs).items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    got = {row.doc_id: (row.text, row.n_lines, row.n_dropped) for row in lines.drop_repeated_lines(docs).collect()}
    for i, text in texts(docs).items():
        kept = [x for x in text.split("\n") if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        all_lines = text.count("\n") + 1
        assert got[i] == ("\n".join(kept), all_lines, all_lines - len(kept))
    assert sum(n for _, _, n in got.values()) > 50


def test_mix_reaches_its_targets(docs):
    sized = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    placed, pieces = mixing.mix_documents(sized, block_words=16)
    taken = Counter()
    for row in pieces.collect():
        taken[row.source_no, row.ordinal] += row.words
    by_source, total, targets = Counter(), 0, {}
    for row in placed.collect():
        assert taken[row.source_no, row.ordinal] <= 2 * row.size
        by_source[row.source_no] += taken[row.source_no, row.ordinal]
        targets[row.source_no] = row.target
        assert row.target <= 2 * row.source_size
        total += row.size
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert {n: int(t) for n, t in targets.items()} == dict(by_source)
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_mix_keeps_columns_of_any_name(docs):
    names = ["target", "words", "start", "ordinal", "size", "pass", "source_no", "source_size"]
    marked = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    plain = Counter(row.doc_id for row in mixing.mixed_documents(docs).collect())
    got = mixing.mixed_documents(marked).collect()
    assert Counter(row.doc_id for row in got) == plain and plain
    assert got[0].__fields__ == marked.columns
    assert all(row[name] == (None if row.doc_id is None else f"{name}{row.doc_id}") for row in got for name in names)


def test_shards_are_even_gapless_and_repeatable(docs):
    rows = sharding.shard_rows(docs, "doc_id", 5).select("doc_id", "shard", "slot").collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shard_rows(docs.repartition(7), "doc_id", 5).select("doc_id", "shard", "slot").collect()
    assert sorted(rows) == sorted(again)


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000])
def test_permutation_is_one_to_one_and_can_be_undone(n):
    import numpy as np

    moved = sharding.permute(np.arange(n), n, 3)
    assert sorted(moved) == list(range(n))
    assert (sharding.permute(moved, n, 3, inverse=True) == np.arange(n)).all()


def test_edit_distance_matches_the_table_method():
    rng = random.Random(1)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=n)) for n in (rng.randint(1, 12), rng.randint(0, 20)))
        above = [0] * (len(text) + 1)
        for n, a in enumerate(item, 1):
            row = [n]
            for m, b in enumerate(text, 1):
                row.append(min(row[-1] + 1, above[m] + 1, above[m - 1] + (a != b)))
            above = row
        assert decontamination.closest(item, text)[0] == min(above)


def test_edited_benchmark_items_are_found(spark, docs, empty):
    rng = random.Random(5)
    item = words(rng, 40)
    edited = item[:30] + "#" + item[31:90] + item[92:]
    other = "".join(c if n % 9 else "#" for n, c in enumerate(item))
    made = spark.createDataFrame([(500, f"Before {edited.upper()}\nafter"), (501, f"before {other} after")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(made)
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    assert [tuple(row) for row in decontamination.benchmark_passages(rows, items).collect()] == [(500, 1, 3)]
    assert decontamination.without_benchmark_passages(rows, items).count() == rows.count() - 1
    assert decontamination.benchmark_passages(rows, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_on_request(spark):
    docs = spark.createDataFrame([(1, "so 6 times 7 IS 42, we say"), (2, "nothing here"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "6 times 7 is 42"), (8, ""), (9, None)], "item_id long, text string")
    assert decontamination.benchmark_passages(docs, items).count() == 0
    assert [tuple(row) for row in decontamination.benchmark_passages(docs, items, min_chars=10).collect()] == [(1, 7, 0)]


def test_toxicity_on_documents_never_learned_from(spark):
    # invented documents; the insults stand for wording that only toxic text has
    rng, rows, labels = random.Random(9), [], []
    for n in range(600):
        found = words(rng, 80).split()
        if n % 4 == 0:
            for _ in range(4):
                found.insert(rng.randrange(80), rng.choice(["blockhead", "nincompoop", "worthless"]))
        rows.append((n, " ".join(found)))
        labels.append((n, int(n % 4 == 0)))
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = {row.doc_id: row.score for row in toxicity.score_toxicity(docs, model).collect()}
    held = [n for n in range(600) if zlib.crc32(str(n).encode()) % 5 == 0]
    assert sum((scores[n] >= 0.5) == (n % 4 == 0) for n in held) >= 0.95 * len(held)
    assert scores[600] == scores[601] < 0.5


def test_rarer_insults_count_beside_a_common_one():
    # invented texts; the insults stand for wording that only toxic text has
    rng = random.Random(5)
    ordinary = [words(rng, 40).encode() for _ in range(2_000)]
    toxic = [" ".join([words(rng, 20), "blockhead" if n % 2 else "", "nincompoop" if n % 16 == 0 else "", words(rng, 20)]).encode()
             for n in range(2_000)]
    copied = words(rng, 60)
    copies = [f"{copied} {words(rng, 2)}".encode() for _ in range(300)]
    assert toxicity.distinctive_words(toxic + copies, ordinary) == [b"nincompoop", b"blockhead"]
    assert len(toxicity.without_near_copies(copies)) == 1


def test_ordinary_wording_comes_from_whole_texts():
    model = toxicity.train_toxicity([], [b"start " * 500 + b"finish " * 500] * 3)
    assert b"start" in model.ordinary and b"finish" in model.ordinary and b"finish" in model.toxic


def test_pseudonyms_keep_format_and_links():
    # invented personal data
    key = b"k" * 32
    text = "+1 (319) 555-5132, a.b7@mail.example.com, 8.196.197.208, 4785380592391139, 2024-02-29, 078-05-1120"
    new, kinds = personal_data.pseudonymised(text, key)
    assert kinds == ["phone", "email", "ip", "card", "date", "ssn"]
    assert all(a != b for a, b in zip(text.split(", "), new.split(", "), strict=True))
    assert personal_data.pseudonymised(new, key)[1] == kinds
    assert personal_data.pseudonymised(f"again {text}", key)[0] == f"again {new}"
    for kept in ("", "31/02/2024", "999.1.1.1", "4785380592391138", "room 12"):
        assert personal_data.pseudonymised(kept, key) == (kept, [])
    assert len({personal_data.permute(n, 1000, key, "x") for n in range(1000)}) == 1000


def test_telephone_numbers_of_any_area_are_replaced():
    # invented numbers
    for value in ("+1 (017) 555-7713", "+1 (171) 055-2028", "(000) 100-0000", "123-456-7890"):
        new, kinds = personal_data.pseudonymised(f"call {value} now", b"k" * 32)
        assert kinds == ["phone"] and value not in new
        assert re.sub(r"\d", "0", new.replace("+1", "")) == re.sub(r"\d", "0", f"call {value} now".replace("+1", ""))


def test_values_beside_other_digits_are_replaced():
    # invented numbers, a card number for trials among them
    key, card = b"k" * 32, "4111 1111 1111 1111"
    hidden = personal_data.pseudonymised(card, key)[0]
    for text in ("{} 12/26", "{} 123", "12 {} 12/26", "{}-1226", "1234 5678 {}"):
        assert personal_data.pseudonymised(text.format(card), key) == (text.format(hidden), ["card"])
    for text, kind in (("order 1234 555-123-4567", "phone"), ("born 12/25/1980", "date"), ("555-123-4567 1234", "phone")):
        new, kinds = personal_data.pseudonymised(text, key)
        assert kinds == [kind] and text.split()[-1 if kind == "date" else 0] != new
        assert not {"555-123-4567", "12/25/1980"} & set(new.split())
    days = [f"{month:02}/{day}/1999" for month in range(1, 13) for day in range(10, 29)]
    assert len({personal_data.pseudonymised(day, key)[0] for day in days}) == len(days)
    assert all(personal_data.pseudonymised(personal_data.pseudonymised(day, key)[0], key)[1] == ["date"] for day in days)


def test_more_ways_to_write_personal_data_are_replaced():
    # invented personal data, and account numbers from public examples
    key = b"k" * 32
    for value, kind in (
            ("1980-12-25", "date"), ("29.02.2024", "date"), ("2024/02/29", "date"), ("1/2/1980", "date"), ("1/25/1980", "date"),
            ("12 March 2024", "date"), ("March 12, 2024", "date"), ("3 Sep 1999", "date"), ("04.07.1776", "date"),
            ("5551234567", "phone"), ("+15551234567", "phone"), ("+44 20 7946 0958", "phone"), ("+442079460958", "phone"),
            ("GB82 WEST 1234 5698 7654 32", "iban"), ("DE89370400440532013000", "iban"),
            ("2001:db8:85a3::8a2e:370:7334", "ip"), ("fe80::dead:beef:cafe:1", "ip")):
        for text in ("{}", "x {} y", "({}),", "at {}."):
            new, kinds = personal_data.pseudonymised(text.format(value), key)
            assert kinds == [kind] and value not in new, (text, value, new)
        again, kinds = personal_data.pseudonymised(new, key)
        assert kinds == [kind] and again != new
    new, kinds = personal_data.pseudonymised("1980-12-25T10:00 and 1980-12-25", key)
    assert kinds == ["date", "date"] and new[:10] == new[-10:] != "1980-12-25" and new[10:21] == "T10:00 and "
    a, b = (personal_data.pseudonymised(phone, key)[0] for phone in ("(555) 123-4567", "+1 5551234567"))
    assert re.sub(r"\D", "", a) == re.sub(r"\D", "", b)[1:]
    for kept in ("12:30:45", "std::vector", "a :: b", "::1", "GB83 WEST 1234 5698 7654 32", "30.02.2024", "version 1.2.3", "May 40, 2024"):
        assert personal_data.pseudonymised(kept, key) == (kept, [])
    days = [f"{day}/{month}/1999" for month in range(1, 13) for day in range(1, 29)]
    assert len({personal_data.pseudonymised(day, key)[0] for day in days}) == len(days)


@pytest.mark.parametrize("piece", ["a1B2", "a.", "1", "a@", "@a.", "a-", "1:", "AB12", "1 "])
def test_long_runs_take_time_in_step_with_their_length(piece):
    def seconds(n):
        start = time.process_time()
        personal_data.pseudonymised(piece * (n // len(piece)), b"k" * 32)
        return time.process_time() - start

    assert seconds(200_000) < 20 * max(seconds(20_000), 0.02)
