"""Near-duplicates, repeated passages and benchmark items, by brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash

from graphloom.llm import decontaminate, repeated_text, simhash
from graphloom.llm.components import connected_components
from graphloom.session import session_setting

DOCS = "doc_id bigint, text string, hash string, fingerprint int, runs string"


def docs(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame(
        [(i, t, "h", 1, None) for i, t in texts], DOCS)


def prose(rng, words=120):
    return " ".join("".join(rng.choices("abcdefghié", k=rng.randint(1, 9)))
                    for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    base = [prose(rng) for _ in range(12)]
    passage = prose(rng, 30)
    out = [None, "", " \n ", "one", "one", "two words", base[0], base[0],
           base[0].replace(" ", "\n", 3), "ab" * 400, "x" + "ab" * 300,
           base[2].upper(), prose(rng, 9000)]
    out += [f"{b} {passage} {b[::-1]}" for b in base[3:8]]
    out += [passage[:60] + base[9], base[9] + passage[40:], passage[:49]]
    ids = list(range(-3, len(out) - 3))
    rng.shuffle(ids)
    return list(zip(ids, out))


def fingerprint(text):
    tokens = (text or "").encode().lower().split()
    runs = [b" ".join(tokens[i:i + 3]) for i in range(len(tokens) - 2)] or (
        [b" ".join(tokens)] if tokens else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64)
               if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in ids:
        for b in ids:
            if linked(a, b):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in ids}


def test_near_duplicates_match_all_pairs(spark, texts):
    rows = simhash.near_duplicates(docs(spark, texts)).collect()
    prints = {i: fingerprint(t) for i, t in texts}
    expected = components(list(prints), lambda a, b: (
        prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected


def test_grid_finds_every_near_pair(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    for value in list(prints):
        for bits in (1, 2, 3):
            for bit in rng.sample(range(64), bits):
                value ^= 1 << bit
            prints.add(value)
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    found = {(r["a"], r["b"]) for r in simhash.near_pairs(
        spark.createDataFrame(signed, "fingerprint bigint")).collect()}
    expected = {(a, b) for (a,) in signed for (b,) in signed
                if a < b and ((a ^ b) % 2**64).bit_count() <= 2}
    assert found == expected and len(found) > 60


def test_grid_is_not_broadcast_whatever_its_table_seems_to_weigh(spark, tmp_path):
    path = str(tmp_path / "fingerprints")
    spark.range(1000).withColumnRenamed("id", "fingerprint").write.parquet(path)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10MB"):
        pairs = simhash.near_pairs(spark.read.parquet(path))
        plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_long_chains_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (5, 5),
                                               (None, 3), (70, 70)]
    top = 2**63 - 1
    links += [(top, top - 1), (-top, 1 - top)]
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(41)} | {
        80: 80, 90: 80, top: top - 1, top - 1: top - 1, -top: -top, 1 - top: -top}


def cut_by_hand(texts, width=50):
    seen, out = set(), {}
    for doc, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        own = {data[p:p + width] for p in range(len(data) - width + 1)}
        for p in range(len(data) - width + 1):
            if data[p:p + width] in seen:
                gone[p:p + width] = b"\1" * width
        seen |= own
        spans = bytes(gone).split(b"\0")
        out[doc] = (len(data), sum(gone), sum(1 for s in spans if s),
                    hashlib.sha256(bytes(c for c, g in zip(data, gone)
                                         if not g)).hexdigest())
    return out


def test_repeated_strings_are_cut_as_by_hand(spark, texts):
    rows = repeated_text.cut_summary(repeated_text.remove_repeats(
        docs(spark, texts))).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == cut_by_hand(texts)


def test_passages_that_a_document_repeats_are_cut_each_time(spark):
    rng = random.Random(17)
    part = lambda size: "".join(rng.choices("abcdefghijklmnop ", k=size))
    for size in (50, 60, 90):
        p, c, d = part(size), part(70), part(70)
        repeating = [(1, part(80) + p + part(80)),
                     (2, c + p + d + part(60) + c + p + d),
                     (3, d + part(55) + c + p), (4, p + d + p + d)]
        repeating += repeating[1:2]
        rows = repeated_text.cut_summary(repeated_text.remove_repeats(
            docs(spark, repeating))).collect()
        assert len(rows) == len(repeating)
        assert {r[0]: tuple(r[1:]) for r in rows} == cut_by_hand(
            dict(repeating).items())


def test_crowded_anchors_change_the_shards_but_not_the_result(
        spark, monkeypatch):
    rng = random.Random(11)
    passage = prose(rng, 25)
    quoting = [(i, f"{prose(rng, 8)} {passage} {prose(rng, 8)}")
               for i in range(400)]
    source = docs(spark, quoting).repartition(4)
    monkeypatch.setattr(repeated_text, "_SAMPLE", 1.0)
    anchors = repeated_text._crowded_anchors(
        source.select("doc_id", "text"), 50, 64)
    assert 1 <= len(anchors) <= 8
    monkeypatch.setattr(repeated_text, "_crowded_anchors",
                        lambda *_: anchors)
    rows = repeated_text.cut_summary(
        repeated_text.remove_repeats(source)).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == cut_by_hand(quoting)


def test_copies_leave_one_row_per_block_for_the_shuffle(spark):
    text = prose(random.Random(13))
    same = docs(spark, [(i, text) for i in range(300)]).select(
        "doc_id", "text").coalesce(1)
    runs = same.mapInArrow(repeated_text._read_runs(50), repeated_text._RUNS)
    assert [r[0] for r in runs.where("NOT repeated").select("doc_id")
            .distinct().collect()] == [0]
    assert runs.where("repeated").count() == 299


def test_runs_are_shuffled_in_few_rows_and_come_out_unchanged(spark):
    rng = random.Random(17)
    source = docs(spark, [(i * 7 - 50, prose(rng)) for i in range(200)]).select(
        "doc_id", "text").coalesce(1)
    read = repeated_text._read_runs(50)
    runs = source.mapInArrow(read, repeated_text._RUNS)
    packed = source.mapInArrow(
        repeated_text._deal_runs(read, 8),
        "shard int, repeated boolean, runs binary").collect()
    assert len(packed) <= 16
    places = [place for row in packed for place in zip(*(
        column.tolist() for column in repeated_text._unpack(
            np.frombuffer(row["runs"], np.uint8))[2:]))]
    assert sorted(places) == sorted(
        tuple(r) for r in runs.select("doc_id", "start", "windows").collect())


def test_cut_documents_keep_columns_and_whole_characters(spark):
    passage = "é" * 10 + "a passage that two documents have in common, " * 2
    source = docs(spark, [(1, "first " + passage), (2, passage),
                          (3, "ê" + passage + "own end"), (4, None), (None, passage)])
    out = repeated_text.without_repeats(source)
    assert out.schema == source.schema
    kept = {r["doc_id"]: r["text"] for r in out.collect()}
    assert set(kept) == {None, 1, 3, 4}
    assert kept[1] == "first " + passage and kept[None] == passage
    assert kept[3].endswith("own end") and len(kept[3]) < 15


def test_items_are_found_in_long_documents_only_when_contained(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, n)) for i, n in enumerate((3, 5, 12, 40, 200))]
    items += [(5, None), (6, " "), (7, items[2][1])]
    long = prose(rng, 5000)
    broken = items[3][1].split()
    broken[10] = broken[25] = "changed"
    rows = [(0, long), (1, long + " " + items[2][1].upper() + "\n" + long),
            (2, items[4][1]), (3, " ".join(broken)), (4, None), (5, ""),
            (6, items[0][1] + " tail"), (7, items[1][1]), (7, items[1][1])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")

    def shingles(text, size):
        words = (text or "").lower().split()
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}

    expected = []
    for doc, text in rows:
        for item, wanted in items:
            size = min(5, len((wanted or "").split()))
            need = shingles(wanted, size) if size else set()
            shared = len(need & shingles(text, size)) if size else 0
            if need and shared >= 0.8 * len(need):
                expected.append((doc, item, shared, len(need)))
    source = docs(spark, rows)
    for block_chars in (16_000_000, 300):
        found = decontaminate.contained_items(source, benchmark,
                                              block_chars=block_chars)
        assert sorted(map(tuple, found.collect())) == sorted(expected)
    left = decontaminate.without_contaminated(source, benchmark)
    assert left.columns == source.columns
    assert {r["doc_id"] for r in left.collect()} == {
        d for d, _ in rows} - {e[0] for e in expected}


def test_empty_tables(spark):
    none = docs(spark, [])
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert simhash.near_duplicates(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
    assert repeated_text.without_repeats(none).count() == 0
    assert decontaminate.contained_items(none, benchmark).count() == 0
