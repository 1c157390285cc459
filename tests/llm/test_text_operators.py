"""Packing, chat windows, archive, URL filter, rules and classifiers.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
import random
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphloom.llm import (
    archive, chat, line_rules, packing, quality, tokens, toxicity,
    url_reputation)
from graphloom.llm.queries import vocabulary

ODD_TEXTS = [None, "", " ", "   a", "a  b", "a   b \n c", "it's  \t ok ", "é ñ 漢字",
             "\n\n x", "tail  ", "<|endoftext|> [INST]", "word " * 3000]


def test_chunked_encoding_equals_the_tokenizer():
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"],
                                             "byte_bpe_50k.json"))
    encoder = tokens.Encoder(vocabulary())
    rng = random.Random(1)
    texts = [t or "" for t in ODD_TEXTS] + [
        "".join(rng.choices("ab .\n\t é'1", k=40)) for _ in range(500)]
    texts += ["".join(rng.choices(["a", " ", "\n", "<|endoftext|>", "<|", "é"],
                                  k=12)) for _ in range(500)]
    for text in texts:
        assert tokens.as_ids(encoder.encode(text)).tolist() == whole.encode(
            text, add_special_tokens=False).ids, repr(text)


def test_packed_sequences_hold_every_token_once(spark):
    docs = spark.createDataFrame(
        list(enumerate(ODD_TEXTS * 3)), "doc_id bigint, text string")
    packed = packing.pack_documents(docs, vocabulary(), 64, with_ids=True)
    rows = packed.orderBy("sequence_id", "offset").collect()
    end = Counter()
    for r in rows:
        assert r["offset"] == end[r["sequence_id"]]
        end[r["sequence_id"]] += r["length"]
        assert zlib.crc32(r["ids"]) == r["ids_crc32"]
        assert len(r["ids"]) == 4 * r["length"]
    assert max(end.values()) <= 64 and set(end) == set(range(len(end)))
    encoder = tokens.Encoder(vocabulary())
    texts = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] * 4 == len(texts.get(r["doc_id"], b""))
        texts[r["doc_id"]] = texts.get(r["doc_id"], b"") + bytes(r["ids"])
    assert texts == {i: encoder.encode(t or "") + (2).to_bytes(4, "little")
                     for i, t in enumerate(ODD_TEXTS * 3)}
    whole = packing.sequences(packed)
    assert {r["sequence_id"]: len(r["ids"]) // 4 for r in whole.collect()
            } == dict(end)
    assert packing.pack_documents(docs.limit(0), vocabulary()).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_plan_is_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 100) for _ in range(400)]
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else 100) - length)
    moves = packing.plan_moves(Counter(lengths), 100)
    used = {m.first_sequence + i for m in moves for i in range(
        (m.end_rank - m.first_rank) // m.per_sequence)}
    assert used == set(range(len(gaps)))


def test_chat_windows_round_trip_within_the_budget(spark):
    rng = random.Random(2)
    control = "</s>[INST] ok [/INST] <|end|>\n<|turn|>x\\l\\e <<SYS>>"
    rows = [(1, 0, "system", "Be brief."), (3, None, None, None),
            (3, 1, "assistant", control), (3, 1, "assistant", control),
            (4, 0, "us\ner", control), (5, 0, "user", "x" * 5000)]
    for turn in range(1, 60):
        rows.append((1, turn, ("assistant", "user")[turn % 2],
                     control * rng.randint(0, 4)))
    talks = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string")
    windows = chat.chat_windows(talks, 200, 2, 60)
    back = {r["conv_id"]: r for r in chat.read_windows(windows).collect()}
    for conv in (1, 3, 4, 5):
        own = sorted((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
                     for r in rows if r[0] == conv)
        assert [tuple(t) for t in back[conv]["turns"]] == [r[2:] for r in own]
        assert back[conv]["loss_text"] == "".join(
            r[3] for r in own if r[2] == "assistant")
    long = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(long) > 5
    for w in long:
        assert w["formatted"].startswith("<|turn|>system\nBe brief.")
        assert w["formatted"].count("<|turn|>") == w["n_turns"]
        assert w["context_turns"] <= 3
    # A vocabulary makes one token per byte at most.
    from tokenizers import Tokenizer
    vocabulary_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = Tokenizer.from_file(vocabulary_file).encode
    for w in windows.collect():
        if w["n_turns"] - w["context_turns"] >= 2:
            assert len(encode(w["formatted"], add_special_tokens=False).ids) <= 200
    assert chat.chat_windows(talks.limit(0)).count() == 0


def test_archive_stores_payloads_once_and_restores_records(spark):
    big, small = "<p>é</p>" * 30, "<p>x</p>"
    rows = [(5, "http://a/", big), (2, "http://b/\r\nX: y", big), (9, None, big),
            (1, "u", small), (3, "u", small), (4, "u", None), (6, "u", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = tempfile.mkdtemp(prefix="archive-") + "/a"
    archive.write_archive(pages, folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    got = {r["page_id"]: r for r in archive.read_archive(spark, folder)
           .collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        2: ("response", None), 5: ("revisit", 2), 9: ("revisit", 2),
        **{i: ("response", None) for i in (1, 3, 4, 6)}}
    records = {r["page_id"]: bytes(r["record"]) for r in archive.record_bytes(
        archive.read_archive(spark, folder)).collect()}
    for page, _, html in rows:
        body = (html or "").encode()
        head, rest = records[page].split(b"\r\n\r\n", 1)
        assert head.startswith(b"WARC/1.1\r\nWARC-Type: ")
        assert rest == body + b"\r\n\r\n"
        assert f"\r\nContent-Length: {len(body)}".encode() in head
        assert b"\r\nWARC-Date: 2" in head
        assert (b"\r\nWARC-Profile: " in head) == (page in (5, 9))
    assert b"\r\nX: y" not in records[2]


def test_damaged_payloads_fail_the_read(spark):
    folder = tempfile.mkdtemp(prefix="archive-") + "/a"
    archive.write_archive(spark.createDataFrame(
        [(1, "u", "text")], "page_id bigint, url string, html string"), folder)
    spark.read.parquet(f"{folder}/payloads").withColumn(
        "payload", F.lit("other").cast("binary")).write.parquet(
        f"{folder}-2/payloads")
    spark.read.parquet(f"{folder}/records").write.parquet(f"{folder}-2/records")
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_archive(spark, f"{folder}-2").collect()


def test_urls_follow_rules_then_reputation(spark):
    urls = ["HTTP://A.Example.ORG/es/x?q#f", "http://example.org/en/12",
            "http://example.org", "http://x.com/fr/", "http://bad.net/p",
            "http://new.net/p", "no scheme", None, "http://notexample.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)),
                                  "page_id bigint, url string")
    seen = [("bad.net", False)] * 60 + [("fine.net", True)] * 60 + [
        ("x.co.uk", None), (None, True)]
    outcomes = spark.createDataFrame(seen, "host string, good boolean")
    got = {r[0]: tuple(r[1:]) for r in url_reputation.judge_urls(
        pages, outcomes).collect()}
    assert got == {
        0: ("a.example.org", "/es/x", "example.org/es/", "block"),
        1: ("example.org", "/en/12", "example.org/en/1", "block"),
        2: ("example.org", "", None, "allow"),
        3: ("x.com", "/fr/", "com/fr/", "allow"),
        4: ("bad.net", "/p", None, "block"), 5: ("new.net", "/p", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("notexample.org", "/es/", "org/", "allow")}
    assert url_reputation.judge_urls(pages, outcomes.limit(0)).where(
        "rule IS NULL AND verdict = 'block'").count() == 0


def test_boilerplate_lines_deplete_documents(spark):
    rng = random.Random(4)
    own = lambda n: " ".join(str(rng.random()) for _ in range(n))
    menu = "Menu  " + own(27)
    rows = [(i, f"{menu}\n{own(60)}", "a") for i in range(30)]
    rows += [(30, f"{menu.lower()}\n{own(5)}", "a"), (31, menu, "b"),
             (32, None, None), (33, "few words", "a")]
    copy = own(40)
    rows += [(i, copy, "a") for i in range(40, 90)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r["doc_id"]: r for r in line_rules.judge_documents(docs).collect()}
    assert all(got[i]["kept"] and got[i]["own_words"] == 60 for i in range(30))
    assert not got[30]["kept"] and got[30]["own_words"] == 5
    assert not got[32]["kept"] and got[32]["n_words"] == 0
    assert got[33]["base_failed"]
    assert all(got[i]["kept"] for i in range(40, 90))
    assert line_rules.judge_documents(docs.limit(0)).count() == 0


def test_repeated_rows_lose_their_boilerplate_once(spark):
    rng = random.Random(9)
    own = lambda n: " ".join(str(rng.random()) for _ in range(n))
    menu = own(30)
    rows = [(i, f"{menu}\n{own(70)}", "a") for i in range(30)]
    rows += [rows[0], rows[0], (1, own(50), "a"), (2, f"{menu}\n{own(40)}", "b")]
    got = line_rules.judge_documents(spark.createDataFrame(
        rows, "doc_id bigint, text string, source string")).collect()
    assert all(r["kept"] for r in got)
    assert sorted((r["doc_id"], r["n_words"], r["own_words"]) for r in got
                  ) == sorted([(i, 100, 70) for i in [0, 0, *range(30)]]
                              + [(1, 50, 50), (2, 70, 70)])


def test_boilerplate_limit_counts_the_texts_of_a_host_exactly(spark):
    # Forty hosts; a line in 30 texts is over 1 % of 2,999 but not of 3,000.
    measured = spark.range(40 * 3000).selectExpr(
        "cast(id % 40 AS string) AS host", "xxhash64(id) AS content",
        "id div 40 AS n").where("n < 2999 OR cast(host AS int) % 2 = 0").selectExpr(
        "host", "content", "IF(n < 30, array(named_struct('hash', 1L, 'words', 5)),"
        " array()) AS lines")
    found = line_rules.boilerplate_lines(measured.unionByName(measured))
    assert sorted(int(r["host"]) for r in found.collect()) == list(
        range(1, 40, 2))


@pytest.fixture(scope="module")
def labelled(spark):
    """Half shouted or symbol-ridden texts, and a third with made-up insults."""
    rng = random.Random(6)
    rows = []
    for i in range(900):
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(40)]
        toxic, good = i % 3 == 0, i % 2 == 0
        if toxic:
            words[7] = "zugol" + rng.choice(["", "en", "ist"])
        if not good:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), "en", "s", int(good), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, "
                                  "lang string, source string, quality int, "
                                  "toxic int")
    odd = spark.createDataFrame([(1000, None, None, None), (1001, "", "en", "s")],
                                "doc_id bigint, text string, lang string, "
                                "source string")
    return (table.select(*odd.columns).unionByName(odd),
            table.select("doc_id", "quality", "toxic"))


def test_classifiers_generalise_to_held_out_documents(labelled):
    docs, labels = labelled
    held = toxicity.held_out(F.col("doc_id"))
    train, test = labels.where(~held), labels.where(held)
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, train))
    assert scores.count() == docs.count()
    wrong = scores.join(test, "doc_id").where("(score >= 0.5) != (toxic = 1)")
    assert wrong.count() <= 0.03 * test.count()
    model = quality.fit_quality(docs, train)
    scored = quality.score_quality(docs, model).withColumnRenamed("quality", "p")
    assert scored.where("p BETWEEN 0 AND 1").count() == docs.count()
    wrong = scored.join(test, "doc_id").where("(p >= 0.5) != (quality = 1)")
    assert wrong.count() <= 0.03 * test.count()
    kept = quality.keep_good(docs, model)
    assert kept.schema == docs.schema
    assert kept.count() == scored.where("p >= 0.5").count()


def test_quality_does_not_depend_on_the_layout_of_the_tables(labelled):
    docs, labels = labelled
    scores = []
    for texts, known in ((docs, labels),
                         (docs.repartition(13, "text"), labels.repartition(3))):
        model = quality.fit_quality(texts, known)
        scores.append(sorted(map(tuple, quality.score_quality(
            texts, model).collect()), key=str))
    assert scores[0] == scores[1]


def test_every_unlabelled_document_can_teach(labelled):
    docs, labels = labelled
    few = quality.fit_quality(docs, labels, max_rows=50)
    assert quality.score_quality(docs, few).where(
        "quality IS NULL").count() == 0
    none = quality.fit_quality(docs, labels.limit(0))
    assert quality.score_quality(docs, none).where(
        "quality != 0.5").count() == 0


def test_classifiers_without_labels_or_documents(labelled):
    docs, labels = labelled
    none = labels.limit(0)
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none))
    assert scores.where("score IS NULL").count() == 0
    model = quality.fit_quality(docs.limit(0), none)
    assert quality.score_quality(docs, model).count() == docs.count()


def test_label_model_outvotes_wrong_labels():
    rng = np.random.default_rng(0)
    truth = rng.random(2000) < 0.2
    votes = np.stack([truth & (rng.random(2000) < 0.6) for _ in range(8)], 1)
    given = np.where(rng.random(2000) < 0.05, ~truth, truth)
    found = toxicity.label_posteriors(votes.astype(np.float32), given) > 0.5
    assert (found == truth).mean() > (given == truth).mean() + 0.02
