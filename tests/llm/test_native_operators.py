"""Fingerprints, passage removal, url verdicts and source mixing on small made-up rows, odd ones included."""

import pytest
from pyspark.sql import functions as F

from tillroll.llm import fingerprints as fp
from tillroll.llm import line_dedup, mixing, url_filter

DOCS = "doc_id bigint, text string"


def _words(start, n):
    return " ".join(f"w{i}" for i in range(start, start + n))


def test_equal_texts_have_equal_fingerprints(spark):
    rows = [(1, _words(0, 300)), (2, _words(0, 300)), (3, _words(1000, 300)), (4, None), (5, ""), (6, "  \n"), (7, "one")]
    got = {r.doc_id: (r.high, r.low) for r in fp.fingerprint(spark.createDataFrame(rows, DOCS), ["doc_id"]).collect()}
    assert len(got) == 7 and got[1] == got[2] != got[3]
    assert got[4] == got[5] == got[6] == (0, 0) != got[7]


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_block_tables_find_what_brute_force_finds(spark, radius):
    import random

    draw = random.Random(radius)
    base = [draw.getrandbits(128) for _ in range(30)]
    table = set(base)
    for x in base:
        for flips in range(1, 8):
            y = x
            for bit in draw.sample(range(128), flips):
                y ^= 1 << bit
            table.add(y)

    def signed(x):
        return x - (1 << 64) if x >> 63 else x

    def frame(values):
        return spark.createDataFrame([(signed(v >> 64), signed(v & (1 << 64) - 1)) for v in values] + [(None, None)], "high bigint, low bigint")

    got = fp.near_fingerprints(frame(base), frame(table), radius).collect()
    want = {(a, b) for a in base for b in table if (a ^ b).bit_count() <= radius}
    mask = (1 << 64) - 1
    assert len(got) == len(want)
    assert {tuple((s.high & mask) << 64 | s.low & mask for s in r) for r in got} == want


def test_copies_with_a_changed_word_are_found(spark):
    texts = {i: _words(1000 * i, 900) for i in range(20)}
    texts |= {100 + i: texts[i].replace(f"w{1000 * i + 450} ", "changed ") for i in range(10)}
    rows = [(0, i, False, side, i, text) for i, text in texts.items() for side in (0, 1)]
    versions = spark.createDataFrame(rows, "part int, place long, copy boolean, side int, doc_id long, text string")
    got = {r.doc_id: r for r in fp.compared_versions(versions, ["doc_id"]).collect()}
    assert len(got) == 30 and sum(r.near_found for r in got.values()) >= 12 and not any(got[i].near_found for i in range(10, 20))
    assert all(r.near_edited == 1 and r.edited_found == r.near_found + 1 for r in got.values())


def test_repeated_passages_go_and_first_ones_stay(spark):
    passage = " ".join(f"word{i}s" for i in range(60))
    rows = [(3, f"{_words(0, 40)}.\n{passage} \nend of three"), (1, f"{passage} \n{_words(50, 40)}."), (2, None), (4, ""),
            (5, f"{_words(100, 9)} {passage} {_words(200, 9)}"), (6, _words(300, 50)), (7, "short line.\nshort line.")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, removed int")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(df).collect()}
    before = dict(rows)
    assert len(got) == len(rows)
    for kept in (1, 2, 4, 6, 7):
        assert got[kept].text == before[kept] and got[kept].removed == []
    for cut in (3, 5):
        assert "word30s" not in got[cut].text and "word30s" in got[cut].removed[0]
    assert got[3].text.startswith(_words(0, 40)) and got[3].text.endswith("end of three")


def test_crowded_windows_are_dealt_to_tasks_without_loss(spark, monkeypatch):
    common, rare = _words(0, 60), _words(100, 60)
    rows = [(i, f"{_words(1000 * i, 30)} {common} {rare if i % 50 == 7 else ''} {_words(1000 * i + 500, 30)}") for i in range(300)]
    df = spark.createDataFrame(rows, DOCS)

    def cut():
        return sorted((r.doc_id, r.text, tuple(r.removed)) for r in line_dedup.remove_repeated_passages(df).collect())

    monkeypatch.setattr(line_dedup, "SAMPLED_ONE_IN", 1)
    monkeypatch.setattr(line_dedup, "LEAST_CROWD", 1000)
    assert line_dedup._crowded_windows(df.withColumnRenamed("doc_id", "key")) is None
    together = cut()
    monkeypatch.setattr(line_dedup, "LEAST_CROWD", 0)
    monkeypatch.setattr(line_dedup, "DEALS", 7)
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    try:
        assert line_dedup._crowded_windows(df.withColumnRenamed("doc_id", "key")).count() > 5
        assert cut() == together
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [bool(removed) for _, _, removed in together] == [False] + [True] * 299


def _spelled(i, letters):
    return "".join(letters[int(d)] for d in str(1000 + i))


@pytest.mark.parametrize("letters", ["ABCDEFGHIJ", "бвгджклмнп", "βγδζθκλμνξ", "abcdefghij"])
def test_passages_of_51_words_go_in_every_script(spark, letters):
    # Made-up words; each passage stands within a long line, after another number of words in each document.
    def words(start, n, after=" "):
        return after.join(_spelled(i, letters) for i in range(start, start + n))

    passages = [words(100 * p, 51) for p in range(40)] + [words(100 * p, 51, " | ") for p in range(40, 60)]
    rows = [(side * 100 + p, f"{words(6000 + 40 * p + 20 * side, 3 + p % 7 + 5 * side)} {passage} {words(8000 + 9 * p + 4 * side, 4)}")
            for p, passage in enumerate(passages) for side in (0, 1)]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    for doc, text in rows:
        if doc < 100:
            assert got[doc].text == text and got[doc].removed == []
        else:
            assert len(got[doc].removed) == 1 and got[doc].removed[0] in passages[doc - 100] + " "


def test_rows_without_an_id_of_their_own_are_cut_apart(spark):
    passage, unique = _words(0, 60), [_words(1000 * i, 60) for i in range(1, 8)]
    texts = [(1, passage), (5, f"{passage} {unique[0]}"), (5, f"{unique[1]} {unique[2]}"), (None, unique[3]), (None, f"{unique[4]} {unique[3]}"),
             (7, unique[5]), (7, unique[5])]
    rows = line_dedup.remove_repeated_passages(spark.createDataFrame(texts, DOCS)).collect()
    left = " ".join(r.text for r in rows)
    assert len(rows) == len(texts) and sum(len(r.removed) for r in rows) == 3
    for text in (passage, *unique[:6]):
        assert left.count(text[20:-20]) == 1
    assert any(r.doc_id == 5 and r.text == texts[2][1] for r in rows)


def test_one_of_each_group_stays_whatever_its_id(spark):
    import corpus_pipeline

    copied, near = _words(0, 90), _words(0, 89)
    texts = [(3, copied), (4, near), (4, _words(500, 90)), (None, _words(900, 90)), (None, _words(900, 90)), (8, _words(700, 90)), (8, _words(700, 90)), (9, None)]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(texts, DOCS), "").collect()
    assert sorted(map(str, (tuple(r) for r in kept))) == sorted(map(str, [texts[i] for i in (0, 2, 3, 5, 7)]))


def test_words_and_their_hashes_stand_at_the_same_places(spark):
    texts = ["", " ", "a", " a", "a ", "a  b", "a\n", "\n\na \n b\t\r\nc\x0b", "é\u00a0ü ß", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], DOCS)
    for r in df.select("text", line_dedup.words_of("text").alias("words"), F.size(line_dedup._word_hashes("text")).alias("n")).collect():
        assert len(r.words) == r.n and "".join(r.words) == (r.text or "")


def test_rules_come_before_the_model(spark):
    model = url_filter.train_url_model(url_filter.training_examples(spark))
    cases = {  # made-up addresses
        "http://A.Example.ORG/es/5": ("a.example.org", "/es/5", "example.org/es/", "block"),
        "https://example.org/en/17?x=/es/": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://notexample.org/en/17": ("notexample.org", "/en/17", "org/", "allow"),
        "http://shop.com/fr/1#top": ("shop.com", "/fr/1", "com/fr/", "allow"),
        "http://org": ("org", "", None, "allow"), "no address": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
        "http://www.casino-win.example.net/en/9": ("www.casino-win.example.net", "/en/9", None, "block"),
    }
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id bigint, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(rows, ["page_id"], model).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_new_hosts_are_mostly_judged_right(spark):
    # Made-up hosts; none of these names is among the training examples.
    harmful = """casino-palace vegas-slots sport-bets24 generic-viagra pills4you adult-live xxx-girls spam-network ads-tracker click-ads loans-today
                 cash-loans login-verify malware-drop keygen-world warez-zone replica-bags free-prizes poker-bonus crypto-profits""".split()
    ordinary = """local-history state-library garden-plants cooking-lessons walking-tours village-school music-museum ocean-research tram-times
                  bread-recipes bird-atlas court-records city-theatre star-watching health-advice river-maps children-books rugby-club
                  tea-garden photo-album""".split()
    assert not {*harmful, *ordinary} & {*url_filter.BLOCKED_NAMES, *url_filter.ALLOWED_NAMES}
    rows = [(i, f"https://{name}.example.net/en/{i}") for i, name in enumerate(harmful + ordinary)]
    model = url_filter.train_url_model(url_filter.training_examples(spark))
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id int, url string"), ["page_id"], model).collect()}
    blocked = [got[i] == "block" for i in range(len(rows))]
    print("blocked", sum(blocked[:20]), "of harmful hosts and", sum(blocked[20:]), "of ordinary ones",
          [name for name, b, bad in zip(harmful + ordinary, blocked, [True] * 20 + [False] * 20) if b != bad])
    assert sum(blocked[:20]) >= 16 and sum(blocked[20:]) <= 2


def test_sources_stop_at_twice_their_words(spark):
    sizes = spark.createDataFrame([(1, "a", 10), (2, "b", 1000), (3, "c", 100), (4, None, 90), (5, "d", 0)], "doc_id bigint, source string, size bigint")
    got = {r.source: r.target for r in mixing.targets(sizes).collect()}
    # 1800 words by weights 3, 1, 2, 3, 1: all but b are full, and b takes the rest.
    assert got == {"a": 20.0, "b": 1400.0, "c": 200.0, "d": 0.0, None: 180.0}


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rows = [(i, "abc"[i % 3], 1 + i * 37 % 400) for i in range(900)] + [(0, "a", 1)] * 70 + [(None, None, 5), (901, "a", 0), (902, "b", None)]
    sizes = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    got = mixing.mix(sizes)
    taken = got.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"), F.max("copies").alias("most"))
    assert got.count() == len(rows)
    for r in taken.collect():
        assert abs(r.taken - r.target) <= 200 and r.most <= 2
    assert sorted(map(str, got.collect())) == sorted(map(str, mixing.mix(sizes.repartition(5)).collect()))
    assert mixing.mix(sizes.limit(0)).count() == 0


@pytest.mark.parametrize("n", [1, 64, 65, 4097])
def test_a_source_misses_its_target_by_half_a_document_at_most(spark, n):
    sizes = spark.range(n).selectExpr("id AS doc_id", "'a' AS source", "1000 + id % 9 AS size").unionByName(
        spark.createDataFrame([(-1, "b", 400 * n), (-2, "c", 300 * n)], "doc_id bigint, source string, size bigint"))
    taken = mixing.mix(sizes).where("source = 'a'").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target")).first()
    assert abs(taken.taken - taken.target) <= 1008 / 2
