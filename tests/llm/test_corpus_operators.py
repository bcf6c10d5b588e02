"""Token, near-duplicate, vector and quality operators against the libraries and brute force, on made-up rows."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import near_duplicates, packing, quality, token_counts, token_files, vector_search
from tillroll.llm.tokens import UnitEncoder, encoder, read_vocabulary

ODD_TEXTS = ["", None, " ", "a", "  a  b ", "\n\nfoo  bar\n", "x <|endoftext|> y<|endoftext|>z", "don't I'LL 12345 é ß ﬁ ΟΔΟΣ",
             "日本語 テキスト" * 30, "a\tb \t c\r\n d", "!\x1c! a\x1cb \x85 c", "x" * 5000 + " y", "\na b\n\nc", "hello  \n  world", "a\x00b \x00",
             " ́y x ̀z", "word " * 30_000]


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(name):
    library = Tokenizer.from_file(_vocabulary(name))
    got = encoder(read_vocabulary(_vocabulary(name))).encode(ODD_TEXTS)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [library.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]


def test_latin_words_are_lowered_without_the_normalizer():
    name, latin = "word_bpe_49k.json", " ".join("x" + chr(c) + "X, " + chr(c) for c in range(0xA1, 0x250))
    library, units = Tokenizer.from_file(_vocabulary(name)), UnitEncoder(read_vocabulary(_vocabulary(name)))
    units.normalizer = None  # the words below do not need it
    texts = [latin, "İİ Ⱥa ÀÉ!! WORD's", "one two\none two"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in units.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n_tokens int")


def test_counts_and_token_table(spark, tmp_path):
    docs, path = _documents(spark, ODD_TEXTS), _vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in ODD_TEXTS]
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path, keep=["doc_id"]).collect()}
    assert counts == {i: len(ids) - 1 for i, ids in enumerate(want)}
    table = token_files.write_tokens(docs, f"{tmp_path}/tokens", path)
    rows = sorted(token_files.read_tokens(spark, table).collect())
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == want
    assert [r.start for r in rows] == [sum(map(len, want[:i])) for i in range(len(want))]
    assert [tuple(r)[:3] for r in token_files.read_tokens(spark, table, doc_id=7).collect()] == [tuple(rows[7])[:3]]
    empty = token_files.write_tokens(docs.limit(0), f"{tmp_path}/none", path)
    assert token_files.read_tokens(spark, empty).count() == 0


def test_pieces_fill_sequences_without_gaps(spark):
    path = _vocabulary("byte_bpe_50k.json")
    rows = packing.pack_documents(_documents(spark, ODD_TEXTS + ["same text"] * 5), path).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (ends - rows.length == rows.offset).all() and ends.max() <= 2048
    ids = Tokenizer.from_file(path).encode(ODD_TEXTS[-1], add_special_tokens=False).ids + [0]
    long = rows[rows.doc_id == len(ODD_TEXTS) - 1].sort_values("piece")
    assert long.length.sum() == len(ids) and (long.length.iloc[1:] == 2048).all()
    assert list(long.ids_crc32) == [zlib.crc32(np.array(ids[a:a + n], "<u4").tobytes()) for a, n in zip(long.start, long.length)]


def test_the_tightest_bin_is_found():
    bins = packing.OpenBins(10, most_open=2)
    assert [bins.place(n) for n in (6, 7, 3, 4, 9, 8)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (3, 0)]
    assert bins.place(5) == (4, 0)  # closes the fullest, bin 2
    assert bins.place(1) == (3, 8)


def _shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_components_are_those_of_brute_force(spark):
    draw, texts = random.Random(5), ODD_TEXTS[:-1] + ["A b", "a  B", "a b c"]
    for group in range(12):
        base = [f"{draw.randrange(10 ** 6)}" for _ in range(draw.choice([8, 40, 150]))]
        for _ in range(draw.choice([1, 2, 25])):
            copy = base[:]
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = f"{draw.randrange(10 ** 6)}"
            texts.append(" ".join(["Common opening words of every text here."] * (group % 2) + copy))
    sets, root = [_shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = near_duplicates.near_duplicates(_documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_nearest_vectors_are_those_of_brute_force(spark):
    random_vectors = np.random.default_rng(3).normal(size=(400, 12)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(random_vectors)]
    rows += [(400, rows[3][1]), (500, None), (501, [1.0, None]), (502, [float("nan")] * 12), (503, [1.0, 2.0]), (None, rows[3][1])]
    got = vector_search.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), vector_search.F.col("vec_id") % 50 == 0, 7)
    whole = np.floor(1024 * np.vstack([random_vectors, random_vectors[3]])).astype(int)
    want = set()
    for q in range(0, 401, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(401), -scores)) if i != q][:7]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)}
    assert set(map(tuple, got.collect())) == want


def test_quality_is_learned_from_other_documents(spark):
    draw, rows = random.Random(1), []
    for i in range(600):  # made-up texts: shouted ones are bad
        words = [draw.choice("alpha beta gamma delta omega".split()) for _ in range(draw.randrange(1, 80))]
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if i % 4 == 0 else " ".join(words), int(i % 4 != 0)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    machine = quality.train(df, df.select("doc_id", "quality"))
    scored = quality.score_quality(df, machine).where(quality.held_out()).collect()
    assert len(scored) > 80 and all((r.score >= 0.3) == bool(r.quality) for r in scored)
    assert 0 <= machine.score(None) <= 1 and machine.score(None) == machine.score("")
    assert 0 <= quality.fit([], []).score("any text") <= 1
