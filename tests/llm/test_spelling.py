import random
import re
from collections import Counter

from tillroll.llm import spelling
from tillroll.llm.spelling import near_in_group, spelling_variants, words_of


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def _brute(texts, shortest=6, least=5, ratio=5):
    counts = Counter(word.encode().lower().decode() for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if n >= least and len(word) >= shortest}
    near = {word: [other for other in counts if _one_edit(word, other)] for word in counts}
    form = {word: min(others, key=lambda other: (-counts[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in form.items() if counts[other] >= ratio * counts[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), n, len(near[word]), counts.get(form.get(word))) for word, n in counts.items()}


def _variants(spark, texts, **kwargs):
    docs = spark.createDataFrame([(text, "x", 1) for text in texts], "text string, word string, n int").repartition(3)
    return list(map(tuple, spelling_variants(docs, **kwargs).collect()))


def test_scan_of_a_sorted_list_finds_all_pairs_within_one_edit():
    rng = random.Random(7)
    for _ in range(3000):
        prefix = "".join(rng.choices("ab", k=rng.randint(0, 2)))
        length = rng.randint(1, 4)
        words = sorted({prefix + "".join(rng.choices("abc", k=length + rng.randint(0, 1))) for _ in range(rng.randint(1, 14))})
        shortest = min(map(len, words))
        expected = [(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if len(a) == shortest and _one_edit(a, b)]
        assert sorted(near_in_group(words, len(prefix))) == expected


def test_variants_equal_comparing_all_words(spark):
    rng = random.Random(3)
    stems = ["teapots", "Café-crème", "ÉTAGÈRE", "candles", "lanterns", "étagère"]
    texts = [None, "", "123 -- ÷×÷×÷×"]
    for _ in range(400):
        word = rng.choice(stems)
        if rng.random() < 0.4:  # made-up typing errors
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "s", "e", word[at] * 2]) + word[at + 1:]
        texts.append(" ".join([word] * rng.choice([1, 1, 2, 6])))
    got = _variants(spark, texts, least=2)
    assert len(got) == len(set(got)) and set(got) == _brute(texts, least=2)
    assert any(row[1] for row in got)


def test_roots_follow_forms_to_the_end(spark):
    counts = {"abcdefgh": 2, "abcdefg": 10, "abcdefx": 50, "abcdexx": 250, "abcdxxx": 1250}
    got = {row[0]: row for row in _variants(spark, [f"{word} " * n for word, n in counts.items()], least=1)}
    assert {word: row[2] for word, row in got.items()} == dict.fromkeys(counts, "abcdxxx")
    assert got["abcdxxx"] == ("abcdxxx", None, "abcdxxx", 1250, 1, None)


def test_no_texts_no_variants(spark):
    assert _variants(spark, [None, "", "tiny"]) == []
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_long_texts_are_read_whole(monkeypatch):
    monkeypatch.setattr(spelling, "PART_CHARS", 4)
    assert [word for part in words_of("Éa bcdef,ghijklm no") for word in part] == ["Éa", "bcdef", "ghijklm", "no"]
