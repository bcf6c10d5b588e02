"""All addresses, numbers and keys in these tests are made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tillroll.llm.personal_data import (BASE_KINDS, KINDS, documents_with_personal_data, passes_luhn, spans_of,
                                        with_personal_data)

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def _by_patterns(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            if (kind == 0 or (kind == 1 and all(int(part) <= 255 for part in match.group().split(".")))
                    or (kind == 2 and 14 <= len(digits) <= 19 and passes_luhn(digits)) or (kind == 3 and 10 <= len(digits) <= 15)):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def test_anchors_find_what_patterns_find():
    rng = random.Random(5)
    parts = ["a", "@", ".", "1", "2", "25", "0", "+", "-", " ", "(", "é", "😀", "4111111111111111", "://", "a.b", "x@y.z", "\n", "٣"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        assert [span for span in spans_of(text) if span[1] < len(BASE_KINDS)] == _by_patterns(text), text


def _found(text):
    return [(KINDS[kind], text[start:end]) for start, kind, end in spans_of(text)]


def test_logins_and_accounts():
    assert _found("open FTP://bob:pw@files/x") == [("login", "bob:pw")]
    assert _found("https://files.example/a?b=c@d") == []
    assert _found('TOKEN = "9f8e7d6c5b4a"') == [("account", "9f8e7d6c5b4a")]
    assert _found("the token was lost; account: overdrawn") == []
    assert _found("account no. 4455-667788") == [("account", "4455-667788")]
    assert ("account", "DE89 3704 0044 0532 0130 00") in _found("IBAN: DE89 3704 0044 0532 0130 00")
    assert "account" not in dict(_found("IBAN: DE88 3704 0044 0532 0130 00"))


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_rows_keep_their_own_spans(spark):
    long = "word " * 200_000 + "z@example.org"
    rows = [(1, "é me@example.org"), (1, "é me@example.org"), (None, None), (2, ""), (3, long)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("clash"))
    got = [(row.doc_id, [tuple(s) for s in row.spans]) for row in with_personal_data(df, ["doc_id"]).collect()]
    mail = [("email", 2, 16)]
    assert sorted(got, key=str) == sorted([(1, mail), (1, mail), (None, []), (2, []), (3, [("email", 1_000_000, 1_000_013)])], key=str)
    assert with_personal_data(df.limit(0), ["doc_id"]).count() == 0


def test_report_of_documents(spark, tmp_path):
    rows = [(1, "token: 12345678 me@example.org 10.0.0.1 x@y.zz"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    base = "email:16:30,ip:31:39,email:40:46"
    got = documents_with_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert tuple(got[0]) == (1, 2, 1, 0, 0, hashlib.sha256(base.encode()).hexdigest(), "account:7:15," + base)
    assert tuple(got[1]) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
