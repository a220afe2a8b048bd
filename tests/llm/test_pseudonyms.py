"""Pseudonyms keep their form, link equal values and can be turned back.  All personal data is made up."""

from __future__ import annotations

import ipaddress
import random
import re
from datetime import date

from gridrisk.llm.pseudonyms import FIRST_DAY, feistel, pseudonymise
from pyspark.sql import functions as F


def luhn_valid(number: str) -> bool:
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0


def with_check_digit(body: str) -> str:
    return next(body + c for c in "0123456789" if luhn_valid(body + c))


VALUES = ["ann.b-7@mail.example.com", "X9@example.org", "9f" * 20, "AB12" * 8, "2024-02-29", "1999-12-31",
          "192.0.2.77", "0.0.0.0", "+1 (974) 555-3436", "+49 30 1234 5678", with_check_digit("411111111111111"),
          "4000-0012-3456-789" + with_check_digit("400000123456789")[-1]]
STAY = ["4111111111111112", "2023-02-30", "300.1.2.3", "1.2.3", "3.14159", "12345", "no@place", "deadbeef", "2099-12-31"]


def test_every_form_is_replaced_in_kind_and_turned_back(spark):
    texts = [f"é{v}" if v[0] == "+" else f"Of {v}, {v}!\n{v}" for v in VALUES]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = pseudonymise(docs, "k")
    got = dict(new.collect())
    for i, (value, text) in enumerate(zip(VALUES, texts, strict=True)):
        assert value not in got[i] and len(got[i]) == len(text) or "." in value and value not in got[i]
        if value[0] != "+":
            a, b, c = re.fullmatch(r"Of (.*), (.*)!\n(.*)", got[i]).groups()
            assert a == b == c
            if re.fullmatch(r"[\d-]{16,19}", value):
                assert luhn_valid(a) and len(a) == len(value)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", value):
                assert date.fromisoformat(a) >= date.fromisoformat(FIRST_DAY)
            if re.fullmatch(r"\d+(\.\d+){3}", value):
                assert ipaddress.ip_address(a)
    assert dict(pseudonymise(new, "k", inverse=True).collect()) == dict(enumerate(texts))
    assert dict(pseudonymise(docs, "other").collect()) != got


def test_other_texts_stay(spark):
    texts = [None, "", " ", *STAY, " ".join(STAY), "plain words only", "x" * 200_000, "1 2 3 " * 20_000]
    docs = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "doc_id long, text string, value string")
    new = pseudonymise(docs, "k")
    assert new.columns == docs.columns
    assert {r.doc_id: r.text for r in new.collect()} == dict(enumerate(texts))
    assert pseudonymise(docs.limit(0), "k").count() == 0


def test_feistel_is_a_permutation(spark):
    rows = spark.range(35).select(F.floor(F.col("id") / 7).alias("a"), (F.col("id") % 7).alias("b"))
    out = rows.select(feistel(F.col("a"), F.col("b"), F.lit(5), F.lit(7), "k", F.lit("t"), False).alias("s")).collect()
    assert sorted((r.s.a, r.s.b) for r in out) == [(a, b) for a in range(5) for b in range(7)]


def test_many_values_in_one_text(spark):
    rng = random.Random(4)
    text = " ".join(f"{rng.randrange(256)}.{rng.randrange(256)}.1.2 and" for _ in range(300))
    new = pseudonymise(spark.createDataFrame([(1, text)], "doc_id long, text string"), "k")
    assert pseudonymise(new, "k", inverse=True).first().text == text
    assert new.first().text.count("and") == 300
