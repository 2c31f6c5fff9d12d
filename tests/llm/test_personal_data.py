"""Personal data against the plain patterns. All addresses, numbers and accounts are made up for the tests."""

import random
import re
import time

from pyspark.sql import functions as F

from flowsight.llm import jobs
from flowsight.llm.personal_data import CERTAIN, find, luhn, mod97, redacted, with_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            right = {
                "email": lambda: True,
                "ip": lambda: all(int(part) <= 255 for part in m[0].split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 8 <= len(digits) <= 15,
            }[kind]()
            if right:
                found.append((kind, m.start(), m.end()))
    return found


def test_certain_kinds_equal_the_plain_patterns():
    rng = random.Random(1)
    parts = ["a", "b.c", "@", "@", "1", "23", ".", ".", "-", " ", "+", "(", "4111111111111111", "255", "256", "00", "é", "٣", "%"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert plain_spans(text) == [s[:3] for s in find(text) if s[0] in CERTAIN], text


def test_check_digits():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")


def test_context_decides_on_weak_kinds():
    kinds = lambda text: [s[0] for s in find(text)]
    assert kinds("call 030 1234567 now") == ["national_phone"] and kinds("about 030 1234567 now") == []
    assert kinds("my SSN: 123-45-6789") == ["social_security"] and kinds("part 123-45-6789") == []
    assert kinds("pay DE89 3704 0044 0532 0130 00 AT ONCE") == ["iban"] and kinds("DE88 3704 0044 0532 0130 00") == []
    assert kinds("credit card 3782 822463 10005") == ["short_card"] and kinds("3782 822463 10005") == []
    # An address stays whatever stands beside it; only its score falls.
    assert find("version 1.2.3.4")[0][3] < find("at 1.2.3.4")[0][3]


def test_long_runs_take_linear_time():
    for run in ("a" * 300_000 + "@", "1" * 300_000, "1." * 150_000 + "@", "+1" + " " * 300_000, "a@" * 150_000, "DE89 " * 30_000, "1-" * 150_000):
        start = time.monotonic()
        find(run)
        assert time.monotonic() - start < 5, run[:6]


def test_rows_and_redaction(spark, tmp_path):
    rows = [(1, "é x.y@mail.example", "k"), (1, "é x.y@mail.example", "k"), (2, None, "k"), (None, "", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    got = with_personal_data(docs, name="found").collect()
    assert [[(s.kind, s.start, s.end) for s in r.found] for r in got] == [[("email", 2, 18)]] * 2 + [[], []]
    assert [r.text for r in redacted(docs).collect()] == ["é <email>"] * 2 + [None, ""]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    jobs_rows = jobs.find_personal_data(spark, str(tmp_path)).orderBy(F.col("doc_id").asc_nulls_last()).collect()
    digest = spark.range(1).select(F.sha2(F.lit("email:2:18"), 256)).first()[0]
    assert [(r.n_email, r.n_ip, r.spans) for r in jobs_rows] == [(1, 0, "email:2:18")] * 2 + [(0, 0, "")] * 2
    assert jobs_rows[0].base_sha256 == digest
    assert with_personal_data(docs.limit(0)).count() == 0
