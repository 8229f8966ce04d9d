"""Field splitting, validation reasons and typed values of raw log lines.

Every line below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from spendcast.sources.logtext import classify_lines

CASES = [
    ("0007299999997 20180102 2 9.48", None, 7299999997, dt.date(2018, 1, 2), 2, Decimal("9.48")),
    ("1 20200229 1 1", None, 1, dt.date(2020, 2, 29), 1, Decimal("1.00")),
    ("1 20190229 1 1", "bad_date", None, None, None, None),
    ("1 20191301 1 1", "bad_date", None, None, None, None),
    ("1 20190431 1 1", "bad_date", None, None, None, None),
    ("1 00000000 1 1", "bad_date", None, None, None, None),
    ("1 00000101 1 1", "bad_date", None, None, None, None),
    ("1 2019-04-01 1 1", "bad_date", None, None, None, None),
    ("1 190401 1 1", "bad_date", None, None, None, None),
    ("A123 20190401 1 1", "bad_id", None, None, None, None),
    ("99999999999999999999 20190401 1 1", "bad_id", None, None, None, None),
    ("١٢ 20190401 1 1", "bad_id", None, None, None, None),
    ("customer_id date quantity amount", "bad_id", None, None, None, None),
    ("1 20190401 2.0 1", "bad_quantity", None, None, None, None),
    ("1 20190401 3000000000 1", "bad_quantity", None, None, None, None),
    ("1 20190401 -2 1", None, 1, dt.date(2019, 4, 1), -2, Decimal("1.00")),
    ("1 20190401 1 1,50", "bad_amount", None, None, None, None),
    ("1 20190401 1 .5", "bad_amount", None, None, None, None),
    ("1 20190401 1 5.", "bad_amount", None, None, None, None),
    ("1 20190401 1 12.345", None, 1, dt.date(2019, 4, 1), 1, Decimal("12.35")),
    ("1 20190401 1 -12.345", None, 1, dt.date(2019, 4, 1), 1, Decimal("-12.35")),
    ("1 20190401 1 0.0049", None, 1, dt.date(2019, 4, 1), 1, Decimal("0.00")),
    ("1 20190401 1 +1.005", None, 1, dt.date(2019, 4, 1), 1, Decimal("1.01")),
    ("1 20190401 1 12345678901234567.00", "bad_amount", None, None, None, None),
    *(
        # A line terminator of another script after a field is no white space and makes the field invalid.
        (" ".join(f + end * (i == at) for i, f in enumerate(("1", "20190401", "1", "12.50"))), reason, None, None, None, None)
        for end in ("\x85", "\u2028", "\u2029")
        for at, reason in enumerate(("bad_id", "bad_date", "bad_quantity", "bad_amount"))
    ),
    ("1 20190401 1 1 extra", "extra_fields", None, None, None, None),
    ("1 20190401", "few_fields", None, None, None, None),
    ("  \t \r", "blank", None, None, None, None),
    (" 1 20190401 1 1", "bad_id", None, None, None, None),
]


@pytest.fixture(scope="module")
def classified(spark):
    lines = spark.createDataFrame(
        [(i, "f.txt", line) for i, (line, *_) in enumerate(CASES)], "line_id long, file_name string, line string"
    )
    return {r["line_id"]: r for r in classify_lines(lines).collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[repr(c[0])[:40] for c in CASES])
def test_line(classified, i):
    _, reason, cid, day, qty, amount = CASES[i]
    row = classified[i]
    assert row["reason"] == reason
    if reason is None:
        assert (row["customer_id"], row["purchase_date"], row["trans_number"], row["trans_amount"]) == (
            cid,
            day,
            qty,
            amount,
        )


def test_field_splitting_matches_a_direct_split(spark):
    import random
    import re

    from spendcast.sources.logtext import with_fields

    rng = random.Random(11)
    blanks = [" ", "\t", "\r", "\x0b", "\x0c"]
    # Made-up tokens, including non-breaking and accented characters that are not whitespace.
    tokens = ["0007", "20200101", "-3", "12.50", "a b", "é", "x,y", "+1", "\u00a0nbsp"]
    def sep() -> str:
        return "".join(rng.choice(blanks) for _ in range(rng.randint(1, 3)))

    lines = []
    for _ in range(300):
        parts = [rng.choice(tokens) for _ in range(rng.randint(0, 6))]
        lines.append(sep() * rng.randint(0, 1) + sep().join(parts) + sep() * rng.randint(0, 1))
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r["line_id"]: (r["field_count"], r["f1"], r["f2"], r["f3"], r["f4"]) for r in with_fields(df).collect()}
    for i, line in enumerate(lines):
        fields = re.findall(r"[^ \t\n\r\x0b\x0c]+", line)
        padded = fields[:4] + [None] * (4 - len(fields[:4]))
        assert got[i] == (len(fields), *padded), line
