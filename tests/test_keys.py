"""The business key: canonical parts and SHA-256 digests."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetflow.functions import keys
from fleetflow.functions.parsing import plain_number
from fleetflow.operators.staging import add_business_key
from fleetflow.schemas import KEY_FIELDS

# Five hand-made raw trips and an all-missing row, with their key digests.
GOLDEN = [
    (("2024-01-06T23:45:00.000", "2024-01-07T00:00:00.000", "A", "8", "32", "2.50", "10.00"),
     "04dbdf059fafbe7f97f064ca850b911bc3b1cf98aee227a720e39dae144d1281"),
    (("2024-01-06T10:00:00.000", "2024-01-06T10:30:00.000", "B", "76", "8", "10", "30"),
     "06f387ca84c0421c226b7796bf2be44f55842844b6f3131558765205b4a3c9c6"),
    (("2024-01-06T10:15:00.000", "2024-01-06T10:15:00.000", None, None, None, "0", "abc"),
     "00a07401ef1ade98d548b121f7ecd79c75f2038eb4af9f2e2689821e465578b1"),
    (("2024-01-08T00:00:00.000", "2024-01-08T00:00:00.000", "A", "8", "8", "0", "0"),
     "3d3bde4843eddf5788c0f520755fe0d9b6646df0bc03993a738dfbdcbfeb1a25"),
    ((None, None, None, None, None, None, None),
     "dcc86096e9804ddc96c4be0b541384d709b12d90e97d9df04f07697c8bc87805"),
    (("2024-01-06T23:45:00.000", "2024-01-07T00:00:00.000", " a ", " 8 ", "32.0", "2.5", "10"),
     "04dbdf059fafbe7f97f064ca850b911bc3b1cf98aee227a720e39dae144d1281"),
]
SCHEMA = "s string, e string, t string, p string, d string, m string, f string"


def key_of(df):
    return add_business_key(df.toDF(*KEY_FIELDS)).select("business_key")


def test_golden_digests(spark):
    df = spark.createDataFrame([row for row, _ in GOLDEN], SCHEMA)
    assert [r[0] for r in key_of(df).collect()] == [digest for _, digest in GOLDEN]


def test_key_text_of_first_golden_row():
    text = "2024-01-06T23:45:00Z||2024-01-07T00:00:00Z||a||8||32||2.5||10"
    assert hashlib.sha256(text.encode()).hexdigest() == GOLDEN[0][1]


def test_missing_taxi_words_give_the_same_key(spark):
    base = ("2024-01-06T10:00:00Z", "2024-01-06T10:30:00Z", None, "8", "8", "1", "2")
    rows = [base[:2] + (t,) + base[3:] for t in (None, "None", "NaN", " nat ", "")]
    got = {r[0] for r in key_of(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 1


def test_offset_and_naive_times_agree(spark):
    rows = [
        ("2024-01-06T17:45:00-06:00", None, "x", None, None, None, None),
        ("2024-01-06T23:45:00.000", None, "x", None, None, None, None),
        ("2024-01-06 23:45:00", None, "X ", None, None, None, None),
    ]
    got = {r[0] for r in key_of(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 1


def test_number_part_edge_values(spark):
    values = [10.0, 2.5, 0.0, -0.0, 1e15, 1e-5, 123456.789, 0.1 + 0.2, 1e16, 12345678.5, float("nan"), None,
              float("inf"), -3.75, 99999.99, 1e7]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(keys.number_part("x")).collect()]
    expected = []
    for v in values:
        if v is None or v != v:
            expected.append("")
        elif v in (float("inf"), float("-inf")):
            expected.append("inf" if v > 0 else "-inf")
        else:
            expected.append(format(v, ".15g"))
    assert got == expected


@settings(max_examples=40, deadline=None)
@given(st.lists(st.decimals(min_value=-100000, max_value=100000, places=6, allow_nan=False), min_size=1, max_size=30))
def test_number_part_matches_python_g15_on_decimal_text(spark, values):
    texts = [str(v) for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(keys.number_part(plain_number("t"))).collect()]
    assert got == [format(float(t), ".15g") for t in texts]
