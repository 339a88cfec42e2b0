"""Lenient parsing of the feed's text fields."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given
from hypothesis import settings as hsettings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetflow.functions import parsing
from fleetflow.functions.naming import snake_case


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_plain_number_accepts_plain_decimals_only(spark):
    values = ["10.500000", " 8 ", "8.0", "-44.5", ".5", "5.", "+3", "n/a", "NaN", "$12.50", "", None,
              "1e5", "1d", "Infinity", "1.2.3", "-", "\t7\n"]
    got = [r[0] for r in one_column(spark, values).select(parsing.plain_number("v")).collect()]
    assert got == [10.5, 8.0, 8.0, -44.5, 0.5, 5.0, 3.0, None, None, None, None, None,
                   None, None, None, None, None, 7.0]


def test_iso_timestamp_forms(spark):
    values = ["2024-03-01T17:30:00.000", "2024-03-01T17:30:00Z", "2024-03-01T00:45:00-06:00",
              "2024-03-01 12:15:00", "not recorded", "2024", "2024-03", "2024-02-30T10:00:00", None, ""]
    rows = one_column(spark, values).select(parsing.iso_timestamp("v").alias("t")).collect()
    utc = dt.timezone.utc
    got = [r["t"].astimezone(utc).replace(tzinfo=None) if r["t"] else None for r in rows]
    assert got == [dt.datetime(2024, 3, 1, 17, 30), dt.datetime(2024, 3, 1, 17, 30), dt.datetime(2024, 3, 1, 6, 45),
                   dt.datetime(2024, 3, 1, 12, 15), None, None, None, None, None, None]


def test_valid_day_names(spark):
    values = ["2024-03-01", "2024-02-29", "2024-02-30", "junk", "2024-3-1", None]
    got = [r[0] for r in one_column(spark, values).select(parsing.is_valid_day("v")).collect()]
    assert got == [True, True, False, False, False, False]


def test_strip_removes_any_white_space(spark):
    values = [" a ", "\tb\n", " c　", "d", None, "  "]
    got = [r[0] for r in one_column(spark, values).select(parsing.strip("v")).collect()]
    assert got == ["a", "b", "c", "d", None, ""]


def test_clean_text_trims_empties_and_cuts(spark):
    values = ["  Cash ", "", "   ", None, "x" * 70]
    got = [r[0] for r in one_column(spark, values).select(parsing.clean_text("v", 64)).collect()]
    assert got == ["Cash", None, None, None, "x" * 64]


def test_area_label_drops_integral_point_zero(spark):
    values = ["8.0", " 8 ", "8", "8.5", "", None, "76.00"]
    got = [r[0] for r in one_column(spark, values).select(parsing.area_label("v")).collect()]
    assert got == ["8", "8", "8", "8.5", "", None, "76"]


@pytest.mark.parametrize(
    "dtype, values, expected",
    [
        ("string", ["Y", "no", "2", " TRUE ", "t", "maybe", None], [True, False, None, True, True, None, None]),
        ("double", [2.0, 0.5, 0.0, -1.0, None], [True, False, False, True, None]),
        ("boolean", [True, False, None], [True, False, None]),
    ],
)
def test_to_boolean_by_type(spark, dtype, values, expected):
    df = one_column(spark, values, dtype)
    got = [r[0] for r in df.select(parsing.to_boolean(F.col("v"), dtype)).collect()]
    assert got == expected


@pytest.mark.parametrize(
    "name, expected",
    [
        ("TripStartTimestamp", "trip_start_timestamp"),
        ("taxiID", "taxi_id"),
        ("HTTPStatus", "http_status"),
        ("Trip Total ($)", "trip_total"),
        ("exportBatchID", "export_batch_id"),
        ("trip_miles", "trip_miles"),
        ("  Fare ", "fare"),
    ],
)
def test_snake_case(name, expected):
    assert snake_case(name) == expected


def _python_plain_number(text):
    """The rule in plain Python: trimmed text of digits with an optional sign and point."""
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t, flags=re.ASCII):
        return None
    return float(t)


_ODD_TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("0123456789.+-eE $nNaI ") + ["\t", "\n", " ", "　"]), max_size=8),
    st.decimals(allow_nan=False, allow_infinity=False, places=3).map(str),
)


@hsettings(max_examples=30, deadline=None)
@given(st.lists(_ODD_TEXT, min_size=1, max_size=40))
def test_plain_number_matches_the_rule(spark, texts):
    got = [r[0] for r in one_column(spark, texts).select(parsing.plain_number("v")).collect()]
    assert got == [_python_plain_number(t) for t in texts]
