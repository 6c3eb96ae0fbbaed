"""Test column functions on known values, and against plain Python on generated inputs. All malformed text is synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
import re
from datetime import date, datetime
from itertools import product

import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pytest import approx

from cohortmill import Standards
from cohortmill.functions import acuity, codes, dates, text
from cohortmill.runtime import create_local_df

FORMATS = Standards().date_formats


def apply(spark, expression, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"cell {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, expression, cases, data_type))) == approx(cases)


def test_parse_date_known_values(spark):
    equivalent_dates = [
        "2024-03-15",
        "03/15/2024",
        "15-Mar-2024",
        "2024/03/15",
        "15/03/2024",
        "\xa015-MAR-2024\t",
        "2024-3-15",
    ]
    invalid_dates = [
        None,
        "",
        "not a date",
        "2024-13-45",
        "03/15/65",
        "2023-02-29",
        "2024-03-15 00:00:00",
        "2024-03-1T",
    ]
    invalid_dates += [
        "0000-01-01",
        "+2024-03-15",
        "12024-03-15",
        "٢٠٢٤-03-15",
        "15-March-2024",
        "2024-003-15",
    ]
    cases = {
        "03/04/2024": "2024-03-04",
        "3/4/2024": "2024-03-04",
        "13/04/2024": "2024-04-13",
        "1/1/0001": "0001-01-01",
    }
    cases |= {"10-oct-1582": "1582-10-10", " 9999/12/31": "9999-12-31"}
    cases |= dict.fromkeys(equivalent_dates, "2024-03-15") | dict.fromkeys(
        invalid_dates
    )
    assert_expression_results(
        spark, dates.parse_date("cell", FORMATS).cast("string"), cases
    )


def test_parse_date_matches_strptime_on_edge_case_combinations(spark):
    def parse_with_strptime(value):
        for pattern in ("%Y-%m-%d", "%m/%d/%Y", "%d-%b-%Y", "%Y/%m/%d", "%d/%m/%Y"):
            try:
                return datetime.strptime(value.strip(), pattern).date().isoformat()
            except ValueError:
                continue
        return None

    parts = [
        "0",
        "00",
        "2",
        "02",
        "12",
        "13",
        "29",
        "31",
        "32",
        "1900",
        "2024",
        "Feb",
        "dec",
        "Xyz",
    ]
    date_strings = [
        pad + separator.join(combination)
        for combination in product(parts, repeat=3)
        for separator in "-/"
        for pad in ("", " ")
    ]
    parsed = apply(
        spark, dates.parse_date("cell", FORMATS).cast("string"), date_strings
    )
    assert parsed == [parse_with_strptime(value) for value in date_strings]


def test_date_formats_are_configurable(spark):
    day_first = dates.parse_date("cell", ["DD/MM/YYYY", "DD.MM.YYYY"])
    assert apply(spark, day_first, ["03/04/2024", "3.4.2024", "03x04x2024"]) == [
        date(2024, 4, 3)
    ] * 2 + [None]
    with pytest.raises(ValueError, match="is not YYYY"):
        dates.parse_date("cell", ["YY-MM-DD"])


def test_normalize_icd10(spark):
    cases = dict.fromkeys(
        ["E11.311", "e11.311", "E11-311", "E11311", "  E11.311 ", "E1.1311"], "E11.311"
    )
    cases |= {
        "i10": "I10",
        "H4011X1": "H40.11X1",
        "E11.": "E11",
        "e1": "E1",
        "E11.3111": "E11.3111",
    }
    assert_expression_results(
        spark,
        codes.normalize_icd10("cell"),
        cases | dict.fromkeys([None, "", "nan", "None", "??"]),
    )


def test_sex_normalization_and_whitespace_handling(spark):
    cases = {
        "M": "M",
        " female\xa0": "F",
        "2": "F",
        "1": "M",
        "U": None,
        "": None,
        "Unknown": None,
        None: None,
    }
    assert_expression_results(spark, codes.sex("cell"), cases)
    assert_expression_results(
        spark,
        text.is_blank("cell"),
        {None: True, "": True, text.WHITE_SPACE: True, " x ": False},
    )
    assert apply(
        spark, text.strip("cell"), [f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}"]
    ) == ["a b"]


def test_age_band_lower_bound_is_inclusive(spark):
    cases = {
        -0.1: None,
        54.999: "<55",
        55.0: "55-64",
        65.0: "65-74",
        75.0: "75+",
        200.0: None,
        None: None,
    }
    assert_expression_results(spark, codes.age_band(col("cell")), cases, "double")


def test_snellen_to_logmar(spark):
    cases = dict.fromkeys(["20/40", "6/12", "020/040", "\xa020 / 40\t"], math.log10(2))
    cases |= {
        "20/20": 0.0,
        "20/200": 1.0,
        "20/10": -math.log10(2),
        "1/1" + "0" * 24: 24.0,
        "2/4" + "0" * 400: 400.30103,
    }
    cases |= dict.fromkeys(
        [
            None,
            "",
            "20/0",
            "0/20",
            "-1",
            "CF",
            "20/40-2",
            "6/7.5",
            "2 0/40",
            "1e1/20",
            "note " * 100,
        ]
    )
    assert_expression_results(spark, acuity.snellen_to_logmar("cell"), cases)


def test_logmar_to_letters_and_nearest_chart_line(spark):
    assert_expression_results(
        spark,
        acuity.logmar_to_letters(col("cell")),
        {0.0: 85.0, 1.0: 35.0, 2.0: -15.0, 0.30103: 69.9, None: None},
        "double",
    )
    cases = {-1.0: "20/20", 0.0485: "20/20", 0.0486: "20/25", 9.0: "20/400", None: None}
    cases |= {math.log10(int(line[3:]) / 20): line for line in acuity.CHART_LINES}
    assert_expression_results(
        spark, acuity.nearest_chart_line(col("cell"))["snellen_line"], cases, "double"
    )


_RECORDS = st.lists(
    st.lists(st.text(alphabet='a,"\n\r\\ é', max_size=5), min_size=1, max_size=4),
    min_size=1,
    max_size=4,
)
