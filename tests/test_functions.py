"""Test column functions against equivalent Python behaviour. Malformed inputs are synthetic."""

import csv
import io
import itertools
import re
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct

from caretally.functions import arrays
from caretally.functions.custom import CustomFunction
from caretally.functions.delimited import split_fields
from caretally.functions.json_text import with_parsed_json
from caretally.functions.numeric import (
    count_true,
    floor_div,
    floor_mod,
    parse_number,
    round_half_even,
)
from caretally.functions.temporal import (
    combine_date_time,
    from_event_time,
    parse_date,
    parse_timestamp,
    to_event_time,
    week_start,
)
from caretally.functions.text import (
    WHITESPACE_CHARS,
    WHITESPACE_PATTERN,
    first_match,
    matches_glob,
    to_lower,
    to_upper,
)


@pytest.fixture
def evaluate(table):
    """Return a helper that evaluates an expression over column ``x`` and collects the results in input order."""
    return lambda expression, values, data_type="string": [
        row[0]
        for row in table([(value,) for value in values], f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_whitespace_chars_match_unicode_whitespace(evaluate):
    characters = [chr(code_point) for code_point in range(0x3100)]
    is_space = evaluate(col("x").rlike(WHITESPACE_PATTERN), characters)
    assert "".join(itertools.compress(characters, is_space)) == WHITESPACE_CHARS


def test_case_conversion_follows_full_unicode_rules(evaluate):
    texts = ["Weiß", "İstanbul", "ΟΔΟΣ", "ﬁn"]
    assert evaluate(to_upper("x"), texts) == [text.upper() for text in texts]
    assert evaluate(to_lower("x"), texts) == [text.lower() for text in texts]


def test_dates_are_parsed_strictly(evaluate):
    assert (
        evaluate(parse_date("x"), ["2024-02-29", "02/29/2024"])
        == [date(2024, 2, 29)] * 2
    )
    invalid_dates = [
        "2023-02-29",
        "29/02/2024",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29\n",
        "45410",
        "0000-01-01",
        "",
    ]
    assert set(evaluate(parse_date("x"), invalid_dates)) == {None}


def test_numbers_are_parsed_strictly(evaluate):
    assert evaluate(parse_number("x"), ["007", "-2.50"]) == [7.0, -2.5]
    assert set(
        evaluate(parse_number("x"), ["1e3", "+1", ".5", "5.", " 1", "NaN", "1d", "٣"])
    ) == {None}


def test_wall_clock_times_ignore_daylight_saving(evaluate):
    dst_gap = datetime(2024, 3, 10, 2, 30)
    dst_overlap = datetime(2024, 11, 3, 1, 30, 0, 1)
    assert evaluate(
        combine_date_time(lit(dst_gap.date()), "x"), ["02:30", "24:00", "2:30"]
    ) == [dst_gap, None, None]
    timestamps = [dst_gap, dst_overlap, datetime(1969, 12, 31, 23, 59, 59, 5)]
    assert (
        evaluate(from_event_time(to_event_time("x")), timestamps, "timestamp_ntz")
        == timestamps
    )


def test_weeks_start_on_monday(evaluate):
    assert (
        evaluate(week_start("x"), [date(2024, 3, 4), date(2024, 3, 10)], "date")
        == [date(2024, 3, 4)] * 2
    )


def test_round_half_even_matches_numpy(evaluate):
    values = np.arange(-20_000, 20_000) * 0.005
    assert (
        evaluate(round_half_even("x"), values.tolist(), "double")
        == np.round(values, 2).tolist()
    )


@pytest.mark.parametrize("divisor", [15, -4])
def test_floor_div_and_mod_match_python_divmod(evaluate, divisor):
    values = [*range(-31, 32), 2**60 + 1]
    results = evaluate(
        struct(floor_div("x", divisor), floor_mod("x", divisor)), values, "bigint"
    )
    assert results == [divmod(value, divisor) for value in values]


def test_count_true_accepts_any_number_of_conditions(evaluate):
    assert evaluate(
        count_true(col("x") > threshold for threshold in range(1000)),
        [None, 700],
        "int",
    ) == [0, 700]
    assert evaluate(count_true([]), [1], "int") == [0]


def test_first_match_returns_code_point_offsets(evaluate):
    pattern = r"(\d{3}) (\d{2})"
    texts = ["39801 356, 2102 1111", "💊💊\n123 45", "123 45", "none"]
    matches = [re.search(pattern, text) for text in texts]
    assert evaluate(first_match("x", pattern, 2), texts) == [
        m and (*m.span(), *m.groups()) for m in matches
    ]


def test_matches_glob_requires_full_match(evaluate):
    names = ["a_1.csv", "a_.csv", "a_1.csv.tmp", "A_1.csv", "a_1xcsv", "a_1.csv\n"]
    assert evaluate(matches_glob("x", "a_*.csv"), names) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_fields_round_trips_csv_writer_output(evaluate, quoting):
    fields = ["", "a", " ", ",", '"', '","', '""', "$1\\", "💊", '"x' * 5000]
    records = [list(record) for record in itertools.product(fields, repeat=3)]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert evaluate(split_fields("x"), buffer.getvalue().splitlines()) == records


def test_date_parsers_accept_custom_formats(evaluate):
    expected = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "04/03/2024": datetime(2024, 3, 4),
        "5 Mar 2024": datetime(2024, 3, 5),
        "0001-01-01 00:00:00": datetime.min,
        **dict.fromkeys(
            [
                "2024-03-10",
                "30/02/2024",
                "4/3/2024",
                " 04/03/2024",
                "2024-03-10 24:00:00",
                "01/01/0000",
            ]
        ),
    }
    formats = ["yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy", "d MMM yyyy"]
    assert evaluate(parse_timestamp("x", formats), list(expected), "string") == list(
        expected.values()
    )
    parsed_dates = evaluate(
        parse_date("x", formats), ["2024-03-01 00:00:00", "04/03/2024"], "string"
    )
    assert parsed_dates == [date(2024, 3, 1), date(2024, 4, 3)]


def test_with_parsed_json_requires_single_valid_object(table):
    expected = {
        '{"a": 1, "b": "x"}': (1, "x"),
        '{"a": "one", "b": "x"}': (None, "x"),
        '{"A": 1}': (None, None),
        '{"a": 1} {"a": 2}': None,
        '{"a": 1}}': None,
        '{"a": 1}, {"a": 2}': None,
        '{"a": 1}],"x":[1': None,
        '{"a": 1}],"documents":[{"a": 2}': None,
        '{"a": 1}],"closed":true} junk': None,
        '{"a": 1}, {}]} junk': None,
        '{"a": tru, "b": "x"}': None,
        '{"c": [1,], "b": "x"}': None,
        '{"c": NaN}': None,
        '[{"a": 1}]': None,
        '"text"': None,
        "null": None,
    }
    parsed_df = with_parsed_json(
        table([(text,) for text in expected], "x string"),
        "x",
        "struct<a: int, b: string>",
        "y",
    )
    assert dict(parsed_df.collect()) == expected


def test_remove_first_removes_only_first_occurrence(evaluate):
    assert evaluate(
        arrays.remove_first("x", lit(1)), [[2, 1, 3, 1], [2], []], "array<int>"
    ) == [[2, 3, 1], [2], []]


@pytest.mark.parametrize("length", [0, 1, 7, 8])
def test_search_sorted_matches_linear_scan(evaluate, length):
    bounds = [2 * i for i in range(length)]
    values = list(range(-1, 17))
    actual = evaluate(
        arrays.search_sorted(lit(bounds).cast("array<int>"), col("x"), length),
        values,
        "int",
    )
    assert actual == [sum(bound <= value for bound in bounds) for value in values]


@pytest.mark.parametrize("takes", ["values", "pandas"])
def test_custom_udf_works_in_dataframe_api_and_sql(spark, evaluate, takes):
    product_udf = CustomFunction(lambda left, right: left * right, "bigint", takes)
    product_udf.register(spark, "product_of")
    assert evaluate(product_udf("x", lit(3)), [2, -4], "bigint") == [6, -12]
    assert spark.sql("SELECT product_of(6L, 7L)").first()[0] == 42
