"""Test column expressions on hand-picked values. The malformed inputs are synthetic."""

import re
from datetime import date
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from crestline.functions import dates, json_text, labels, prices
from crestline.functions.html_text import extract_texts_at_paths
from crestline.functions.money import (
    differs_by_more_than,
    ratio_sort_key,
    parse_money_text,
    parse_price,
    parse_range_high,
    to_money,
)
from crestline.sources.pages import PAGE_XPATHS
from tests.by_hand import read_instant
from tests.compare import records
from tests.markets import make_dataframe, parse_utc_timestamp, money, make_quote_page


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        result_df = make_dataframe(spark, schema, rows).select(
            expression.alias("result")
        )
        return [row["result"] for row in records(result_df)]

    return evaluate_expression


def test_doubles_round_half_up_using_decimal_representation(evaluate):
    cases = {
        1.005: "1.01",
        2.675: "2.68",
        -1.005: "-1.01",
        1234.550048828125: "1234.55",
    }
    cases[1e17] = None
    assert evaluate(to_money("x"), "x double", cases) == [*map(money, cases.values())]


def test_parse_price(evaluate):
    cases = {
        "1,23,456.50": "123456.50",
        "  7\n": "7",
        "0.995": "1.00",
        "0.99499999999999999999999999999999999999999999": "0.99",
        "9" * 15 + ".999": "1" + "0" * 15,
        **dict.fromkeys(
            ["1" * 16, "N/A", "", ".5", "5.", "-5", "1e3", "1 2", "٣", None]
        ),
    }
    assert evaluate(parse_price("x"), "x string", cases) == [
        *map(money, cases.values())
    ]


def test_parse_range_high(evaluate):
    cases = {
        "900.00 - 1,250.75": "1250.75",
        "-3": "3",
        "1-2-3": "2",
        "12": None,
        "1 – 2": None,
    }
    assert evaluate(parse_range_high("x"), "x string", cases) == [
        *map(money, cases.values())
    ]


def test_parse_money_text(evaluate):
    cases = {"$1,234.50": "1234.50", " -$5 ": "-5", "7.1": "7.10"}
    cases |= dict.fromkeys(["$-5", "1.234", "$ 5", "\t5", "5\n", "n/a", "", None])
    assert evaluate(parse_money_text("x"), "x string", cases) == [
        *map(money, cases.values())
    ]


def test_near_high_threshold_includes_exactly_five_percent(evaluate):
    schema = "ltp decimal(19,2), yearlyhigh decimal(19,2)"
    pairs = [
        ("20.20", "21.21"),
        ("100", "105.01"),
        ("95", "100"),
        ("310", "300"),
        (None, "1"),
    ]
    assert evaluate(prices.near_by_price(), schema, pairs) == [
        True,
        False,
        False,
        True,
        None,
    ]
    assert evaluate(prices.near_by_high(), schema, pairs) == [
        True,
        True,
        False,
        True,
        None,
    ]


def test_price_band_bounds_are_exclusive(evaluate):
    quoted_prices = ["20", "20.01", "49999.99", "50000"]
    in_band = evaluate(prices.in_price_band(), "ltp decimal(19,2)", quoted_prices)
    assert in_band == [False, True, True, False]


def test_difference_equal_to_tolerance_is_not_flagged(evaluate):
    pairs = [("101", "100"), ("101.01", "100"), ("99", "100"), ("98.99", "100")]
    differs = evaluate(
        differs_by_more_than("a", "b", 1), "a decimal(19,2), b decimal(19,2)", pairs
    )
    assert differs == [False, True, False, True]


def test_ratio_sort_key_matches_fraction_order_beyond_double_precision(evaluate):
    max_amount = money("9" * 17 + ".99")
    pairs = [
        (money(a), money(b))
        for a, b in [("1.01", "20.20"), (5, 100), (1, 3), (7, "0.01")]
    ]
    pairs += [
        (max_amount - step, max_amount - step + money("0.01"))
        for step in map(money, (0.01, 0.02))
    ]
    keys = evaluate(ratio_sort_key("a", "b"), "a decimal(19,2), b decimal(19,2)", pairs)
    keyed_fractions = [
        (tuple(key.values()), Fraction(a) / Fraction(b))
        for key, (a, b) in zip(keys, pairs)
    ]
    for (key, fraction), (other_key, other_fraction) in product(
        keyed_fractions, keyed_fractions
    ):
        assert (key < other_key) == (fraction < other_fraction)


def test_date_extraction_and_timestamp_formatting_use_utc(evaluate):
    timestamps = [
        "2024-06-01 00:00",
        "2024-11-03 09:30:00.0479",
        "1969-12-31 23:59:59.999999",
    ]
    assert evaluate(dates.utc_date("x"), "x timestamp", timestamps) == [
        parse_utc_timestamp(timestamp).date() for timestamp in timestamps
    ]
    assert evaluate(dates.format_iso_utc("x"), "x timestamp", timestamps) == [
        parse_utc_timestamp(timestamp).isoformat(timespec="microseconds")
        for timestamp in timestamps
    ]


def test_parse_iso_timestamp_matches_python_reference(evaluate):
    days = [
        "2024-02-29",
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "1969-12-31",
        "2024-6-1",
    ]
    times = ["T23:59:59", "T00:00:00.5", "T12:00:00.1234567"]
    times += ["T24:00:00", "T10:00:60", " 10:00:00"]
    zones = ["Z", "+05:30", "-23:59", "", "z", "+0530", "+24:00", "Z\n", ".Z"]
    texts = ["".join(parts) for parts in product(days, times, zones)]
    assert evaluate(dates.parse_iso_timestamp("x"), "x string", texts) == [
        *map(read_instant, texts)
    ]


def test_saturday_after_and_week_ending(evaluate):
    days = [date(2024, 6, day) for day in (7, 8, 9)]
    assert [d.day for d in evaluate(dates.saturday_after("x"), "x date", days)] == [
        8,
        15,
        15,
    ]
    assert [d.day for d in evaluate(dates.week_ending("x"), "x date", days)] == [
        8,
        8,
        15,
    ]


def test_parse_object_requires_single_complete_json_object(evaluate):
    valid_inputs = ["{}", ' {"a": 1}\n', '{"b": {"a": [1]}}']
    invalid_inputs = [
        '{"a": 1}' + suffix for suffix in ("x", "}", "]", ', "b": 2', ",{}", '{"a": 2}')
    ]
    invalid_inputs += [
        "",
        "null",
        '""',
        "1",
        "[]",
        '[{"a": 1}]',
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        None,
    ]
    is_parsed = json_text.parse_object("x", "a: variant").isNotNull()
    assert all(evaluate(is_parsed, "x string", valid_inputs))
    assert not any(evaluate(is_parsed, "x string", invalid_inputs))


def test_as_number_accepts_only_finite_json_numbers(evaluate):
    cases = {
        "1": 1.0,
        "-2.50": -2.5,
        "1e2": 100.0,
        "1" * 40: float("1" * 40),
        '1, "a": 3': 3.0,
    }
    cases |= dict.fromkeys(['"1"', "true", "null", "[1]", "1e999"])
    number = json_text.as_number(json_text.parse_object("x", "a: variant")["a"])
    assert evaluate(number, "x string", [f'{{"a": {text}}}' for text in cases]) == [
        *cases.values()
    ]


def test_signal_label_requires_non_null_fields(evaluate):
    rows = [("Moss & Co.", "M&X", "buy"), (None, "M&X", "buy")]
    actual = evaluate(
        labels.signal_label(), "company string, symbol string, buyorsell string", rows
    )
    assert actual == ["Moss & Co. - (M&X) - (buy)", None]


@pytest.mark.parametrize(
    "html",
    [
        make_quote_page(),
        make_quote_page()
        .replace("div", "DiV")
        .replace(" id=", " ID = ")
        .replace("'", ""),
        make_quote_page().replace("<div id", "<div data-id='x' title='a > b id=c' id"),
        make_quote_page().replace("</td>", "").replace("</tr>", ""),
        make_quote_page().replace("<br>", "<br/></b></p><p>1 < 2"),
        make_quote_page("1&#44;<b>234</b><!-- 9 -->&#x2E;50", "900.00 &#45; 1,250.75"),
        f"<!-- {make_quote_page(1, 2)} --><SCRIPT>a('</div>{make_quote_page(3, 4)}')</script >{make_quote_page()}{make_quote_page(5, 6)}",
        "<div id='quote-summary'></div>"
        + make_quote_page().removesuffix("</body></html>")
        + "<a href='",
        "<div>" * 20_000 + make_quote_page() + "<a " * 20_000,
        make_quote_page()
        .replace("<div id", "<div data-url=/quote/A.NS/ id")
        .replace("<span", "<span a=b/"),
        f"<!--><svg><title/></svg><![x[y]]>&#{'9' * 5000};<title><div></title>{make_quote_page()}",
        make_quote_page().replace("<td>Year</td>", "<td><span>52 Week <b>Range"),
    ],
    ids="plain case decoy open stray entities hidden cut deep slash oddities inline".split(),
)
def test_html_extraction_tolerates_irregular_markup(html):
    assert extract_texts_at_paths(html, [*PAGE_XPATHS.values()]) == [
        "1,234.50",
        "900.00 - 1,250.75",
    ]


@pytest.mark.parametrize(
    "html",
    [None, "", "text", f"<!-- {make_quote_page()}", f"<script>{make_quote_page()}"],
)
def test_html_extraction_returns_none_for_missing_elements(html):
    assert extract_texts_at_paths(html, [*PAGE_XPATHS.values()]) == [None, None]


@given(
    st.text("/a.=&:-é", min_size=1).map("v{}".format), st.sampled_from(["", "'", '"'])
)
def test_html_extraction_ignores_attribute_quote_style(value, quote):
    html = re.sub(
        "(<[a-z][^>]*)>", rf"\1 data-x={quote}{value}{quote}>", make_quote_page()
    )
    assert extract_texts_at_paths(html, [*PAGE_XPATHS.values()]) == [
        "1,234.50",
        "900.00 - 1,250.75",
    ]
