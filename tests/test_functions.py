import csv
import itertools
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from dosetally.functions import delimited, display, labels, text, values


def evaluate(spark, inputs, *expressions, kind="string"):
    """Evaluate the expressions with the inputs as column ``x`` and return a dict mapping each input to its result."""
    rows = (
        spark.createDataFrame([(value,) for value in inputs], f"x {kind}")
        .select(*expressions)
        .collect()
    )
    return {
        value: tuple(row) if len(row) > 1 else row[0]
        for value, row in zip(inputs, rows)
    }


def test_label_extraction_rules(spark):
    expected = {
        "COVID-19 ALFA - LOTE A": ("ALFA ", "ALFA", "ALFA"),
        "COVID-19 ALFA": ("ALFA", "ALFA", "ALFA"),
        "COVID-19 OMEGA-2 - LOTE A": ("OMEGA", "OMEGA", "OMEGA-2"),
        "COVID-19 PEDIÁTRICA - ALFA": ("PEDIÁTRICA ", "PEDIÁTRICA", "PEDIÁTRICA"),
        "covid-19 DELTA - LOTE A": ("covid", "covid", "DELTA"),
        "COVID-19\u00a0DELTA\t": ("COVID", "DELTA", "COVID-19\u00a0DELTA"),
        '""COVID-19 DELTA"': ('""COVID', '""COVID', "DELTA"),
        "COVID-19 - ALFA": ("COVID", "COVID", "- ALFA"),
        "COVID-19  - ALFA": (" ", "", ""),
        "COVID-19": ("COVID", "COVID", "COVID-19"),
        "-SEM NOME": ("", None, "-SEM NOME"),
        " ": (" ", "", ""),
        None: (None, None, None),
    }
    rules = [
        labels.extract_label_regex("x"),
        labels.extract_label_regex_trimmed("x"),
        labels.extract_label_delimited("x"),
    ]
    assert evaluate(spark, list(expected), *rules) == expected


def test_label_prefix_is_matched_literally(spark):
    expected = {"H1.N1 (A) GAMA - X": "GAMA ", "H1xN1 A GAMA": "H1xN1 A GAMA"}
    assert (
        evaluate(
            spark, list(expected), labels.extract_label_regex("x", prefix="H1.N1 (A)")
        )
        == expected
    )


def test_text_cleaning_functions(spark):
    cleaners = [
        text.upper_key,
        text.strip_quotes,
        text.strip_padding,
        text.trim_white_space,
        text.is_filled,
    ]
    expected = {
        '"" ß"': ('"" SS"', " ß", "ß", '"" ß"', True),
        "\u3000\tsp\u00a0": (
            "\u3000\tSP\u00a0",
            "\u3000\tsp\u00a0",
            "\u3000\tsp\u00a0",
            "sp",
            True,
        ),
        "": ("", "", "", "", False),
        None: (None, None, None, None, False),
    }
    assert (
        evaluate(spark, list(expected), *[clean("x") for clean in cleaners]) == expected
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_dates_and_ages_are_parsed_strictly(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    invalid_dates = [
        "2021-02-29",
        "2021-7-5",
        "2021-07-05 ",
        "2021-07-05\n",
        "0000-01-01",
        "+2021-07-05",
        "",
        None,
    ]
    expected_dates = {
        "2020-02-29": date(2020, 2, 29),
        "0001-01-01": date.min,
    } | dict.fromkeys(invalid_dates)
    assert (
        evaluate(spark, list(expected_dates), values.parse_date("x")) == expected_dates
    )

    invalid_ages = ["121", "0012", "-1", "41.0", " 4", "4\n", "99999999999", None]
    expected_ages = {
        "011": (11, "0-11"),
        "12": (12, "12-17"),
        "120": (120, "60+"),
    } | dict.fromkeys(invalid_ages, (None, "unknown"))
    assert (
        evaluate(
            spark, list(expected_ages), values.parse_age("x"), values.age_band("x")
        )
        == expected_ages
    )


def test_date_and_week_start_use_utc(spark):
    expected = {
        datetime(2022, 1, 3, 0, 0, tzinfo=UTC): (date(2022, 1, 3), date(2022, 1, 3)),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC): (
            date(1969, 12, 31),
            date(1969, 12, 29),
        ),
    }
    day = values.utc_date("x")
    assert (
        evaluate(spark, list(expected), day, values.week_start(day), kind="timestamp")
        == expected
    )


def test_chart_labels_and_colors(spark):
    color = display.lookup_or_default("x", display.REGION_COLORS, "grey")
    expected = {
        "Sul": ("#8B5CF6", "Sul — A"),
        "sul": ("grey", "sul — A"),
        None: ("grey", None),
    }
    assert (
        evaluate(spark, list(expected), color, display.concat_label("x", F.lit("A")))
        == expected
    )


def test_measures_and_shares_round_half_up(spark):
    measures = {12.0: "12.0s", 6.25: "6.3s", 1234.56: "1234.6s", None: None}
    assert (
        evaluate(
            spark, list(measures), display.format_measure("x", 1, "s"), kind="double"
        )
        == measures
    )
    shares = {125: "6.3%", 23: "1.2%", 3: "0.2%", 2000: "100.0%"}
    assert (
        evaluate(
            spark, list(shares), display.format_share("x", F.lit(2000)), kind="bigint"
        )
        == shares
    )


def test_field_splitting_matches_csv_module(spark):
    lines = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product('a";\\', repeat=size)
    ]
    actual = evaluate(
        spark,
        lines,
        delimited.split_fields("x"),
        delimited.field_count("x"),
        delimited.split_fields(delimited.select_fields("x", [0, 2])),
        delimited.ends_inside_quotes("x"),
        delimited.is_well_formed_record("x", F.lit(2)),
    )
    for line in lines:
        fields = next(csv.reader([line], delimiter=";")) or [""]
        has_open_quote = len(list(csv.reader([line, "next"], delimiter=";"))) == 1
        selected = fields[0:3:2] if len(fields) > 2 else ["", ""]
        assert actual[line] == (
            fields,
            len(fields),
            selected,
            has_open_quote,
            len(fields) == 2 and not has_open_quote,
        ), line


def test_splits_very_long_records_without_truncation(spark):
    line = ";".join(['"a""b"'] * 30_000) + ';"' + '""x' * 100_000
    expressions = [
        F.size(delimited.split_fields("x")),
        delimited.ends_inside_quotes("x"),
    ]
    assert evaluate(spark, [line], *expressions)[line] == (30_001, True)
