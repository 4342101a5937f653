from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rollcall.functions import text, times
from rollcall.functions.groups import format_group_list, parse_group_list
from tests.support import bag, create_df


def evaluate_expression(spark, expression, inputs, data_type="string"):
    df = create_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return dict(bag(df.select("x", expression)).keys())


def test_normalize_text_trims_lowercases_and_preserves_inner_characters(spark):
    cases = {
        "\t Ann@Example.com\xa0\u3000\n": "ann@example.com",
        "ÉMILIE  DUNN": "émilie  dunn",
        "Zoe\u0308": "zoe\u0308",
        "Nan": "nan",
        "Null": "null",
        "NA NA": "na na",
        **dict.fromkeys([None, "", " \xa0", "NA", " N/A\n", "NULL", "NaN", "nan"]),
    }
    assert evaluate_expression(spark, text.normalize_text("x"), cases) == cases


def test_nullify_placeholder_preserves_case_and_whitespace(spark):
    cases = {" Clerk\t": " Clerk\t", "n/a": "n/a", " NA ": None}
    assert evaluate_expression(spark, text.nullify_placeholder("x"), cases) == cases


def test_normalize_full_name_skips_missing_parts(spark):
    cases = [
        (" Ann ", "Abel", "ann  abel"),
        ("NA", "Abel", "abel"),
        ("Nan", None, "nan"),
    ]
    cases += [(None, "", None), (None, None, None)]
    names_df = create_df(spark, "first string, last string", cases)
    assert set(
        bag(names_df.withColumn("name", text.full_name("first", "last")))
    ) == set(cases)


def test_parse_flag_accepts_only_true_and_false(spark):
    cases = {
        "TRUE ": True,
        "\xa0false": False,
        "yes": None,
        "1": None,
        "t": None,
        None: None,
    }
    assert evaluate_expression(spark, text.parse_flag("x"), cases) == cases


@pytest.mark.parametrize(
    ("marker", "cases"),
    [
        ("a-", {"a-bob": "bob", "maria-r": "marir", "aa--x": "a-x", "A-bob": "A-bob"}),
        ("^a-", {"a-bob": "bob", "maria-r": "maria-r"}),
    ],
)
def test_strip_admin_marker_removes_matches_in_single_pass(spark, marker, cases):
    assert (
        evaluate_expression(spark, text.strip_admin_marker("x", marker), cases) == cases
    )


@pytest.mark.parametrize(
    ("separator", "cases"),
    [
        (",", {"B, a,,A\xa0,": "a,b", "x y ,NA": "na,x y", " , ": None, None: None}),
        ("|", {"CN=a,OU=b| CN=c": "cn=a,ou=b|cn=c"}),
        ("]", {"b]a": "a]b"}),
    ],
)
def test_group_lists_ignore_order_case_whitespace_and_duplicates(
    spark, separator, cases
):
    assert (
        evaluate_expression(
            spark, format_group_list(parse_group_list("x", separator), separator), cases
        )
        == cases
    )


def test_parse_time_reads_both_default_formats_without_timezone_shift(spark):
    in_dst_gap = datetime(2023, 3, 12, 2, 30)
    unparseable = [
        "never",
        "",
        "2024-02-30 10:00:00",
        "2/30/2024 1:00:00 PM",
        "2024-01-31",
        "0",
    ]
    unparseable += [
        "2024-01-31 24:00:00",
        "2024-01-31 23:59:60",
        "1/2/2024 13:00:00 PM",
    ]
    cases = {
        "\xa02024-01-31 21:05:09 ": datetime(2024, 1, 31, 21, 5, 9),
        "01/02/2024 09:05:09 PM": datetime(2024, 1, 2, 21, 5, 9),
        "1/1/1601 12:00:00 AM": datetime(1601, 1, 1),
        "2023-03-12 02:30:00": in_dst_gap,
        "3/12/2023 2:30:00 AM": in_dst_gap,
        **dict.fromkeys(unparseable),
    }
    assert evaluate_expression(spark, times.parse_time("x"), cases) == cases


def test_parse_time_supports_custom_formats(spark):
    formats = map(times.TimeForm.of, ["dd.MM.yyyy HH:mm", "yyyy-MM-dd'T'HH:mm:ss"])
    cases = {
        "31.01.2024 21:05": datetime(2024, 1, 31, 21, 5),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            ["30.02.2024 21:05", "31x01x2024 21:05", "2024-01-31 21:05:09"]
        ),
    }
    assert (
        evaluate_expression(spark, times.parse_time("x", list(formats)), cases) == cases
    )
    with pytest.raises(ValueError, match="not supported"):
        times.TimeForm.of("yyyy-MM-dd z")


def test_is_older_than_excludes_exact_cutoff(spark):
    cutoff = datetime(2023, 12, 18)
    cases = {cutoff: False, cutoff - timedelta(seconds=1): True, None: None}
    is_older = times.is_older_than("x", 45, date(2024, 2, 1))
    assert evaluate_expression(spark, is_older, cases, "timestamp_ntz") == cases


def test_seconds_between_ignores_dst_transitions(spark):
    start = datetime(2024, 3, 10, 1, 30)
    cases = {
        start + timedelta(hours=1): 3600,
        start + timedelta(hours=2, milliseconds=900): 7200,
    }
    elapsed = times.seconds_between(times.time_literal(start), F.col("x"))
    assert evaluate_expression(spark, elapsed, cases, "timestamp_ntz") == cases
