"""Odd CSV fields: quotes, separators and numbers that only look like ones."""

import pytest

from farebox.functions.values import NUMBER_PATTERN, parse_double, parse_integer, unquote
from farebox.operators import quality, suite
from farebox.sources.landing import file_month, parse_data_lines, split_outside_quotes


def value(spark, text, column):
    df = spark.createDataFrame([(text,)], "x string")
    return df.select(column(df["x"])).first()[0]


@pytest.mark.parametrize("line,fields", [
    ('a,"b,c",d', ["a", '"b,c"', "d"]), ('"N""Y",x', ['"N""Y"', "x"]), ('"a"",b",c', ['"a"",b"', "c"]),
    ('a,"open,b', ["a", '"open,b']), ("", [""]), (",", ["", ""])])
def test_split_outside_quotes(spark, line, fields):
    assert value(spark, line, split_outside_quotes) == fields


def test_a_line_of_quotes_is_split(spark):
    assert len(value(spark, '"' * 100_000 + ",x", split_outside_quotes)) == 2


def test_unquote_keeps_line_separators(spark):
    assert value(spark, '"a\u2028""b"', unquote) == 'a\u2028"b'


@pytest.mark.parametrize("text,number", [("12d", None), ("1.5f", None), ("0x1p3", None), ("12", 12.0), (" -1.5e2 ", -150.0), (".5", 0.5)])
def test_only_plain_decimals_are_numbers(spark, text, number):
    assert value(spark, text, parse_double) == number
    assert value(spark, text, parse_integer) == (int(number) if number and number == int(number) else None)


def test_a_field_is_matched_as_a_number_once(spark):
    lines = spark.createDataFrame([(1, "a.csv", 1, "tpep_pickup_datetime,vendorid,total_amount"), (2, "a.csv", 2, "NA,2.0,2.5")],
                                  "line_id long, file_name string, line_number int, line string")
    parsed = parse_data_lines(lines, ["vendorid", "total_amount"])
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(NUMBER_PATTERN) == 2          # one step for integers, one for other numbers
    assert parsed.select("status", "vendorid", "total_amount").collect() == [("ok", 2, 2.5)]


def test_month_comes_from_the_whole_file_name(spark):
    assert value(spark, "landing/a/output_2021-01.csv.gz", file_month) == "2021-01"
    assert value(spark, "landing/a/old_output_2021-01.csv.gz", file_month) is None


def test_sql_check_needs_every_value(spark):
    assert not quality.check_sql(spark, "c", "SELECT 1, 0").first()["passed"]
    assert quality.check_sql(spark, "c", "SELECT 1, 'x'").first()["passed"]


def test_no_rules_give_no_report(spark):
    assert suite.run_rules([], {"raw_trips": spark.range(1)}).count() == 0
