import datetime as dt

import pytest

from skyfold.operators.clean import clean_missing_values, clean_table, parse_dates, standardize_column_names


def test_trim_and_tokens(spark):
    df = spark.createDataFrame([(" Madrid ",), ("",), (" N/A ",), ("null",)], "city string")
    assert [r.city for r in clean_missing_values(df).collect()] == ["Madrid", None, None, None]


def test_unicode_whitespace_and_case(spark):
    df = spark.createDataFrame([("\tLyon\n",), (" Porto ",), (" none ",), ("Nancy",), ("NaN",), ("na",)], "city string")
    assert [r.city for r in clean_missing_values(df).collect()] == ["Lyon", "Porto", None, "Nancy", None, None]


def test_numeric_nan_untouched(spark):
    df = spark.createDataFrame([(float("nan"), "x")], "v double, s string")
    row = clean_missing_values(df).first()
    assert row.v != row.v and row.s == "x"


def test_cleaning_twice_is_cleaning_once(spark):
    df = spark.createDataFrame([(" a ", " N/A "), ("b\t", "c")], "x string, y string")
    once = clean_missing_values(df)
    assert sorted(once.collect()) == sorted(clean_missing_values(once).collect())


def test_parsed_types_and_values_that_do_not_match(spark):
    df = spark.createDataFrame([("1987-12-31", "2022-02-28 23:59:59"), ("31/12/1987", "TBA"), (None, None)], "built string, left_at string")
    out = parse_dates(df, date_columns=["built"], datetime_columns=["left_at"])
    assert dict(out.dtypes) == {"built": "date", "left_at": "timestamp_ntz"}
    assert [tuple(r) for r in out.collect()] == [(dt.date(1987, 12, 31), dt.datetime(2022, 2, 28, 23, 59, 59)), (None, None), (None, None)]


def test_a_final_line_break_is_padding(spark):
    df = spark.createDataFrame([("2024-03-01\n", "2024-03-01 08:30:00\n")], "d string, t string")
    assert tuple(parse_dates(df, ["d"], ["t"]).first()) == (None, None)


def test_only_text_is_parsed(spark):
    df = spark.createDataFrame([(20240301, dt.date(2024, 3, 1))], "d bigint, t date")
    assert parse_dates(df, ["d"], ["t"]).collect() == df.collect()


def test_strict_layouts(spark):
    df = spark.createDataFrame(
        [("2020-02-30", "2020-01-04"), ("2020-1-5", "2020-01-04T08:30:00"), (" 2020-01-01", "2020-01-04 08:30:00.5"),
         ("2020/01/01", " 2020-01-04 08:30:00")],
        "d string, t string",
    )
    rows = parse_dates(df, ["d"], ["t"]).collect()
    assert [r.d for r in rows] == [None, dt.date(2020, 1, 5), None, None]
    assert [r.t for r in rows] == [None, None, dt.datetime(2020, 1, 4, 8, 30, 0, 500000), None]


def test_parse_ignores_session_time_zone(spark):
    # 02:30 does not exist on this day in New York; a zone-free parse keeps it.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2023-03-12 02:30:00",)], "t string")
        assert parse_dates(df, datetime_columns=["t"]).first().t == dt.datetime(2023, 3, 12, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_absent_and_typed_columns_skipped(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1),)], "d date")
    out = parse_dates(df, date_columns=["d", "missing"], datetime_columns=["other"])
    assert out.dtypes == [("d", "date")]


def test_clean_table_deduplicates_after_normalising(spark):
    schema = "` Aircraft Registration ` string, `Build Date` string, Notes string"
    df = spark.createDataFrame([(" ie123 ", "2020-01-01", " N/A "), ("ie123", "2020-01-01", "null")], schema)
    out = clean_table(df, date_columns=["Build Date"])
    assert out.columns == [" Aircraft Registration ", "Build Date", "Notes"]
    rows = out.collect()
    assert len(rows) == 1 and rows[0][0] == "ie123" and rows[0][1] == dt.date(2020, 1, 1) and rows[0][2] is None


def test_clean_table_keeps_repeats_when_asked(spark):
    df = spark.createDataFrame([("a",), (" a",)], "x string")
    assert clean_table(df, drop_duplicates=False).count() == 2


def test_standardize_names(spark):
    df = spark.createDataFrame([(1, 2)], "` ROUTE CODE\t` int, `Leg Number` int")
    assert standardize_column_names(df).columns == ["route_code", "leg_number"]
    assert standardize_column_names(df, underscores=False).columns == ["route code", "leg number"]


def test_standardize_names_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`A B` int, ` a_b ` int")
    with pytest.raises(ValueError):
        standardize_column_names(df)
