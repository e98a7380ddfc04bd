"""Tests for column expressions and row cleaning on synthetic dirty data."""

import math
import sys
import unicodedata
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, regexp_extract, when
from pyspark.sql.types import StringType

from gavelcast.columns import check_cutoff_day, numeric_features
from gavelcast.functions.numbers import to_finite_double, round_to_cents, whole_number
from gavelcast.functions.text import (
    NON_WHITESPACE_PATTERN,
    category_level,
    null_if_blank,
)
from gavelcast.functions.vehicles import color_bucket, vehicle_age, vehicle_identity
from gavelcast.operators.cleaning import (
    drop_duplicate_columns,
    deduplicate_keep_last,
    normalize_levels,
    numeric_values,
)
from gavelcast.session import create_local_df
from tests.tables import EM_SPACE, NO_BREAK_SPACE


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_maps(spark, function, expected: dict, data_type="string") -> None:
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, data_type)))
        == expected
    )


def test_null_if_blank_treats_only_unicode_whitespace_as_blank(spark):
    separators = [
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)).startswith("Z")
    ]
    blanks = ["", *"\t\n\v\f\r\x85", *separators, "".join(separators), None]
    non_blanks = [" a ", "\N{ZERO WIDTH SPACE}", "\x00", "\n.\n"]
    assert_maps(
        spark, null_if_blank, dict.fromkeys(blanks) | dict(zip(non_blanks, non_blanks))
    )


def test_category_level_trims_only_surrounding_whitespace(spark):
    long_note = "x" + " " * 200_000 + "y"
    expected = {
        f"{NO_BREAK_SPACE}4x2\t": "4x2",
        " a \n b ": "a \n b",
        " \N{AUTOMOBILE}": "\N{AUTOMOBILE}",
        f" {long_note}{EM_SPACE}": long_note,
        EM_SPACE: "OTRO",
        None: "OTRO",
    }
    assert_maps(spark, category_level, expected)


def test_color_bucket_matches_on_prefix(spark):
    known = {
        "blanco perla": "BLANCO",
        "Plata": "PLATEADO",
        "PLATEADO": "PLATEADO",
        "cafe\nazul": "CAFE",
    }
    unknown = ["BLANCA", " rojo", "Café", "x\nrojo", "platino", "", None]
    assert_maps(spark, color_bucket, known | dict.fromkeys(unknown, "OTRO"))


def test_whole_number_parses_only_plain_32_bit_integers(spark):
    invalid_values = ["2015.0", "", "\t2015", "2015\n", "2147483648", "2O16", None]
    assert_maps(
        spark,
        whole_number,
        {" 2015 ": 2015, "+7": 7, "-0": 0} | dict.fromkeys(invalid_values),
    )


def test_to_finite_double_rejects_language_specific_literals(spark):
    invalid_values = [
        "2015d",
        "2015f",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        ".",
        "2014/2015",
        None,
    ]
    expected = {
        " 2015.0 ": 2015.0,
        ".5": 0.5,
        "7.": 7.0,
        "-1e3": -1000.0,
    } | dict.fromkeys(invalid_values)
    assert_maps(spark, lambda text: to_finite_double(text, StringType()), expected)


def test_round_to_cents_matches_numpy(spark):
    values = (np.arange(-2000, 2000) / 200).tolist()
    assert (
        apply_column_function(spark, round_to_cents, values, "double")
        == np.round(values, 2).tolist()
    )
    assert (
        apply_column_function(
            spark, round_to_cents, [math.nan, -math.inf, 1e308, None], "double"
        )
        == [None] * 4
    )


def test_vehicle_age_can_be_negative_and_does_not_overflow(spark):
    expected = {"2020": 4, "2030": -6, "-2147483648": 2147485672, "2020.0": None}
    assert_maps(spark, lambda year: vehicle_age(lit(date(2024, 1, 1)), year), expected)


def test_vehicle_identity_is_null_for_placeholder_plates(spark):
    assert_maps(
        spark,
        vehicle_identity,
        {" ab-1\t": "AB-1", "sin patente ": None, "S/P": None, " ": None, None: None},
    )


@pytest.mark.parametrize("day", [-15, 0, 2])
def test_rejects_cutoff_days_with_no_history_or_target_leakage(day):
    with pytest.raises(ValueError, match="-14 to -1"):
        check_cutoff_day(day)


def test_feature_names_depend_on_cutoff_day():
    assert [len(numeric_features(day)) for day in (-1, -2, -3, -14)] == [
        101,
        95,
        89,
        23,
    ]
    assert numeric_features(-2)[16:19] == ["acum_ofertas", "ofertas15", "ofertas14"]
    assert numeric_features(-2)[-1] == "vu3"


def test_missing_columns_get_default_values(spark):
    df = create_local_df(
        spark, [(" a", math.inf, None)], "marca string, vpca double, kilometraje bigint"
    )
    assert normalize_levels(df, ["marca", "color"]).select(
        "marca", "color"
    ).first() == ("a", "OTRO")
    assert (
        df.select(
            *numeric_values(df, ["marca", "vpca", "kilometraje", "minimo"]).values()
        ).first()
        == (0,) * 4
    )


def test_drop_duplicate_columns_keeps_first_occurrence(spark):
    assert drop_duplicate_columns(
        spark.sql("SELECT 1 a, 2 b, 3 a")
    ).first().asDict() == {"a": 1, "b": 2}


def test_deduplicate_keeps_last_row_even_with_null_values(spark):
    rows = [(None, 1, 5.0), (None, 2, None), ("", 1, 7.0), ("", 1, 7.0), ("a", 1, 1.0)]
    deduped_df = deduplicate_keep_last(
        create_local_df(spark, rows, "plate string, load int, price double"),
        ["plate"],
        ["load"],
        "removed",
    )
    assert set(deduped_df.collect()) == {
        (None, 2, None, 1),
        ("", 1, 7.0, 1),
        ("a", 1, 1.0, 0),
    }


def test_category_level_matches_reference_trim_without_using_regex(spark, plan_of):
    # Synthetic padding: every code point up to the last Unicode space, plus invalid UTF-8 bytes.
    paddings = [chr(code).encode() for code in range(0x3002)] + [
        b"\x85",
        b"\xa0",
        b"\xe2\x80",
    ]
    padded_rows = [
        (text,)
        for padding in paddings
        for text in (padding, padding + b"a b" + padding * 2)
    ]
    df = (
        create_local_df(spark, padded_rows, "raw binary")
        .repartition(2)
        .selectExpr("string(raw) AS text")
    )
    regex_trimmed = regexp_extract(
        "text", f"(?s){NON_WHITESPACE_PATTERN}(.*{NON_WHITESPACE_PATTERN})?", 0
    )
    level = category_level(col("text"))
    assert df.where(
        level == when(regex_trimmed != "", regex_trimmed).otherwise("OTRO")
    ).count() == len(padded_rows)
    plan = plan_of(df.select(level.alias("level"))).lower()
    assert "regexp" not in plan and "rlike" not in plan


def test_category_level_trims_only_once(spark, plan_of):
    df = spark.range(3).selectExpr("string(id) AS text")
    assert (
        plan_of(df.select(category_level(col("text")).alias("level"))).count("trim(")
        == 1
    )
