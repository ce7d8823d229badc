"""Tests for column expressions on small, hand-written inputs."""

import math

import pytest
from pyspark.sql import functions as F
from touchline.functions.csv_text import try_cast_text, split_fields
from touchline.functions.scoring import (
    blend_weight,
    blended_form,
    clamped_hit,
    defensive_bonus,
    linear_hit,
    next_free_transfers,
)


def evaluate_columns(spark, columns) -> list:
    return list(spark.range(1).select(*columns).first())


def test_blend_weight_ranges_exclude_gameweek_four(spark):
    blends = [
        blended_form(F.lit(4.0), F.lit(8.0), blend_weight(F.lit(gw)))
        for gw in (0, 3, 4, 5, 10, 11)
    ]
    assert evaluate_columns(spark, blends) == pytest.approx(
        [4.6, 4.6, 8.0, 5.6, 5.6, 8.0]
    )


def test_defensive_bonus_threshold_is_inclusive(spark):
    cases = {
        ("Defender", 10.0): 2.0,
        ("Defender", 9.99): 0.0,
        ("MID", 12.0): 2.0,
        ("Midfielder", 11.99): 0.0,
        ("Forward", 50.0): 0.0,
        ("DEF", None): 0.0,
        ("DEF", math.nan): 0.0,
        (None, 50.0): 0.0,
    }
    bonuses = [
        defensive_bonus(F.lit(position), F.lit(value).cast("double"))
        for position, value in cases
    ]
    assert evaluate_columns(spark, bonuses) == list(cases.values())


def test_transfer_hits_and_next_free_transfers(spark):
    cases = [
        (F.lit(buys), F.lit(free_transfers).cast("int"))
        for buys, free_transfers in ((0, 2), (3, 1), (0, 5), (1, None))
    ]
    assert evaluate_columns(spark, [linear_hit(*case) for case in cases]) == [
        -8,
        8,
        -20,
        None,
    ]
    assert evaluate_columns(spark, [clamped_hit(*case) for case in cases]) == [
        0,
        8,
        0,
        None,
    ]
    assert evaluate_columns(
        spark, [next_free_transfers(*case) for case in cases[:3]]
    ) == [3, 1, 5]


def test_fields_are_split_outside_quotes_only(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b",c': ["a,b", "c"],
        ',"say ""hi""",""': ["", 'say "hi"', ""],
        'five" tall,x': ['five" tall', "x"],
        '"' + 'x""' * 20_000 + '"': ['x"' * 20_000],
    }
    assert evaluate_columns(
        spark, [split_fields(F.lit(line)) for line in cases]
    ) == list(cases.values())


def test_numbers_are_parsed_strictly(spark):
    cases = {
        ("3.0", "int"): 3,
        ("-2", "int"): -2,
        ("3.5", "int"): None,
        ("3000000000", "int"): None,
        ("9007199254740993.0", "bigint"): 9007199254740993,
        ("tbc", "bigint"): None,
        ("1e-3", "double"): 0.001,
        ("5d", "double"): None,
    }
    assert evaluate_columns(
        spark, [try_cast_text(F.lit(text), dtype) for text, dtype in cases]
    ) == list(cases.values())
