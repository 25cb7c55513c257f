"""Cleaning operators on small hand-made product rows, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder.operators import cleaning
from larder.presets import NUTRITION

COLS = ["code", *NUTRITION.columns, "extra"]


def _row(code, name="n", brand="b", e="100", f="1", c="2", s="3", p="4", salt="0,5"):
    return (code, name, brand, e, f, c, s, p, salt, "x")


ROWS = [
    _row("1"),
    _row("1"),  # exact repeat, kept twice
    _row("2", name=None, brand=None),  # NULL descriptive columns are fine
    _row("3", e="1000", f="100", c="0", s="-0.0", p="100", salt="20"),  # inclusive bounds
    _row("4", e=None),  # missing
    _row("5", f="n/a"),  # malformed
    _row("6", c="NaN"),  # NaN
    _row("7", s="-0,1"),  # below
    _row("8", salt="20.1"),  # above
    _row("9", e="Infinity"),  # above
    _row("10", p="1,234.5", salt="abc"),  # two malformed
    _row("11", e=" 1,5 "),
]


@pytest.fixture()
def products(spark):
    return spark.createDataFrame(ROWS, ", ".join(f"`{c}` string" for c in COLS))


def test_clean_keeps_complete_in_range_rows(products):
    kept = cleaning.clean(products, NUTRITION, keep=("code",)).collect()
    assert sorted(r.code for r in kept) == ["1", "1", "11", "2", "3"]
    assert [r.energy_kcal_100g for r in kept if r.code == "11"] == [1.5]
    assert cleaning.clean(products).columns == NUTRITION.columns


def test_clean_is_idempotent(products):
    once = cleaning.clean(products, NUTRITION)
    again = once.where(cleaning.is_clean(NUTRITION))
    assert sorted(once.collect(), key=str) == sorted(again.collect(), key=str)


def test_missing_columns_are_named_sorted(products):
    df = products.drop("salt_100g", "brands")
    with pytest.raises(ValueError, match="missing columns: brands, salt_100g"):
        cleaning.clean(df, NUTRITION)
    with pytest.raises(ValueError):
        cleaning.require_columns(products.withColumnRenamed("fat_100g", "FAT_100G"), NUTRITION.columns)


def test_funnel(products):
    parsed = cleaning.parse_measures(products, NUTRITION)
    row = cleaning.row_funnel(parsed, NUTRITION).first()
    assert (row.rows_before_cleaning, row.rows_after_cleaning) == (12, 5)


def test_drop_incomplete_keeps_out_of_range(products):
    parsed = cleaning.parse_measures(products, NUTRITION, keep=("code",))
    kept = {r.code for r in cleaning.drop_incomplete(parsed, NUTRITION.features).collect()}
    assert kept == {"1", "2", "3", "7", "8", "9", "11"}


def test_feature_quality_counts(products):
    rows = {r.feature: r for r in cleaning.feature_quality(products, NUTRITION).collect()}
    assert list(rows) == NUTRITION.features
    for r in rows.values():
        assert r.missing + r.malformed + r.nan + r.below + r.above + r.valid == len(ROWS)
    assert rows["energy_kcal_100g"].missing == 1
    assert rows["energy_kcal_100g"].above == 1
    assert rows["fat_100g"].malformed == 1
    assert rows["carbohydrates_100g"].nan == 1
    assert rows["sugars_100g"].below == 1
    assert rows["salt_100g"].above == 1
    assert rows["salt_100g"].malformed == 1


def test_rejected_rows(products):
    rejected = {r.code: r.bad_features for r in cleaning.rejected_rows(products, NUTRITION).collect()}
    assert rejected == {
        "4": ["energy_kcal_100g"],
        "5": ["fat_100g"],
        "6": ["carbohydrates_100g"],
        "7": ["sugars_100g"],
        "8": ["salt_100g"],
        "9": ["energy_kcal_100g"],
        "10": ["proteins_100g", "salt_100g"],
    }
    raw = cleaning.rejected_rows(products, NUTRITION).where(F.col("code") == "10").first()
    assert raw.proteins_100g == "1,234.5"
