"""Scanning raw export lines: headers, quotes, short and long rows."""

from __future__ import annotations

from pathlib import Path

import pytest

from larder.presets import NUTRITION
from larder.sources import delimited

HEADER = "code\tproduct_name\tbrands\tenergy-kcal_100g\tfat_100g\tcarbohydrates_100g\tsugars_100g\tproteins_100g\tsalt_100g"
REVERSED = "salt_100g\tproteins_100g\tsugars_100g\tcarbohydrates_100g\tfat_100g\tenergy-kcal_100g\tbrands\tproduct_name\tcode\tserving_size"
SHORT = "code\tproduct_name\tenergy-kcal_100g\tfat_100g\tcarbohydrates_100g\tsugars_100g\tproteins_100g"

LINES = [
    ("a.tsv", 1, HEADER + "\r"),
    ("a.tsv", 2, "1\tName\tBrand\t100\t1\t2\t3\t4\t0,5\r"),
    ("a.tsv", 3, "\r"),
    ("a.tsv", 4, '2\t"Quoted\tname"\tB\t1\t2'),
    ("a.tsv", 5, '3\t"Unclosed\tname\tB\t1'),
    ("a.tsv", 6, "4\t\t\t1\t2\t3\t4\t5\t6\textra\tmore"),
    ("a.tsv", 7, " 5\t leading\t"),
    ("b.tsv", 1, REVERSED),
    ("b.tsv", 2, "0.1\t4\t3\t2\t1\t100\tBr\tNm\t9\t30 g"),
    ("c.tsv", 1, SHORT),
    ("c.tsv", 2, "7\tShort file\t100\t1\t2\t3\t4"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def test_scan_records(lines):
    cols = ["code", "product_name", "brands", "energy_kcal_100g", "fat_100g", "salt_100g"]
    got = {
        (r.file_name, r.line_no): tuple(r[c] for c in cols)
        for r in delimited.scan_export_lines(lines, cols).collect()
    }
    assert got == {
        ("a.tsv", 2): ("1", "Name", "Brand", "100", "1", "0,5"),
        ("a.tsv", 4): ("2", "Quoted\tname", "B", "1", "2", None),
        ("a.tsv", 5): ("3", "Unclosed\tname\tB\t1", None, None, None, None),
        ("a.tsv", 6): ("4", None, None, "1", "2", "6"),
        ("a.tsv", 7): (" 5", " leading", None, None, None, None),
        ("b.tsv", 2): ("9", "Nm", "Br", "100", "1", "0.1"),
        ("c.tsv", 2): ("7", "Short file", None, "100", "1", None),
    }


def test_header_check(lines):
    got = {r.file_name: (r.missing, r.ok) for r in delimited.header_check(lines, NUTRITION.required_headers).collect()}
    assert got == {
        "a.tsv": ([], True),
        "b.tsv": ([], True),
        "c.tsv": (["brands", "salt_100g"], False),
    }
    with pytest.raises(ValueError, match="'c.tsv' is missing columns: brands, salt_100g"):
        delimited.require_headers(delimited.header_check(lines, NUTRITION.required_headers))


def test_read_delimited_file(spark, scratch_dir):
    path = f"{scratch_dir}/products.tsv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("product_name\tenergy-kcal_100g\n")
        fh.write("A\t1,5\n")
        fh.write("B\n")
    df = delimited.normalize_export_columns(delimited.read_delimited(spark, path))
    assert df.columns == ["product_name", "energy_kcal_100g"]
    assert sorted(tuple(r) for r in df.collect()) == [("A", "1,5"), ("B", None)]


def test_strict_file_cleaning_names_missing_columns(lines):
    from larder.plans.exports import clean_export_lines

    _, clean = clean_export_lines(lines)
    assert {r.file_name for r in clean.collect()} <= {"a.tsv", "b.tsv"}
    with pytest.raises(ValueError, match="brands, salt_100g"):
        clean_export_lines(lines, strict=True)


def test_each_file_is_read_by_its_own_header(spark, scratch_dir):
    files = {"a.tsv": "fat\tsalt\n1\t2\n", "b c.tsv": "salt\tfat\tnote\r\n4\t3\tx\r\n", "d.tsv": "fat\tsalt\n5\t6\n"}
    for name, text in files.items():
        Path(scratch_dir, name).write_bytes(text.encode())
    rows = delimited.read_delimited(spark, f"{scratch_dir}/*.tsv", required=["fat", "salt"]).select("fat", "salt", "note").collect()
    assert sorted(map(tuple, rows)) == [("1", "2", None), ("3", "4", "x"), ("5", "6", None)]


def test_file_without_a_required_column_is_named(spark, scratch_dir):
    Path(scratch_dir, "whole.tsv").write_text("energy-kcal_100g\tsalt\n1\t2\n")
    Path(scratch_dir, "short.tsv").write_text("energy-kcal_100g\n1\n")
    with pytest.raises(ValueError, match="short.tsv' is missing columns: salt$"):
        delimited.read_delimited(spark, scratch_dir, required=["energy_kcal_100g", "salt"])
