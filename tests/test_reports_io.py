"""CSV reports read back exactly; models reload with the same predictions."""

from __future__ import annotations

import glob

from pyspark.sql import types as T

from larder.sources.reports import read_report, write_report


def test_report_round_trip(spark, scratch_dir):
    schema = T.StructType(
        [
            T.StructField("cluster", T.IntegerType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("brands", T.StringType()),
            T.StructField("x", T.DoubleType()),
        ]
    )
    rows = [
        (0, " leading space", "A, B", 0.1 + 0.2),
        (0, 'say "hi"', None, -0.0),
        (1, "Crème brûlée", "", 1e-300),
        (1, "tab\there", "trailing ", 123456789.123456789),
        (2, None, "x", 15.80000025),
    ]
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch_dir}/report"
    write_report(df, path)
    write_report(df, path)  # replaces the folder's contents
    assert len(glob.glob(f"{path}/part-*.csv")) == 1
    back = read_report(spark, path, schema).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)
