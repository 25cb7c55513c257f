"""The submitted-job entry runs both jobs end to end on files."""

from __future__ import annotations

import os

from larder import cli
from larder.plans.clustering import read_run_record
from larder.sources.text import read_text, write_text
from larder.operators.words import word_count

HEADER = "product_name\tbrands\tenergy-kcal_100g\tfat_100g\tcarbohydrates_100g\tsugars_100g\tproteins_100g\tsalt_100g"


def test_cluster_job_from_tsv(spark, scratch_dir):
    path = f"{scratch_dir}/products.tsv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + "\n")
        for i in range(60):
            base = (100, 5, 10, 2, 3, 0.5) if i % 2 else (500, 30, 60, 40, 6, 1.5)
            fh.write("\t".join([f"P{i}", "B"] + [str(v + i % 5).replace(".", ",") for v in base]) + "\n")
        fh.write("bad\tB\tn/a\t1\t1\t1\t1\t1\n")
    out = f"{scratch_dir}/out"
    assert cli.main(["cluster", "--input", path, "--output-dir", out, "--k", "2", "--run-id", "cli-run"]) == 0
    record = read_run_record(spark, out).first()
    assert (record.run_id, record.rows_before_cleaning, record.rows_after_cleaning) == ("cli-run", 61, 60)
    assert sorted(os.listdir(out)) == ["cluster_stats", "metrics.json", "model"]


def test_wordcount_job_and_text_round_trip(spark, scratch_dir):
    lines = ["hello spark", "hello pyspark", "spark is fast", "pyspark is python api for spark"]
    src = spark.createDataFrame([(s,) for s in lines], "value string")
    write_text(src, f"{scratch_dir}/text")
    back = read_text(spark, f"{scratch_dir}/text")
    assert sorted(r.value for r in back.collect()) == sorted(lines)
    assert cli.main(["wordcount", "--input", f"{scratch_dir}/text", "--output", f"{scratch_dir}/counts"]) == 0
    assert [tuple(r) for r in word_count(back).collect()][:2] == [("spark", 3), ("hello", 2)]
