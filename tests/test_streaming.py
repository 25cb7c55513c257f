"""Streaming jobs over landing folders: results equal the batch jobs, and a
stop and restart between arrivals neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F


from larder.operators import words
from larder.plans.exports import clean_export_lines
from larder.streaming import jobs
from larder.streaming.sinks import folder_stream, run_to_end

LINE_SCHEMA = "line_id long, doc string, line_no int, value string"


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_word_count_stream_survives_restart(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    first = [(i, "d", i, f"the cat {i % 3} THE") for i in range(20)]
    second = [(100 + i, "d", i, f"a dog\tthe {i % 2}") for i in range(15)] + [(200, "d", 1, "   ")]
    _land(spark, first, LINE_SCHEMA, landing)
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    run_to_end(jobs.start_word_count(folder_stream(spark, landing, schema, max_files=1), out, ckpt))
    _land(spark, second, LINE_SCHEMA, landing)
    run_to_end(jobs.start_word_count(folder_stream(spark, landing, schema, max_files=1), out, ckpt))
    # a third start with nothing new changes nothing
    run_to_end(jobs.start_word_count(folder_stream(spark, landing, schema, max_files=1), out, ckpt))
    got = {r.word: r["count"] for r in jobs.read_word_count(spark, out).collect()}
    all_rows = spark.createDataFrame(first + second, LINE_SCHEMA)
    expected = {r.word: r["count"] for r in words.word_counts(all_rows).collect()}
    assert got == expected


UPDATE_SCHEMA = (
    "update_id long, code string, arrived_at timestamp, modified_at timestamp, product_name string, brands string, "
    "energy_kcal_100g string, fat_100g string, carbohydrates_100g string, sugars_100g string, proteins_100g string, salt_100g string"
)


def _update(uid, arrived, good=True):
    t = dt.datetime(2024, 1, 1) + dt.timedelta(hours=arrived)
    measures = ["100", "1,5", "2", "3", "4", "0.5"] if good else ["n/a", "1", "2", "3", "4", "25"]
    return (uid, f"c{uid % 4}", t, dt.datetime(2023, 12, 31), f"name {uid}", None, *measures)


def test_clean_updates_stream_dedupes_across_batches(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    batches = [
        [_update(1, 0), _update(2, 0, good=False), _update(3, 1)],
        [_update(1, 5), _update(4, 5)],  # update 1 redelivered later
        [_update(2, 9, good=False), _update(5, 9, good=False), _update(3, 9)],
    ]
    schema = spark.createDataFrame([], UPDATE_SCHEMA).schema
    for batch in batches:
        _land(spark, batch, UPDATE_SCHEMA, landing)
        run_to_end(jobs.start_clean_updates(folder_stream(spark, landing, schema, max_files=1), out, ckpt))
    clean = jobs.read_clean_updates(spark, out).collect()
    assert sorted(r.update_id for r in clean) == [1, 3, 4]
    assert {r.update_id: r.product_name for r in clean}[1] == "name 1"
    assert {r.fat_100g for r in clean} == {1.5}
    quarantine = jobs.read_quarantine(spark, out).collect()
    assert sorted(r.update_id for r in quarantine) == [2, 5]
    assert {tuple(r.bad_features) for r in quarantine} == {("energy_kcal_100g", "salt_100g")}


EXPORT_SCHEMA = "file_name string, line_no long, line string"
HEADER = "code\tproduct_name\tbrands\tenergy-kcal_100g\tfat_100g\tcarbohydrates_100g\tsugars_100g\tproteins_100g\tsalt_100g"


def _file(name, rows, header=HEADER):
    return [(name, 1, header)] + [(name, i + 2, r) for i, r in enumerate(rows)]


def test_clean_files_stream_equals_batch(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    files = [
        _file("a.tsv", ["1\tA\tB\t100\t1\t2\t3\t4\t0,5", "2\tA\tB\t100\tn/a\t2\t3\t4\t0"]),
        _file("b.tsv", ["3\tC\tD\t50\t1\t2\t3\t4\t1"], header="code\tproduct_name\tfat_100g"),
        _file("c.tsv", ["4\tE\tF\t50\t1\t2\t3\t4\t1", "", "5\tG\tH\t5\t1\t2\t3\t4\t1\r"]),
    ]
    schema = spark.createDataFrame([], EXPORT_SCHEMA).schema
    for f in files:
        _land(spark, f, EXPORT_SCHEMA, landing)
        run_to_end(jobs.start_clean_files(folder_stream(spark, landing, schema, max_files=1), out, ckpt))
    run_to_end(jobs.start_clean_files(folder_stream(spark, landing, schema, max_files=1), out, ckpt))
    got = sorted(tuple(r) for r in jobs.read_clean_files(spark, out).collect())
    all_lines = spark.createDataFrame([r for f in files for r in f], EXPORT_SCHEMA)
    expected = sorted(tuple(r) for r in clean_export_lines(all_lines)[1].collect())
    assert got == expected
    assert [(r.file_name, list(r.missing)) for r in jobs.read_failed_files(spark, out).collect()] == [
        ("b.tsv", ["brands", "carbohydrates_100g", "energy-kcal_100g", "proteins_100g", "salt_100g", "sugars_100g"])
    ]


def test_product_upserts_stream(spark, scratch_dir):
    export = spark.createDataFrame(
        [("c0", "1704067200", "old", None, "1", "1", "1", "1", "1", "1")],
        "code string, last_modified_t string, product_name string, brands string, energy_kcal_100g string, fat_100g string, "
        "carbohydrates_100g string, sugars_100g string, proteins_100g string, salt_100g string",
    )
    table, landing, ckpt = f"{scratch_dir}/table", f"{scratch_dir}/landing", f"{scratch_dir}/ckpt"
    jobs.write_product_base(export, table)
    schema = spark.createDataFrame([], UPDATE_SCHEMA).schema
    newer = (7, "c0", dt.datetime(2024, 2, 1), dt.datetime(2024, 1, 2), "new", None, "2", "2", "2", "2", "2", "2")
    older = (8, "c0", dt.datetime(2024, 2, 2), dt.datetime(2023, 1, 1), "older", None, "3", "3", "3", "3", "3", "3")
    fresh = (9, "c9", dt.datetime(2024, 2, 2), dt.datetime(2023, 1, 1), "fresh", None, "3", "3", "3", "3", "3", "3")
    for batch in ([newer], [older, fresh], [newer]):
        _land(spark, batch, UPDATE_SCHEMA, landing)
        run_to_end(jobs.start_product_upserts(folder_stream(spark, landing, schema, max_files=1), table, ckpt))
    got = {r.code: (r.product_name, r.source) for r in jobs.read_product_table(spark, table).collect()}
    assert got == {"c0": ("new", "update"), "c9": ("fresh", "update")}


def test_batch_replayed_after_failure_is_written_once(spark, scratch_dir):
    from larder.streaming.sinks import read_batches, split_batch_writer

    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    rows = [(i, "d", i, f"w{i % 4}") for i in range(40)]
    _land(spark, rows, LINE_SCHEMA, landing)
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    failures = {"left": 1}

    def second_table(df):
        if failures["left"]:
            failures["left"] -= 1
            raise RuntimeError("stopped between the two writes")
        return df.where("line_id % 2 = 0")

    writer = split_batch_writer({"all": (f"{out}/all", lambda df: df), "even": (f"{out}/even", second_table)})

    def start():
        return (
            folder_stream(spark, landing, schema)
            .writeStream.foreachBatch(writer)
            .option("checkpointLocation", ckpt)
            .trigger(availableNow=True)
            .start()
        )

    with pytest.raises(Exception, match="stopped between the two writes"):
        start().awaitTermination()
    run_to_end(start())
    everything = read_batches(spark, f"{out}/all", schema).collect()
    even = read_batches(spark, f"{out}/even", schema).collect()
    assert sorted(r.line_id for r in everything) == list(range(40))
    assert sorted(r.line_id for r in even) == list(range(0, 40, 2))


def test_reading_a_stream_table_before_any_batch(spark, scratch_dir):
    from larder.streaming.sinks import read_batches

    empty = read_batches(spark, f"{scratch_dir}/nothing-yet", spark.createDataFrame([], LINE_SCHEMA).schema)
    assert empty.count() == 0
    assert "batch_id" in empty.columns


def test_upserts_independent_of_arrival_order(spark, sf001, scratch_dir):
    from larder.sources.tables import read_table

    export = read_table(spark, sf001, "product_export")
    updates = read_table(spark, sf001, "product_updates")
    expected = sorted(map(tuple, jobs.product_updates_upsert(spark, sf001).collect()), key=repr)
    for order_seed in (1, 2):
        table, landing, ckpt = (f"{scratch_dir}/{order_seed}/{p}" for p in ("table", "landing", "ckpt"))
        jobs.write_product_base(export, table)
        groups = updates.withColumn("g", F.abs(F.hash("update_id", F.lit(order_seed), "arrived_at")) % 4)
        for g in sorted(range(4), key=lambda x: (x * (order_seed + 2)) % 4):
            groups.where(F.col("g") == g).drop("g").coalesce(1).write.mode("append").parquet(landing)
            run_to_end(jobs.start_product_upserts(folder_stream(spark, landing, updates.schema, max_files=1), table, ckpt))
        got = sorted(map(tuple, jobs.read_product_table(spark, table).collect()), key=repr)
        assert got == expected


def test_earliest_message_of_an_id_counts(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    schema = spark.createDataFrame([], UPDATE_SCHEMA).schema
    late_bad = _update(7, 5, good=False)  # arrives later but is delivered first
    early_good = _update(7, 1)
    for batch in ([late_bad], [early_good]):
        _land(spark, batch, UPDATE_SCHEMA, landing)
        run_to_end(jobs.start_clean_updates(folder_stream(spark, landing, schema, max_files=1), out, ckpt))
    assert [r.update_id for r in jobs.read_clean_updates(spark, out).collect()] == [7]
    assert jobs.read_quarantine(spark, out).count() == 0


def test_scores_match_the_saved_model(spark, sf001, scratch_dir):
    from larder.plans.clustering import run_clustering
    from larder.sources.models import load_model
    from larder.sources.tables import read_table

    run = run_clustering(read_table(spark, sf001, "product_export"), f"{scratch_dir}/run", k=3)
    updates = read_table(spark, sf001, "product_updates")
    landing = f"{scratch_dir}/landing"
    updates.write.parquet(landing)
    run_to_end(jobs.start_clean_updates(folder_stream(spark, landing, updates.schema), f"{scratch_dir}/clean", f"{scratch_dir}/c1"))
    run_to_end(
        jobs.start_score_updates(
            folder_stream(spark, landing, updates.schema), run.model_path, f"{scratch_dir}/scores", f"{scratch_dir}/c2"
        )
    )
    clean = jobs.read_clean_updates(spark, f"{scratch_dir}/clean")
    expected = sorted(
        (r.update_id, r.code, r.cluster_id)
        for r in load_model(run.model_path).transform(clean).select("update_id", "code", "cluster_id").collect()
    )
    got = sorted(tuple(r) for r in jobs.read_scores(spark, f"{scratch_dir}/scores").collect())
    assert got == expected and len(got) > 0


def test_compaction_keeps_results(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    first = [(i, "d", i, f"the cat {i % 3}") for i in range(20)]
    second = [(100 + i, "d", i, f"a dog the {i % 2}") for i in range(15)]
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    _land(spark, first, LINE_SCHEMA, landing)
    run_to_end(jobs.start_word_count(folder_stream(spark, landing, schema), out, ckpt))
    assert jobs.compact_word_count(spark, out, ckpt) == 0
    assert jobs.compact_word_count(spark, out, ckpt) == 0  # nothing new: no second snapshot
    _land(spark, second, LINE_SCHEMA, landing)
    run_to_end(jobs.start_word_count(folder_stream(spark, landing, schema), out, ckpt))
    expected = {r.word: r["count"] for r in words.word_counts(spark.createDataFrame(first + second, LINE_SCHEMA)).collect()}
    assert {r.word: r["count"] for r in jobs.read_word_count(spark, out).collect()} == expected
    assert jobs.compact_word_count(spark, out, ckpt) == 1
    assert {r.word: r["count"] for r in jobs.read_word_count(spark, out).collect()} == expected
    assert spark.read.parquet(f"{out}/snapshot_index").count() == 2


def test_product_table_compaction(spark, sf001, scratch_dir):
    from larder.sources.tables import read_table

    updates = read_table(spark, sf001, "product_updates")
    table, landing, ckpt = f"{scratch_dir}/table", f"{scratch_dir}/landing", f"{scratch_dir}/ckpt"
    jobs.write_product_base(read_table(spark, sf001, "product_export"), table)
    halves = updates.randomSplit([0.5, 0.5], seed=3)
    for i, half in enumerate(halves):
        half.coalesce(1).write.mode("append").parquet(landing)
        run_to_end(jobs.start_product_upserts(folder_stream(spark, landing, updates.schema, max_files=1), table, ckpt))
        if i == 0:
            jobs.compact_product_table(spark, table, ckpt)
    got = sorted(map(tuple, jobs.read_product_table(spark, table).collect()), key=repr)
    expected = sorted(map(tuple, jobs.product_updates_upsert(spark, sf001).collect()), key=repr)
    assert got == expected


def test_compaction_leaves_out_a_half_written_batch(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    _land(spark, [(1, "d", 1, "cat dog")], LINE_SCHEMA, landing)
    run_to_end(jobs.start_word_count(folder_stream(spark, landing, schema), out, ckpt))
    # What a stream leaves that stopped while it wrote its second batch.
    spark.createDataFrame([("cat", 2)], jobs.WORD_COUNT_SCHEMA).write.parquet(f"{out}/batches/batch_id=1")
    assert jobs.compact_word_count(spark, out, ckpt) == 0
    _land(spark, [(2, "d", 2, "cat dog")], LINE_SCHEMA, landing)
    run_to_end(jobs.start_word_count(folder_stream(spark, landing, schema), out, ckpt))
    assert {r.word: r["count"] for r in jobs.read_word_count(spark, out).collect()} == {"cat": 2, "dog": 2}
