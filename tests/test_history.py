"""Record versions against a plain loop over the typed lines, and folders of raw files of any size."""

import os
from itertools import groupby

from pyspark.sql import functions as F

from campusflow import schema as S
from campusflow.operators import history
from campusflow.operators.dominance import rank_within
from campusflow.plans import ingest, table_jobs
from campusflow.session import new_work_dir
from campusflow.sources import intake

from .compare import as_bag, norm
from .conftest import data_dir


def test_history_equals_a_loop_over_the_lines(spark):
    folder = data_dir("odd")
    order = ("src_path", "line_no", "line_id")
    typed = intake.typed_lines(intake.parse_lines(intake.read_lines(spark, f"{folder}/student_lines.parquet")), order)
    rows = sorted(typed.collect(), key=lambda r: (r.id, r.src_path, r.line_no, r.line_id))
    want = []
    for _, own in groupby(rows, key=lambda r: r.id):
        versions = []
        for row in own:
            record = [row[c] for c in S.RECORD_COLUMNS]
            if not versions or norm(versions[-1][1]) != norm(record):
                versions.append((row.src_path.split("dt=")[1][:10], record))
        ends = [day for day, _ in versions[1:]] + [None]
        want += [(record[0], n, day, end, *record[1:]) for n, ((day, record), end) in enumerate(zip(versions, ends), 1)]
    got = table_jobs.student_history(spark, folder).withColumn("valid_from", F.col("valid_from").cast("string")).withColumn(
        "valid_to", F.col("valid_to").cast("string"))
    assert as_bag(got.collect()) == as_bag(want)


def test_large_export_file_is_loaded_whole_and_bad_ones_are_listed(spark):
    root = new_work_dir(spark, "exports")
    os.makedirs(f"{root}/files/a b+c")
    element = '{"id": %d, "name": "' + "x" * 100_000 + '"}'  # made up for the test
    with open(f"{root}/files/a b+c/1.json", "w") as f:
        f.write("[" + ", ".join(element % i for i in range(1400)) + "]\n")
    with open(f"{root}/files/a b+c/2.json", "w") as f:
        f.write('[{"id": 3, "name": "later"}]')
    with open(f"{root}/files/cut.json", "w") as f:
        f.write('[{"id": 5}')
    for _ in range(2):  # a second run changes nothing
        rows = ingest.ingest_export_folder(spark, f"{root}/files", f"{root}/table", work_dir=f"{root}/side")
        assert rows.count() == 1400
        assert rows.where("name = 'later'").select("id").collect() == [(3,)]
    bad = spark.read.parquet(*[f"{root}/side/{d}" for d in os.listdir(f"{root}/side") if d.startswith("rejected")]).distinct().collect()
    assert [(r.batch_path.rsplit("/", 1)[1], r.reason) for r in bad] == [("cut.json", "malformed")]


def test_landing_folder_order_and_line_ends(spark):
    root = new_work_dir(spark, "landing-folder")
    os.makedirs(f"{root}/files/dt=2026-01-05")
    with open(f"{root}/files/dt=2026-01-05/Z.jsonl", "w", newline="") as f:
        f.write('{"id": 1, "age": 1}\r\n{"id": 1,\r "age": 2}\n{"id": 5}{"id": 6}\n{"id": 5} x\n\n' + '{"id": 2, "age": 7}\n' * 3000)
    with open(f"{root}/files/dt=2026-01-05/a.jsonl", "w") as f:
        f.write('{"id": 2, "age": 8}')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        rows = ingest.ingest_landing_folder(spark, f"{root}/files", f"{root}/table", work_dir=f"{root}/side")
        assert {r.id: r.age for r in rows.collect()} == {1: 2, 2: 8}
        lines = intake.read_landing_files(spark, f"{root}/files")
        assert lines.select("src_path", "line_no").distinct().count() == 3006
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_only_keys_and_places_are_ranked(spark, monkeypatch):
    """Wide records would be written and shuffled with every ranking."""
    ranked = []

    def noted(rows, *args):
        ranked.append(rows.columns)
        return rank_within(rows, *args)

    monkeypatch.setattr(history, "rank_within", noted)
    rows = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (1, "b", 3)], "id int, name string, n int")
    versions = history.record_versions(rows, "id", ["n"], ["id", "name"], F.lit("2026-01-01"))
    assert sorted((r.version, r.name) for r in versions.collect()) == [(1, "a"), (2, "b")]
    assert len(ranked) == 2 and all("name" not in columns for columns in ranked)


def test_previous_value_is_known_across_slices(spark):
    rows = spark.range(5000).select((F.col("id") % 7 == 0).cast("int").alias("key"), F.col("id").alias("n"), (F.col("id") * 3).alias("value"))
    ranked = {(r.key, r.place): (r.value, r.previous) for r in rank_within(rows, ["key"], ["n"], "place", "value").collect()}
    assert len(ranked) == 5000
    assert all(previous == ranked.get((key, place - 1), (None,))[0] for (key, place), (_, previous) in ranked.items())
