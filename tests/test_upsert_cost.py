"""Upserts that write their own rows only, against a plain dictionary."""

import glob
import random

from campusflow.session import new_work_dir
from campusflow.sources.keyed_table import KeyedTable


def test_small_upserts_write_few_rows_and_read_as_one_table(spark):
    path = new_work_dir(spark, "upserts")
    rows = spark.range(200_000).selectExpr("id", "uuid() AS value")
    table = KeyedTable(spark, path, ["id"], rows.schema, by_changes=True)
    table.upsert(rows)
    want = {r.id: r.value for r in table.read().collect()}
    draw, snapshots = random.Random(1), [want]
    for step in range(7):
        new = {draw.randrange(200_010): f"{step}" for _ in range(20)} | {step // 2: f"again {step}"}
        before = set(glob.glob(f"{path}/version-*"))
        table.upsert(spark.createDataFrame(list(new.items()), rows.schema))
        written = set(glob.glob(f"{path}/version-*")) - before
        assert sum(spark.read.parquet(folder).count() for folder in written) < 400
        snapshots.append(snapshots[-1] | new)
    again = KeyedTable(spark, path, ["id"], rows.schema, by_changes=True)
    assert again.current_version() == 8 and len(again._layers(8)) <= 4
    for version in (1, 4, 8):  # older versions stay readable
        got = again.read_version(version).collect()
        assert len(got) == len(snapshots[version - 1]) and {r.id: r.value for r in got} == snapshots[version - 1]


def test_large_changes_are_folded_into_a_complete_snapshot(spark):
    path = new_work_dir(spark, "large-upserts")
    table = KeyedTable(spark, path, ["id"], spark.range(1).schema, by_changes=True)
    for start in (0, 500, 1000):
        table.upsert(spark.range(start, start + 1000))
    assert [since for _, since in table._layers(3)] == [0]
    assert table.read().count() == table.read().distinct().count() == 2000
