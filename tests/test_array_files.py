"""Array files read in small blocks give what the reader of whole texts gives.  File texts are made up for the tests, or come from the export table."""

import pytest
from pyspark.sql import functions as F

from campusflow.plans import ingest
from campusflow.sources import array_files, intake
from tests.conftest import data_dir

BODIES = [
    "", " \n", "[]", " [ \n] ", "null", "7", '"a } [ b"', "{}", '{"a": {"b": 1}, "c": {"d": 2}, "e": 3}', '{"a": {"b": 1}, {"d": 2}}', '{"a": {"b": 1}}}',
    '[{"id": 1}]', ' [7, null, {"id": 2}, "x", [1, {"id": 3}], {"id": 4} , true ] \n', '[{"id": 1},]', '[,{"id": 1}]', '[{"id": 1},,{"id": 2}]',
    '[{"id": 1} {"id": 2}]', '[{"id": 1}', '[{"id": 1', '[{"id": 1}] x', '[{"id": 1}][{"id": 2}]', '[{"id": 1}]]', '{"id": 1}', '{"id": 1', "[1, 2, 3]", "[1, 2, 3",
    r'[{"name": "a } \" ] , [ {", "id": 5}, {"name": "\\"}, {"name": "}\\\"}{", "id": 6}, {"name": "é日本}"}]', r'[{"name": "a\}"}]', '[{"id": 1}, "}"]', '[{"id": 1}, "}]', "}", "}}", "[}", "[]}",
    "[" + ", ".join('{"id": %d, "scores": [{"subject": "a}", "score": %d}], "x": {"y": {}}}' % (i, i) for i in range(300)) + "]",
]


@pytest.mark.parametrize("block", [64, 1 << 27])
@pytest.mark.parametrize("source", ["made up", "odd"])
def test_files_in_blocks_match_whole_texts(spark, tmp_path, block, source):
    if source == "odd":
        bodies = [r.body for r in spark.read.parquet(f"{data_dir('odd')}/student_batches.parquet").select("body").collect()]
        bodies, block = bodies[:60], min(block * 40, 1 << 27)
    else:
        bodies = BODIES
    (tmp_path / "in").mkdir()
    for i, body in enumerate(bodies):
        (tmp_path / "in" / f"file {i:03}+é.json").write_bytes(body.encode())
    rows = spark.createDataFrame([(f"{i:03}", body) for i, body in enumerate(bodies)], "batch_path string, body string")
    number = F.regexp_extract("batch_path", r"file (\d+)\+é\.json$", 1).alias("batch_path")
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        segments = array_files.scan_array_files(spark, str(tmp_path / "in"), str(tmp_path / "pieces")).cache()
        found = {r[0]: r[1] for r in array_files.file_statuses(spark, str(tmp_path / "in"), segments).select(number, "status").collect()}
        values = segments.select(number, "segment", F.posexplode("elements").alias("place", "element"))
        got = [(r[0], r[3]) for r in values.select("batch_path", "segment", "place", F.to_json("element")).orderBy("batch_path", "segment", "place").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    whole = intake.parse_batches(rows)
    statuses = {r[0]: r[1] for r in whole.select("batch_path", "status").collect()}
    assert {i: (found.get(i), status, bodies[int(i)][:80]) for i, status in statuses.items() if found.get(i) != status} == {}
    elements = intake.array_elements(whole).orderBy("batch_path", "position").select("batch_path", F.to_json("element"))
    assert [row for row in got if found[row[0]] == "ok"] == [tuple(r) for r in elements.collect()]


def test_folder_load_keeps_the_last_element_and_lists_rejected_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, body in {"a.json": '[{"id": 1, "age": 5}, {"id": 1, "age": 6}, {"id": 2}]', "b.json": '[{"id": 1, "age": 9}', "c.json": '[{"id": 2, "age": 7}, 3]', "d.json": ""}.items():
        (tmp_path / "in" / name).write_text(body)
    table = ingest.ingest_export_folder(spark, str(tmp_path / "in"), str(tmp_path / "table"), work_dir=str(tmp_path / "work"))
    assert sorted((r.id, r.age) for r in table.collect()) == [(-1, -1), (1, 6), (2, 7)]
    again = ingest.ingest_export_folder(spark, str(tmp_path / "in"), str(tmp_path / "table"), work_dir=str(tmp_path / "work"))
    assert sorted(map(str, again.collect())) == sorted(map(str, table.collect()))
    rejected = spark.read.parquet(*map(str, (tmp_path / "work").glob("rejected_files-*")))
    assert {(r.batch_path[-6:], r.reason) for r in rejected.collect()} == {("b.json", "malformed"), ("d.json", "empty")}
