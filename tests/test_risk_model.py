"""The fail-risk model is judged on held-out students it never saw."""

import pytest
from pyspark.sql import functions as F

from campusflow.operators.risk_model import features, held_out_auc
from campusflow.plans import table_jobs

from .conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fail_risk_held_out_auc(spark, scale):
    scored = table_jobs.fail_risk_classifier(spark, data_dir(scale)).cache()
    assert held_out_auc(scored) >= 0.8
    bad = scored.where((F.col("fail_probability") < 0) | (F.col("fail_probability") > 1)
                       | (F.col("predicted_failed") != (F.col("fail_probability") >= 0.5))).count()
    assert bad == 0
    assert scored.count() == scored.select("id").distinct().count()
    stored = spark.read.parquet(f"{data_dir(scale)}/student_store.parquet")
    assert scored.count() == stored.select("id").distinct().count()
    scored.unpersist()


def test_features_ignore_gpa_and_name(spark):
    rows = spark.createDataFrame(
        [(1, 2, 20, 90, 0, 10, 100, 1, {"Math": 50}, {"Math": "B"}, {"rent": 5}, ["English"], [], 3.9, "x")],
        "id int, year_of_study int, age int, attendance int, children int, finished_credits int, income int, "
        "siblings int, scores map<string,int>, grades map<string,string>, student_expenses map<string,int>, "
        "languages array<string>, health_conditions array<string>, gpa float, name string")
    a = features(rows).select([c for c in features(rows).columns if c.startswith("f_")]).first()
    b_rows = rows.withColumn("gpa", F.lit(0.5).cast("float")).withColumn("name", F.lit("y"))
    b = features(b_rows).select([c for c in features(b_rows).columns if c.startswith("f_")]).first()
    assert a == b
    assert a.f_grade_mean == 3.0 and a.f_score_mean == 50.0
