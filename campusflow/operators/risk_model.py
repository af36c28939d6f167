"""Flag students at risk of failing (GPA below 1.5) from their other record fields.

Features come from built-in column expressions over the stored record (scores,
grade letters, attendance, credits, expenses, ...); the GPA and the name are never
used.  A gradient-boosted tree model from Spark ML is trained on the labelled
students outside the held-out set, then scores every student.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions import gpa as G

# Grade letters as points, for the mean grade feature.
GRADE_POINTS = {"A": 4.0, "B": 3.0, "C": 2.0, "D": 1.0, "F": 0.0}

NUMERIC = ("year_of_study", "age", "attendance", "children", "finished_credits", "income", "siblings")


def _mean(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0)))
    return F.when(F.size(values) > 0, total / F.size(values))


def _grade_points(letter: Column) -> Column:
    out = F.lit(None).cast("double")
    for g, p in GRADE_POINTS.items():
        out = F.when(F.upper(F.trim(letter)) == g, F.lit(p)).otherwise(out)
    return out


def features(students: DataFrame) -> DataFrame:
    """Numeric feature columns (``f_*``) for each student row."""
    scores = F.map_values(F.col("scores"))
    points = F.filter(F.transform(F.map_values(F.col("grades")), _grade_points), lambda x: x.isNotNull())
    cols = [F.col(c).cast("double").alias(f"f_{c}") for c in NUMERIC]
    cols += [
        F.coalesce(_mean(scores), F.lit(-1.0)).alias("f_score_mean"),
        F.coalesce(F.array_min(scores).cast("double"), F.lit(-1.0)).alias("f_score_min"),
        F.coalesce(F.array_max(scores).cast("double"), F.lit(-1.0)).alias("f_score_max"),
        F.size(scores).cast("double").alias("f_score_count"),
        F.coalesce(_mean(points), F.lit(-1.0)).alias("f_grade_mean"),
        F.size(F.filter(points, lambda x: x <= 1.0)).cast("double").alias("f_low_grades"),
        F.size(points).cast("double").alias("f_grade_count"),
        F.aggregate(F.map_values(F.col("student_expenses")), F.lit(0.0),
                    lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0))).alias("f_expenses"),
        F.size(F.col("languages")).cast("double").alias("f_languages"),
        F.size(F.col("health_conditions")).cast("double").alias("f_conditions"),
    ]
    return students.select("*", *cols)


def labelled(students: DataFrame) -> DataFrame:
    """Adds ``failed``: the label where the GPA is known (finite, not the -1.0 default)."""
    g = F.col("gpa").cast("double")
    known = ~F.isnan(g) & (g != F.lit(float("inf"))) & (g != F.lit(float("-inf"))) & (g != -1.0)
    return students.withColumn("failed", F.when(known, G.failed(F.col("gpa"))))


def held_out(id_col: Column) -> Column:
    return F.pmod(id_col, F.lit(5)) == 0


def fail_risk(students: DataFrame, seed: int = 7) -> DataFrame:
    """One row per student: label (or NULL), fail probability and the flag at 0.5."""
    data = features(labelled(students))
    feature_cols = [c for c in data.columns if c.startswith("f_")]
    train = data.where(F.col("failed").isNotNull() & ~held_out(F.col("id"))).withColumn(
        "label", F.col("failed").cast("double"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=feature_cols, outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed),
    ]).fit(train)
    scored = model.transform(data)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("id", "failed", p.alias("fail_probability"),
                         (p >= 0.5).alias("predicted_failed"))


def held_out_auc(scored: DataFrame) -> float:
    """ROC AUC of ``fail_probability`` against the label over held-out labelled students."""
    test = scored.where(F.col("failed").isNotNull() & held_out(F.col("id"))).select(
        F.col("failed").cast("double").alias("label"), F.col("fail_probability").alias("rawPrediction"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(test)
