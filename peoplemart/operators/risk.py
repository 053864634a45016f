"""Attrition risk: a classifier of leaving within three months, per employee-month.

Examples are (employee, month) pairs of the staged snapshot up to the last
reported month.  The label is whether the employee has a staged termination
in one of the next ``horizon`` months; months too recent to know that are
not used for training.  Features say what was known in that month: tenure
since the latest hire, contractor flag, region and job (one-hot), trainings
begun and trainings under way.  The mean survey score has no date and is the
same in every month.  The model is Spark ML's gradient-boosted trees (tenure
acts non-linearly), trained where the data lives on each different example
once, with its number as weight; the employees of the latest reported month
are scored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peoplemart.functions.dates import month_index, month_start
from peoplemart.session import settle

DEFAULT_HORIZON_MONTHS = 3
SCORE_STEPS = 32  # the default number of bins of Spark's trees
NUMERIC_FEATURES = ("tenure_months", "contractor", "trainings", "active_trainings",
                    "mean_score", "score_missing")


def employee_months(headcount: DataFrame, hires: DataFrame, trainings: DataFrame,
                    through: dt.date) -> DataFrame:
    """One row per employee and reported month, with its attributes, tenure and trainings so far.

    Snapshots, hires and trainings first become counts per employee and
    month, so running totals over an employee's months give what was known
    in each, without pairing months with events.  Tenure counts from the
    latest hire, or from the first snapshot of an employee without one.
    """
    def events(df, day, **columns):
        return (df.filter(F.col("employee_id").isNotNull() & day.isNotNull())
                .select("employee_id", month_start(day).alias("period_start"),
                        *[c.alias(name) for name, c in columns.items()]))

    one = F.lit(1)
    snapshots = events(headcount, F.col("period_date_clean"), region=F.col("region"), job=F.col("job_name_clean"),
                       contractor=F.coalesce("is_contractor", F.lit(False)).cast("int"), present=one)
    hired = events(hires, F.col("hire_date"), hired=one)
    begun = events(trainings, F.col("training_start_date_clean"), begun=one)
    # A training still counts as under way in the month it ends.
    ended = events(trainings.filter(F.col("training_start_date_clean").isNotNull()),
                   F.add_months("training_end_date_clean", 1), ended=one)
    both = snapshots
    for other in (hired, begun, ended):
        both = both.unionByName(other, allowMissingColumns=True)
    months = (both.filter(F.col("period_start") <= F.lit(through)).groupBy("employee_id", "period_start")
              .agg(F.min("region").alias("region"), F.min("job").alias("job"), F.max("contractor").alias("contractor"),
                   F.max("present").alias("_present"), F.max("hired").alias("_hired"),
                   F.count("begun").alias("_begun"), F.count("ended").alias("_ended")))
    so_far = Window.partitionBy("employee_id").orderBy("period_start")
    month = month_index("period_start")
    since = F.coalesce(F.max(F.when(F.col("_hired") == 1, month)).over(so_far),
                       F.min(F.when(F.col("_present") == 1, month)).over(so_far))
    begun_so_far, ended_so_far = F.sum("_begun").over(so_far), F.sum("_ended").over(so_far)
    return (months.select("employee_id", "period_start", "region", "job", "contractor", "_present",
                          (month - since).cast("double").alias("tenure_months"),
                          begun_so_far.cast("double").alias("trainings"),
                          (begun_so_far - ended_so_far).cast("double").alias("active_trainings"))
            .filter(F.col("_present") == 1).drop("_present"))


def leave_labels(examples: DataFrame, terminations: DataFrame, horizon: int) -> DataFrame:
    """Label 1.0 when the employee leaves in one of the next ``horizon`` months.

    Each leave event marks the ``horizon`` months before it, and the marks
    join the examples on (employee, month): linear in the events, with no
    pairing of an employee's months against all of its leave events.
    """
    marks = (terminations.filter(F.col("employee_id").isNotNull()
                                 & F.col("period_date_clean").isNotNull())
             .select("employee_id", month_start("period_date_clean").alias("_leave"))
             .distinct()
             .select("employee_id", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"),
                     "_leave")
             .select("employee_id", F.add_months("_leave", -F.col("_k")).alias("period_start"))
             .distinct()
             .withColumn("label", F.lit(1.0)))
    return (examples.join(marks, ["employee_id", "period_start"], "left")
            .fillna(0.0, subset=["label"]))


def employee_features(examples: DataFrame, surveys: DataFrame) -> DataFrame:
    """Add the mean survey score and fill the gaps the model cannot take.

    Mean scores are lowered to the next of ``SCORE_STEPS`` quantiles, as trees
    split a number at no more places than that.
    """
    means = (surveys.filter(F.col("employee_id").isNotNull() & F.col("section_score").between(1, 5))
             .groupBy("employee_id").agg(F.avg("section_score").alias("mean_score")))
    steps = means.agg(F.percentile_approx("mean_score", [i / SCORE_STEPS for i in range(SCORE_STEPS)], 10000)).first()[0]
    score = F.col("mean_score")
    for step in sorted(set(steps or ())):
        score = F.when(F.col("mean_score") >= step, F.lit(step)).otherwise(score)
    scores = means.select("employee_id", score.alias("mean_score"))
    return (examples.join(scores, "employee_id", "left")
            .withColumn("score_missing", F.col("mean_score").isNull().cast("double"))
            .withColumn("contractor", F.col("contractor").cast("double"))
            .fillna({"mean_score": 3.0, "region": "UNKNOWN", "job": "UNKNOWN"}))


def weighted_examples(known: DataFrame) -> DataFrame:
    """Each different combination of features and label once, with how many examples have it.

    Training reads its examples over a hundred times, so they are computed
    and counted once.  A weighted example counts like its copies.
    """
    return settle(known.groupBy(*NUMERIC_FEATURES, "region", "job", "label").agg(F.count(F.lit(1)).cast("double").alias("weight")))


def risk_pipeline() -> Pipeline:
    """Indexed and one-hot features and boosted trees, to be fitted on weighted examples."""
    stages = [StringIndexer(inputCols=["region", "job"], outputCols=["region_ix", "job_ix"],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=["region_ix", "job_ix"], outputCols=["region_vec", "job_vec"],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=[*NUMERIC_FEATURES, "region_vec", "job_vec"],
                              outputCol="features"),
              GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=30, maxDepth=4,
                            seed=7)]
    return Pipeline(stages=stages)


def training_frames(headcount: DataFrame, hires: DataFrame, terminations: DataFrame, trainings: DataFrame,
                    surveys: DataFrame, through: dt.date, horizon: int = DEFAULT_HORIZON_MONTHS):
    """(labelled examples with a known outcome, employees of the latest reported month to score)."""
    examples = employee_features(employee_months(headcount, hires, trainings, through), surveys)
    reported = F.col("period_date_clean")
    latest = headcount.filter(reported <= F.lit(through)).agg(month_start(F.max(reported))).first()[0]
    labelled = leave_labels(examples, terminations, horizon)
    known = labelled.filter(F.col("period_start") <= F.add_months(F.lit(through), -horizon))
    return known, examples.filter(F.col("period_start") == F.lit(latest))


def held_out_auc(known: DataFrame, held_out_months: int = 6) -> float:
    """Area under the ROC curve on the latest months, by a model of the months before them."""
    last = known.agg(F.max("period_start")).first()[0]
    split = F.add_months(F.lit(last), -held_out_months)
    model = risk_pipeline().fit(weighted_examples(known.filter(F.col("period_start") <= split)))
    later = known.filter(F.col("period_start") > split)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(later))


def attrition_risk_scores(headcount: DataFrame, hires: DataFrame, terminations: DataFrame, trainings: DataFrame,
                          surveys: DataFrame, through: dt.date,
                          horizon: int = DEFAULT_HORIZON_MONTHS) -> DataFrame:
    """Probability of leaving within ``horizon`` months for each employee of the latest reported month."""
    known, current = training_frames(headcount, hires, terminations, trainings, surveys, through, horizon)
    scored = risk_pipeline().fit(weighted_examples(known)).transform(current)
    return scored.select("employee_id", "period_start", "region", "job",
                         vector_to_array("probability")[1].alias("leave_probability"))
