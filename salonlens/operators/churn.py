"""The chance that a member goes dormant, learned from what members did before.

The model is fitted on features as of an earlier day and on who then stayed away until today,
so nothing from after that day is among its features.  Every member is then scored as of today.
A fifth of the members never takes part in the fit; ``held_out_auc`` measures the model on them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salonlens.operators.members import DEFAULT_AS_OF

#: A member without a visit for so many days is dormant.
DORMANT_DAYS = 90
# Days since something that never happened.
_NEVER = 3650
_FEATURES = ["log_days_since_visit", "log_days_since_signup", "log_visits_90d", "log_visits_year", "log_bookings_year", "never_came"]


def visits(deal_uses: DataFrame, appointments: DataFrame) -> DataFrame:
    """Dated visits of known customers: deal uses and bookings that were not cancelled."""
    kept = F.lower(F.btrim(F.coalesce("cancelled", F.lit("")), F.lit(" "))) != "ja"
    both = deal_uses.select("customer_id", "date", F.lit(0).alias("booking")).unionByName(
        appointments.where(kept).select("customer_id", "date", F.lit(1).alias("booking"))
    )
    return both.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())


def features(members: DataFrame, visited: DataFrame, day: dt.date) -> DataFrame:
    """What was known before ``day`` of every member who had signed up by then, one row each."""
    today = F.lit(day)
    people = members.groupBy("customer_id").agg(F.min("signup_date").alias("signup"))
    people = people.where(F.col("customer_id").isNotNull() & (F.col("signup").isNull() | (F.col("signup") < today)))
    recent = F.col("date") >= F.date_sub(today, 90)
    year = F.col("date") >= F.date_sub(today, 365)
    past = visited.where(F.col("date") < today).groupBy("customer_id").agg(
        F.datediff(today, F.max("date")).alias("days_since_visit"),
        F.count_if(recent).alias("visits_90d"),
        F.count_if(year).alias("visits_year"),
        F.count_if(year & (F.col("booking") == 1)).alias("bookings_year"),
    )
    known = people.join(past, "customer_id", "left")
    counts = {f"log_{c}": F.log1p(F.coalesce(c, F.lit(0))) for c in ("visits_90d", "visits_year", "bookings_year")}
    return known.withColumns({
        "log_days_since_visit": F.log1p(F.coalesce("days_since_visit", F.lit(_NEVER))),
        "log_days_since_signup": F.log1p(F.coalesce(F.datediff(today, "signup"), F.lit(_NEVER))),
        "never_came": F.col("days_since_visit").isNull().cast("double"),
        **counts,
    })


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(rows)


def examples(members: DataFrame, visited: DataFrame, as_of: dt.date) -> DataFrame:
    """Members as of ``DORMANT_DAYS`` ago, whether they stayed away since, and who is held out."""
    day = as_of - dt.timedelta(days=DORMANT_DAYS)
    came = visited.where((F.col("date") >= F.lit(day)) & (F.col("date") < F.lit(as_of))).select("customer_id", F.lit(0.0).alias("came")).distinct()
    rows = features(members, visited, day).join(came, "customer_id", "left").withColumn("label", F.coalesce("came", F.lit(1.0)))
    return _vectors(rows).withColumn("held_out", F.crc32(F.col("customer_id").cast("string").cast("binary")) % 5 == 0)


def fit(rows: DataFrame) -> LogisticRegressionModel:
    return LogisticRegression(regParam=0.001, maxIter=50).fit(rows.where("not held_out"))


def held_out_auc(model: LogisticRegressionModel, rows: DataFrame) -> float:
    """How well the model ranks members it has not seen: 1 is perfect, 0.5 is chance."""
    return BinaryClassificationEvaluator().evaluate(model.transform(rows.where("held_out")))


def member_churn_risk(members: DataFrame, deal_uses: DataFrame, appointments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every member with the chance of no visit in the next 90 days, and what the score rests on.

    Where all members came or none did, there is nothing to learn and the score is their share.
    """
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    visited = visits(deal_uses, appointments)
    now = features(members, visited, as_of)
    rows = examples(members, visited, as_of)
    away, count = rows.where("not held_out").agg(F.sum("label"), F.count(F.lit(1))).first()
    if away in (None, 0, count):
        scored = now.withColumn("churn_risk", F.lit((away or 0) / max(count, 1)))
    else:
        scored = fit(rows).transform(_vectors(now)).withColumn("churn_risk", vector_to_array("probability")[1])
    return scored.select(
        "customer_id", "churn_risk", "days_since_visit", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("visits_90d", "visits_year", "bookings_year")]
    )
