"""How likely each test is to fail in its coming run, learned from the history.

A test's past is summed up per hour of run time. What is known before an hour (the share of failures
over the whole past and over the last hours in which the test ran) is all that a forecast for
this hour uses, so no result of the same or a later run can leak into it. A logistic regression
weighs these shares. It is fitted on the hours before a cutoff, one weighted row per test,
hour and outcome, not on single executions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flakewatch.functions.columns import epoch_hour, failed_flag
from flakewatch.operators.scoring import named
from flakewatch.schemas import TEST_KEY
from flakewatch.session import checkpoint_dir

# The numbers of a test's latest active hours whose failures are looked at on their own.
RECENT_HOURS = (1, 3, 5, 20)

_HOUR = [*TEST_KEY, "hour"]


def _log_odds(share: Column) -> Column:
    return F.ln(share / (1 - share))


def hourly_features(history: DataFrame, base_rate: float) -> DataFrame:
    """Per test and hour with a run: its executions and failures, and the ``features`` known before that hour.

    Shares are drawn towards ``base_rate`` (between 0 and 1) as long as there are few executions behind them.
    """
    # Most tests run about once an hour, so grouping before the shuffle would only fill memory.
    hours = history.withColumn("hour", epoch_hour("run_at")).repartition(*_HOUR).groupBy(*_HOUR).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(failed_flag()).alias("failures")
    )
    order = Window.partitionBy(*TEST_KEY).orderBy("hour")

    def share(first: int, towards: Column) -> Column:
        past = order.rowsBetween(first, -1)
        failures, n = (F.coalesce(F.sum(c).over(past), F.lit(0)) for c in ("failures", "n"))
        return (failures + towards) / (n + 1)

    known = hours.withColumn("all", share(Window.unboundedPreceding, F.lit(base_rate)))
    recent = {f"last_{k}": share(-k, F.col("all")) for k in RECENT_HOURS}
    known = known.withColumns(recent).withColumns({f"odds_{name}": _log_odds(F.col(name)) for name in ("all", *recent)})
    inputs = [c for c in known.columns if c not in (*_HOUR, "n", "failures")]
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(known).select(*_HOUR, "n", "failures", "features")


def failure_forecast(history: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """The chance to fail of every execution from ``cutoff`` on, as known before the hour of its run.

    The model learns from executions before ``cutoff``. Rows without a name or a run time are ignored. If
    nothing or only one outcome lies before the cutoff, all tests get the rate of failures seen by then.
    """
    checkpoint_dir(history.sparkSession)
    rows = named(history).where(F.col("run_at").isNotNull())
    early = F.col("run_at") < F.lit(cutoff)
    seen = rows.where(early).agg(F.count(F.lit(1)).alias("n"), F.count_if(failed_flag()).alias("failures")).first()
    base_rate = (seen["failures"] + 0.5) / (seen["n"] + 1)
    late = rows.where(~early).select("id", "run_id", *_HOUR[:-1], epoch_hour("run_at").alias("hour"))
    if seen["failures"] in (0, seen["n"]):
        return late.select("id", "owner", "repo", "run_id", "test_name", F.lit(base_rate).alias("failure_probability"))

    known = hourly_features(rows, base_rate).checkpoint()
    # The hour of the cutoff can have runs on both sides of it; only whole hours before it teach.
    taught = known.where(F.col("hour") < epoch_hour(F.lit(cutoff)))
    outcomes = F.explode(F.array(*(F.struct(F.lit(y).alias("label"), w.cast("double").alias("weight")) for y, w in ((1.0, F.col("failures")), (0.0, F.col("n") - F.col("failures"))))))
    taught = taught.select("features", outcomes.alias("o")).select("features", "o.*").where("weight > 0")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(taught)
    chances = model.transform(known.where(F.col("hour") >= epoch_hour(F.lit(cutoff))).select(*_HOUR, "features"))
    chances = chances.select(*_HOUR, vector_to_array("probability")[1].alias("failure_probability"))
    return late.join(chances, _HOUR).select("id", "owner", "repo", "run_id", "test_name", "failure_probability")


# The forecast to beat: the share of failures among the test's earlier executions, or among all before the cutoff.
PLAIN_FORECAST_SQL = """
WITH rows AS (
    SELECT id, owner, repo, test_name, run_at, (status = 'Failed')::INT AS failed FROM test_runs WHERE test_name IS NOT NULL AND run_at IS NOT NULL
)
SELECT id, run_at >= TIMESTAMPTZ '{cutoff}' AS late, failed,
       coalesce(avg(failed) OVER (PARTITION BY owner, repo, test_name ORDER BY run_at
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
                (SELECT avg(failed) FROM rows WHERE run_at < TIMESTAMPTZ '{cutoff}')) AS forecast
FROM rows
"""
