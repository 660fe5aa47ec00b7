"""The failure forecast against a plain one, and against histories whose later results change."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from flakewatch import jobs
from flakewatch.operators.forecast import PLAIN_FORECAST_SQL, failure_forecast
from flakewatch.schemas import HISTORY

import oracle

CUTOFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_the_share_of_earlier_failures(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    plain = oracle.duck(PLAIN_FORECAST_SQL.format(cutoff=CUTOFF.isoformat()), tables_dir)
    plain = plain[plain.late].set_index("id")
    found = jobs.failure_forecast(spark, tables_dir, CUTOFF).toPandas()
    assert sorted(found.id) == sorted(plain.index) and found.failure_probability.between(0, 1).all()
    error = ((found.set_index("id").failure_probability.sort_index() - plain.failed.sort_index()) ** 2).mean()
    assert error <= 0.95 * ((plain.forecast - plain.failed) ** 2).mean()


def test_forecast_does_not_know_the_same_or_later_runs(spark, sf_dir):
    history = jobs.history(spark, sf_dir)
    moment = dt.datetime(2026, 6, 10, 9, 30, tzinfo=dt.timezone.utc)
    turned = F.when(F.col("run_at") >= F.lit(moment), F.when(F.col("status") == "Failed", "Passed").otherwise("Failed")).otherwise(F.col("status"))
    other = history.withColumns({"status": turned, "duration_ms": F.when(F.col("run_at") >= F.lit(moment), 7).otherwise(F.col("duration_ms"))})
    until = history.where(F.col("run_at") <= F.lit(moment)).select("id")
    before, after = (
        {r.id: r.failure_probability for r in failure_forecast(h, CUTOFF).join(until, "id").collect()} for h in (history, other)
    )
    assert before.keys() == after.keys() and before
    assert all(after[k] == pytest.approx(p, abs=1e-6) for k, p in before.items())


def test_forecast_of_short_histories(spark):
    def row(k: int, name: str | None, status: str, day: int | None) -> tuple:
        return k, "o", "r", k, "c", name, status, None if day is None else dt.datetime(2026, 5, day, tzinfo=dt.timezone.utc), 1, 1

    cutoff = dt.datetime(2026, 5, 10, tzinfo=dt.timezone.utc)
    assert failure_forecast(spark.createDataFrame([], HISTORY), cutoff).count() == 0
    rows = [row(1, "a", "Passed", 1), row(2, "a", "Failed", 20), row(3, None, "Failed", 20), row(4, "a", "Failed", None), row(5, "new", "Passed", 10)]
    found = failure_forecast(spark.createDataFrame(rows, HISTORY), cutoff).collect()
    assert {(r.id, r.failure_probability) for r in found} == {(2, 0.25), (5, 0.25)}
    found = failure_forecast(spark.createDataFrame([*rows, row(6, "b", "Failed", 2)], HISTORY), cutoff).collect()
    assert {r.id for r in found} == {2, 5} and all(0 <= r.failure_probability <= 1 for r in found)
