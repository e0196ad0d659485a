"""District forecasts: accuracy against last year's values, and backtests that see no later facts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import forecasts
from ledgerlens.sources.extracts import Extracts

KEYS = ["states", "district", "year", "quarter"]


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_error_is_half_of_last_years(spark, request, folder, tmp_path):
    source = request.getfixturevalue(folder)
    rows = forecasts.forecast_districts(spark, source, str(tmp_path)).toPandas()
    assert rows.forecast.notna().all() and (rows.forecast >= 0).all()
    assert (rows.groupby(["states", "district", "part"], dropna=False).size() == 4).all()
    facts = Extracts(spark, source).clean("map_transaction").groupBy(*KEYS).agg(F.max_by("trans_counts", "extracted_at").alias("before"))
    earlier = facts.withColumn("year", F.col("year") + 1).dropna(subset=["year", "quarter", "before"]).toPandas()
    tested = rows[rows.part == "backtest"].merge(earlier, on=KEYS).dropna(subset=["actual"])
    assert len(tested)
    assert (tested.forecast - tested.actual).abs().sum() <= 0.5 * (tested.before - tested.actual).abs().sum()


def test_backtest_equals_an_earlier_forecast(spark, sf0001, tmp_path):
    whole = forecasts.district_forecasts(spark, sf0001)
    start = whole.where("part = 'backtest'").agg(F.min(F.col("year") * 4 + F.col("quarter"))).first()[0]
    known = Extracts(spark, sf0001).raw("map_transaction").where(F.col("year") * 4 + F.col("quarter") < start)
    known.write.parquet(f"{tmp_path}/map_transaction.parquet")

    def by_key(df, part):
        return {tuple(r[k] for k in KEYS): r.forecast for r in df.where(F.col("part") == part).collect()}

    before = by_key(forecasts.district_forecasts(spark, str(tmp_path)), "forecast")
    assert before and by_key(whole, "backtest") == pytest.approx(before)


def test_no_rows(spark, sf0001, tmp_path):
    Extracts(spark, sf0001).raw("map_transaction").limit(0).write.parquet(f"{tmp_path}/map_transaction.parquet")
    assert forecasts.district_forecasts(spark, str(tmp_path)).count() == 0
