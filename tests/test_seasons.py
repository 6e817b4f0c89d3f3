"""Past seasons and upcoming concerts: later purchases, repeats and house accounts must not leak into results."""

import os

import pytest
from pyspark.sql import functions as F
from encore.operators.audience import upcoming_concert_audience
from encore.plans import jobs
from encore.plans.build import FeatureBuild
from encore.tables import Tables, table_path
from tests.compare import same_rows


@pytest.fixture(scope="module")
def build(spark, data_root):
    return FeatureBuild(spark, os.path.join(data_root, "sf0.001"))


def test_repeats_leave_the_audience_as_it_is(build):
    t = build.tables
    tables = (t.tickets, t.subscriptions, t.concerts)
    once = upcoming_concert_audience(*tables, t.upcoming_concerts).toPandas()
    twice = upcoming_concert_audience(*[df.unionByName(df) for df in tables], t.upcoming_concerts).toPandas()
    assert len(once) and same_rows(twice, once) is None


def test_house_purchases_are_set_apart(spark, data_root, build, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    matrix = jobs.house_account_exclusion(spark, folder, str(tmp_path / "apart")).toPandas()
    tickets = build.tables.tickets
    total = tickets.count()
    heavy = [r.account_id for r in tickets.groupBy("account_id").count().collect() if r["count"] > 0.05 * total]
    assert heavy
    apart = spark.read.parquet(table_path(str(tmp_path / "apart"), "tickets"))
    mine = F.col("account_id").isin(heavy)
    assert same_rows(apart.toPandas(), tickets.where(mine).toPandas()) is None
    rest = Tables(spark, folder).replaced(tickets=tickets.where(~mine), subscriptions=build.tables.subscriptions.where(~mine))
    assert same_rows(matrix, FeatureBuild(spark, folder, tables=rest).train_matrix.toPandas()) is None
    ordinary = jobs.house_account_exclusion(spark, folder, str(tmp_path / "none"), share=1.0).toPandas()
    assert same_rows(ordinary, build.train_matrix.toPandas()) is None


def logical_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()
