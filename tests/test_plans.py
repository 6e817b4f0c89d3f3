"""Physical-plan checks: no pair-emitting joins, no Python evaluation, pruned scans, partitioned windows."""

import os
import re

import pytest

from encore.operators import profile
from encore.plans import jobs
from encore.plans.build import FeatureBuild

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["feature_matrix_train", "feature_matrix_test", "purchase_taste",
                                  "account_profile", "stratified_folds", "roc_auc", "fold_auc",
                                  "dimension_key_check", "names_in_documents"])
def test_no_pair_joins_or_python(spark, tables, name):
    text = plan(getattr(jobs, name)(spark, tables))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"


def test_windows_are_partitioned_on_fact_rows(spark, tables):
    text = plan(FeatureBuild(spark, tables).train_matrix)
    # A window lists its functions, then the columns it is partitioned by, then its order.
    for window in re.findall(r"Window \[.*", text):
        assert window.count("], [") == 2, window


def test_scans_read_only_needed_columns(spark, tables):
    text = plan(jobs.zip_prefix(spark, tables))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {"account_id", "billing_zip_code"}


def test_ticket_join_does_not_shuffle_tickets(spark, tables):
    text = plan(jobs.join_ticket_concerts(spark, tables))
    assert "BroadcastHashJoin" in text


def test_scored_tickets_are_not_shuffled_to_programmes(spark, tables):
    text = plan(FeatureBuild(spark, tables).ticket_rows)
    assert "BroadcastHashJoin" in text and "Exchange hashpartitioning" not in text


def test_usual_values_are_found_among_counts(spark, tables):
    build = FeatureBuild(spark, tables)
    text = plan(profile.account_profile(build.subscriptions, build.ticket_rows, build.key_taste, build.centroids, fills=build.fills))
    assert "ObjectHashAggregate" not in text
