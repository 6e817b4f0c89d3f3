"""Folds, running sums and AUC checked against brute-force versions on invented rows."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from encore.operators import evaluation
from encore.operators.evaluation import feature_screen, roc_auc, roc_auc_binned, stratified_folds
from encore.operators.ordering import with_prefix_sums


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_fold_sizes_hand_worked(spark):
    rows = [(f"a{i:02d}", 0) for i in range(7)] + [(f"b{i:02d}", 1) for i in range(8)]
    df = spark.createDataFrame(rows, "account_id string, label int")
    folds = {r.account_id: r.fold for r in stratified_folds(df, 5).collect()}
    sizes = lambda prefix: [sum(1 for a, f in folds.items() if a.startswith(prefix) and f == i) for i in range(5)]
    assert sizes("a") == [2, 2, 1, 1, 1]
    assert sizes("b") == [1, 1, 2, 2, 2]
    # contiguous within a class, in key order
    assert [folds[f"a{i:02d}"] for i in range(7)] == [0, 0, 1, 1, 2, 3, 4]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 1)), min_size=0, max_size=40))
def test_auc_equals_pair_counting(spark, pairs):
    df = spark.createDataFrame([(float(s), y) for s, y in pairs] or [(0.0, 0)], "score double, label int")
    if not pairs:
        df = df.limit(0)
    row = roc_auc(df).first()
    expected = brute_auc(pairs)
    if expected is None:
        assert row.auc is None
    else:
        assert row.auc == pytest.approx(expected, abs=1e-12)
        assert row.positives == sum(y for _, y in pairs)


def test_auc_hand_worked(spark):
    df = spark.createDataFrame([(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)], "score double, label int")
    assert roc_auc(df).first().auc == pytest.approx(0.875)
    same = spark.createDataFrame([(1.0, 0), (1.0, 1)], "score double, label int")
    assert roc_auc(same).first().auc == pytest.approx(0.5)
    one = spark.createDataFrame([(1.0, 1), (2.0, 1)], "score double, label int")
    assert roc_auc(one).first().auc is None


def test_grouped_auc_equals_pair_counting_per_group(spark):
    # Invented rows: 40 groups with tied scores, one group with a single class and one
    # group far larger than the rest, spread over more range partitions than groups hold.
    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 6)), rng.randint(0, 1)) for g in range(40) for _ in range(rng.randint(1, 30))]
    rows += [(40, float(rng.randint(0, 3)), 1) for _ in range(5)]
    rows += [(41, float(rng.randint(0, 50)), rng.randint(0, 1)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g int, score double, label int").repartition(13)
    got = {r.g: r for r in roc_auc(df, groups=["g"]).collect()}
    assert set(got) == set(range(42))
    for g in range(42):
        pairs = [(s, y) for gg, s, y in rows if gg == g]
        expected = brute_auc(pairs)
        if expected is None:
            assert got[g].auc is None
        else:
            assert got[g].auc == pytest.approx(expected, abs=1e-12)
        assert got[g].positives + got[g].negatives == len(pairs)


def test_feature_screen_ranks_each_column_alone(spark):
    rng = random.Random(5)
    rows = [(y, y * 2.0 + rng.random(), rng.random(), float(rng.randint(0, 2)))
            for y in (rng.randint(0, 1) for _ in range(300))]
    df = spark.createDataFrame(rows, "label int, strong double, noise double, coded double")
    got = {r.feature: r.auc for r in feature_screen(df, ["strong", "noise", "coded"]).collect()}
    for i, name in enumerate(["strong", "noise", "coded"], start=1):
        assert got[name] == pytest.approx(brute_auc([(r[i], r[0]) for r in rows]), abs=1e-12)
    assert got["strong"] == 1.0


def test_binned_auc_close_to_exact(spark):
    rng = random.Random(7)
    rows = [(rng.random() + (0.3 if y else 0.0), y) for y in (rng.randint(0, 1) for _ in range(5000))]
    df = spark.createDataFrame(rows, "score double, label int")
    assert abs(roc_auc_binned(df).first().auc - roc_auc(df).first().auc) < 0.01


def test_prefix_sums_match_running_total(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(-5, 5)) for i in rng.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(7)
    got = {r.k: r.before for r in with_prefix_sums(df, ["k"], {"before": "v"}, partitions=5).collect()}
    total, expected = 0, {}
    for k, v in sorted(rows):
        expected[k] = total
        total += v
    assert got == expected


@pytest.mark.parametrize("groups", [[], ["fold"]])
def test_auc_of_many_distinct_scores(spark, groups):
    # Enough rows that range bounds come from samples.
    df = spark.range(300_000).selectExpr("cast(rand(1) as double) as score", "cast(id % 3 as int) as fold", "id").selectExpr(
        "score", "fold", "cast(rand(2) < score as int) as label").cache()
    rows = df.toPandas()
    got = {tuple(r[g] for g in groups): r["auc"] for r in (roc_auc(df, groups=groups) if groups else roc_auc(df)).collect()}
    parts = [((k,), p) for k, p in rows.groupby("fold")] if groups else [((), rows)]
    assert len(got) == len(parts)
    for key, part in parts:
        ranks, n = part["score"].rank(), part["label"].sum()
        expected = (ranks[part["label"] == 1].sum() - n * (n + 1) / 2) / (n * (len(part) - n))
        assert got[key] == pytest.approx(expected, abs=1e-12)


def test_lift_groups_have_near_equal_sizes_and_equal_a_plain_ranking(spark):
    # Invented scores with ties, for more, fewer and as many rows as groups.
    for n in (23, 10, 4):
        rows = [(f"p{i:02d}", int(i % 3 == 0), float(i * 7 % 5)) for i in range(n)]
        got = {r.decile: r for r in evaluation.lift_by_group(
            spark.createDataFrame(rows, "account_id string, label int, score double")).collect()}
        ranked = sorted(rows, key=lambda r: (-r[2], r[0]))
        assert len(got) == min(n, 10)
        for group in range(min(n, 10)):
            size = n // 10 + (group < n % 10)
            mine, ranked = ranked[:size], ranked[size:]
            row, renewals = got[group + 1], sum(r[1] for r in mine)
            share = sum(r[1] for r in rows) / n
            assert (row.accounts, row.renewals, row.min_score, row.max_score) == (size, renewals, mine[-1][2], mine[0][2])
            assert row.lift == pytest.approx(renewals / size / share)
    none = spark.createDataFrame([("a", 0, 1.0)], "account_id string, label int, score double")
    assert evaluation.lift_by_group(none).first().lift is None


def test_distribution_gaps_equal_brute_force_and_ignore_the_sides(spark):
    train = [(1.0, "a"), (1.00000001, "a"), (3.0, "b"), (5.0, None)]
    test = [(1.0, "b"), (4.0, "a"), (9.0, "c")]
    left, right = (spark.createDataFrame(rows, "x double, t string") for rows in (train, test))

    def share(rows, keep):
        return sum(keep(r) for r in rows) / len(rows)

    number = max(abs(share(train, lambda r: round(r[0], 6) <= v) - share(test, lambda r: round(r[0], 6) <= v)) for v, _ in train + test)
    text = max(abs(share(train, lambda r: r[1] == v) - share(test, lambda r: r[1] == v)) for _, v in train + test)
    for a, b in ((left, right), (right, left)):
        got = {r.feature: r for r in evaluation.distribution_gaps(a, b, ["x"], ["t"]).collect()}
        assert got["x"].gap == pytest.approx(number) and got["t"].gap == pytest.approx(text)
        assert sorted((got["x"].train_mean, got["x"].test_mean)) == pytest.approx([2.5, 14 / 3]) and got["t"].train_mean is None
    same = evaluation.distribution_gaps(left, left, ["x"], ["t"]).collect()
    assert {r.gap for r in same} == {0.0}
    empty = {r.feature: r for r in evaluation.distribution_gaps(left, right.limit(0), ["x"], ["t"]).collect()}
    assert len(empty) == 2 and empty["x"].gap is None and (empty["x"].train_rows, empty["x"].test_rows) == (4, 0)
