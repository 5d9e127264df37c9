import math
import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from courtside.operators import model, pca
from courtside.operators.model import FEATURES


def _rows(n, seed=3):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        base = rng.gauss(0, 1)
        feats = [base * (k + 1) + rng.gauss(0, 1 + k / 3) for k in range(len(FEATURES))]
        label = 1.0 if base > 1.0 else 0.0
        out.append((f"P{i:04d}", 2000 + i % 5, "T", label, *feats))
    return out


SCHEMA = "PLAYER_NAME string, SEASON_YEAR int, TEAM_ABBREVIATION string, AS double, " + \
    ", ".join(f"{f} double" for f in FEATURES)


def test_split_is_reproducible_and_partition_independent(spark):
    df = spark.createDataFrame(_rows(2000), SCHEMA)
    a = {(r.PLAYER_NAME, r.SEASON_YEAR): r.split for r in model.train_test_split(df).collect()}
    b = {(r.PLAYER_NAME, r.SEASON_YEAR): r.split
         for r in model.train_test_split(df.repartition(7).sortWithinPartitions("AS")).collect()}
    assert a == b
    n = len(a)
    n_train = sum(1 for v in a.values() if v == "train")
    assert abs(n_train - 0.8 * n) <= 4 * math.sqrt(0.16 * n)
    assert set(a.values()) == {"train", "test"}


def test_metrics_and_report_follow_predictions(spark):
    # A rule-based prediction column stands in for the forest.
    rows = [("A", 2023, "X", 1.0, 1.0), ("B", 2023, "X", 1.0, 0.0), ("C", 2023, "Y", 0.0, 1.0),
            ("D", 2023, "Y", 0.0, 0.0), ("E", 2023, "Y", 0.0, 0.0), ("F", 2023, "Z", 1.0, 1.0)]
    preds = spark.createDataFrame(rows, "PLAYER_NAME string, SEASON_YEAR int, TEAM_ABBREVIATION string, "
                                        "AS double, PRED_AS double")
    m = model.classification_metrics(preds).first()
    assert (m.tp, m.fp, m.fn, m.tn) == (2, 1, 1, 2)
    assert m.accuracy == pytest.approx(4 / 6) and m.precision_rate == pytest.approx(2 / 3)
    assert m.recall_rate == pytest.approx(2 / 3)
    report = [tuple(r) for r in model.prediction_report(preds).collect()]
    assert report == [("B", "X", 1.0, 0.0, "no"), ("C", "Y", 0.0, 1.0, "no"),
                      ("A", "X", 1.0, 1.0, "yes"), ("F", "Z", 1.0, 1.0, "yes")]
    none = model.classification_metrics(preds.where("AS = 0 AND PRED_AS = 0")).first()
    assert none.precision_rate is None and none.recall_rate is None


def test_standardize_example(spark):
    vals = [1.0, 2.0, 3.0]
    rows = [(f"P{i}", 2023, "T", 0.0, v, *[5.0] * (len(FEATURES) - 1)) for i, v in enumerate(vals)]
    z = {r.PLAYER_NAME: r for r in pca.standardize(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [round(z[f"P{i}"].z_PTS, 6) for i in range(3)] == [-1.224745, 0.0, 1.224745]
    assert all(z[f"P{i}"].z_WS == 0.0 for i in range(3))


def test_pca_matches_numpy(spark):
    rows = _rows(400)
    df = spark.createDataFrame(rows, SCHEMA).where("SEASON_YEAR = 2001")
    zdf = pca.standardize(df)
    comps = pca.fit_components(zdf)
    zs = zdf.toPandas()
    Z = zs[pca.Z].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(Z, rowvar=False))
    order = np.argsort(vals)[::-1]
    want = pca.sign_fixed(vecs[:, order[:2]])
    np.testing.assert_allclose(comps.loadings, want, atol=1e-6)
    np.testing.assert_allclose(comps.explained_variance_ratio, vals[order[:2]] / vals.sum(), atol=1e-9)
    scores = pca.pca_scores(zdf, comps).toPandas().set_index("PLAYER_NAME").loc[zs.PLAYER_NAME]
    np.testing.assert_allclose(scores[["PC1", "PC2"]].to_numpy(), Z @ want, atol=1e-6)
    loadings = pca.pca_loadings(spark, comps).toPandas()
    for comp, grp in loadings.groupby("component"):
        assert np.isclose((grp.loading ** 2).sum(), 1.0)
        assert list(grp.sort_values("loading_rank").feature) == \
            [FEATURES[i] for i in np.argsort(-np.abs(want[:, comp - 1]), kind="stable")]


def test_cohorts_borderline_brute_force(spark):
    pts = [("A", 1.0, 1.0, 1.0, 1.0), ("B", 1.0, 0.9, 2.0, 0.0), ("C", 0.0, 0.2, 0.1, 1.0),
           ("D", 0.0, 0.0, 0.0, 0.0), ("E", 0.0, 0.8, 0.9, 0.0)]
    scores = spark.createDataFrame([(n, 2023, x, y) for n, _, x, y, _ in pts],
                                   "PLAYER_NAME string, SEASON_YEAR int, PC1 double, PC2 double")
    preds = spark.createDataFrame([(n, 2023, "T", a, p) for n, a, _, _, p in pts],
                                  "PLAYER_NAME string, SEASON_YEAR int, TEAM_ABBREVIATION string, "
                                  "AS double, PRED_AS double")
    got = {r.PLAYER_NAME: (r.cohort, r.borderline) for r in pca.pca_cohorts(scores, preds).collect()}
    pos = np.mean([[x, y] for _, a, x, y, _ in pts if a == 1.0], axis=0)
    neg = np.mean([[x, y] for _, a, x, y, _ in pts if a == 0.0], axis=0)
    for n, a, x, y, p in pts:
        own, other = (pos, neg) if a == 1.0 else (neg, pos)
        border = np.sum((np.array([x, y]) - other) ** 2) < np.sum((np.array([x, y]) - own) ** 2)
        cohort = {(1.0, 1.0): "both", (1.0, 0.0): "missed", (0.0, 1.0): "model_only",
                  (0.0, 0.0): "neither"}[(a, p)]
        assert got[n] == (cohort, bool(border))


def test_forest_learns_a_separable_rule(spark):
    df = spark.createDataFrame(_rows(600), SCHEMA)
    forest = model.fit_forest(df, numTrees=20, maxDepth=8)
    scored = model.predict(forest, df).toPandas()
    assert (scored.PRED_AS == scored.AS).mean() > 0.9


def test_backtest_holds_every_year_with_selections_out(spark):
    rows = spark.createDataFrame(_rows(400) + [("Nobody", 2010, "T", 0.0, *[0.0] * len(FEATURES))], SCHEMA)
    found = {r.SEASON_YEAR: r for r in model.selection_backtest(rows, numTrees=5).collect()}
    assert set(found) == set(range(2000, 2005))
    for r in found.values():
        assert r.n_train + r.n_rows == 401 and r.tp + r.fn == r.n_selected and r.tp + r.fp + r.fn + r.tn == r.n_rows
    assert sum(r.tp for r in found.values()) > 0.5 * sum(r.n_selected for r in found.values())


def test_backtest_result_keeps_no_forest(spark, capsys):
    found = model.selection_backtest(spark.createDataFrame(_rows(200), SCHEMA), numTrees=2)
    found.explain(True)
    plan = capsys.readouterr().out
    assert "parquet" in plan and "UDF" not in plan  # a forest predicts in a UDF that holds its trees


def test_defensive_features_reach_only_the_second_forest(spark):
    # The label follows the defensive features alone, which the first forest can't see.
    rows = [(name, year, "T", float(i % 4 == 0), *[1.0] * len(FEATURES)) for i, (name, year, *_) in enumerate(_rows(200))]
    data = spark.createDataFrame(rows, SCHEMA)
    defense = data.where("PLAYER_NAME != 'P0000'").selectExpr("PLAYER_NAME", "SEASON_YEAR", "AS * 5 DREB", "AS DEF_RATING", "cast(null as double) DWS")
    found = model.defense_model_trial(data.withColumn("split", F.lit("train")), data, defense).collect()
    assert len(found) == 200 and all(r.PRED_BASE == 0 and r.DWS == 0 for r in found)
    assert sum(r.PRED_DEFENSE == r.AS for r in found) >= 199
