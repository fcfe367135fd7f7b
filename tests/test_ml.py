"""Profiling, splitting, model and metric jobs: SQL checks, closed forms and planted signal."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import models as mo
from tessera.plans import ml as plan
from tests.conftest import assert_same

TABLES = ["health_survey", "colleges"]

CASES = [
    (plan.feature_profile, plan.FEATURE_PROFILE_SQL),
    (plan.class_histogram, plan.CLASS_HISTOGRAM_SQL),
    (plan.box_stats, plan.BOX_STATS_SQL),
    (plan.target_rate_by_level, plan.TARGET_RATE_BY_LEVEL_SQL),
    (plan.stratified_split, plan.STRATIFIED_SPLIT_SQL),
    (plan.fold_assignment, plan.FOLD_ASSIGNMENT_SQL),
    (plan.standardize_features, plan.STANDARDIZE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ml_job_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, TABLES)


def test_t_distribution_helpers():
    assert abs(mo.t_quantile(0.975, 10) - 2.228138851986) < 1e-6
    assert abs(mo.t_two_sided_p(2.0, 5) - 0.1019394) < 1e-6
    assert abs(mo.normal_sf(1.959963984540054) - 0.025) < 1e-12


def test_ols_and_vif_against_numpy(spark, odd):
    pdf = plan.colleges(spark, odd).toPandas()
    x = pdf[list(plan.COLLEGE_PREDICTORS)].to_numpy(float)
    y = pdf["apps"].to_numpy(float)
    xd = np.column_stack([np.ones(len(y)), x])
    beta = np.linalg.lstsq(xd, y, rcond=None)[0]
    got = {r["term"]: r["coef"] for r in plan.ols_fit(spark, odd).collect()}
    assert np.allclose([got["intercept"]] + [got[f] for f in plan.COLLEGE_PREDICTORS], beta, rtol=1e-6, atol=1e-6)
    feats = [c for c in plan.COLLEGE_NUMERIC if c != "apps"]
    corr = np.corrcoef(pdf[feats].to_numpy(float), rowvar=False)
    want = np.diag(np.linalg.inv(corr))
    vif = {r["feature"]: r["vif"] for r in plan.variance_inflation(spark, odd).collect()}
    assert np.allclose([vif[f] for f in feats], want, rtol=1e-6)


def test_ridge_cv_matches_direct_fold_fits(spark, odd):
    pdf = plan.colleges(spark, odd).toPandas()
    folds = {r["name"]: r["fold"] for r in
             plan.pr.assign_folds(plan.colleges(spark, odd), "name", None, 5, plan.SEED).collect()}
    x = pdf[list(plan.COLLEGE_PREDICTORS)].to_numpy(float)
    y = pdf["apps"].to_numpy(float)
    f = np.array([folds[n] for n in pdf["name"]])
    alpha = 10.0
    errs = []
    for k in range(5):
        tr, te = f != k, f == k
        mu, sd = x[tr].mean(0), x[tr].std(0)
        z = (x[tr] - mu) / sd
        b = np.linalg.solve(z.T @ z + alpha * np.eye(z.shape[1]), z.T @ (y[tr] - y[tr].mean()))
        pred = y[tr].mean() + ((x[te] - mu) / sd) @ b
        errs.append(np.mean((y[te] - pred) ** 2))
    folds_m = plan.college_folds(spark, odd, 5)
    got = mo.ridge_cv(folds_m, [alpha])[0][1]
    assert abs(got - np.mean(errs)) / np.mean(errs) < 1e-6


def test_metrics_have_exact_values(spark):
    # Made-up scores with a tie between a positive and a negative.
    scored = spark.createDataFrame([(1.0, 0.9), (0.0, 0.9), (1.0, 0.7), (0.0, 0.2), (0.0, 0.1)],
                                   "label double, score double")
    # Positive pairs: 0.9 beats 0.2 and 0.1 and ties 0.9 (2.5); 0.7 beats 0.2 and 0.1 (2); of 6 pairs.
    assert abs(mo.roc_auc(scored) - 4.5 / 6) < 1e-12
    pred = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "b")], "label string, predicted string")
    rep = {r["class"]: r for r in mo.classification_report(pred).collect()}
    assert rep["a"]["precision"] == 1.0 and rep["a"]["recall"] == 0.5 and rep["c"]["precision"] == 0.0
    cm = {(r["label"], r["predicted"]): r for r in mo.confusion(pred).collect()}
    assert len(cm) == 9 and cm[("a", "a")]["row_share"] == 0.5 and cm[("c", "c")]["class_error"] == 1.0


def test_one_standard_error_prefers_simple_models():
    res = [{"trees": 50, "depth": 5, "mean": 0.70, "std": 0.02}, {"trees": 300, "depth": 20, "mean": 0.71, "std": 0.02},
           {"trees": 100, "depth": 10, "mean": 0.68, "std": 0.01}]
    assert mo.one_standard_error(res, ["trees", "depth"]) == 0


def test_regression_jobs_choose_one_setting(spark, odd):
    for job in (plan.ridge_cv, plan.lasso_cv, plan.pcr_fit, plan.pls_fit):
        out = job(spark, odd)
        assert out.where(F.col("chosen")).count() == 1
    assert plan.regressor_comparison(spark, odd).count() == 5
    assert plan.logit_fit(spark, odd).count() == 4
    assert plan.lda_fit(spark, odd).where(~F.col("posterior_yes").between(0, 1)).count() == 0


def test_classifiers_beat_chance(spark, medium):
    acc = plan.forest_classifier(spark, medium).first()["accuracy"]
    assert acc >= 0.66
    b = plan.boosting_classifier(spark, medium).first()
    assert b["accuracy"] >= 0.66 and b["roc_auc"] >= 0.73
    assert plan.rbf_svm_classifier(spark, medium).first()["accuracy"] >= 0.64
    m = plan.binary_metrics(spark, medium).first()
    assert m["roc_auc"] >= 0.7


def test_summary_scores_each_row_once(spark):
    asked = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        asked.add(1)
        return i / 10

    rows = spark.range(10).select((F.col("id") % 2).cast("double").alias("label"), score("id").alias("score"))
    auc, _, accuracy = mo.binary_summary(rows)
    assert (round(auc, 12), accuracy) == (0.6, 0.6)
    assert asked.value == 10


def _in_one_partition(spark):
    rows = spark.range(mo.FEW_ROWS).selectExpr("id % 7 AS a", "id % 5 AS b", "CAST(id % 7 > 3 AS int) AS y").coalesce(1)
    return mo.assemble(rows, ["a", "b"], "y")


def _partitions_fitted(monkeypatch, learner) -> list[int]:
    """The number of partitions of each table that ``learner`` is fitted on from now on."""
    fit, parts = learner.fit, []
    monkeypatch.setattr(learner, "fit", lambda self, df: parts.append(df.rdd.getNumPartitions()) or fit(self, df))
    return parts


def test_forests_grow_on_all_cores_without_starting_at_the_root(spark, monkeypatch):
    parts = _partitions_fitted(monkeypatch, mo.RandomForestClassifier)
    model = mo.forest(_in_one_partition(spark), trees=3, depth=3, min_leaf=1)
    assert parts == [spark.sparkContext.defaultParallelism]
    assert model.getCacheNodeIds()


def test_networks_train_on_all_cores(spark, monkeypatch):
    parts = _partitions_fitted(monkeypatch, mo.MultilayerPerceptronClassifier)
    data = _in_one_partition(spark)
    mo.mlp_rounds(data, data, [2, 3, 2], rounds=1, iters_per_round=2)
    assert parts == [spark.sparkContext.defaultParallelism]
