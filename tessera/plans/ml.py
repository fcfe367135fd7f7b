"""Ready-made statistical-learning jobs over ``health_survey`` and ``colleges``.

Survey jobs share one seeded stratified split (60/20/20 by class) and the
college jobs one 80/20 split and ten folds, all ordered by an MD5 of the
seed and the row key so any engine can reproduce them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import models as mo
from tessera.operators import profiling as pr
from tessera.operators import risk
from tessera.plans.common import load, output_dir, staged
from tessera.sources import write_parquet

SURVEY = "health_survey"
COLLEGES = "colleges"
SEED = 42
LABEL = "Diabetes_binary"
KEY = "respondent_id"

# The survey's 21 features in table order.
SURVEY_FEATURES = ("HighBP", "HighChol", "CholCheck", "BMI", "Smoker", "Stroke", "HeartDiseaseorAttack",
                   "PhysActivity", "Fruits", "Veggies", "HvyAlcoholConsump", "AnyHealthcare", "NoDocbcCost",
                   "GenHlth", "MentHlth", "PhysHlth", "DiffWalk", "Sex", "Age", "Education", "Income")

# Numeric college columns in table order; ``apps`` is the regression target.
COLLEGE_NUMERIC = ("apps", "accept", "enroll", "top10perc", "top25perc", "f_undergrad", "p_undergrad", "outstate",
                   "room_board", "books", "personal", "phd", "terminal", "sf_ratio", "perc_alumni", "expend",
                   "grad_rate")
LOGIT_FEATURES = ("top10perc", "outstate", "grad_rate")
COLLEGE_PREDICTORS = tuple(c for c in COLLEGE_NUMERIC if c != "apps") + ("private_yes",)


def survey(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, SURVEY)


def colleges(spark: SparkSession, root: str) -> DataFrame:
    c = load(spark, root, COLLEGES)
    return c.withColumn("private_yes", F.when(F.col("private") == "Yes", 1.0).otherwise(0.0))


def survey_split(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows with their ``split`` (train, validation, test)."""
    s = survey(spark, root)
    return s.join(pr.stratified_split(s, KEY, LABEL, seed=SEED), KEY)


# ---------------------------------------------------------------- profiling

_PROFILE_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {i} AS pos, count({c}) AS count, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS \"distinct\", avg({c}) AS mean, stddev_samp({c}) AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, "
    f"max({c})::DOUBLE AS max FROM health_survey"
    for i, c in enumerate((LABEL,) + SURVEY_FEATURES))

FEATURE_PROFILE_SQL = f"""
SELECT "column", count, nulls, "distinct", mean, std, min, q1, median, q3, max FROM ({_PROFILE_PARTS})
ORDER BY pos
"""


def feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per numeric column of the survey (id excluded): counts, moments and quartiles."""
    s = survey(spark, root)
    return pr.profile(s, pr.numeric_columns(s, exclude=(KEY,)))


CLASS_HISTOGRAM_SQL = f"""
WITH r AS (SELECT min(BMI)::DOUBLE AS lo, max(BMI)::DOUBLE AS hi FROM health_survey),
w AS (SELECT lo, CASE WHEN hi > lo THEN (hi - lo) / 20 ELSE 1.0 END AS width FROM r),
b AS (SELECT {LABEL} AS label, least(greatest(floor((BMI - lo) / width) + 1, 1), 20)::INTEGER AS bin
      FROM health_survey, w WHERE BMI IS NOT NULL),
g AS (SELECT l.label, s.bin FROM (SELECT DISTINCT {LABEL} AS label FROM health_survey) l,
      range(1, 21) s(bin))
SELECT g.label, g.bin::INTEGER AS bin, w.lo + (g.bin - 1) * w.width AS lower, w.lo + g.bin * w.width AS upper,
       count(b.bin) AS rows
FROM g CROSS JOIN w LEFT JOIN b ON b.label = g.label AND b.bin = g.bin
GROUP BY g.label, g.bin, w.lo, w.width
"""


def class_histogram(spark: SparkSession, root: str, feature: str = "BMI", bins: int = 20) -> DataFrame:
    """Rows per class and equal-width bin of a feature, empty bins as zero."""
    return pr.class_histogram(survey(spark, root), feature, LABEL, bins)


BOX_STATS_SQL = """
WITH q AS (SELECT private AS grp, quantile_cont(outstate, 0.25) AS q1, quantile_cont(outstate, 0.5) AS median,
                  quantile_cont(outstate, 0.75) AS q3 FROM colleges GROUP BY private)
SELECT q.grp AS "group", q1, median, q3,
       min(CASE WHEN outstate >= q1 - 1.5 * (q3 - q1) THEN outstate END)::DOUBLE AS lower_whisker,
       max(CASE WHEN outstate <= q3 + 1.5 * (q3 - q1) THEN outstate END)::DOUBLE AS upper_whisker,
       count(*) FILTER (WHERE outstate < q1 - 1.5 * (q3 - q1) OR outstate > q3 + 1.5 * (q3 - q1)) AS outliers
FROM colleges c JOIN q ON q.grp = c.private GROUP BY q.grp, q1, median, q3
"""


def box_stats(spark: SparkSession, root: str, feature: str = "outstate", group: str = "private") -> DataFrame:
    """Quartiles and whisker ends of a feature per group."""
    return pr.box_stats(load(spark, root, COLLEGES), feature, group)


def feature_correlations(spark: SparkSession, root: str, target: str = "apps") -> DataFrame:
    """Pearson correlations among the numeric college columns, predictors ranked against the target."""
    return pr.correlations(load(spark, root, COLLEGES), list(COLLEGE_NUMERIC), target)


def class_covariances(spark: SparkSession, root: str) -> DataFrame:
    """Sample covariance per class and the Frobenius distance between the two classes."""
    return pr.class_covariances(load(spark, root, COLLEGES), list(LOGIT_FEATURES), "private")


TARGET_RATE_BY_LEVEL_SQL = f"""
SELECT l.level, count(s.Age) AS rows, count(*) FILTER (WHERE s.{LABEL} = 1) AS positives,
       count(*) FILTER (WHERE s.{LABEL} = 0) AS negatives,
       CASE WHEN count(s.Age) > 0 THEN (count(*) FILTER (WHERE s.{LABEL} = 1))::DOUBLE / count(s.Age) ELSE 0.0 END
           AS rate
FROM (SELECT range::DOUBLE AS level FROM range(1, 14)) l LEFT JOIN health_survey s ON s.Age = l.level
GROUP BY l.level
"""


def target_rate_by_level(spark: SparkSession, root: str, feature: str = "Age") -> DataFrame:
    """Rows, positives, negatives and positive rate per age band 1..13."""
    return pr.target_rate_by_level(survey(spark, root), feature, LABEL, [float(i) for i in range(1, 14)])


_SPLIT_CTE = f"""
h AS (SELECT *, md5('{SEED}-' || {KEY}::VARCHAR) AS hh FROM health_survey),
r AS (SELECT *, row_number() OVER (PARTITION BY {LABEL} ORDER BY hh) AS i,
             count(*) OVER (PARTITION BY {LABEL}) AS n FROM h),
sp AS (SELECT *, CASE WHEN i <= n - floor(n * 0.2) - floor(n * 0.2) THEN 'train'
                      WHEN i <= n - floor(n * 0.2) THEN 'validation' ELSE 'test' END AS split FROM r)
"""

STRATIFIED_SPLIT_SQL = f"""
WITH {_SPLIT_CTE}
SELECT {KEY}, split FROM sp
"""


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded stratified 60/20/20 train, validation and test split of the survey."""
    return pr.stratified_split(survey(spark, root), KEY, LABEL, seed=SEED)


FOLD_ASSIGNMENT_SQL = f"""
SELECT {KEY}, ((row_number() OVER (PARTITION BY {LABEL} ORDER BY md5('{SEED}-' || {KEY}::VARCHAR)) - 1) % 5)::INTEGER
       AS fold
FROM health_survey
"""


def fold_assignment(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Seeded stratified five-fold labels of the survey."""
    return pr.assign_folds(survey(spark, root), KEY, LABEL, k, SEED)


_STD_COLS = ", ".join(
    f"CASE WHEN (SELECT stddev_pop({c}) FROM sp WHERE split = 'train') = 0 THEN 0.0 ELSE "
    f"({c} - (SELECT avg({c}) FROM sp WHERE split = 'train')) / (SELECT stddev_pop({c}) FROM sp WHERE split = 'train')"
    f" END AS {c}" for c in SURVEY_FEATURES)

STANDARDIZE_FEATURES_SQL = f"""
WITH {_SPLIT_CTE}
SELECT {KEY}, split, {_STD_COLS} FROM sp
"""


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Survey features z-scored with training-split means and population stds."""
    s = survey_split(spark, root)
    scaled = pr.standardize(s, s.where(F.col("split") == "train"), SURVEY_FEATURES)
    return scaled.select(KEY, "split", *SURVEY_FEATURES)


def variance_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Variance inflation factor of each college predictor, descending."""
    feats = [c for c in COLLEGE_NUMERIC if c != "apps"]
    rows = mo.vif(load(spark, root, COLLEGES), feats)
    df = spark.createDataFrame(rows, "feature string, vif double")
    return pr.window_rank(df, "vif")


# ---------------------------------------------------------------- regression and discriminants


def logit_fit(spark: SparkSession, root: str) -> DataFrame:
    """Unpenalised logistic regression of private on three predictors, with inference."""
    rows = mo.logit(colleges(spark, root), LOGIT_FEATURES, "private_yes")
    return spark.createDataFrame(rows, "term string, coef double, std_err double, z double, p_value double, "
                                       "odds_ratio double, pseudo_r2 double")


def college_split(spark: SparkSession, root: str) -> DataFrame:
    c = colleges(spark, root)
    return c.join(pr.stratified_split(c, "name", None, (0.8, 0.2), ("train", "test"), None), "name")


def lda_fit(spark: SparkSession, root: str) -> DataFrame:
    """Discriminant analysis of private: predicted class and posterior of Yes for test colleges."""
    c = college_split(spark, root)
    fit = mo.lda_fit(c.where(F.col("split") == "train"), LOGIT_FEATURES, "private")
    return mo.lda_predict(c.where(F.col("split") == "test"), LOGIT_FEATURES, fit, "name", "Yes")


def ols_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of apps on every other column, with standard errors, t, p and 95% intervals."""
    rows = mo.ols(colleges(spark, root), COLLEGE_PREDICTORS, "apps")
    return spark.createDataFrame(rows, "term string, coef double, std_err double, t double, p_value double, "
                                       "ci_low double, ci_high double")


def college_folds(spark: SparkSession, root: str, k: int) -> dict:
    c = colleges(spark, root)
    folded = c.join(pr.assign_folds(c, "name", None, k, SEED), "name")
    return mo.fold_moments(folded, COLLEGE_PREDICTORS, "apps", "fold")


def _chosen(rows: list[tuple], larger_wins_ties: bool = True) -> int:
    best = min(r[1] for r in rows)
    ties = [i for i, r in enumerate(rows) if r[1] == best]
    return max(ties, key=lambda i: rows[i][0]) if larger_wins_ties else min(ties, key=lambda i: rows[i][0])


def ridge_cv(spark: SparkSession, root: str) -> DataFrame:
    """Standardised ridge of apps over 100 penalties, five-fold CV error per penalty."""
    folds = college_folds(spark, root, 5)
    rows = mo.ridge_cv(folds, mo.default_alphas())
    pick = _chosen(rows)
    return spark.createDataFrame([(a, e, i == pick) for i, (a, e) in enumerate(rows)],
                                 "alpha double, cv_mse double, chosen boolean")


def lasso_cv(spark: SparkSession, root: str) -> DataFrame:
    """Lasso on the same penalties: CV error, coefficients zeroed on all rows, chosen penalty."""
    folds = college_folds(spark, root, 5)
    alphas = mo.default_alphas()
    total = None
    for m in folds.values():
        total = m if total is None else total + m
    rows = []
    starts: dict = {}
    full_start = None
    for a in sorted(alphas, reverse=True):
        errs = []
        for key, held in folds.items():
            s = mo.standardized(total - held)
            b = mo.lasso_beta(s, a, tol=1e-10, max_iter=20_000, start=starts.get(key))
            starts[key] = b
            w, c = mo.to_original(s, b)
            errs.append(mo.heldout_mse(held, w, c))
        full = mo.lasso_beta(mo.standardized(total), a, tol=1e-10, max_iter=20_000, start=full_start)
        full_start = full
        rows.append((a, float(np.mean(errs)), int(np.sum(full == 0.0))))
    rows.sort()
    pick = _chosen([(a, e) for a, e, _ in rows])
    return spark.createDataFrame([(a, e, z, i == pick) for i, (a, e, z) in enumerate(rows)],
                                 "alpha double, cv_mse double, zeroed int, chosen boolean")


def _component_cv(spark: SparkSession, root: str, fit) -> DataFrame:
    folds = college_folds(spark, root, 10)
    k = len(COLLEGE_PREDICTORS)
    rows = [(m, mo.cv_path(folds, lambda s, m=m: fit(s, m))) for m in range(1, k + 1)]
    pick = _chosen(rows, larger_wins_ties=False)
    return spark.createDataFrame([(m, e, i == pick) for i, (m, e) in enumerate(rows)],
                                 "components int, cv_mse double, chosen boolean")


def pcr_fit(spark: SparkSession, root: str) -> DataFrame:
    """Principal-component regression of apps; ten-fold CV error per component count."""
    return _component_cv(spark, root, mo.pcr_beta)


def pls_fit(spark: SparkSession, root: str) -> DataFrame:
    """Partial least squares of apps; ten-fold CV error per component count."""
    return _component_cv(spark, root, mo.pls_beta)


def regressor_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Test MSE, RMSE and RMSE / mean target of OLS, ridge, lasso, PCR and PLS fitted on 80% of colleges."""
    c = college_split(spark, root)
    train = c.where(F.col("split") == "train")
    folded = train.join(pr.assign_folds(train, "name", None, 5, SEED), "name")
    folds = mo.fold_moments(folded, COLLEGE_PREDICTORS, "apps", "fold")
    total = None
    for m in folds.values():
        total = m if total is None else total + m
    s = mo.standardized(total)
    alphas = mo.default_alphas()
    ridge_alpha = min(mo.ridge_cv(folds, alphas), key=lambda r: (r[1], -r[0]))[0]
    k = len(COLLEGE_PREDICTORS)
    best_pcr = min(range(1, k + 1), key=lambda m: mo.cv_path(folds, lambda t, m=m: mo.pcr_beta(t, m)))
    best_pls = min(range(1, k + 1), key=lambda m: mo.cv_path(folds, lambda t, m=m: mo.pls_beta(t, m)))
    betas = {"ols": mo.ridge_beta(s, 0.0), "ridge": mo.ridge_beta(s, ridge_alpha),
             "lasso": mo.lasso_beta(s, 1.0, tol=1e-10, max_iter=20_000),
             "pcr": mo.pcr_beta(s, best_pcr), "pls": mo.pls_beta(s, best_pls)}
    test = c.where(F.col("split") == "test")
    parts = None
    for name, beta in betas.items():
        w, b0 = mo.to_original(s, beta)
        pred = sum((F.col(f) * F.lit(float(w[i])) for i, f in enumerate(COLLEGE_PREDICTORS)), F.lit(b0))
        part = test.select(F.lit(name).alias("model"), F.col("apps").cast("double").alias("actual"),
                           pred.alias("predicted"))
        parts = part if parts is None else parts.unionByName(part)
    return mo.compare_regressors(parts)


# ---------------------------------------------------------------- classifiers


def _survey_frames(spark: SparkSession, root: str, scaled: bool = False):
    s = survey_split(spark, root)
    if scaled:
        s = pr.standardize(s, s.where(F.col("split") == "train"), SURVEY_FEATURES)
    data = mo.assemble(s.select(KEY, "split", LABEL, *SURVEY_FEATURES), SURVEY_FEATURES, LABEL)
    return staged(data, "survey_features")


def forest_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Random forest (300 trees, depth 20, 40 rows per leaf) with ranked importances and test accuracy."""
    data = _survey_frames(spark, root)
    model = mo.forest(data.where(F.col("split") != "test"))
    pred = model.transform(data.where(F.col("split") == "test"))
    acc = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    imp = model.featureImportances.toArray()
    rows = sorted(zip(SURVEY_FEATURES, imp), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(f, float(v), i + 1, float(acc)) for i, (f, v) in enumerate(rows)],
                                 "feature string, importance double, rank int, accuracy double")


def boosting_classifier(spark: SparkSession, root: str, early_stopping: bool = False) -> DataFrame:
    """Gradient-boosted trees (50 rounds, rate 0.1, 255 bins, depth 4) on the survey.

    By default the ensemble trains on training and validation rows for all
    rounds; with ``early_stopping`` it trains on training rows and the
    validation rows choose the number of trees.
    """
    data = _survey_frames(spark, root)
    if early_stopping:
        train, valid = data.where(F.col("split") == "train"), data.where(F.col("split") == "validation")
    else:
        train, valid = data.where(F.col("split") != "test"), None
    model, used = mo.boosted_trees(train, valid, 50, 0.1, 255, depth=4, seed=SEED)
    pred = model.transform(data.where(F.col("split") == "test")).select(
        "label", mo.probability_of_one().alias("score"))
    auc, _, acc = mo.binary_summary(pred)
    return spark.createDataFrame([(int(used), float(acc), float(auc))],
                                 "iterations_used int, accuracy double, roc_auc double")


def rbf_svm_classifier(spark: SparkSession, root: str, c: float = 0.1) -> DataFrame:
    """RBF-kernel classifier approximated by random Fourier features and a linear SVM."""
    s = survey_split(spark, root)
    train_rows = s.where(F.col("split") == "train")
    scaled = pr.standardize(s, train_rows, SURVEY_FEATURES)
    var = pr.long_values(scaled.where(F.col("split") == "train"), SURVEY_FEATURES).agg(
        F.var_pop("value")).first()[0]
    gamma = 1.0 / (len(SURVEY_FEATURES) * var) if var else 1.0
    mapped = staged(mo.random_fourier_features(scaled.select(KEY, "split", F.col(LABEL).cast("double").alias("label"),
                                                             *SURVEY_FEATURES), SURVEY_FEATURES, gamma, seed=SEED),
                    "survey_fourier")
    model = mo.linear_svc(mapped.where(F.col("split") == "train"), c)
    pred = model.transform(mapped.where(F.col("split") == "test"))
    acc = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return spark.createDataFrame([(float(acc),)], "accuracy double")


def mlp_classifier(spark: SparkSession, root: str, rounds: int = 8) -> DataFrame:
    """Network (64, 32) trained in rounds, keeping the round with the best validation AUC."""
    data = _survey_frames(spark, root, scaled=True)
    train, valid, test = (data.where(F.col("split") == n) for n in ("train", "validation", "test"))
    model, best_round, history = mo.mlp_rounds(train, valid, [len(SURVEY_FEATURES), 64, 32, 2], rounds)
    write_parquet(spark.createDataFrame(history, "round int, loss double, accuracy double, auc double, "
                                                 "val_loss double, val_accuracy double, val_auc double"),
                  output_dir(spark, "mlp_history"))
    val_auc = max(h[6] for h in history)
    pred = model.transform(test).select("label", mo.probability_of_one().alias("score"))
    auc, _, acc = mo.binary_summary(pred)
    return spark.createDataFrame([(best_round, float(val_auc), float(acc), float(auc))],
                                 "best_round int, val_auc double, test_accuracy double, test_auc double")


def model_selection_grid(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated forest grid (trees x depth) with the one-standard-error choice."""
    s = survey_split(spark, root).where(F.col("split") == "train")
    folded = s.join(pr.assign_folds(s, KEY, LABEL, 5, SEED), KEY)
    data = staged(mo.assemble(folded.select(KEY, "fold", LABEL, *SURVEY_FEATURES), SURVEY_FEATURES, LABEL),
                  "survey_folds").cache()
    settings = [(trees, depth) for trees in (50, 100, 300) for depth in (5, 10, 20)]

    def fold_accuracy(job: tuple[int, int, int]) -> float:
        trees, depth, k = job
        model = mo.forest(data.where(F.col("fold") != k), trees, depth, 1, SEED, "sqrt")
        pred = model.transform(data.where(F.col("fold") == k))
        return pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]

    # Independent fits run as concurrent Spark jobs from a few driver threads.
    jobs = [(t, d, k) for t, d in settings for k in range(5)]
    with ThreadPoolExecutor(max_workers=4) as pool:
        accs = list(pool.map(fold_accuracy, jobs))
    results = []
    for i, (trees, depth) in enumerate(settings):
        fold_accs = accs[i * 5:(i + 1) * 5]
        results.append({"trees": trees, "depth": depth, "mean": float(np.mean(fold_accs)),
                        "std": float(np.std(fold_accs))})
    data.unpersist()
    pick = mo.one_standard_error(results, ["trees", "depth"])
    return spark.createDataFrame([(r["trees"], r["depth"], r["mean"], r["std"], i == pick) for i, r in enumerate(results)],
                                 "trees int, depth int, mean_acc double, std_acc double, chosen boolean")


def survey_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Test-row scores ``(respondent_id, label, score)`` of a logistic model fitted on training rows."""
    data = _survey_frames(spark, root, scaled=True)
    model = LogisticRegression(maxIter=100).fit(data.where(F.col("split") == "train"))
    return model.transform(data.where(F.col("split") == "test")).select(
        KEY, "label", mo.probability_of_one().alias("score"))


def confusion_matrix(spark: SparkSession, root: str, threshold: float = 0.5, strict: bool = False) -> DataFrame:
    """Counts, row shares and class errors of the survey model's test predictions."""
    scored = survey_predictions(spark, root)
    hit = (F.col("score") > threshold) if strict else (F.col("score") >= threshold)
    pred = scored.select("label", F.when(hit, 1.0).otherwise(0.0).alias("predicted"))
    return mo.confusion(pred)


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC and log loss of the survey model's test scores."""
    scored = survey_predictions(spark, root)
    return spark.createDataFrame([(mo.roc_auc(scored), mo.log_loss(scored))], "roc_auc double, log_loss double")


def training_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Best epoch, train-validation gaps, early-stop and NaN flags for networks of three sizes."""
    data = _survey_frames(spark, root, scaled=True)
    train, valid = data.where(F.col("split") == "train"), data.where(F.col("split") == "validation")
    rows = []
    for run, layers in (("mlp_64_32", [21, 64, 32, 2]), ("mlp_32", [21, 32, 2]), ("mlp_64_32_16", [21, 64, 32, 16, 2])):
        _, _, history = mo.mlp_rounds(train, valid, layers, rounds=6)
        rows += [(run, h[0], h[1], h[2], h[3], h[4], h[5], h[6]) for h in history]
    hist = spark.createDataFrame(rows, "run string, epoch int, loss double, acc double, auc double, "
                                       "val_loss double, val_acc double, val_auc double")
    return mo.summarize_runs(hist)


def decision_grid(spark: SparkSession, root: str, x: str = "BMI", y: str = "Age", steps: int = 50) -> DataFrame:
    """Class-1 probability of a two-feature logistic model over a regular mesh of the feature ranges."""
    s = survey(spark, root)
    data = mo.assemble(s.select(x, y, LABEL), [x, y], LABEL)
    model = LogisticRegression(maxIter=100).fit(data)
    lo_x, hi_x, lo_y, hi_y = s.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()
    xs = mo.grid_values(float(lo_x), float(hi_x), steps)
    ys = mo.grid_values(float(lo_y), float(hi_y), steps)
    mesh = spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in xs])).alias(x)).select(
        x, F.explode(F.array(*[F.lit(v) for v in ys])).alias(y))
    mesh = mesh.withColumn("features", mo.array_to_vector(F.array(F.col(x).cast("double"), F.col(y).cast("double"))))
    out = model.transform(mesh)
    return out.select(x, y, F.col("prediction").alias("predicted"), mo.probability_of_one().alias("probability"))


# The survey's classifiers, by the name of the job that studies each.
RISK_CANDIDATES = {
    "forest_classifier": risk.forest_pipeline,
    "boosting_classifier": risk.boosting_pipeline,
    "rbf_svm_classifier": risk.kernel_pipeline,
    "mlp_classifier": risk.network_pipeline,
}


def diabetes_risk_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Every respondent's diabetes risk by the best of the survey's classifiers.

    The candidates are fitted and compared on one split; their figures and the
    chosen model are stored in the job's output folder, and all respondents are
    scored with the stored model.
    """
    rows = staged(survey_split(spark, root).withColumn("label", F.col(LABEL)), "survey_rows")
    name, model, report = risk.compare_candidates(rows, SURVEY_FEATURES, RISK_CANDIDATES)
    folder = output_dir(spark, "diabetes_risk")
    write_parquet(report, f"{folder}/report")
    model.save(f"{folder}/model")
    unlabelled = rows.select(KEY, "split", *SURVEY_FEATURES)
    scored = risk.with_risk(PipelineModel.load(f"{folder}/model"), unlabelled)
    return scored.select(KEY, "split", F.lit(name).alias("model"), risk.RISK)
