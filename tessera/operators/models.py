"""Model fitting, selection and evaluation on Spark.

Linear models (OLS, ridge, lasso, PCR, PLS, discriminant analysis) are
fitted from sufficient statistics: one Spark aggregate returns per-fold
counts, sums and cross-products, and only p x p algebra runs on the driver.
Tree ensembles, boosting and networks use MLlib.  Metrics take prediction
tables and are exact aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    MultilayerPerceptronClassifier,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ranking import cumulative_before
from tessera.sources import spread, staged

# ---------------------------------------------------------------- distributions


def normal_sf(z: float) -> float:
    """Upper tail of the standard normal."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b).

    The integral of t^(a-1) (1-t)^(b-1) is x^a (1-x)^b / a times a series of
    positive terms, which is short where x lies below the mean of the
    distribution; above it, the complement is summed.
    """
    if x <= 0.0 or x >= 1.0:
        return float(x >= 1.0)
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - betainc(b, a, 1.0 - x)
    n, term, total = 0, 1.0, 1.0
    while term > total * 1e-17:
        term *= x * (a + b + n) / (a + 1.0 + n)
        total += term
        n += 1
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) * total / a


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided p-value of Student's t."""
    return betainc(dof / 2.0, 0.5, dof / (dof + t * t))


def t_quantile(p: float, dof: float) -> float:
    """Quantile of Student's t by bisection on its distribution function."""
    if p == 0.5:
        return 0.0
    target = 2.0 * (1.0 - p) if p > 0.5 else 2.0 * p
    lo, hi = 0.0, 1e3
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_two_sided_p(mid, dof) > target:
            lo = mid
        else:
            hi = mid
    q = (lo + hi) / 2.0
    return q if p > 0.5 else -q


# ---------------------------------------------------------------- sufficient statistics


@dataclass
class Moments:
    """Count, sums and cross-products of features ``x`` and target ``y``."""

    n: float
    sx: np.ndarray
    sy: float
    sxx: np.ndarray
    sxy: np.ndarray
    syy: float

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.n - other.n, self.sx - other.sx, self.sy - other.sy, self.sxx - other.sxx,
                       self.sxy - other.sxy, self.syy - other.syy)

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.n + other.n, self.sx + other.sx, self.sy + other.sy, self.sxx + other.sxx,
                       self.sxy + other.sxy, self.syy + other.syy)


def fold_moments(df: DataFrame, features: Sequence[str], target: str, fold: str | None = None) -> dict:
    """Per-fold :class:`Moments` from one aggregate (key ``None`` without folds)."""
    p = len(features)
    x = [F.col(c).cast("double") for c in features]
    y = F.col(target).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(x[i]).alias(f"sx{i}") for i in range(p)]
    aggs += [F.sum(x[i] * y).alias(f"sxy{i}") for i in range(p)]
    aggs += [F.sum(x[i] * x[j]).alias(f"sxx{i}_{j}") for i in range(p) for j in range(i, p)]
    rows = (df.groupBy(fold).agg(*aggs) if fold else df.agg(*aggs)).collect()
    out = {}
    for r in rows:
        sxx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                sxx[i, j] = sxx[j, i] = r[f"sxx{i}_{j}"]
        out[r[fold] if fold else None] = Moments(float(r["n"]), np.array([r[f"sx{i}"] for i in range(p)], float),
                                                 float(r["sy"]), sxx,
                                                 np.array([r[f"sxy{i}"] for i in range(p)], float), float(r["syy"]))
    return out


@dataclass
class Standardized:
    """Centred, scaled cross-products of a training set (population std)."""

    mean: np.ndarray
    std: np.ndarray
    ybar: float
    zz: np.ndarray
    zy: np.ndarray
    n: float


def standardized(m: Moments) -> Standardized:
    mean = m.sx / m.n
    cov = m.sxx / m.n - np.outer(mean, mean)
    std = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    std = np.where(std > 0, std, 1.0)
    ybar = m.sy / m.n
    cxy = m.sxy / m.n - mean * ybar
    zz = cov / np.outer(std, std) * m.n
    zy = cxy / std * m.n
    return Standardized(mean, std, ybar, zz, zy, m.n)


def heldout_mse(m: Moments, w: np.ndarray, c: float) -> float:
    """Mean squared error of ``y ~ c + x.w`` over the rows summarised by ``m``."""
    sse = m.syy - 2 * c * m.sy - 2 * w @ m.sxy + m.n * c * c + 2 * c * (w @ m.sx) + w @ m.sxx @ w
    return float(sse / m.n)


def to_original(s: Standardized, beta: np.ndarray) -> tuple[np.ndarray, float]:
    """Coefficients on standardized features to (weights, intercept) on raw features."""
    w = beta / s.std
    return w, float(s.ybar - s.mean @ w)


def ridge_beta(s: Standardized, alpha: float) -> np.ndarray:
    """Minimiser of ||y - ybar - Z b||^2 + alpha ||b||^2 (intercept unpenalised)."""
    return np.linalg.solve(s.zz + alpha * np.eye(len(s.zy)), s.zy)


def lasso_beta(s: Standardized, alpha: float, tol: float = 1e-12, max_iter: int = 100_000,
               start: np.ndarray | None = None) -> np.ndarray:
    """Minimiser of ||y - ybar - Z b||^2 / (2n) + alpha ||b||_1 by covariance coordinate descent."""
    g = s.zz / s.n
    c = s.zy / s.n
    b = np.zeros_like(c) if start is None else start.copy()
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(len(b)):
            if g[j, j] <= 0:
                continue
            rho = c[j] - g[j] @ b + g[j, j] * b[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / g[j, j]
            biggest = max(biggest, abs(new - b[j]))
            b[j] = new
        if biggest < tol:
            break
    return b


def pcr_beta(s: Standardized, m: int) -> np.ndarray:
    """Least squares on the first ``m`` principal components, mapped back to Z."""
    vals, vecs = np.linalg.eigh(s.zz)
    order = np.argsort(vals)[::-1][:m]
    v, lam = vecs[:, order], vals[order]
    keep = lam > 1e-12 * max(vals.max(), 1e-300)
    v, lam = v[:, keep], lam[keep]
    return v @ ((v.T @ s.zy) / lam)


def pls_beta(s: Standardized, m: int) -> np.ndarray:
    """PLS1 regression coefficients with ``m`` components (NIPALS, kernel form)."""
    xx, xy = s.zz.copy(), s.zy.copy()
    p = len(xy)
    ws, ps, qs = [], [], []
    for _ in range(m):
        nrm = np.linalg.norm(xy)
        if nrm < 1e-12:
            break
        w = xy / nrm
        tt = w @ xx @ w
        if tt <= 1e-300:
            break
        pv = xx @ w / tt
        q = (xy @ w) / tt
        ws.append(w)
        ps.append(pv)
        qs.append(q)
        # Deflate the kernel matrices by the new score.
        proj = np.eye(p) - np.outer(w, pv)
        xx = proj.T @ xx @ proj
        xy = proj.T @ xy
    if not ws:
        return np.zeros(p)
    wm, pm, qv = np.array(ws).T, np.array(ps).T, np.array(qs)
    return wm @ np.linalg.solve(pm.T @ wm, qv)


def cv_path(folds: dict, fit) -> float:
    """Mean held-out MSE over folds; ``fit(standardized_train) -> beta``."""
    total = None
    for m in folds.values():
        total = m if total is None else total + m
    errs = []
    for key, held in folds.items():
        s = standardized(total - held)
        w, c = to_original(s, fit(s))
        errs.append(heldout_mse(held, w, c))
    return float(np.mean(errs))


def ridge_cv(folds: dict, alphas: Sequence[float]) -> list[tuple[float, float]]:
    return [(a, cv_path(folds, lambda s, a=a: ridge_beta(s, a))) for a in alphas]


def default_alphas(n: int = 100, lo: float = -3.0, hi: float = 6.5) -> list[float]:
    """``n`` penalties log-spaced from 10^lo to 10^hi."""
    return [float(x) for x in np.logspace(lo, hi, n)]


# ---------------------------------------------------------------- regression fits


def ols(df: DataFrame, features: Sequence[str], target: str, level: float = 0.95) -> list[tuple]:
    """OLS with intercept: (term, coef, std_err, t, p, ci_low, ci_high) per term."""
    m = fold_moments(df, features, target)[None]
    p = len(features)
    xtx = np.zeros((p + 1, p + 1))
    xtx[0, 0] = m.n
    xtx[0, 1:] = xtx[1:, 0] = m.sx
    xtx[1:, 1:] = m.sxx
    xty = np.concatenate([[m.sy], m.sxy])
    inv = np.linalg.pinv(xtx)
    beta = inv @ xty
    sse = m.syy - 2 * beta @ xty + beta @ xtx @ beta
    dof = m.n - p - 1
    sigma2 = sse / dof
    se = np.sqrt(np.clip(np.diag(inv) * sigma2, 0, None))
    tq = t_quantile(0.5 + level / 2.0, dof)
    names = ["intercept"] + list(features)
    out = []
    for i, name in enumerate(names):
        t = beta[i] / se[i] if se[i] > 0 else float("nan")
        pv = t_two_sided_p(t, dof) if se[i] > 0 else float("nan")
        out.append((name, float(beta[i]), float(se[i]), float(t), float(pv), float(beta[i] - tq * se[i]),
                    float(beta[i] + tq * se[i])))
    return out


def vif(df: DataFrame, features: Sequence[str]) -> list[tuple[str, float]]:
    """Variance inflation factors: diagonal of the inverse correlation matrix."""
    m = fold_moments(df, features, features[0])[None]
    s = standardized(m)
    corr = s.zz / s.n
    inv = np.linalg.pinv(corr)
    return [(f, float(inv[i, i])) for i, f in enumerate(features)]


def logit(df: DataFrame, features: Sequence[str], label: str) -> list[tuple]:
    """Unpenalised logistic regression: (term, coef, std_err, z, p, odds_ratio, pseudo_r2)."""
    data = df.select(array_to_vector(F.array(*[F.col(c).cast("double") for c in features])).alias("features"),
                     F.col(label).cast("double").alias("label"))
    model = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=100, regParam=0.0,
                                        tol=1e-10).fit(data)
    summ = model.summary
    r2 = 1.0 - summ.deviance / summ.nullDeviance
    coefs = list(model.coefficients) + [model.intercept]
    ses = list(summ.coefficientStandardErrors)
    names = list(features) + ["intercept"]
    out = []
    for name, c, se in zip(names, coefs, ses):
        z = c / se
        out.append((name, float(c), float(se), float(z), float(2 * normal_sf(abs(z))), float(math.exp(c)), float(r2)))
    return out


def lda_fit(train: DataFrame, features: Sequence[str], label: str):
    """Linear discriminant analysis from per-class moments.

    Returns (classes, priors, means, pooled covariance, weights, constants)
    where class k scores ``x.w_k + c_k``.
    """
    per = fold_moments(train, features, features[0], label)
    classes = sorted(per)
    n = sum(m.n for m in per.values())
    means = {k: per[k].sx / per[k].n for k in classes}
    scatter = sum(per[k].sxx - per[k].n * np.outer(means[k], means[k]) for k in classes)
    pooled = scatter / (n - len(classes))
    inv = np.linalg.pinv(pooled)
    priors = {k: per[k].n / n for k in classes}
    weights = {k: inv @ means[k] for k in classes}
    consts = {k: float(-0.5 * means[k] @ inv @ means[k] + math.log(priors[k])) for k in classes}
    return classes, priors, means, pooled, weights, consts


def lda_predict(df: DataFrame, features: Sequence[str], fit, key: str, positive: str) -> DataFrame:
    """Predicted class and posterior of ``positive`` from discriminant scores (JVM expressions)."""
    classes, _, _, _, weights, consts = fit
    x = [F.col(c).cast("double") for c in features]
    scores = {k: sum((x[i] * F.lit(float(weights[k][i])) for i in range(len(x))), F.lit(consts[k])) for k in classes}
    top = F.greatest(*scores.values()) if len(classes) > 1 else list(scores.values())[0]
    denom = sum((F.exp(s - top) for s in scores.values()), F.lit(0.0))
    post = F.exp(scores[positive] - top) / denom
    pred = None
    for k in classes:
        cond = scores[k] == top
        pred = F.when(cond, F.lit(k)) if pred is None else pred.when(cond, F.lit(k))
    return df.select(key, pred.alias("predicted"), post.alias(f"posterior_{positive.lower()}"))


# ---------------------------------------------------------------- classifiers


def assemble(df: DataFrame, features: Sequence[str], label: str | None = None, out: str = "features") -> DataFrame:
    cols = [array_to_vector(F.array(*[F.col(c).cast("double") for c in features])).alias(out)]
    if label:
        cols.append(F.col(label).cast("double").alias("label"))
    keep = [c for c in df.columns if c not in features and c != label]
    return df.select(*keep, *cols)


#: Tables of fewer rows are learned from where they lie; more tasks would not save time.
FEW_ROWS = 10_000


def _to_learn_from(rows: DataFrame) -> DataFrame:
    """Features and labels, spread over all cores unless they are few."""
    rows = rows.select("features", "label")
    return rows if rows.count() < FEW_ROWS else spread(rows)


def forest(train: DataFrame, trees: int = 300, depth: int = 20, min_leaf: int = 40, seed: int = 42,
           strategy: str = "sqrt") -> RandomForestClassifier:
    """Random forest of ``trees`` trees, grown level by level on all cores.

    Each row's place in every tree is kept from level to level; otherwise every
    level would send all rows down all trees again from the root.
    """
    return RandomForestClassifier(numTrees=trees, maxDepth=min(depth, 30), minInstancesPerNode=min_leaf,
                                  featureSubsetStrategy=strategy, seed=seed, cacheNodeIds=True
                                  ).fit(_to_learn_from(train))


def probability_of_one() -> F.Column:
    """Probability of class 1 from MLlib's probability vector."""
    return vector_to_array("probability")[1]


def random_fourier_features(df: DataFrame, features: Sequence[str], gamma: float, dim: int = 300,
                            seed: int = 42, out: str = "features") -> DataFrame:
    """Map features to ``sqrt(2/D) cos(W x + b)`` approximating the RBF kernel exp(-gamma |x-y|^2)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(scale=math.sqrt(2.0 * gamma), size=(len(features), dim))
    b = rng.uniform(0.0, 2.0 * math.pi, size=dim)
    scale = math.sqrt(2.0 / dim)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def rff(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        z = scale * np.cos(x @ w + b)
        return pd.Series(list(z))

    keep = [c for c in df.columns if c not in features]
    return df.select(*keep, array_to_vector(rff(*[F.col(c) for c in features])).alias(out))


def linear_svc(train: DataFrame, c: float = 0.1, max_iter: int = 200) -> LinearSVC:
    """Soft-margin linear SVM; ``C`` maps to MLlib's mean-loss penalty as 1 / (C n).

    Features are used as given (no internal rescaling), so the penalty acts
    on the same weights as in the soft-margin objective.
    """
    n = train.count()
    return LinearSVC(regParam=1.0 / (c * n), maxIter=max_iter, standardization=False).fit(train)


def mlp_rounds(train: DataFrame, valid: DataFrame, layers: Sequence[int], rounds: int = 10,
               iters_per_round: int = 20, seed: int = 42):
    """Train a feed-forward network in rounds, resuming from the last weights.

    Returns (best_model, best_round, history rows) where the best round has
    the highest validation ROC AUC.  Both tables are kept in memory, large
    ones spread over all cores, since every iteration passes over them.
    """
    train, valid = (_to_learn_from(rows).cache() for rows in (train, valid))
    weights = None
    best = (None, -1.0, 0)
    history = []
    for r in range(1, rounds + 1):
        est = MultilayerPerceptronClassifier(layers=list(layers), maxIter=iters_per_round, seed=seed,
                                             blockSize=128, solver="l-bfgs")
        if weights is not None:
            est = est.setInitialWeights(weights)
        model = est.fit(train)
        weights = model.weights
        tr = model.transform(train).select("label", probability_of_one().alias("score"))
        va = model.transform(valid).select("label", probability_of_one().alias("score"))
        t_auc, t_loss, t_acc = binary_summary(tr)
        v_auc, v_loss, v_acc = binary_summary(va)
        history.append((r, t_loss, t_acc, t_auc, v_loss, v_acc, v_auc))
        if v_auc > best[1]:
            best = (model, v_auc, r)
    train.unpersist()
    valid.unpersist()
    return best[0], best[2], history


# ---------------------------------------------------------------- metrics


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> float:
    """Exact ROC AUC: P(score of a positive > score of a negative), ties count one half.

    Scores are counted per distinct value; the negatives below each value
    come from a block-wise running sum, so no single task sorts all rows.
    """
    per = scored.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    below = cumulative_before(per, "s", ["neg"])
    row = below.agg(F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("u"),
                    F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    if not row["p"] or not row["n"]:
        return float("nan")
    return float(row["u"] / (row["p"] * row["n"]))


def log_loss(scored: DataFrame, label: str = "label", score: str = "score", eps: float = 1e-15) -> float:
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label).cast("double")
    return float(scored.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()[0])


def binary_summary(scored: DataFrame, threshold: float = 0.5) -> tuple[float, float, float]:
    """(ROC AUC, log loss, accuracy at ``score >= threshold``); rows are scored once and written for the three."""
    scored = staged(scored.select("label", "score"), "scores")
    acc = scored.agg(F.avg(F.when((F.col("score") >= threshold).cast("double") == F.col("label"), 1.0)
                           .otherwise(0.0))).first()[0]
    return roc_auc(scored), log_loss(scored), float(acc)


def confusion(pred: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Counts per (label, predicted) over observed classes, zero-filled, with row shares and class errors."""
    counts = pred.groupBy(F.col(label).alias("label"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows"))
    classes = pred.select(F.col(label).alias("c")).union(pred.select(F.col(predicted).alias("c"))).distinct()
    # The class list is bounded by the number of distinct labels.
    cl = [r["c"] for r in classes.collect()]
    spark = pred.sparkSession
    ctype = dict(pred.dtypes)[label]
    grid = spark.createDataFrame([(a, b) for a in cl for b in cl], f"label {ctype}, predicted {ctype}")
    full = F.broadcast(grid).join(counts, ["label", "predicted"], "left").fillna(0, ["rows"])
    per_label = Window.partitionBy("label")
    total = F.sum("rows").over(per_label)
    share = F.when(total > 0, F.col("rows") / total).otherwise(F.lit(0.0))
    correct = F.max(F.when(F.col("label") == F.col("predicted"), share)).over(per_label)
    return full.select("label", "predicted", F.col("rows").cast("bigint"), share.alias("row_share"),
                       (F.lit(1.0) - F.coalesce(correct, F.lit(0.0))).alias("class_error"))


def classification_report(pred: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted averages and accuracy."""
    counts = pred.groupBy(F.col(label).cast("string").alias("l"), F.col(predicted).cast("string").alias("p")).agg(
        F.count(F.lit(1)).alias("n")).collect()
    classes = sorted({r["l"] for r in counts} | {r["p"] for r in counts})
    total = sum(r["n"] for r in counts)
    correct = sum(r["n"] for r in counts if r["l"] == r["p"])
    acc = correct / total if total else 0.0
    rows = []
    for c in classes:
        tp = sum(r["n"] for r in counts if r["l"] == c and r["p"] == c)
        predicted_c = sum(r["n"] for r in counts if r["p"] == c)
        support = sum(r["n"] for r in counts if r["l"] == c)
        prec = tp / predicted_c if predicted_c else 0.0
        rec = tp / support if support else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        rows.append((c, prec, rec, f1, support, acc))
    k = len(rows) or 1
    sup = sum(r[4] for r in rows) or 1
    rows.append(("macro avg", sum(r[1] for r in rows) / k, sum(r[2] for r in rows) / k, sum(r[3] for r in rows) / k,
                 total, acc))
    base = rows[:-1]
    rows.append(("weighted avg", sum(r[1] * r[4] for r in base) / sup, sum(r[2] * r[4] for r in base) / sup,
                 sum(r[3] * r[4] for r in base) / sup, total, acc))
    return pred.sparkSession.createDataFrame(
        rows, "class string, precision double, recall double, f1 double, support bigint, accuracy double")


def compare_regressors(preds: DataFrame) -> DataFrame:
    """MSE, RMSE and RMSE / mean(actual) per model, ranked by RMSE."""
    g = preds.groupBy("model").agg(F.avg((F.col("actual") - F.col("predicted")) ** 2).alias("mse"),
                                   F.avg("actual").alias("mean_actual"))
    g = g.select("model", "mse", F.sqrt("mse").alias("rmse"), "mean_actual")
    w = Window.orderBy(F.asc("rmse"), F.asc("model"))
    return g.select("model", "mse", "rmse", (F.col("rmse") / F.col("mean_actual")).alias("rmse_ratio"),
                    F.row_number().over(w).cast("int").alias("rank"))


def summarize_runs(history: DataFrame, patience: int = 3) -> DataFrame:
    """Per run: best epoch by validation AUC, train-validation gap there, early-stop and NaN flags.

    A run counts as stopped early when its last epoch is more than
    ``patience`` epochs after its best one.
    """
    best = history.groupBy("run").agg(
        F.max_by(F.struct("epoch", "auc", "val_auc", "loss", "val_loss"), F.struct("val_auc", -F.col("epoch")))
        .alias("b"), F.max("epoch").alias("last_epoch"),
        F.max(F.isnan("loss") | F.isnan("val_loss") | F.col("loss").isNull()).alias("has_nan"))
    return best.select("run", F.col("b.epoch").alias("best_epoch"), F.col("b.val_auc").alias("best_val_auc"),
                       (F.col("b.auc") - F.col("b.val_auc")).alias("auc_gap"),
                       (F.col("b.val_loss") - F.col("b.loss")).alias("loss_gap"), "last_epoch",
                       (F.col("last_epoch") - F.col("b.epoch") > patience).alias("early_stop"), "has_nan")


def one_standard_error(results: Sequence[dict], simplicity: Sequence[str]) -> int:
    """Index of the simplest setting whose mean is within the best setting's std of the best mean."""
    best = max(range(len(results)), key=lambda i: (results[i]["mean"], [-results[i][k] for k in simplicity]))
    floor = results[best]["mean"] - results[best]["std"]
    ok = [i for i, r in enumerate(results) if r["mean"] >= floor]
    return min(ok, key=lambda i: tuple(results[i][k] for k in simplicity))


def grid_values(lo: float, hi: float, n: int) -> list[float]:
    return [lo + (hi - lo) * i / (n - 1) for i in range(n)] if n > 1 else [lo]


def multiclass_models(train: DataFrame, seed: int = 42, trees: int = 250) -> dict:
    """The text classifiers: one-vs-rest linear SVM, a 250-tree forest, one-vs-rest boosting."""
    return {
        "svm": OneVsRest(classifier=LinearSVC(maxIter=100, regParam=0.01)).fit(train),
        "forest": RandomForestClassifier(numTrees=trees, seed=seed).fit(train),
        "boosting": OneVsRest(classifier=GBTClassifier(maxIter=30, seed=seed)).fit(train),
    }


def boosted_trees(train: DataFrame, valid: DataFrame | None, max_iter: int = 50, step: float = 0.1,
                  bins: int = 255, depth: int = 5, min_leaf: int = 20, seed: int = 42):
    """Gradient-boosted trees whose tree count is chosen on validation rows.

    All ``max_iter`` trees are fitted once; every prefix of the ensemble is
    scored on the validation rows in one aggregate (logistic loss of the
    partial margin) and the ensemble is refitted with the best count, which
    reproduces that prefix exactly.  Returns ``(model, trees_used)``.
    """
    def fit(n: int):
        return GBTClassifier(maxIter=n, stepSize=step, maxBins=bins, maxDepth=depth,
                             minInstancesPerNode=min_leaf, seed=seed).fit(train)

    model = fit(max_iter)
    if valid is None:
        return model, max_iter
    v = valid.select("label", "features")
    trees, weights = model.trees, model.treeWeights
    for i, tree in enumerate(trees):
        v = tree.setPredictionCol(f"_t{i}").transform(v)
    y = F.col("label") * 2.0 - 1.0
    parts = F.array(*[F.lit(float(w)) * F.col(f"_t{i}") for i, w in enumerate(weights)])
    prefix = F.transform(parts, lambda x, i: F.aggregate(F.slice(parts, 1, i + 1), F.lit(0.0), lambda a, b: a + b))
    losses = v.select(F.posexplode(F.transform(prefix, lambda m: F.log1p(F.exp(F.lit(-2.0) * y * m))))
                      .alias("i", "loss"))
    per_count = losses.groupBy("i").agg(F.avg("loss").alias("loss")).collect()
    best = min(per_count, key=lambda r: (r["loss"], r["i"]))["i"] + 1
    return (model if best == len(trees) else fit(best)), best
