"""Ordinary least squares with classical inference, on Spark aggregates.

The data pass is a single aggregation of centred moments (count, means and
population co-moments of every pair of variables), which Spark merges
across tasks with numerically stable updates. Only that one row of
(k + 1)^2 numbers reaches the small solve, which runs as a task over the
one-row moments frame and returns one row per term: coefficient, standard
error, t, two-sided p-value and confidence interval on n - k - 1 degrees of
freedom. A singular design gives NULL estimates; n <= k + 1 gives NULL
inference.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from paneltide.functions import tdist
from paneltide.functions.tdist import t_quantile, t_two_sided_p, t_two_sided_ps
from paneltide.operators.clean import complete_cases, exclude_entities

# The solve runs in a Python task; shipping this module and the t helpers by
# value means executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(tdist)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COEFFICIENT_SCHEMA = StructType(
    [
        StructField("term", StringType()),
        StructField("coef", DoubleType()),
        StructField("std_err", DoubleType()),
        StructField("t", DoubleType()),
        StructField("p", DoubleType()),
        StructField("ci_low", DoubleType()),
        StructField("ci_high", DoubleType()),
    ]
)

# Smallest eigenvalue of the predictors' correlation matrix below which the
# design is treated as collinear.
_COLLINEAR_TOL = 1e-10


def regression_moments(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """One row: n, the means and the population co-moments of ``[*xs, y]``."""
    names = [*xs, y]
    aggs = [F.count(F.lit(1)).cast("double").alias("n")]
    aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(names)]
    for i in range(len(names)):
        for j in range(i, len(names)):
            aggs.append(F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}"))
    return df.agg(*aggs)


def solve_moments(row: dict, k: int, terms: Sequence[str], alpha: float) -> list[dict]:
    """Coefficient rows from one moment row (see :func:`regression_moments`)."""
    n = row["n"]
    empty = [dict(term=t, coef=None, std_err=None, t=None, p=None, ci_low=None, ci_high=None) for t in terms]
    if not n or n < k + 1:
        return empty
    means = np.array([row[f"m{i}"] for i in range(k + 1)], dtype=float)
    cov = np.empty((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i, k + 1):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    sxx, sxy, syy = cov[:k, :k] * n, cov[:k, k] * n, cov[k, k] * n
    diag = np.diag(sxx)
    if np.any(~np.isfinite(sxx)) or np.any(diag <= 0):
        return empty
    scale = 1.0 / np.sqrt(diag)
    corr = sxx * np.outer(scale, scale)
    if np.linalg.eigvalsh(corr).min() < _COLLINEAR_TOL:
        return empty
    inv = np.linalg.inv(sxx)
    beta = inv @ sxy
    intercept = means[k] - beta @ means[:k]
    coefs = [intercept, *beta]
    df_resid = n - k - 1
    out = []
    if df_resid <= 0:
        for t, c in zip(terms, coefs, strict=True):
            out.append(dict(term=t, coef=float(c), std_err=None, t=None, p=None, ci_low=None, ci_high=None))
        return out
    rss = max(float(syy - 2.0 * beta @ sxy + beta @ sxx @ beta), 0.0)
    sigma2 = rss / df_resid
    var_beta = sigma2 * np.diag(inv)
    var_int = sigma2 * (1.0 / n + means[:k] @ inv @ means[:k])
    crit = t_quantile(1.0 - alpha / 2.0, df_resid)
    for t, c, v in zip(terms, coefs, [var_int, *var_beta], strict=True):
        se = float(np.sqrt(max(v, 0.0)))
        tval = float(c) / se if se > 0 else None
        p = t_two_sided_p(tval, df_resid) if tval is not None else None
        out.append(
            dict(
                term=t,
                coef=float(c),
                std_err=se,
                t=tval,
                p=p,
                ci_low=float(c) - crit * se,
                ci_high=float(c) + crit * se,
            )
        )
    return out


def ols_inference(
    df: DataFrame,
    y: str,
    xs: Sequence[str],
    alpha: float = 0.05,
    intercept_name: str = "intercept",
) -> DataFrame:
    """OLS of ``y`` on ``xs`` with an intercept over complete cases, one row per term."""
    xs = list(xs)
    k = len(xs)
    terms = [intercept_name, *xs]
    moments = regression_moments(complete_cases(df, [y, *xs]), y, xs)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                yield pd.DataFrame(solve_moments(row, k, terms, alpha), columns=COEFFICIENT_SCHEMA.names)

    return moments.mapInPandas(solve, COEFFICIENT_SCHEMA)


def ols_simple(df: DataFrame, y: str, x: str, alpha: float = 0.05) -> DataFrame:
    """OLS with one predictor and an intercept."""
    return ols_inference(df, y, [x], alpha)


def ols_multiple(df: DataFrame, y: str, xs: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """OLS with several predictors and an intercept."""
    return ols_inference(df, y, xs, alpha)


def ols_without(
    df: DataFrame,
    y: str,
    xs: Sequence[str],
    keys: Sequence[str],
    entity: str = "area_code",
    alpha: float = 0.05,
) -> DataFrame:
    """Refit after dropping the named entities; other rows are used unchanged."""
    return ols_inference(exclude_entities(df, keys, entity), y, xs, alpha)


def nested_models(df: DataFrame, y: str, xs: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """OLS of ``y`` on the first predictor, on the first two and so on, one row per model and term.

    ``predictors`` says how many a model has. All models use the complete cases of
    every variable, so a further predictor never changes the sample. What they
    need is part of one row of moments, so the data is aggregated once.
    """
    xs = list(xs)
    moments = regression_moments(complete_cases(df, [y, *xs]), y, xs)

    def part(row: dict, k: int) -> dict:
        """The moments of the first ``k`` predictors and the response."""
        kept = [*range(k), len(xs)]
        means = {f"m{i}": row[f"m{old}"] for i, old in enumerate(kept)}
        return {"n": row["n"]} | means | {f"c{i}_{j}": row[f"c{kept[i]}_{kept[j]}"] for i in range(k + 1) for j in range(i, k + 1)}

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                for k in range(1, len(xs) + 1):
                    fit = solve_moments(part(row, k), k, ["intercept", *xs[:k]], alpha)
                    yield pd.DataFrame(fit, columns=COEFFICIENT_SCHEMA.names).assign(predictors=k)

    return moments.mapInPandas(solve, StructType([*COEFFICIENT_SCHEMA.fields, StructField("predictors", LongType())]))


def compare_models(
    df: DataFrame,
    y: str,
    focal: str,
    controls: Sequence[str],
    alpha: float = 0.05,
) -> DataFrame:
    """The focal coefficient and p-value without and with controls, on the same rows.

    Both fits use the complete cases of every variable, so adding controls
    never changes the sample.
    """
    fits = nested_models(df, y, [focal, *controls], alpha).where(F.col("term") == focal)
    models = {"simple": 1, "controlled": 1 + len(controls)}
    one = fits.groupBy("term").agg(
        *(F.max(F.when(F.col("predictors") == k, F.col(c))).alias(f"{c}_{name}") for name, k in models.items() for c in ("coef", "p"))
    )
    return one.withColumn("coef_ratio", F.try_divide(F.col("coef_controlled"), F.col("coef_simple")))


def log_effect(coefs: DataFrame, term: str, factor: float = 10.0) -> DataFrame:
    """Change in the response when a logged predictor is multiplied by ``factor``."""
    row = coefs.where(F.col("term") == term)
    return row.select(
        "term",
        F.lit(float(factor)).alias("factor"),
        (F.col("coef") * F.log(F.lit(float(factor)))).alias("effect"),
    )


def leave_one_out(df: DataFrame, y: str, xs: Sequence[str], entity: str = "area_code", alpha: float = 0.05) -> DataFrame:
    """The first predictor's coefficient and p-value with each row left out in turn, and with all rows.

    Dropping a row changes the moments by a known amount, so every refit starts
    from the same one row of moments and the data is never read again. A batch of
    rows is refitted at once.
    """
    rows, k, terms = complete_cases(df, [y, *xs]), len(xs), ["intercept", *xs]
    moments = regression_moments(rows, y, xs).first().asDict()
    full = solve_moments(moments, k, terms, alpha)[1]["coef"]
    n = int(moments["n"])
    means = np.array([moments[f"m{i}"] for i in range(k + 1)], dtype=float)
    every = np.array([[moments[f"c{min(i, j)}_{max(i, j)}"] for j in range(k + 1)] for i in range(k + 1)], dtype=float)

    def refit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            coef, p = refits_without(batch[[*xs, y]].to_numpy(float), n, means, every)
            columns = {"coef": pd.array(coef, "Float64"), "p": pd.array(p, "Float64")}
            yield pd.DataFrame({entity: batch[entity], **columns, "full_coef": pd.array([full] * len(batch), "Float64")})

    return rows.select(entity, *xs, y).mapInPandas(refit, f"{entity} string, coef double, p double, full_coef double")


def refits_without(rows: np.ndarray, n: int, means: np.ndarray, moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first predictor's coefficient and p-value without each of ``rows``, by the rules of :func:`solve_moments`.

    ``n``, ``means`` and the co-moments are those of all rows, the response last. NaN stands for no estimate.
    """
    k, left = len(means) - 1, n - 1
    coef, p = np.full(len(rows), np.nan), np.full(len(rows), np.nan)
    if left < k + 1:
        return coef, p
    away = rows - means
    sums = moments * n - away[:, :, None] * away[:, None, :] * n / left
    # What is left of a variance after all of it went is rounding noise.
    own = np.arange(k + 1)
    sums[:, own, own] = np.where(sums[:, own, own] / left <= 1e-12 * moments[own, own], 0.0, sums[:, own, own])
    sizes = sums[:, own[:k], own[:k]]
    solved = np.flatnonzero(np.isfinite(sums[:, :k, :k]).all(axis=(1, 2)) & (sizes > 0).all(axis=1))
    scale = 1.0 / np.sqrt(sizes[solved])
    correlations = sums[solved, :k, :k] * scale[:, :, None] * scale[:, None, :]
    solved = solved[np.linalg.eigvalsh(correlations).min(axis=1) >= _COLLINEAR_TOL]
    sxx, sxy, syy = sums[solved, :k, :k], sums[solved, :k, k], sums[solved, k, k]
    inverse = np.linalg.inv(sxx)
    beta = np.einsum("rij,rj->ri", inverse, sxy)
    coef[solved] = beta[:, 0]
    free = left - k - 1
    if free > 0:
        rest = np.maximum(syy - 2.0 * (beta * sxy).sum(axis=1) + np.einsum("ri,rij,rj->r", beta, sxx, beta), 0.0)
        errors = np.sqrt(np.maximum(rest / free * inverse[:, 0, 0], 0.0))
        t = np.divide(beta[:, 0], errors, out=np.full(len(errors), np.nan), where=errors > 0)
        p[solved] = t_two_sided_ps(t, free)
    return coef, p


def two_way_effects(
    df: DataFrame, y: str, xs: Sequence[str], entity: str, period: str, periods: Sequence[int], alpha: float = 0.05
) -> DataFrame:
    """OLS of ``y`` on ``xs`` with a free effect for each entity and each period, one row per predictor.

    Taking each entity's mean off every variable removes the entity effects. The
    periods are few and enter as indicators. What the solve needs is then one
    row of sums of products, however many entities there are.
    """
    periods, xs = list(periods), list(xs)
    k, names = len(xs), [f"v{i}" for i in range(len(xs) + len(periods) + 1)]
    raw = [*(F.col(x) for x in xs), *((F.col(period) == p).cast("double") for p in periods), F.col(y)]
    own = Window.partitionBy(entity)  # one row per period at most
    rows = df.select(entity, *[c.alias(n) for c, n in zip(raw, names, strict=True)])
    centred = rows.select(entity, *[(F.col(n) - F.avg(n).over(own)).alias(n) for n in names], *[F.col(f"v{i}").alias(f"raw{i}") for i in range(k)])
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = centred.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(entity).alias("entities"),
        *[F.sum(F.col(f"raw{i}") * F.col(f"raw{i}")).alias(f"size{i}") for i in range(k)],
        *[F.sum(F.col(names[i]) * F.col(names[j])).alias(f"s{i}_{j}") for i, j in pairs],
    ).first()
    n, products = sums["n"], np.zeros((len(names), len(names)))
    for i, j in pairs:
        products[i, j] = products[j, i] = sums[f"s{i}_{j}"] or 0.0
    variables, indicators = [*range(k), len(names) - 1], slice(k, k + len(periods))
    values, vectors = np.linalg.eigh(products[indicators, indicators])
    free = values > 1e-9 * max(1.0, values.max())
    across = products[variables, indicators] @ vectors[:, free]
    left = products[np.ix_(variables, variables)] - (across / values[free]) @ across.T
    sxx, sxy, size = left[:k, :k], left[:k, k], np.diag(products)[:k]
    empty = {"coef": None, "std_err": None, "t": None, "p": None, "ci_low": None, "ci_high": None}
    out = [{"term": x} | empty | {"observations": n} for x in xs]
    spread = np.array([size[i] > 1e-20 * (sums[f"size{i}"] or 0.0) and sxx[i, i] > _COLLINEAR_TOL * size[i] for i in range(k)])
    if n and spread.all():
        scale = 1.0 / np.sqrt(np.diag(sxx))
        if np.linalg.eigvalsh(sxx * np.outer(scale, scale)).min() >= _COLLINEAR_TOL:
            inverse = np.linalg.inv(sxx)
            beta, rest = inverse @ sxy, n - sums["entities"] - int(free.sum()) - k
            for i, row in enumerate(out):
                row["coef"] = float(beta[i])
                if rest > 0:
                    error = float(np.sqrt(max(left[k, k] - beta @ sxy, 0.0) / rest * inverse[i, i]))
                    reach = t_quantile(1.0 - alpha / 2.0, rest) * error
                    t = row["coef"] / error if error > 0 else None
                    row |= {"std_err": error, "t": t, "p": None if t is None else t_two_sided_p(t, rest), "ci_low": row["coef"] - reach, "ci_high": row["coef"] + reach}
    return df.sparkSession.createDataFrame(out, StructType([*COEFFICIENT_SCHEMA.fields, StructField("observations", LongType())]))
