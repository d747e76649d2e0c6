"""How the neighbourhood scores relate to block prices.

Both statistics are computed from one aggregate pass over the block report:
Spark reduces the rows to a handful of moments on the executors and only
those few numbers reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCORES = ["crime_score", "subway_score", "education_score"]


def score_price_correlation(report: DataFrame, price: str = "avg_price") -> DataFrame:
    """``(measure, n, correlation)``: Pearson correlation of each score with price.

    NULL when there are fewer than two blocks or either column is constant.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.var_pop(price).alias("_vp")]
    for s in SCORES:
        aggs += [F.corr(s, price).alias(f"_c_{s}"), F.var_pop(s).alias(f"_v_{s}")]
    moments = report.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(s).alias("measure"),
            F.col("n").alias("n"),
            F.when((F.col("n") >= 2) & (F.col("_vp") > 0) & (F.col(f"_v_{s}") > 0),
                   F.col(f"_c_{s}")).cast("double").alias("correlation"),
        )
        for s in SCORES
    ])
    return moments.select(F.inline(rows))


REGRESSION_SCHEMA = T.StructType([
    T.StructField("term", T.StringType(), False),
    T.StructField("coefficient", T.DoubleType(), True),
])


def price_regression(report: DataFrame, price: str = "avg_price") -> DataFrame:
    """Ordinary least squares of price on the three scores with an intercept.

    Rows ``(term, coefficient)`` for ``intercept`` and each score; every
    coefficient is NULL when the design matrix has rank below 4. The fit
    uses the means and covariances of the columns (one aggregate pass), which
    is the normal-equation solution in centred, well-conditioned form.
    """
    cols = SCORES + [price]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}_{b}"))
    m = report.agg(*aggs).first()
    spark = report.sparkSession
    terms = ["intercept"] + SCORES
    n = m["n"] or 0
    if n < 4:
        return spark.createDataFrame([(t, None) for t in terms], REGRESSION_SCHEMA)

    def cov(a: str, b: str) -> float:
        i, j = cols.index(a), cols.index(b)
        a, b = (a, b) if i <= j else (b, a)
        return float(m[f"c_{a}_{b}"])

    sxx = np.array([[cov(a, b) for b in SCORES] for a in SCORES])
    sxy = np.array([cov(a, price) for a in SCORES])
    scale = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
    if np.any(scale == 0.0):
        return spark.createDataFrame([(t, None) for t in terms], REGRESSION_SCHEMA)
    corr = sxx / np.outer(scale, scale)
    if np.linalg.matrix_rank(corr, tol=1e-10) < len(SCORES):
        return spark.createDataFrame([(t, None) for t in terms], REGRESSION_SCHEMA)
    beta = np.linalg.solve(sxx, sxy)
    intercept = float(m[f"m_{price}"]) - float(sum(b * float(m[f"m_{s}"]) for b, s in zip(beta, SCORES)))
    values = [intercept] + [float(b) for b in beta]
    return spark.createDataFrame(list(zip(terms, values)), REGRESSION_SCHEMA)
