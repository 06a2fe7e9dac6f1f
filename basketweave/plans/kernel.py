"""Kernel regression of the label on lag flags and one count feature.

fitted(x) = sum_r w(x, r) y_r / sum_r w(x, r) over training rows r, with a
product Gaussian kernel w = prod_i exp(-((x_i - r_i) / h_i)^2 / 2),
evaluated at every distinct x among the training rows.

Rows are first reduced to distinct feature cells (count n, label sum sy).
The kernel factorises, so for each value u of the count feature the cells
are summed per lag pattern with the count-feature weight, and only then
combined with the (few) lag patterns' weights.  Pairs of count values more
than 39 bandwidths apart have a weight that is exactly 0.0 in double
precision (exp(-760) underflows), so the join on the count feature is a
band join that drops only zero terms: the result equals the all-pairs sum.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Beyond this many bandwidths exp(-d^2/2) is 0.0 in IEEE double precision.
ZERO_WEIGHT_BANDWIDTHS = 39.0


def kernel_regression(rows: DataFrame, label: str, discrete, continuous: str, bandwidths,
                      ) -> DataFrame:
    """Kernel-weighted label average at every distinct feature vector of ``rows``.

    ``discrete`` are the lag columns (few distinct values), ``continuous`` the
    count column; ``bandwidths`` lists one bandwidth per discrete column and
    then the continuous one.
    """
    discrete = list(discrete)
    h_disc, h_cont = list(bandwidths[:-1]), float(bandwidths[-1])
    cells = (rows.where(F.col(label).isNotNull())
             .groupBy(*discrete, continuous)
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("double")).alias("sy")))
    band = math.ceil(ZERO_WEIGHT_BANDWIDTHS * h_cont)
    bucket = F.floor(F.col(continuous).cast("double") / F.lit(float(band))).cast("long")

    targets = cells.select(F.col(continuous).alias("_u")).distinct().withColumn(
        "_b", F.floor(F.col("_u").cast("double") / F.lit(float(band))).cast("long"))
    partners = cells.select(*[F.col(c).alias(f"_p{i}") for i, c in enumerate(discrete)],
                            F.col(continuous).alias("_v"), "n", "sy",
                            F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("_b"))
    near = (targets.join(partners, "_b")
            .where(F.abs(F.col("_u") - F.col("_v")) <= band))
    w = F.exp(-F.pow((F.col("_u") - F.col("_v")) / F.lit(h_cont), 2) / 2)
    sums = (near.groupBy("_u", *[f"_p{i}" for i in range(len(discrete))])
            .agg(F.sum(w * F.col("n")).alias("_wn"), F.sum(w * F.col("sy")).alias("_wsy")))

    joined = cells.join(sums, cells[continuous] == sums["_u"])
    w_lag = F.lit(1.0)
    for i, (c, h) in enumerate(zip(discrete, h_disc)):
        w_lag = w_lag * F.exp(-F.pow((F.col(c) - F.col(f"_p{i}")) / F.lit(float(h)), 2) / 2)
    fitted = (joined.groupBy(*discrete, continuous, "n")
              .agg((F.sum(w_lag * F.col("_wsy")) / F.sum(w_lag * F.col("_wn"))).alias("fitted")))
    return fitted.select(*[F.col(c).cast("int") for c in discrete], F.col(continuous).cast("long"),
                         F.col("n").cast("long"), "fitted")


_KERNEL_TEMPLATE = """
WITH p AS (__PANEL__),
c AS (SELECT eggPurchase_week1 AS a, eggPurchase_week2 AS b, eggPurchase_week3 AS d, numBaskets AS m,
             count(*) AS n, sum(eggPurchase_week0)::DOUBLE AS sy FROM p GROUP BY 1, 2, 3, 4),
w AS (SELECT x.a, x.b, x.d, x.m, x.n,
             exp(-(((x.a - r.a) / 0.5) ^ 2) / 2) * exp(-(((x.b - r.b) / 0.5) ^ 2) / 2)
             * exp(-(((x.d - r.d) / 0.5) ^ 2) / 2) * exp(-(((x.m - r.m) / 50.0) ^ 2) / 2) AS k, r.n AS rn, r.sy
      FROM c x CROSS JOIN c r)
SELECT a AS eggPurchase_week1, b AS eggPurchase_week2, d AS eggPurchase_week3, m AS numBaskets, n,
       sum(k * sy) / sum(k * rn) AS fitted
FROM w GROUP BY a, b, d, m, n
"""



def _kernel_sql() -> str:
    from basketweave.plans.panel import BASIC_PANEL_SQL
    return _KERNEL_TEMPLATE.replace("__PANEL__", BASIC_PANEL_SQL)


# All-pairs kernel sums over the basic panel's cells, bandwidths (0.5, 0.5, 0.5, 50).
KERNEL_REGRESSION_SQL = _kernel_sql()
