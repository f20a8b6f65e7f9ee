"""Sketch-based estimates and a reproducible stratified sample.

The estimates use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), which combine map-side, so no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagesync.operators.explode import check_pages
from pagesync.spec import AMOUNT_TYPE

# Relative standard deviation asked of HyperLogLog++; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Hash ranges used to find each account's sample without ranking all of its pages.
SAMPLE_BUCKETS = 1024


def approx_distinct(ids: DataFrame) -> DataFrame:
    """Estimated distinct staged ids per (account, entity)."""
    return ids.groupBy("account", "entity").agg(
        F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("distinct_ids"))


def subtotal_quantiles(target: DataFrame) -> DataFrame:
    """n and approximate p50, p90, p99 of subtotal per issuer."""
    t = target.where(F.col("subtotal").isNotNull())
    g = t.groupBy("your_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("subtotal", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
    return g.select("your_name", "n", *[F.col("q")[i].cast(AMOUNT_TYPE).alias(name)
                                       for i, name in enumerate(["p50", "p90", "p99"])])


def top_clients(target: DataFrame, k: int = 20) -> DataFrame:
    """The k clients with the most invoices. Counts are combined map-side and only the
    top k are kept, so the count per client is exact and the result small."""
    counts = (target.where(F.col("client_ic").isNotNull()).groupBy("client_ic")
              .agg(F.count(F.lit(1)).alias("invoices")))
    return counts.orderBy(F.desc("invoices"), "client_ic").limit(k)


def valid_pages(raw: DataFrame) -> DataFrame:
    """The landed pages that hold a listing, without their bodies."""
    return check_pages(raw).where(F.col("reason").isNull()).select(
        "import_id", "account", "entity", "run_id", "page")


def sample_pages(valid: DataFrame, seed: int = 7, fraction: float = 0.01) -> DataFrame:
    """Per account, max(1, round(v * fraction)) of its v valid pages, chosen uniformly
    without replacement by a seeded hash of import_id (same seed, same sample).

    Pages are ranked by hash only inside the one hash range that holds each account's
    cut-off, so a hot account's pages are never ranked in a single task. `valid` is read
    several times, so it should be a stored table.
    """
    h = F.xxhash64(F.col("import_id"), F.lit(seed))
    bucket = (F.shiftright(h, 64 - 10) + SAMPLE_BUCKETS // 2).cast("int")
    keyed = valid.withColumn("_h", h).withColumn("_b", bucket)
    per_bucket = keyed.groupBy("account", "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("account").orderBy("_b")
    cum = per_bucket.select(
        "account", "_b", "_n",
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_n").over(Window.partitionBy("account")).alias("_v"))
    k = F.greatest(F.lit(1), F.round(F.col("_v") * fraction)).cast("bigint")
    cut = (cum.withColumn("_k", k).where(F.col("_cum") >= F.col("_k"))
           .groupBy("account").agg(F.min_by(F.struct("_b", (F.col("_k") - F.col("_cum") + F.col("_n")).alias("_need")), "_b").alias("c"))
           .select("account", F.col("c._b").alias("_cut"), F.col("c._need").alias("_need")))
    j = keyed.join(cut, "account")
    below = j.where(F.col("_b") < F.col("_cut"))
    edge = j.where(F.col("_b") == F.col("_cut"))
    rk = F.row_number().over(Window.partitionBy("account", "_b").orderBy("_h", "import_id"))
    edge = edge.withColumn("_r", rk).where(F.col("_r") <= F.col("_need")).drop("_r")
    cols = ["import_id", "account", "entity", "run_id", "page"]
    return below.select(*cols).unionByName(edge.select(*cols))
