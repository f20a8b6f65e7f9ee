"""The previous row of the same key, in a given order, without gathering a key in one task.

A window partitioned by key puts every row of a key in one task, so a key holding a
large share of the rows stalls the job. Here rows are range-partitioned on (key, order):
a hot key spans several partitions, each partition is ordered on its own, and only the
first row of a key inside a partition needs a row from elsewhere, which is the last row
of the preceding non-empty partition. Those tails (one per partition) are the only rows
brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesync.session import shared_dir


def _split_by_range(df: DataFrame, by: list[str], num_partitions: int | None) -> DataFrame:
    """`df` range-partitioned on `by`, stored, with the number of each row's partition (`_pid`).

    The input is stored once, so that sampling for the range split does not recompute it, then the
    split itself: the sample is seeded per job, and all steps must read the same partitions."""
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.checkpoint(eager=True).repartitionByRange(n, *by)
            .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))


def with_previous(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                  num_partitions: int | None = None) -> DataFrame:
    """`df` plus `_has_prev` and `_prev_<c>` for each of `cols`: the values of the row of
    the same key just before this one in `order` ((keys, order) must be unique; a NULL
    key part groups like a value)."""
    spark = df.sparkSession
    ranged = _split_by_range(df, [*keys, *order], num_partitions)
    w = Window.partitionBy("_pid", *keys).orderBy(*order)
    lagged = ranged.select("*", F.row_number().over(w).alias("_rn"),
                           *[F.lag(c).over(w).alias(f"_lag_{c}") for c in cols])
    tails = (ranged.groupBy("_pid")
             .agg(F.max_by(F.struct(*keys, *cols), F.struct(*keys, *order)).alias("_t"))
             .select("_pid", "_t.*").collect())
    tails.sort(key=lambda r: r["_pid"])
    handed = [(tails[i + 1]["_pid"], *[tails[i][c] for c in keys + cols])
              for i in range(len(tails) - 1)]
    schema = ranged.select(F.col("_pid"), *keys, *[F.col(c).alias(f"_tail_{c}") for c in cols]).schema
    tail_df = spark.createDataFrame(handed, schema).withColumn("_tail", F.lit(True))
    tail_df = tail_df.select(*[F.col(c).alias(f"_tk_{c}") for c in ["_pid", *keys]],
                             *[F.col(f"_tail_{c}") for c in cols], "_tail")
    on = [lagged[c].eqNullSafe(tail_df[f"_tk_{c}"]) for c in ["_pid", *keys]]
    j = lagged.join(F.broadcast(tail_df), on, "left")
    first = F.col("_rn") == 1
    return j.select(
        *df.columns,
        (~first | F.col("_tail").isNotNull()).alias("_has_prev"),
        *[F.when(first, F.col(f"_tail_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"_prev_{c}")
          for c in cols])


def with_place(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
               num_partitions: int | None = None) -> DataFrame:
    """`df` plus `_place`, the row's place among the rows of its key in `order`, counted from 1,
    and `_next_<c>` for each of `cols`: the values of the key's next row, NULL for the last.
    (keys, order) must be unique; a NULL key part groups like a value.

    The driver sees the first and last key of each partition. From these follow how many rows
    the first key has in earlier partitions, and the row that comes after the last one."""
    ranged = _split_by_range(df, [*keys, *order], num_partitions)
    pieces = ranged.groupBy("_pid", *keys).agg(
        F.count(F.lit(1)).alias("n"), F.min_by(F.struct(*cols), F.struct(*order)).alias("head"))
    end = F.struct(F.struct(*keys).alias("key"), "n", "head")
    ends = pieces.groupBy("_pid").agg(F.min_by(end, F.struct(*keys)).alias("first"),
                                      F.max_by(end, F.struct(*keys)).alias("last")).collect()
    ends.sort(key=lambda r: r["_pid"])
    before, after, earlier = [], [], 0
    for i, r in enumerate(ends):
        continued = i > 0 and ends[i - 1]["last"]["key"] == r["first"]["key"]
        earlier = earlier + ends[i - 1]["last"]["n"] if continued else 0
        before.append((r["_pid"], r["first"]["key"], earlier))
        if continued:
            after.append((ends[i - 1]["_pid"], r["first"]["key"], r["first"]["head"]))
        if r["first"]["key"] != r["last"]["key"]:
            earlier = 0

    w = Window.partitionBy("_pid", *keys).orderBy(*order)
    placed = ranged.select("*", F.row_number().over(w).alias("_rn"), F.lead(F.struct(*cols)).over(w).alias("_lead"))
    key = pieces.select(F.struct(*keys).alias("_key"), F.col("head").alias("_head")).schema
    spark = df.sparkSession
    before = spark.createDataFrame(before, T.StructType([T.StructField("_p", T.IntegerType()), key["_key"],
                                                         T.StructField("_before", T.LongType())]))
    after = spark.createDataFrame(after, T.StructType([T.StructField("_p", T.IntegerType()), key["_key"], key["_head"]]))

    def joined(rows, ends):
        same = [rows[c].eqNullSafe(ends[f"_key.{c}"]) for c in keys]
        return rows.join(F.broadcast(ends), [rows["_pid"] == ends["_p"], *same], "left").drop("_p", "_key")

    rows = joined(joined(placed, before), after)
    following = F.coalesce("_lead", "_head")
    return rows.select(*df.columns, (F.col("_rn") + F.coalesce("_before", F.lit(0))).alias("_place"),
                       *[following[c].alias(f"_next_{c}") for c in cols])


def next_smaller(df: DataFrame, group: list[str], order: str, value: str) -> DataFrame:
    """`df` plus `_next`: the `order` value of the nearest later row of the same group (in
    `order`) whose `value` is smaller than this row's, or NULL when there is none.

    Rows get one global index in (group, order) order. Level k holds, for each index, the
    minimum `value` over the next 2^k indexes of its group, built from level k-1 by a join
    on the shifted index. Each row then jumps over whole blocks whose minimum is not
    smaller than its value, from the largest block down, and lands on its answer. Every
    join is on a unique index, so however many rows a group holds, no task holds a group:
    the work is O(n log m) for n rows and a largest group of m rows.
    """
    from pagesync.operators.ids import assign_ids

    spark = df.sparkSession
    base = df.select(*group, order, value)
    indexed = assign_ids(base, "_g", 0, [*group, order])
    ends = indexed.groupBy(*group).agg(F.max("_g").alias("_ge"), F.count(F.lit(1)).alias("_n"))
    rows = indexed.join(ends, group).checkpoint(eager=True)
    largest = rows.agg(F.max("_n")).first()[0] or 0
    top = max(0, (largest - 1).bit_length())

    levels = [rows.select("_g", "_ge", F.col(value).alias("_m"))]
    for k in range(top):
        prev, step = levels[-1], 1 << k
        shifted = prev.select((F.col("_g") - step).alias("_g"), F.col("_m").alias("_m2"))
        nxt = prev.join(shifted, "_g", "left").select(
            "_g", "_ge",
            F.when(F.col("_g") + step <= F.col("_ge"), F.least("_m", "_m2"))
            .otherwise(F.col("_m")).alias("_m"))
        levels.append(nxt.checkpoint(eager=True))

    query = rows.select("_g", "_ge", F.col(value).alias("_v"), (F.col("_g") + 1).alias("_pos"))
    for k in range(top, -1, -1):
        block = levels[k].select(F.col("_g").alias("_pos"), F.col("_m").alias("_bm"))
        span = 1 << k
        j = query.join(block, "_pos", "left")
        skip = (F.col("_pos") + span - 1 <= F.col("_ge")) & (F.col("_bm") >= F.col("_v"))
        query = j.select("_g", "_ge", "_v",
                         F.when(skip, F.col("_pos") + span).otherwise(F.col("_pos")).alias("_pos")
                         ).checkpoint(eager=True)
    landing = rows.select(F.col("_g").alias("_pos"), F.col(order).alias("_at_order"),
                          F.col(value).alias("_at_value"))
    found = query.join(landing, "_pos", "left").select(
        "_g", F.when((F.col("_pos") <= F.col("_ge")) & (F.col("_at_value") < F.col("_v")),
                     F.col("_at_order")).alias("_next"))
    out = rows.join(found, "_g").select(*group, order, value, "_next")
    return df.join(out.select(*group, order, "_next"), [*group, order])
