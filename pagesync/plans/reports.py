"""Reports over the raw log, the staged documents and the targets.

Most are grouped aggregations or joins over whole tables; they combine map-side before
shuffling, so a hot account or key adds one partial row per task, not one row per page.
The two order-dependent ones (change feed, overtaken runs) use range-partitioned steps
from `operators.sequence` instead of windows over a whole key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagesync.functions.casts import to_number
from pagesync.functions.json import tag_count_class
from pagesync.operators.contract import checked_fields
from pagesync.operators.explode import check_pages, documents, where_computed
from pagesync.operators.merge import any_null, last_write_wins
from pagesync.operators.sequence import next_smaller, with_previous
from pagesync.operators.typed import type_all_documents
from pagesync.plans.sync import accepted_typed, entity_pages, stage, stage_all, staged_documents
from pagesync.spec import AMOUNT_TYPE, SPECS, EntitySpec

PAGE_KEEP = ("import_id", "entity", "account", "run_id", "page")


# ---------------------------------------------------------------- raw log


def raw_log_summary(raw: DataFrame) -> DataFrame:
    """Per (entity, account, run_id): pages, valid pages, documents, bytes, landing times."""
    c = check_pages(raw.withColumn("bytes", F.coalesce(F.octet_length("response_json"), F.lit(0))),
                    keep=("created_at", "bytes"))
    valid = F.col("reason").isNull()
    return c.groupBy("entity", "account", "run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(valid, 1)).alias("valid_pages"),
        F.coalesce(F.sum(F.when(valid, F.size("docs"))), F.lit(0)).cast("bigint").alias("documents"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        F.max("page").alias("max_page"),
    )


def page_status_counts(raw: DataFrame) -> DataFrame:
    """Pages per (account, entity, status), their share of the account's entity pages,
    and the newest landing time."""
    g = raw.groupBy("account", "entity", "status").agg(
        F.count(F.lit(1)).alias("pages"), F.max("created_at").alias("last_created_at"))
    total = F.sum("pages").over(Window.partitionBy("account", "entity"))
    return g.select("account", "entity", "status", "pages",
                    (F.col("pages") / total).cast("double").alias("share"), "last_created_at")


def truncated_listings(raw: DataFrame, page_size: int = 40) -> DataFrame:
    """Runs whose last requested page came back full, so older documents went unread."""
    c = check_pages(raw)
    n = F.when(F.col("reason").isNull(), F.size("docs"))
    per_page = c.groupBy("run_id", "page").agg(
        F.min("entity").alias("entity"), F.min("account").alias("account"),
        F.coalesce(F.max(n == page_size), F.lit(False)).alias("full"),
        F.coalesce(F.sum(n), F.lit(0)).alias("docs"))
    per_run = per_page.groupBy("run_id").agg(
        F.min("entity").alias("entity"), F.min("account").alias("account"),
        F.max("page").alias("last_page"),
        F.max_by("full", "page").alias("last_full"),
        F.sum("docs").cast("bigint").alias("documents_seen"))
    return per_run.where("last_full").select("run_id", "entity", "account", "last_page",
                                             "documents_seen")


def last_runs(raw: DataFrame) -> DataFrame:
    """The newest run of every account and entity."""
    return raw.groupBy("account", "entity").agg(F.max("run_id").alias("run_id"))


def fetch_run_plan(accounts: DataFrame, raw: DataFrame, last: DataFrame, fixed: int = 3,
                   page_size: int = 40) -> DataFrame:
    """Pages the next sync must request to reach the end of each listing, against the `fixed`
    number it requests now. `last` is the stored result of `last_runs`; only those runs'
    pages are parsed."""
    pages = check_pages(raw.join(last, ["account", "entity", "run_id"], "left_semi")).where("reason is null")
    short = F.size("docs") < page_size
    ends = pages.groupBy("account", "entity").agg(
        F.min(F.when(short, F.col("page"))).alias("_end"), F.max(F.when(~short, F.col("page"))).alias("_full"))
    listings = accounts.select("account", F.explode(F.array(*map(F.lit, SPECS))).alias("entity"))
    plan = listings.join(last, ["account", "entity"], "left").join(ends, ["account", "entity"], "left")
    needed = F.coalesce("_end", F.greatest(F.lit(fixed), F.col("_full") + 1)).cast("int")
    return plan.select("account", "entity", F.col("run_id").alias("last_run_id"), needed.alias("pages"),
                       F.col("_end").isNotNull().alias("end_known"), (needed - fixed).alias("beyond_fixed"))


def duplicate_landings(raw: DataFrame) -> DataFrame:
    """(run_id, page) landed more than once, with all import ids and whether every copy
    carries the same body (NULL equal to NULL, exact text). Only bodies of repeated pages are
    compared."""
    again = (raw.groupBy("run_id", "page").agg(F.count(F.lit(1)).alias("_n"))
             .where("_n >= 2").select("run_id", "page"))
    g = raw.join(again, ["run_id", "page"], "left_semi").groupBy("run_id", "page").agg(
        F.min("entity").alias("entity"), F.min("account").alias("account"),
        F.count(F.lit(1)).alias("_n"), F.count("response_json").alias("_nn"),
        F.array_sort(F.collect_list("import_id")).alias("import_ids"),
        F.min("response_json").alias("_lo"), F.max("response_json").alias("_hi"))
    same = (F.col("_nn") == 0) | ((F.col("_nn") == F.col("_n")) & (F.col("_lo") == F.col("_hi")))
    return g.select("run_id", "page", "entity", "account", "import_ids", same.alias("same_body"))


def late_landed_runs(raw: DataFrame) -> DataFrame:
    """Runs landed after a later run of the same account and entity, with the smallest
    such later run: the nearest later run (by run_id) whose first landing came earlier."""
    runs = raw.groupBy("run_id").agg(
        F.min("entity").alias("entity"), F.min("account").alias("account"),
        F.min("import_id").alias("first_import_id"))
    found = next_smaller(runs, ["account", "entity"], "run_id", "first_import_id")
    return found.where(F.col("_next").isNotNull()).select(
        "run_id", "entity", "account", "first_import_id", F.col("_next").alias("overtaken_by"))


# ---------------------------------------------------------------- documents


def staged_ids(raw: DataFrame, fields=("id",)) -> DataFrame:
    """Staged id (and other listed fields) of every document of both entities."""
    return stage_all(raw, list(fields)).select(*PAGE_KEEP, "pos", *fields)


def pagination_overlap(raw: DataFrame) -> DataFrame:
    """Documents served on two or more page numbers of the same run."""
    ids = staged_ids(raw).where(F.col("id").isNotNull())
    g = ids.groupBy("run_id", "entity", "id").agg(F.array_sort(F.collect_set("page")).alias("pages"))
    return g.where(F.size("pages") >= 2)


def document_versions(raw: DataFrame) -> DataFrame:
    """Per (entity, staged id): landings, distinct updated_at versions, runs, first and
    last import_id, accounts. Rejected documents count too."""
    ids = staged_ids(raw, fields=("id", "updated_at")).where(F.col("id").isNotNull())
    return ids.groupBy("entity", "id").agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_distinct("updated_at").alias("versions"),
        F.count_distinct("run_id").alias("runs"),
        F.min("import_id").alias("first_import_id"),
        F.max("import_id").alias("last_import_id"),
        F.count_distinct("account").alias("accounts"),
    )


def multi_tag_loss(raw: DataFrame) -> DataFrame:
    """Per (account, entity): documents with no tag, one tag, or several (lost to NULL)."""
    cls = documents(raw).select("account", "entity", tag_count_class(F.col("doc")).alias("c"))
    return cls.groupBy("account", "entity").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("c") == "none", 1)).alias("no_tag"),
        F.count(F.when(F.col("c") == "one", 1)).alias("one_tag"),
        F.count(F.when(F.col("c") == "many", 1)).alias("lost"),
    )


def staged_with_account(raw: DataFrame, spec: EntitySpec, fields=None) -> DataFrame:
    """Staged documents of `spec` with page columns and contract reasons (no writes)."""
    return staged_documents(stage(raw, spec, fields or checked_fields(spec)))


def width_violation_summary(raw: DataFrame) -> DataFrame:
    """Rejected documents per (entity, reason code), and how many accounts they touch.

    The outer explode keeps documents without a reason until the filter: before an inner one, Spark
    filters on `reasons`, and repeats for that all the parsing and checks that compute them."""
    r = (stage_all(raw).select("entity", "account", F.explode_outer("reasons").alias("reason"))
         .where("reason is not null"))
    return r.groupBy("entity", "reason").agg(
        F.count(F.lit(1)).alias("documents"), F.count_distinct("account").alias("accounts"))


def typed_with_pages(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Accepted typed documents of `spec`, with their page's account, run and entity."""
    return accepted_typed(staged_with_account(raw, spec), spec,
                          keep=("import_id", "pos", "entity", "account", "run_id"))


def typed_of_all(raw: DataFrame) -> DataFrame:
    """Accepted typed documents of both entities in one layout, read in one pass."""
    return type_all_documents(where_computed(stage_all(raw), F.size("reasons") == 0),
                              keep=("import_id", "pos", "entity", "account"))


def lacks_name() -> Column:
    """Whether a document's key needs an issuer name and has none."""
    named = [s.entity for s in SPECS.values() if "your_name" in s.key]
    return F.col("entity").isin(named) & F.col("your_name").isNull()


def null_key_documents(raw: DataFrame) -> DataFrame:
    """Accepted documents with a NULL key part, per (account, entity)."""
    no_id = F.col("id_source").isNull()
    g = typed_of_all(raw).groupBy("account", "entity").agg(
        F.count(F.when(no_id, 1)).alias("null_id"),
        F.count(F.when(lacks_name(), 1)).alias("null_name"),
        F.count(F.when(no_id | lacks_name(), 1)).alias("documents"))
    return g.where(F.col("documents") > 0)


def changed_columns(cols: list[str], left: str, right: str):
    """Sorted names of columns whose values differ between two prefixes (NULL = NULL)."""
    diffs = [F.when(~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")), F.lit(c)) for c in cols]
    return F.array_sort(F.array_compact(F.array(*diffs)))


# Typed columns compared by the change feed, over both entities; a column an entity
# lacks is NULL on both sides of a comparison and so never differs.
FEED_COLUMNS = ["num", "document_type", "variable_symbol", "issued_on", "client_name",
                "client_ic", "supplier_name", "supplier_ic", "subtotal", "tags"]


FEED_KEYS = ["entity", "id_source", "your_name"]


def feed_rows(raw: DataFrame) -> DataFrame:
    """Accepted typed documents of both entities that have a full key."""
    keyed = typed_of_all(raw).where(F.col("id_source").isNotNull() & ~lacks_name())
    return keyed.select(*FEED_KEYS, "import_id", "pos", *FEED_COLUMNS)


def changed_landings(rows: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Landings of a key, with all their values, that differ from the key's previous landing.
    `known` holds the last landing of keys seen earlier, which come before all of `rows`.

    The previous landing comes from a range-partitioned step, not a per-key window, so
    a key landed very often is spread over several tasks.
    """
    rows = rows.withColumn("_new", F.lit(True))
    if known is not None:
        rows = rows.unionByName(known.withColumn("_new", F.lit(False)))
    prev = with_previous(rows, FEED_KEYS, ["_new", "import_id", "pos"], FEED_COLUMNS).where("_new")
    diff = changed_columns(FEED_COLUMNS, "", "_prev_")
    first = ~F.col("_has_prev")
    out = prev.select(
        *FEED_KEYS, "import_id", "pos", *FEED_COLUMNS,
        F.when(first, F.lit("new")).otherwise(F.lit("changed")).alias("change"),
        F.when(first, F.array().cast("array<string>")).otherwise(diff).alias("changed_columns"))
    return out.where((F.col("change") == "new") | (F.size("changed_columns") > 0))


def change_feed(rows: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """`changed_landings` by key and place, with what changed."""
    return changed_landings(rows, known).select(*FEED_KEYS, "import_id", "pos", "change", "changed_columns")


def last_landings(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The last landing of every key in `rows`, and those of `known` for the other keys."""
    both = rows.withColumn("_new", F.lit(True)).unionByName(known.withColumn("_new", F.lit(False)))
    values = ["import_id", "pos", *FEED_COLUMNS]
    last = both.groupBy(*FEED_KEYS).agg(
        F.max_by(F.struct(*values), F.struct("_new", "import_id", "pos")).alias("_last"))
    return last.select(*FEED_KEYS, "_last.*")


def document_change_feed(raw: DataFrame) -> DataFrame:
    """`change_feed` over all accepted documents of the raw log."""
    return change_feed(feed_rows(raw))


def last_versions(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """last_write_wins over the accepted typed documents of `spec` in the raw log."""
    return last_write_wins(typed_with_pages(raw, spec).drop("entity", "account", "run_id"),
                           spec.key)


def current_documents(raw: DataFrame, spec: EntitySpec, fields: list[str]) -> DataFrame:
    """The listed staged fields of the last accepted version of every key, with its account."""
    s = where_computed(stage(raw, spec, fields), F.size("reasons") == 0)
    names = [k for k in spec.key if k != "id_source" and k not in fields]
    lw = last_write_wins(s.select("import_id", "pos", "account", *fields, *names,
                                  to_number(F.col("id")).alias("id_source")), spec.key)
    return lw.select("import_id", "pos", "account", *fields)


def status_by_account(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Current documents and subtotal per (account, API status)."""
    current = current_documents(raw, spec, ["status", "subtotal"])
    return current.groupBy("account", "status").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.col("subtotal").try_cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE).alias("subtotal"))


# ---------------------------------------------------------------- targets


def target_duplicate_keys(target: DataFrame, spec: EntitySpec) -> DataFrame:
    """Merge keys (all parts non-NULL) held by two or more target rows."""
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_list(spec.id_column)).alias(f"{spec.id_column}s")]
    if "del_flg" in target.columns:
        aggs.append(F.count(F.when(F.col("del_flg") == "Y", 1)).alias("flagged"))
    g = target.where(~any_null(spec.key)).groupBy(*spec.key).agg(*aggs)
    return g.where(F.col("rows") >= 2)


def issuer_renames(target: DataFrame) -> DataFrame:
    """Invoice ids stored under two or more issuer names."""
    t = target.where(F.col("id_source").isNotNull() & F.col("your_name").isNotNull())
    g = t.groupBy("id_source").agg(F.array_sort(F.collect_set("your_name")).alias("names"),
                                   F.count(F.lit(1)).alias("rows"))
    return g.where(F.size("names") >= 2)


def target_drift(target: DataFrame, winners: DataFrame, spec: EntitySpec) -> DataFrame:
    """Target rows whose values differ from the last accepted version of their key."""
    keys, cols = spec.key, spec.updated
    w = winners.where(~any_null(keys)).select(*keys, *[F.col(c).alias(f"_w_{c}") for c in cols])
    j = target.where(~any_null(keys)).join(w, keys, "inner")
    out = j.select(spec.id_column, *keys, changed_columns(cols, "", "_w_").alias("changed_columns"))
    return out.where(F.size("changed_columns") > 0)


def orphan_rows(raw: DataFrame, targets: list[tuple[DataFrame, EntitySpec]]) -> DataFrame:
    """Rows of the targets whose key appears among no accepted document (NULL keys always)."""
    rows = reduce(DataFrame.unionByName, [target.select(
        F.lit(spec.entity).alias("entity"), F.col(spec.id_column).alias("row_id"), "id_source",
        (F.col("your_name") if "your_name" in spec.key else F.lit(None).cast("string")).alias("your_name"),
        "issued_on") for target, spec in targets])
    whole = F.col("id_source").isNotNull() & ~lacks_name()
    seen = typed_of_all(raw).where(whole).select(
        F.col("entity").alias("_entity"), F.col("id_source").alias("_id"), F.col("your_name").alias("_name")).distinct()
    same = ((F.col("entity") == F.col("_entity")) & (F.col("id_source") == F.col("_id"))
            & F.col("your_name").eqNullSafe(F.col("_name")))
    # An anti join would be pushed into the union of the targets and read the pages for each.
    unseen = rows.where(whole).join(seen, same, "left").where(F.col("_entity").isNull()).select(*rows.columns)
    return unseen.unionByName(rows.where(~whole))


def soft_deleted_touched(target: DataFrame, winners: DataFrame) -> DataFrame:
    """Soft-deleted expense rows that the sync updates anyway."""
    w = winners.where(F.col("id_source").isNotNull()).select(
        "id_source", F.col("subtotal").alias("new_subtotal"))
    t = target.where(F.col("del_flg") == "Y")
    return t.join(w, "id_source").select("expense_id", "id_source", "deletion_type",
                                         "deleted_dt", F.col("subtotal").alias("old_subtotal"),
                                         "new_subtotal")


def month_totals(target: DataFrame, group: str, count_name: str, deleted: bool = False):
    """Rows and exact subtotal per (group, first day of the issue month)."""
    aggs = [F.count(F.lit(1)).alias(count_name),
            F.sum("subtotal").cast(AMOUNT_TYPE).alias("subtotal")]
    if deleted:
        aggs.append(F.sum(F.when(F.col("del_flg") == "Y", F.col("subtotal")))
                    .cast(AMOUNT_TYPE).alias("deleted_subtotal"))
    return (target.withColumn("month", F.trunc("issued_on", "month"))
            .groupBy(group, "month").agg(*aggs))


def registry(target: DataFrame, ic: str, name: str, count_name: str) -> DataFrame:
    """One entry per registration number: its name spellings, count, issue dates, total."""
    return target.where(F.col(ic).isNotNull()).groupBy(ic).agg(
        F.array_sort(F.collect_set(name)).alias("names"),
        F.count(F.lit(1)).alias(count_name),
        F.min("issued_on").alias("first_issued_on"),
        F.max("issued_on").alias("last_issued_on"),
        F.sum("subtotal").cast(AMOUNT_TYPE).alias("subtotal"))


def sync_report(raw: DataFrame, staged: DataFrame, target: DataFrame,
                spec: EntitySpec) -> DataFrame:
    """Per account of the entity's pages: pages, rejected pages, documents, rejected
    documents, winners, inserted and updated target rows.

    `staged` is the sync's stored staging table (documents and rejected pages), so the
    report parses nothing again; the raw log is only counted.
    """
    keys = spec.key
    pages = entity_pages(raw, spec).groupBy("account").agg(F.count(F.lit(1)).alias("pages"))
    doc = F.col("pos").isNotNull()
    staged_stats = staged.groupBy("account").agg(
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected_pages"),
        F.count(F.when(doc, 1)).alias("documents"),
        F.count(F.when(doc & (F.size("reasons") > 0), 1)).alias("rejected_documents"))
    typed = accepted_typed(staged, spec, keep=("import_id", "pos", "account"))
    winners = last_write_wins(typed, keys)
    tkeys = target.where(~any_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    wj = winners.join(tkeys, keys, "left")
    win_stats = wj.groupBy("account").agg(
        F.count(F.lit(1)).alias("winners"),
        F.count(F.when(F.col("_rows").isNull(), 1)).alias("inserted"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("updated_rows"))
    out = pages.join(staged_stats, "account", "left").join(win_stats, "account", "left")
    counts = ["pages", "rejected_pages", "documents", "rejected_documents", "winners",
              "inserted", "updated_rows"]
    return out.select("account", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in counts])


def account_sync_health(accounts: DataFrame, raw: DataFrame, latest: DataFrame,
                        rejects: DataFrame) -> DataFrame:
    """Per API account: last run time per entity, rejected pages, token usability."""
    runs = raw.groupBy("account").agg(
        F.max(F.when(F.col("entity") == "invoices", F.col("created_at"))).alias("last_invoice_run_at"),
        F.max(F.when(F.col("entity") == "expenses", F.col("created_at"))).alias("last_expense_run_at"))
    rej = rejects.groupBy("account").agg(F.count(F.lit(1)).alias("rejected_pages"))
    tok = latest.select("account", F.col("usable").alias("token_usable"))
    j = (accounts.select("account", "active_flg").join(runs, "account", "left")
         .join(rej, "account", "left").join(tok, "account", "left"))
    return j.select("account", "active_flg", "last_invoice_run_at", "last_expense_run_at",
                    F.coalesce("rejected_pages", F.lit(0)).cast("bigint").alias("rejected_pages"),
                    F.coalesce("token_usable", F.lit(False)).alias("token_usable"))
