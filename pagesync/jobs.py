"""Jobs over a deployment folder: each reads the stored tables of `folder`
(`<folder>/<table>.parquet`), runs, writes its tables under a fresh run folder in the
shared folder named by `spark.checkpoint.dir`, and returns its result as a DataFrame.

The stored tables are:
    api_accounts      one row per API account
    token_responses   recorded replies of the token endpoint
    token_log         the stored token log
    page_fetches      transport output of the newest fetch run, not yet landed
    raw_pages         the landed raw log, one row per API page response
    invoice_target    typed invoices as earlier syncs left them
    expense_target    typed expenses as earlier syncs left them

Runs use fixed parameters (`DEFAULT_NOW`, the service actors) so that results repeat.

Jobs that write a lasting table take an optional `state` folder, in which runs build on each
other: a run starts from what the newest complete run left there, and from the stored tables
where there is nothing yet. It holds
    raw_log                pages landed by earlier runs, after those of `raw_pages`
    archive                splits of the raw log into needed and superseded pages
    token_log              versions of the token log
    invoices, expenses     versions of the targets
    staging, invoice_history, ...   tables loaded whole by each run (`sources.targets.read_replaced`)
    <name of the job>      output and checkpoint of a streaming job
Nothing in it is overwritten or deleted: a new load or version stands beside the old ones. Runs on one state folder follow each other; they must
not overlap. Without `state`, every run stands alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesync.operators import tokens as tok
from pagesync.operators.contract import checked_fields
from pagesync.operators.explode import explode_documents as _explode
from pagesync.operators.explode import page_rejects as _page_rejects
from pagesync.operators.merge import last_write_wins, restore_missing
from pagesync.operators.requests import page_requests as _page_requests
from pagesync.plans import approx, archive, cleanup, debts, history, partners, pipelines, profile, removals, reports
from pagesync.plans.sync import (
    DEFAULT_NOW, SYNC_ACTOR, TOKEN_ACTOR, accepted_typed, entity_pages, rejected_documents,
    stage, staged_documents, sync,
)
from pagesync.session import run_dir
from pagesync.sources import fetch, landing
from pagesync.sources.tables import read_table, write_and_read, write_table
from pagesync.sources.targets import empty_target, replace_tables, write_clustered
from pagesync.spec import (
    EXPENSES, INVOICES, PAGE_FETCH_SCHEMA, RAW_LOG_SCHEMA, TOKEN_LOG_SCHEMA,
    TOKEN_RESPONSE_SCHEMA, EntitySpec, target_schema,
)
from pagesync.streaming import landing as stream_landing
from pagesync.streaming import live
from pagesync.streaming.batches import exists, newest_batch, next_attempt, table_stream
from pagesync.streaming.sync import sync_folder_incremental

# Base URL of the listing API that page requests address.
API_BASE_URL = "https://books.ledgerly.test/api/v3/accounts/"
PAGES_PER_RUN = 3

_TARGET_TABLE = {"invoices": "invoice_target", "expenses": "expense_target"}


def _raw(spark, folder, state=None, archived=False):
    """The raw log; pages that were archived as superseded are left out unless asked for."""
    raw = read_table(spark, folder, "raw_pages")
    if not state:
        return raw
    if exists(spark, f"{state}/raw_log"):
        raw = raw.unionByName(landing.read_raw(spark, f"{state}/raw_log"))
    newest = None if archived else newest_batch(spark, f"{state}/archive", "/pages")
    if newest is None:
        return raw
    last = spark.read.parquet(f"{newest[1]}/pages").agg(F.max("import_id")).first()[0]
    return archive.read_part(spark, newest[1], False).unionByName(raw.where(F.col("import_id") > (last or 0)))


def _target(spark, folder, spec: EntitySpec, state=None):
    newest = newest_batch(spark, f"{state}/{spec.entity}", "/target") if state else None
    if newest is None:
        return read_table(spark, folder, _TARGET_TABLE[spec.entity])
    return spark.read.schema(target_schema(spec)).parquet(f"{newest[1]}/target")


def _token_log(spark, folder, state=None):
    newest = newest_batch(spark, f"{state}/token_log", "/token_log") if state else None
    if newest is None:
        return read_table(spark, folder, "token_log")
    return spark.read.parquet(f"{newest[1]}/token_log")


def _version_dir(spark, job, state, table, marker="/target"):
    """Where a run writes: the next version of `table` in `state`, or a folder of its own."""
    return next_attempt(spark, f"{state}/{table}", marker) if state else run_dir(spark, job)


def _stream_dir(spark, job, state):
    """Where a streaming job keeps its output and checkpoint."""
    return f"{state}/{job}" if state else run_dir(spark, job)


# ------------------------------------------------------------------ staging


def explode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed page split into its documents (JSON text) with page id and position."""
    return _explode(_raw(spark, folder))


def page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages that give no documents, with the reason."""
    return _page_rejects(_raw(spark, folder))


def _replace(spark, name, df, state):
    """Load table `name` in place of what the run before left in `state`."""
    return replace_tables({name: df}, f"{state}/{name}" if state else run_dir(spark, name))[name]


def _flatten(spark, folder, spec: EntitySpec, state) -> DataFrame:
    staged = staged_documents(stage(_raw(spark, folder, state), spec, spec.fields))
    return _replace(spark, f"{spec.entity}_flat", staged.select("import_id", "pos", *spec.fields), state)


def flatten_invoice_pages(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """All invoice documents in the 82-column text staging layout (table `invoices_flat`)."""
    return _flatten(spark, folder, INVOICES, state)


def flatten_expense_pages(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """All expense documents in the 47-column text staging layout (table `expenses_flat`)."""
    return _flatten(spark, folder, EXPENSES, state)


def replace_staging(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Load the documents of every account's newest run into the staging tables `staging/invoices`
    and `staging/expenses`, all fields as text, in place of everything they held; returns the main
    fields of both."""
    raw, tables = _raw(spark, folder, state), {}
    for spec in (INVOICES, EXPENSES):
        pages = entity_pages(raw, spec)
        newest = pages.join(reports.last_runs(pages), ["account", "entity", "run_id"], "left_semi")
        tables[spec.entity] = staged_documents(stage(newest, spec, spec.fields)).select(
            "entity", "account", "run_id", "import_id", "pos", *spec.fields)
    loaded = replace_tables(tables, f"{state}/staging" if state else run_dir(spark, "staging"))
    main = ["entity", "account", "run_id", "import_id", "pos", "id", "num", "document_type", "variable_symbol", "status",
            "issued_on", "subtotal", "tags", "updated_at"]
    return loaded["invoices"].select(*main).unionByName(loaded["expenses"].select(*main))


def _typed(spark, folder, spec):
    return accepted_typed(stage(_raw(spark, folder), spec, checked_fields(spec)), spec)


def type_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted invoice documents as the typed ten-column merge source."""
    return _typed(spark, folder, INVOICES)


def type_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted expense documents as the typed eight-column merge source."""
    return _typed(spark, folder, EXPENSES)


def _rejects(spark, folder, spec):
    staged = stage(_raw(spark, folder), spec, checked_fields(spec))
    return write_and_read(rejected_documents(staged),
                          f"{run_dir(spark, 'quarantine')}/{spec.entity}")


def invoice_contract_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice documents failing a cast or width, with every reason (quarantine written)."""
    return _rejects(spark, folder, INVOICES)


def expense_contract_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Expense documents failing a cast or width, with every reason (quarantine written)."""
    return _rejects(spark, folder, EXPENSES)


def last_version_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Last version of each invoice key in landing order, with where it first arrived."""
    return last_write_wins(_typed(spark, folder, INVOICES), INVOICES.key)


def last_version_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Last version of each expense id in landing order, with where it first arrived."""
    return last_write_wins(_typed(spark, folder, EXPENSES), EXPENSES.key)


# ------------------------------------------------------------------ sync jobs


def _sync(spark, folder, spec, raw=None, target=None, job=None, state=None):
    raw = _raw(spark, folder, state) if raw is None else raw
    target = _target(spark, folder, spec, state) if target is None else target
    return sync(raw, target, spec, _version_dir(spark, job or f"sync-{spec.entity}", state, spec.entity))


def sync_invoices(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Sync every landed invoice page into the invoice target; returns the new target."""
    return _sync(spark, folder, INVOICES, state=state).target


def sync_expenses(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Sync every landed expense page into the expense target; returns the new target."""
    return _sync(spark, folder, EXPENSES, state=state).target


def rebuild_invoice_target(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the invoice target from the raw log alone, into an empty target."""
    return _sync(spark, folder, INVOICES, target=empty_target(spark, INVOICES),
                 job="rebuild-invoices").target


def rebuild_expense_target(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the expense target from the raw log alone (soft-delete marks are lost)."""
    return _sync(spark, folder, EXPENSES, target=empty_target(spark, EXPENSES),
                 job="rebuild-expenses").target


def replay_latest_invoice_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Re-apply the newest landed invoice run of each account to the invoice target."""
    raw = entity_pages(_raw(spark, folder), INVOICES)
    latest = raw.groupBy("account").agg(F.max("run_id").alias("run_id"))
    ids = raw.join(latest, ["account", "run_id"], "left_semi").select("import_id")
    pages = raw.join(ids, "import_id", "left_semi")
    return _sync(spark, folder, INVOICES, raw=pages, job="replay-invoices").target


def restore_invoice_target(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the invoice target from the raw log, and bring back those rows of the stored target,
    taken as a backup, whose key the log no longer covers. They keep their creator."""
    out = run_dir(spark, "restore-invoices")
    rebuilt = sync(_raw(spark, folder), empty_target(spark, INVOICES), INVOICES, f"{out}/rebuilt").target
    return write_and_read(restore_missing(rebuilt, _target(spark, folder, INVOICES), INVOICES, DEFAULT_NOW, SYNC_ACTOR),
                          f"{out}/target")


def soft_delete_removed_expenses(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Sync the expenses, then flag those that have disappeared from their account's listing."""
    raw = _raw(spark, folder, state)
    out = _version_dir(spark, "removed-expenses", state, "expenses")
    result = sync(raw, _target(spark, folder, EXPENSES, state), EXPENSES, out, fields=("created_at",))
    listings = write_and_read(removals.newest_listings(result.staged), f"{out}/listings")
    removed = write_and_read(removals.removed_ids(listings, result.staged), f"{out}/removed")
    flagged = _version_dir(spark, "removed-expenses", state, "expenses")
    return write_and_read(removals.flag_removed(result.target, removed, DEFAULT_NOW), f"{flagged}/target")


def _unsynced(spark, state, spec):
    """Pages landed in `state` after those that the newest target there was synced from."""
    before, last = None, 0
    while (newest := newest_batch(spark, f"{state}/{spec.entity}", "/target", before)) is not None:
        before, path = newest
        if exists(spark, f"{path}/staging"):
            last = spark.read.parquet(f"{path}/staging").agg(F.max("import_id")).first()[0] or 0
            break
    return landing.read_raw(spark, f"{state}/raw_log").where(F.col("import_id") > last)


def scheduled_sync_run(spark: SparkSession, folder: str, state: str | None = None, strict: bool = False) -> DataFrame:
    """Store new tokens, land the responses of accounts that can authorize, sync both entities;
    returns what each account and entity gave. With `state`, also syncs pages that an earlier run
    landed but broke off before syncing."""
    out, specs = run_dir(spark, "scheduled"), (INVOICES, EXPENSES)
    broken_off = state and exists(spark, f"{state}/raw_log")
    return pipelines.scheduled_run(
        read_table(spark, folder, "token_responses"), read_table(spark, folder, "page_fetches"),
        pipelines.Tables(
            token_log=_token_log(spark, folder, state), raw_log=_raw(spark, folder, state, archived=True),
            targets={s.entity: _target(spark, folder, s, state) for s in specs},
            token_dir=_version_dir(spark, "tokens", state, "token_log", "/token_log"),
            log_path=f"{state or out}/raw_log", run_dir=out,
            target_dirs={s.entity: _version_dir(spark, f"scheduled-{s.entity}", state, s.entity) for s in specs},
            pending={s.entity: write_and_read(_unsynced(spark, state, s), f"{out}/pending/{s.entity}")
                     for s in specs} if broken_off else {}), strict=strict)


def _report(spark, folder, spec):
    raw, target = _raw(spark, folder), _target(spark, folder, spec)
    out = run_dir(spark, f"sync-{spec.entity}")
    result = sync(raw, target, spec, out)
    report = reports.sync_report(raw, result.staged, target, spec)
    return write_and_read(report, f"{out}/report"), result


def sync_invoice_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run report of the invoice sync per account, written next to the new target."""
    return _report(spark, folder, INVOICES)[0]


def sync_expense_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run report of the expense sync per account, written next to the new target."""
    return _report(spark, folder, EXPENSES)[0]


# ------------------------------------------------------------------ landing


def _land(spark, folder, state=None, answers=None):
    """Land responses, by default the recorded ones; returns the new rows of the raw log."""
    fetches = read_table(spark, folder, "page_fetches") if answers is None else answers
    out = run_dir(spark, "land")
    rows, rejects = landing.land_responses(fetches, _raw(spark, folder, state, archived=True), DEFAULT_NOW,
                                           f"{state or out}/raw_log")
    write_table(rejects, f"{out}/quarantine/encoding")
    return rows


def land_responses(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Land every recorded page response into the raw log; returns the new rows."""
    return _land(spark, folder, state)


def _land_and_sync(spark, folder, spec, state):
    return _sync(spark, folder, spec, raw=_land(spark, folder, state), state=state).target


def land_and_sync_fetched_invoices(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Land the newest recorded responses, then sync only the new invoice pages."""
    return _land_and_sync(spark, folder, INVOICES, state)


def land_and_sync_fetched_expenses(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Land the newest recorded responses, then sync only the new expense pages."""
    return _land_and_sync(spark, folder, EXPENSES, state)


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per page request of the newest fetch run: attempts, final status, duplicates."""
    return landing.fetch_outcomes(read_table(spark, folder, "page_fetches"))


def partition_raw_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the raw log partitioned by entity and run_id, changing no row."""
    return landing.partition_raw_log(_raw(spark, folder), f"{run_dir(spark, 'raw-log')}/raw_log")


def archive_superseded_pages(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Pages that no current document comes from, moved to an archive. With `state`, later runs read
    the remaining pages only; new pages are still numbered after all that ever landed."""
    out = _version_dir(spark, "archive", state, "archive", "/pages")
    _, superseded = archive.split_raw_log(_raw(spark, folder, state), out)
    return superseded.select("import_id", "entity", "account", "run_id", "page",
                             F.octet_length("response_json").cast("long").alias("bytes"))


# ------------------------------------------------------------------ tokens


def extract_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per recorded token reply: the extracted token, its size and the outcome."""
    return tok.extract_tokens(read_table(spark, folder, "token_responses"))


def ingest_tokens(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Append one token-log row per recorded reply; over-long tokens are quarantined."""
    return pipelines.refresh_tokens(
        read_table(spark, folder, "token_responses"), _token_log(spark, folder, state),
        _version_dir(spark, "tokens", state, "token_log", "/token_log"), DEFAULT_NOW, TOKEN_ACTOR)


def newest_token(spark: SparkSession, folder: str) -> DataFrame:
    """The single newest token-log row, flagging a NULL token."""
    return tok.newest_token(read_table(spark, folder, "token_log"))


def latest_token_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's newest token-log row and whether it can authorize a download."""
    return tok.latest_token(read_table(spark, folder, "token_log"))


def token_refresh_due(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose newest usable token has expired, or may have."""
    return tok.refresh_due(read_table(spark, folder, "api_accounts"), read_table(spark, folder, "token_responses"),
                           DEFAULT_NOW)


def token_health_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: tokens, NULL tokens, newest and last good time, blocked."""
    return tok.token_health(read_table(spark, folder, "token_log"))


def page_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One request per account, entity and page 1..3, with URL and stable ordinal."""
    return _page_requests(read_table(spark, folder, "api_accounts"), API_BASE_URL, PAGES_PER_RUN)


def authorize_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Page requests with each account's newest token as a bearer header, or an error."""
    return tok.authorize_requests(page_requests(spark, folder),
                                  read_table(spark, folder, "token_log"))


def account_sync_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per API account: last run per entity, rejected pages, token usability."""
    raw = _raw(spark, folder)
    return reports.account_sync_health(
        read_table(spark, folder, "api_accounts"), raw,
        tok.latest_token(read_table(spark, folder, "token_log")), _page_rejects(raw))


# ------------------------------------------------------------------ raw-log reports


def raw_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity, account and run: pages, valid pages, documents, bytes, landing times."""
    return reports.raw_log_summary(_raw(spark, folder))


def page_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages per account, entity and HTTP status, with their share."""
    return reports.page_status_counts(_raw(spark, folder))


def truncated_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose last requested page came back full."""
    return reports.truncated_listings(_raw(spark, folder))


def fetch_run_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and entity, the pages the next sync must request to miss no document."""
    raw = _raw(spark, folder)
    last = write_and_read(reports.last_runs(raw), f"{run_dir(spark, 'fetch-plan')}/last_runs")
    return reports.fetch_run_plan(read_table(spark, folder, "api_accounts"), raw, last, PAGES_PER_RUN)


def pagination_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Documents served on two or more page numbers of one run."""
    return reports.pagination_overlap(_raw(spark, folder))


def late_landed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that landed after a later run of the same account and entity."""
    return reports.late_landed_runs(_raw(spark, folder))


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of a run landed more than once, and whether the copies agree."""
    return reports.duplicate_landings(_raw(spark, folder))


def document_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per document id: landings, versions, runs, first and last landing, accounts."""
    return reports.document_versions(_raw(spark, folder))


def document_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted landings of a key whose typed values differ from its previous landing."""
    return reports.document_change_feed(_raw(spark, folder))


def invoice_history(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Every state of every invoice with the time span in which it was the current one. With `state`,
    it covers all pages that ever landed, archived ones too."""
    return _replace(spark, "invoice_history", history.invoice_history(_raw(spark, folder, state, archived=True)), state)


def invoice_lines(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The line items of all current invoices."""
    return _replace(spark, "invoice_lines", debts.invoice_lines(_raw(spark, folder, state)), state)


def multi_tag_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and entity: documents with no, one or several (lost) tags."""
    return reports.multi_tag_loss(_raw(spark, folder))


def width_violation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected documents per entity and reason code, with accounts affected."""
    return reports.width_violation_summary(_raw(spark, folder))


def null_key_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted documents with a NULL key part, per account and entity."""
    return reports.null_key_documents(_raw(spark, folder))


def _current_full(spark, folder, spec, state):
    out = reports.current_documents(_raw(spark, folder, state), spec, spec.fields)
    return _replace(spark, f"{spec.entity}_current", out, state)


def current_invoice_documents_full(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """All 82 staged fields of the last accepted version of every invoice key (`invoices_current`)."""
    return _current_full(spark, folder, INVOICES, state)


def current_expense_documents_full(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """All 47 staged fields of the last accepted version of every expense id (`expenses_current`)."""
    return _current_full(spark, folder, EXPENSES, state)


def invoice_status_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Current invoices and subtotal per account and API status."""
    return reports.status_by_account(_raw(spark, folder), INVOICES)


def expense_status_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Current expenses and subtotal per account and API status."""
    return reports.status_by_account(_raw(spark, folder), EXPENSES)


def receivables_aging(spark: SparkSession, folder: str) -> DataFrame:
    """What each client still owes each account, by how long it is overdue."""
    return debts.receivables_aging(_raw(spark, folder), DEFAULT_NOW.date())


def mutual_debts(spark: SparkSession, folder: str) -> DataFrame:
    """Companies that owe an account money and are owed money by it, with the set-off."""
    return debts.mutual_debts(_raw(spark, folder))


def payment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """When each unpaid invoice will probably be paid, from how late its client paid before."""
    return debts.payment_forecast(_raw(spark, folder))


def vat_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """VAT charged against VAT paid, per account and month."""
    return debts.vat_by_month(_raw(spark, folder))


def business_partners(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """One list of the companies that all accounts deal with, matched by any mark they share."""
    found = partners.business_partners(_raw(spark, folder, state), run_dir(spark, "partners"))
    return _replace(spark, "business_partners", found, state)


def document_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that the API delivers, by JSON type, with what staging loses of it."""
    return profile.field_profile(_raw(spark, folder))


# ------------------------------------------------------------------ upkeep of the tables


def clean_invoice_target(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """One row per invoice where renames and repeated inserts have left several. The others go to a
    table `repeated`, each with the id of the row kept in its place."""
    out = _version_dir(spark, "clean-invoices", state, "invoices")
    marked = write_and_read(cleanup.mark_repeated_invoices(_target(spark, folder, INVOICES, state)), f"{out}/marked")
    write_table(marked.where("invoice_id != kept_id"), f"{out}/repeated")
    return write_and_read(marked.where("invoice_id = kept_id").drop("kept_id"), f"{out}/target")


def offboard_inactive_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Move the rows of closed accounts out of all tables; returns how many move and stay."""
    return cleanup.move_out_closed_accounts(spark, folder, run_dir(spark, "offboard"))


# ------------------------------------------------------------------ target reports


def target_duplicate_keys_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice merge keys held by more than one target row."""
    return reports.target_duplicate_keys(_target(spark, folder, INVOICES), INVOICES)


def target_duplicate_keys_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Expense ids held by more than one target row."""
    return reports.target_duplicate_keys(_target(spark, folder, EXPENSES), EXPENSES)


def issuer_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices stored under more than one issuer name."""
    return reports.issuer_renames(_target(spark, folder, INVOICES))


def target_drift_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice target rows differing from the last accepted version of their key."""
    return reports.target_drift(_target(spark, folder, INVOICES),
                                reports.last_versions(_raw(spark, folder), INVOICES), INVOICES)


def target_drift_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Expense target rows differing from the last accepted version of their id."""
    return reports.target_drift(_target(spark, folder, EXPENSES),
                                reports.last_versions(_raw(spark, folder), EXPENSES), EXPENSES)


def orphan_target_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Target rows whose key appears among no accepted document of the raw log."""
    return reports.orphan_rows(_raw(spark, folder),
                               [(_target(spark, folder, s), s) for s in (INVOICES, EXPENSES)])


def soft_deleted_expenses_touched(spark: SparkSession, folder: str) -> DataFrame:
    """Soft-deleted expense rows that the sync updates anyway."""
    return reports.soft_deleted_touched(_target(spark, folder, EXPENSES),
                                        reports.last_versions(_raw(spark, folder), EXPENSES))


def recluster_invoice_target(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the invoice target clustered by issued_on, sorted by merge key."""
    return write_clustered(_target(spark, folder, INVOICES),
                           f"{run_dir(spark, 'recluster')}/invoices",
                           ["issued_on"], INVOICES.key)


def recluster_expense_target(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the expense target clustered by issued_on, sorted by id_source."""
    return write_clustered(_target(spark, folder, EXPENSES),
                           f"{run_dir(spark, 'recluster')}/expenses",
                           ["issued_on"], EXPENSES.key)


# ------------------------------------------------------------------ after the sync


def invoice_subtotal_by_issuer_month(spark: SparkSession, folder: str) -> DataFrame:
    """After the invoice sync: invoices and subtotal per issuer and issue month."""
    return reports.month_totals(sync_invoices(spark, folder), "your_name", "invoices")


def expense_subtotal_by_supplier_month(spark: SparkSession, folder: str) -> DataFrame:
    """After the expense sync: expenses and subtotal per supplier and issue month."""
    return reports.month_totals(sync_expenses(spark, folder), "supplier_ic", "expenses",
                                deleted=True)


def invoice_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """After the invoice sync: numbers missing from each issuer's series."""
    return history.number_gaps(sync_invoices(spark, folder))


def client_registry(spark: SparkSession, folder: str) -> DataFrame:
    """After the invoice sync: one entry per client registration number."""
    return reports.registry(sync_invoices(spark, folder), "client_ic", "client_name", "invoices")


def supplier_registry(spark: SparkSession, folder: str) -> DataFrame:
    """After the expense sync: one entry per supplier registration number."""
    return reports.registry(sync_expenses(spark, folder), "supplier_ic", "supplier_name",
                            "expenses")


def approx_distinct_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct document ids per account and entity."""
    ids = reports.staged_ids(_raw(spark, folder)).where(F.col("id").isNotNull())
    return approx.approx_distinct(ids)


def approx_subtotal_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """After the invoice sync: approximate p50, p90, p99 of subtotal per issuer."""
    return approx.subtotal_quantiles(sync_invoices(spark, folder))


def approx_top_clients(spark: SparkSession, folder: str) -> DataFrame:
    """After the invoice sync: the 20 clients with the most invoices."""
    return approx.top_clients(sync_invoices(spark, folder))


def sample_pages_for_audit(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded 1% sample of each account's valid landed pages, at least one each."""
    valid = write_and_read(approx.valid_pages(_raw(spark, folder)), f"{run_dir(spark, 'audit')}/valid_pages")
    return approx.sample_pages(valid, seed=7)


# ------------------------------------------------------------------ fetching


def _authorized(spark, folder, entity=None):
    req = page_requests(spark, folder)
    if entity is not None:
        req = req.where(F.col("entity") == entity)
    auth = tok.authorize_requests(req, read_table(spark, folder, "token_log"))
    return auth.join(req.select("account", "entity", "page", "ordinal"),
                     ["account", "entity", "page"])


def _recorded_fetches(spark, folder):
    """The newest recorded fetch run, as the transport's answers."""
    return read_table(spark, folder, "page_fetches")


def _recorded_landings(spark, folder):
    """The newest landed body of every (account, entity, page), as recorded answers."""
    raw = _raw(spark, folder)
    newest = raw.groupBy("account", "entity", "page").agg(
        F.max_by(F.struct("created_at", "status", "response_json"), "import_id").alias("r"))
    return newest.select("account", "entity", "page", F.lit(1).alias("attempt"),
                         F.col("r.created_at").alias("fetched_at"), F.col("r.status").alias("status"),
                         F.lit("application/json").alias("content_type"),
                         F.encode(F.col("r.response_json"), "UTF-8").alias("body"))


def fetch_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every authorized page request answered by the transport, one row per response.

    Offline, the transport replays the newest recorded fetch run; `HttpTransport` sends
    the same requests to the API from the executors.
    """
    return fetch.fetch_pages(_authorized(spark, folder),
                             fetch.RecordedTransport(_recorded_fetches(spark, folder)))


def resume_interrupted_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Page requests that the newest fetch run left without an answer, which a resumed run sends."""
    return fetch.open_requests(authorize_requests(spark, folder), _recorded_fetches(spark, folder))


def fetch_all_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Page through every listing until a page is short or fails, replaying the newest
    landed body of each page as the API's answer."""
    return fetch.fetch_all_pages(_authorized(spark, folder),
                                 fetch.RecordedTransport(_recorded_landings(spark, folder)))


def retry_throttled_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Re-request pages answered 429 or 5xx with back-off, up to three attempts, and land
    each answer; returns the landed retries."""
    fetches = _recorded_fetches(spark, folder)
    first = fetches.where(F.col("attempt") == 1).dropDuplicates(["request_id", "attempt"])
    authorized = _authorized(spark, folder)
    retries = fetch.retry_throttled(first, authorized,
                                    lambda a: fetch.RecordedTransport(fetches, attempt=a),
                                    max_tries=3, backoff=0.1)
    ids = first.select("account", "entity", "page", "request_id")
    answers = retries.join(ids, ["account", "entity", "page"])
    return _land(spark, folder, answers=answers)


def _fetch_and_sync(spark, folder, spec, state):
    transport = fetch.RecordedTransport(_recorded_fetches(spark, folder))
    return pipelines.fetch_and_sync(
        page_requests(spark, folder), _token_log(spark, folder, state),
        _target(spark, folder, spec, state), _raw(spark, folder, state, archived=True), spec, transport,
        _version_dir(spark, f"fetch-{spec.entity}", state, spec.entity),
        log_path=f"{state}/raw_log" if state else None).target


def fetch_and_sync_invoices(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Newest token per account, request invoice pages 1..3, land, then sync them."""
    return _fetch_and_sync(spark, folder, INVOICES, state)


def fetch_and_sync_expenses(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Newest token per account, request expense pages 1..3, land, then sync them. Sent
    over HTTP, expense pages are paced (`fetch.http_transport(EXPENSES)`); recorded
    answers need no pause."""
    return _fetch_and_sync(spark, folder, EXPENSES, state)


# ------------------------------------------------------------------ streaming


def sync_invoices_incremental(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Apply landed invoice pages to the invoice target micro-batch by micro-batch."""
    return sync_folder_incremental(spark, folder, _target(spark, folder, INVOICES), INVOICES,
                                   _stream_dir(spark, "incremental-invoices", state))


def sync_expenses_incremental(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Apply landed expense pages to the expense target micro-batch by micro-batch."""
    return sync_folder_incremental(spark, folder, _target(spark, folder, EXPENSES), EXPENSES,
                                   _stream_dir(spark, "incremental-expenses", state))


def stream_invoice_monthly_totals(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Subtotal per issuer and month, replaced after each incrementally applied batch."""
    out = _stream_dir(spark, "monthly-totals", state)
    root, after = live.monthly_totals_writer(out)
    target = sync_folder_incremental(spark, folder, _target(spark, folder, INVOICES), INVOICES, out,
                                     after_batch=after)
    return live.latest_totals(spark, root, target)


def stream_land_responses(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Land each recorded page response once as it arrives, restartable."""
    out = _stream_dir(spark, "stream-land", state)
    return stream_landing.stream_land(
        table_stream(spark, folder, "page_fetches", PAGE_FETCH_SCHEMA), _raw(spark, folder),
        out, f"{out}/checkpoint")


def stream_ingest_tokens(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Extract and append each recorded token reply as it arrives, restartable."""
    out = _stream_dir(spark, "stream-tokens", state)
    rows = stream_landing.stream_tokens(
        table_stream(spark, folder, "token_responses", TOKEN_RESPONSE_SCHEMA),
        read_table(spark, folder, "token_log"), TOKEN_ACTOR, out, f"{out}/checkpoint")
    return rows.select("response_id", "token_id", "account", "token", "used_flg", "crtd_dt",
                       "crtd_by")


def stream_latest_token(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Each account's newest token, kept current while the token log grows."""
    out = _stream_dir(spark, "stream-latest-token", state)
    stream = table_stream(spark, folder, "token_log", TOKEN_LOG_SCHEMA)
    return live.keep_current(live.latest_token_stream(stream), out, f"{out}/checkpoint")


def stream_page_status_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Running landed-page counts per account, entity and status."""
    out = _stream_dir(spark, "stream-status", state)
    stream = table_stream(spark, folder, "raw_pages", RAW_LOG_SCHEMA)
    return live.keep_current(live.page_status_stream(stream), out, f"{out}/checkpoint")


def stream_document_change_feed(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Change feed of accepted document landings, kept by a stateful stream."""
    out = _stream_dir(spark, "stream-feed", state)
    stream = table_stream(spark, folder, "raw_pages", RAW_LOG_SCHEMA)
    return live.change_feed_stream(stream, out, f"{out}/checkpoint")


__all__ = [
    "account_sync_health",
    "approx_distinct_documents",
    "approx_subtotal_quantiles",
    "approx_top_clients",
    "authorize_requests",
    "client_registry",
    "current_expense_documents_full",
    "current_invoice_documents_full",
    "document_change_feed",
    "document_versions",
    "duplicate_landings",
    "expense_contract_rejects",
    "expense_status_by_account",
    "expense_subtotal_by_supplier_month",
    "explode_documents",
    "extract_tokens",
    "fetch_all_pages",
    "fetch_and_sync_expenses",
    "fetch_and_sync_invoices",
    "fetch_outcomes",
    "fetch_pages",
    "fetch_run_plan",
    "flatten_expense_pages",
    "flatten_invoice_pages",
    "ingest_tokens",
    "invoice_contract_rejects",
    "invoice_status_by_account",
    "invoice_subtotal_by_issuer_month",
    "issuer_renames",
    "land_and_sync_fetched_expenses",
    "land_and_sync_fetched_invoices",
    "land_responses",
    "last_version_expenses",
    "last_version_invoices",
    "late_landed_runs",
    "latest_token_per_account",
    "multi_tag_loss",
    "mutual_debts",
    "newest_token",
    "null_key_documents",
    "orphan_target_rows",
    "page_rejects",
    "page_requests",
    "page_status_counts",
    "pagination_overlap",
    "partition_raw_log",
    "raw_log_summary",
    "receivables_aging",
    "rebuild_expense_target",
    "rebuild_invoice_target",
    "recluster_expense_target",
    "recluster_invoice_target",
    "replay_latest_invoice_runs",
    "retry_throttled_pages",
    "sample_pages_for_audit",
    "soft_deleted_expenses_touched",
    "stream_document_change_feed",
    "stream_ingest_tokens",
    "stream_invoice_monthly_totals",
    "stream_land_responses",
    "stream_latest_token",
    "stream_page_status_counts",
    "supplier_registry",
    "sync_expense_report",
    "sync_expenses",
    "sync_expenses_incremental",
    "sync_invoice_report",
    "sync_invoices",
    "sync_invoices_incremental",
    "target_drift_expenses",
    "target_drift_invoices",
    "target_duplicate_keys_expenses",
    "target_duplicate_keys_invoices",
    "token_health_by_account",
    "truncated_listings",
    "type_expenses",
    "type_invoices",
    "width_violation_summary",
]
