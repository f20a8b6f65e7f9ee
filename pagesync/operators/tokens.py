"""Access tokens: extract them from token-endpoint replies, keep a log, pick the newest.

The newest token of an account is its log row with the greatest crtd_dt, ties broken by
the greatest token_id. A NULL newest token is reported as it is: a download must fail
rather than fall back to an older token.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesync.functions.audit import load_time
from pagesync.functions.text import concat_text, extract_token
from pagesync.operators.explode import json_root
from pagesync.operators.ids import assign_ids
from pagesync.operators.merge import next_id
from pagesync.spec import TOKEN_MAX_BYTES



def _newest():
    """Ordering of token-log rows: newest crtd_dt first, ties by the greater token_id."""
    return F.struct("crtd_dt", "token_id")


def extract_tokens(responses: DataFrame) -> DataFrame:
    """Per reply: response_id, account, status, token, token_bytes and outcome
    ('no_body', 'no_token', 'too_long' or 'ok'). Status is not consulted."""
    token = extract_token(F.col("body"))
    nbytes = F.octet_length(token)
    outcome = (
        F.when(F.col("body").isNull() | (F.col("body") == ""), F.lit("no_body"))
        .when(token.isNull(), F.lit("no_token"))
        .when(nbytes > TOKEN_MAX_BYTES, F.lit("too_long"))
        .otherwise(F.lit("ok"))
    )
    return responses.select("response_id", "account", "status", token.alias("token"),
                            nbytes.alias("token_bytes"), outcome.alias("outcome"))


def token_rows(responses: DataFrame, start_id: int, now, actor: str,
               keep: tuple = ()) -> tuple[DataFrame, DataFrame]:
    """(new log rows, quarantined replies) for a set of token replies.

    Every reply whose token fits the log column gives a row, a NULL token included;
    token_id runs from `start_id` in order of (received_at, response_id).
    """
    extra = [c for c in keep if c not in ("response_id", "account", "received_at", "token")]
    ext = responses.select("response_id", "account", "received_at",
                           extract_token(F.col("body")).alias("token"), *extra)
    too_long = F.octet_length("token") > TOKEN_MAX_BYTES
    fits = ext.where(~too_long | F.col("token").isNull())
    numbered = assign_ids(fits, "token_id", start_id, ["received_at", "response_id"])
    rows = numbered.select(
        "token_id", "account", "token", F.lit(None).cast("string").alias("used_flg"),
        load_time(now).alias("crtd_dt"), F.lit(actor).alias("crtd_by"), *keep)
    return rows, ext.where(too_long)


def ingest_tokens(responses: DataFrame, log: DataFrame, now: dt.datetime | str,
                  actor: str) -> tuple[DataFrame, DataFrame]:
    """(the whole token log with one new row per reply appended, quarantined replies)."""
    rows, rejects = token_rows(responses, next_id(log, "token_id"), now, actor)
    return log.select(*rows.columns).unionByName(rows), rejects


def latest_token(log: DataFrame) -> DataFrame:
    """One row per non-NULL account: its newest token_id, token, crtd_dt and usable."""
    newest = (log.where(F.col("account").isNotNull()).groupBy("account")
              .agg(F.max_by(F.struct("token_id", "token", "crtd_dt"), _newest()).alias("n")))
    return newest.select("account", "n.token_id", "n.token", "n.crtd_dt",
                         F.col("n.token").isNotNull().alias("usable"))


def newest_token(log: DataFrame) -> DataFrame:
    """The single newest row of the whole log (all accounts), or no row for an empty log."""
    newest = log.agg(F.max_by(F.struct("token_id", "account", "token", "crtd_dt"),
                              _newest()).alias("n"))
    return (newest.where(F.col("n").isNotNull())
            .select("n.token_id", "n.account", "n.token", "n.crtd_dt",
                    F.col("n.token").isNotNull().alias("usable")))


def token_health(log: DataFrame) -> DataFrame:
    """Per account: tokens, null_tokens, newest_crtd_dt, last_good_crtd_dt, blocked."""
    null_tok = F.col("token").isNull()
    return (log.where(F.col("account").isNotNull()).groupBy("account").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count(F.when(null_tok, 1)).alias("null_tokens"),
        F.max("crtd_dt").alias("newest_crtd_dt"),
        F.max(F.when(~null_tok, F.col("crtd_dt"))).alias("last_good_crtd_dt"),
        F.max_by(null_tok, _newest()).alias("blocked"),
    ))


def refresh_due(accounts: DataFrame, responses: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Accounts whose newest usable token is no longer valid at `now`, with the reply it came in and
    when it expired. An unknown life time counts as over; so does having no usable token at all.

    The life time is the reply's top-level `expires_in`, a whole JSON number of seconds."""
    value, root = json_root(F.col("body"))
    usable = extract_tokens(responses).where("outcome = 'ok'").select("response_id")
    replies = responses.where("account is not null").join(usable, "response_id", "left_semi")
    newest = replies.groupBy("account").agg(
        F.max_by(F.struct("response_id", "received_at", "body"), F.struct("received_at", "response_id")).alias("r"))
    parsed = newest.select("account", "r.*").withColumn("_parsed", value).withColumn("_body", root(F.col("_parsed")))
    seconds = F.try_variant_get("_body", "$.expires_in", "variant")
    whole = F.schema_of_variant(seconds).rlike("^(BIGINT|DECIMAL)")
    exact = F.try_variant_get(seconds, "$", "decimal(38,10)")
    expires_in = F.when(whole & (exact == F.floor(exact)), exact.try_cast("long"))
    dated = parsed.select("account", "response_id", "received_at", expires_in.alias("expires_in")).withColumn(
        "expires_at", F.expr("received_at + make_dt_interval(0, 0, 0, expires_in)"))
    return (accounts.select("account").join(dated, "account", "left")
            .where(F.col("expires_at").isNull() | (F.col("expires_at") <= load_time(now))))


def authorize_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Each request with `authorization` = 'Bearer ' || newest token of its account, or
    `error` = 'token_missing' (and no header) when there is no usable newest token.

    The token travels as a column, never as a literal in a plan or a log line.
    """
    tokens = latest_token(log).select("account", F.col("token").alias("_token"))
    j = requests.join(tokens, "account", "left")
    ok = F.col("_token").isNotNull()
    return j.select(
        "account", "entity", "page", "url",
        F.when(ok, concat_text(F.lit("Bearer "), F.col("_token"))).alias("authorization"),
        F.when(~ok, F.lit("token_missing")).alias("error"),
    )


def require_authorized(authorized: DataFrame) -> DataFrame:
    """Strict mode: fail the job when any request has no usable token. The failure sits in the
    `error` column, which every sender reads before it sends anything."""
    return authorized.withColumn(
        "error",
        F.when(F.col("error").isNotNull(),
               F.raise_error(F.concat(F.lit("no usable token for account "),
                                      F.coalesce("account", F.lit("without a name")))).cast("string")))
