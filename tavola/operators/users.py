"""Users and access logs: one-time codes, logins, inactivity and session validity.

These audit a log after the fact.  Codes and sessions are matched to their
issue or login by ordered scans per email or token instead of pairing every
row with every other row of its group.  The per-email scan runs inside time
buckets, so an email that floods the log does not sit in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.checks import is_email, is_true
from tavola.functions.ids import stable_id
from tavola.functions.ordering import latest_in_group, previous_in_group

ISSUE, ATTEMPT, LOGIN, LOGOUT, REQUEST = "issue", "attempt", "login", "logout", "request"
OK, WRONG_CODE, MISSING_OR_EXPIRED, INVALID_EMAIL, FORBIDDEN = (
    "ok", "wrong_code", "missing_or_expired", "invalid_email", "forbidden",
)
CODE_TTL_SECONDS = 300
SESSION_TTL_SECONDS = 7200
INACTIVE_HOURS = 2


def distinct_log(log: DataFrame) -> DataFrame:
    """One row per ``seq`` (rows equal in seq are copies)."""
    return log.dropDuplicates(["seq"])


def _plus_seconds(ts: Column, seconds: int) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def code_attempt_outcomes(log: DataFrame, ttl_seconds: int = CODE_TTL_SECONDS) -> DataFrame:
    """Label every attempt ok, wrong_code, missing_or_expired or invalid_email.

    Per email (exact text) in (ts, seq) order, an attempt finds a code only when
    the row just before it is an issue less than ``ttl_seconds`` earlier: a newer
    issue replaces an older one and any attempt uses the code up.
    """
    rows = distinct_log(log).filter(F.col("kind").isin(ISSUE, ATTEMPT))
    valid = is_email(F.col("email"))
    grouped = rows.filter(valid)
    scanned = previous_in_group(
        grouped, ["email"], "ts", ["ts", "seq"], F.struct("kind", "ts", "code_hash"), out="_prev"
    ).filter(F.col("kind") == ATTEMPT)
    found = (F.col("_prev.kind") == ISSUE) & (F.col("ts") < _plus_seconds(F.col("_prev.ts"), ttl_seconds))
    found = is_true(found)
    outcome = (
        F.when(~found, F.lit(MISSING_OR_EXPIRED))
        .when(is_true(F.col("code_hash") == F.col("_prev.code_hash")), F.lit(OK))
        .otherwise(F.lit(WRONG_CODE))
    )
    judged = scanned.select(
        "seq", "email", "role", "ts", outcome.alias("outcome"), F.when(found, F.col("_prev.ts")).alias("issued_at")
    )
    invalid = rows.filter(~valid & (F.col("kind") == ATTEMPT)).select(
        "seq", "email", "role", "ts", F.lit(INVALID_EMAIL).alias("outcome"), F.lit(None).cast("timestamp").alias("issued_at")
    )
    return judged.unionByName(invalid)


def upsert_users(users: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Merge successful logins: new emails become active users with their first login's role;
    known emails (exact match) only get a later ``last_verified_at``."""
    logins = outcomes.filter(F.col("outcome") == OK)
    order_key = F.struct(F.col("ts"), F.col("seq"))
    per_email = logins.groupBy("email").agg(
        F.min_by(F.col("role"), order_key).alias("_first_role"),
        F.min("ts").alias("_first_ts"),
        F.max("ts").alias("_last_ts"),
    )
    known = users.join(per_email, "email", "left")
    changed = F.col("_last_ts").isNotNull()
    verified = F.when(changed, F.greatest(F.col("last_verified_at"), F.col("_last_ts"))).otherwise(F.col("last_verified_at"))
    kept = known.select(
        "id", "email", "role", "is_active", verified.alias("last_verified_at"), "created_at",
        F.when(changed, verified).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    new = per_email.join(users.select("email"), "email", "left_anti").select(
        stable_id("user", "email").alias("id"), "email", F.col("_first_role").alias("role"),
        F.lit(True).alias("is_active"), F.col("_last_ts").alias("last_verified_at"),
        F.col("_first_ts").alias("created_at"), F.col("_last_ts").alias("updated_at"),
    )
    return kept.unionByName(new)


def login_outcomes(outcomes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attempts with the account applied: an ok attempt of an inactive account is forbidden."""
    acc = accounts.select("email", F.col("id").alias("_uid"), F.col("role").alias("_role"), F.col("is_active").alias("_active"))
    j = outcomes.join(acc, "email", "left")
    ok = F.col("outcome") == OK
    outcome = F.when(ok & ~is_true(F.col("_active")), F.lit(FORBIDDEN)).otherwise(F.col("outcome"))
    return j.select(
        "seq", "email", "ts", outcome.alias("outcome"),
        F.when(ok, F.col("_uid")).alias("user_id"),
        F.when(ok, F.col("_role")).alias("account_role"),
    )


def login_events(judged: DataFrame) -> DataFrame:
    """user.login_success rows for ok attempts of active accounts."""
    return judged.filter(F.col("outcome") == OK).select(
        "seq", "user_id", "email", F.col("account_role").alias("role"), "ts"
    )


def inactive_users(users: DataFrame, as_of: datetime | str, hours: int = INACTIVE_HOURS) -> DataFrame:
    """Active users last verified strictly before ``as_of`` minus ``hours``."""
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(0), F.lit(hours))
    return users.filter(is_true(F.col("is_active")) & is_true(F.col("last_verified_at") < cutoff)).select(
        "id", "email", "last_verified_at"
    )


def deactivate_users(users: DataFrame, ids: DataFrame, as_of: datetime | str) -> tuple[DataFrame, DataFrame]:
    """Returns (user.deactivated payloads, the user table with those users deactivated)."""
    at = F.lit(as_of).cast("timestamp")
    hit = ids.select(F.col("id").alias("_hit_id")).distinct()
    payloads = users.join(hit, users["id"] == hit["_hit_id"], "inner").select(
        F.col("id").alias("user_id"), "email", at.alias("deactivated_at")
    )
    marked = users.join(hit, users["id"] == hit["_hit_id"], "left")
    is_hit = F.col("_hit_id").isNotNull()
    table = marked.select(
        *[
            F.when(is_hit, F.lit(False)).otherwise(F.col("is_active")).alias("is_active") if c == "is_active"
            else F.when(is_hit, at).otherwise(F.col("updated_at")).alias("updated_at") if c == "updated_at"
            else F.col(c)
            for c in users.columns
        ]
    )
    return payloads, table


def session_validity(log: DataFrame, ttl_seconds: int = SESSION_TTL_SECONDS) -> DataFrame:
    """Whether each gateway request's token was valid when it was made.

    A session runs from its login until the earlier of ``ttl_seconds`` later and
    the first logout of the token at or after the login.  Two ordered scans per
    token: backwards to find each login's first logout, forwards to find each
    request's latest login.  Both are cut into hours, so a busy token spreads over
    many tasks.  Requests without a token or a time have no session.
    """
    rows = distinct_log(log).select("seq", "token", "ts", "kind", "user_id")
    is_request = F.col("kind") == REQUEST
    searchable = F.col("token").isNotNull() & F.col("ts").isNotNull()
    hour = 3_600_000_000
    # Backwards scan: at equal times a logout is met before the login, so it counts.
    is_logout = F.col("kind") == LOGOUT
    marks = rows.filter(F.col("kind").isin(LOGIN, LOGOUT) & searchable).withColumns(
        {"_at": -F.unix_micros("ts"), "_turn": F.when(is_logout, 0).otherwise(1)}
    )
    with_logout = latest_in_group(
        marks, ["token"], "_at", ["_turn", "seq"], F.when(is_logout, F.col("ts")), bucket_width=hour, out="_logout_at"
    )
    logins = with_logout.filter(F.col("kind") == LOGIN).select(
        "seq", "token", "ts", F.struct(F.col("ts").alias("start"), "user_id", F.col("_logout_at").alias("logout")).alias("_login")
    )
    requests = rows.filter(is_request).select("seq", "token", "ts")
    # Forwards scan: at equal times the login comes first, so it is at or before the request.
    scan = logins.unionByName(requests.filter(searchable), allowMissingColumns=True).withColumns(
        {"_at": F.unix_micros("ts"), "_turn": F.when(F.col("_login").isNull(), 1).otherwise(0)}
    )
    found = latest_in_group(scan, ["token"], "_at", ["_turn", "seq"], F.col("_login"), bucket_width=hour, out="_s").filter(
        F.col("_login").isNull()
    )
    judged = found.select("seq", "token", "ts", "_s").unionByName(requests.filter(~searchable), allowMissingColumns=True)
    expiry = _plus_seconds(F.col("_s.start"), ttl_seconds)
    logout = F.col("_s.logout")
    reason = (
        F.when(F.col("_s").isNull(), F.lit("unknown_token"))
        .when(logout.isNotNull() & (F.col("ts") >= logout) & (logout <= expiry), F.lit("logged_out"))
        .when(F.col("ts") >= expiry, F.lit("expired"))
        .otherwise(F.lit("ok"))
    )
    return judged.select(
        "seq", "token", "ts", F.col("_s.user_id").alias("user_id"), (reason == "ok").alias("valid"), reason.alias("reason")
    )
