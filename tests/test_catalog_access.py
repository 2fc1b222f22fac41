"""Catalog changes and menus; one-time codes and sessions at their expiry boundaries."""

from datetime import datetime, timedelta
from tavola.operators import users as us
from tavola.sources.schemas import AUTH_LOG

T0 = datetime(2026, 3, 2, 12, 0)


def _canon(rows):
    return sorted((r.asDict(recursive=True) for r in rows), key=lambda d: d["restaurant_id"])


def _log(spark, rows):
    full = [(T0 + timedelta(seconds=s), i, kind, email, "user", code, token, user)
            for i, (s, kind, email, code, token, user) in enumerate(rows)]
    return spark.createDataFrame(full, AUTH_LOG)


def test_code_expiry_boundaries(spark):
    log = _log(spark, [
        (0, "issue", "a@x.io", "h1", None, None),
        (299, "attempt", "a@x.io", "h1", None, None),   # just inside
        (300, "attempt", "a@x.io", "h1", None, None),   # code used up
        (1000, "issue", "a@x.io", "h2", None, None),
        (1300, "attempt", "a@x.io", "h2", None, None),  # exactly at expiry
        (2000, "issue", "b@x.io", "h3", None, None),
        (2001, "issue", "b@x.io", "h4", None, None),    # replaces the first code
        (2002, "attempt", "b@x.io", "h3", None, None),
        (2003, "attempt", "B@x.io", "h4", None, None),  # other case, other group
        (2004, "attempt", "bad email@x", "h4", None, None),
    ])
    got = {r["seq"]: r["outcome"] for r in us.code_attempt_outcomes(log).collect()}
    assert got == {1: "ok", 2: "missing_or_expired", 4: "missing_or_expired", 7: "wrong_code",
                   8: "missing_or_expired", 9: "invalid_email"}


def test_session_boundaries(spark):
    log = _log(spark, [
        (0, "login", None, None, "t1", "u1"),
        (7199, "request", None, None, "t1", None),
        (7200, "request", None, None, "t1", None),
        (100, "login", None, None, "t2", "u2"),
        (200, "logout", None, None, "t2", None),
        (200, "request", None, None, "t2", None),
        (150, "request", None, None, "t2", None),
        (5, "request", None, None, "t9", None),
        (9000, "login", None, None, "t1", "u3"),
        (9001, "request", None, None, "t1", None),
    ])
    got = {r["seq"]: (r["reason"], r["user_id"]) for r in us.session_validity(log).collect()}
    assert got == {1: ("ok", "u1"), 2: ("expired", "u1"), 5: ("logged_out", "u2"), 6: ("ok", "u2"),
                   7: ("unknown_token", None), 9: ("ok", "u3")}
