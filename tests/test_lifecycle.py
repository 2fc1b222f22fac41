"""Lifecycles: every state pair, and random command sequences against a sequential fold."""

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from tavola.operators.lifecycle import ORDER_LIFECYCLE, TICKET_LIFECYCLE, apply_commands, fold_reference

T0 = datetime(2026, 3, 2, 12, 0)
SCHEMA = "entity string, command_id string, status string, ts timestamp, seq bigint, initial_state string"


def _resolve(spark, life, cases):
    rows = []
    for e, (initial, statuses) in enumerate(cases):
        for i, s in enumerate(statuses):
            rows.append((f"e{e}", f"c{e}-{i:03d}", s, T0 + timedelta(minutes=i), i, initial))
    df = spark.createDataFrame(rows, SCHEMA)
    out = apply_commands(df, life, key="entity").collect()
    got = {}
    for r in out:
        got.setdefault(r["entity"], []).append((r["command_id"], (r["old_status"], r["accepted"], r["new_state"])))
    return {k: [v for _, v in sorted(vs)] for k, vs in got.items()}


def _check_pairs(spark, life):
    states = life.states
    cases = [(a, [b]) for a in states for b in states]
    got = _resolve(spark, life, cases)
    accepted = {(a, b) for e, (a, [b]) in enumerate(cases) if got[f"e{e}"][0][1]}
    return accepted


def test_order_pairs(spark):
    assert _check_pairs(spark, ORDER_LIFECYCLE) == ORDER_LIFECYCLE.edges()
    assert len(ORDER_LIFECYCLE.edges()) == 8


def test_ticket_pairs(spark):
    assert _check_pairs(spark, TICKET_LIFECYCLE) == TICKET_LIFECYCLE.edges()
    assert len(TICKET_LIFECYCLE.edges()) == 8


def _sequences(life):
    words = list(life.states) + ["ready", " READY", "", "UNKNOWN"]
    return st.lists(st.tuples(st.sampled_from(life.states), st.lists(st.sampled_from(words), min_size=1, max_size=9)),
                    min_size=1, max_size=12)


@settings(max_examples=12, deadline=None)
@given(cases=_sequences(ORDER_LIFECYCLE))
def test_order_fold_matches_sequential(spark, cases):
    cases = [("PLACED", s) for _, s in cases]
    got = _resolve(spark, ORDER_LIFECYCLE, cases)
    for e, (initial, statuses) in enumerate(cases):
        assert got[f"e{e}"] == fold_reference(initial, statuses, ORDER_LIFECYCLE)


@settings(max_examples=12, deadline=None)
@given(cases=_sequences(TICKET_LIFECYCLE))
def test_ticket_fold_matches_sequential(spark, cases):
    got = _resolve(spark, TICKET_LIFECYCLE, cases)
    for e, (initial, statuses) in enumerate(cases):
        assert got[f"e{e}"] == fold_reference(initial, statuses, TICKET_LIFECYCLE)
