"""Shared helpers for the tests: job lookup and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math

JOB_MODULES = (
    "farebox.plans.reports", "farebox.plans.landing", "farebox.plans.ingest",
    "farebox.plans.daily_fact", "farebox.plans.recovery", "farebox.plans.trip_fact",
    "farebox.plans.group_fact", "farebox.plans.schedule", "farebox.streaming.trips", "farebox.streaming.ingest",
)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(importlib.import_module(module), name, None)
        if callable(job):
            return job
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def canonical(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(actual, expected):
    a, b = canonical(actual), canonical(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    only_a = [r for r in a if r not in b][:3]
    only_b = [r for r in b if r not in a][:3]
    assert a == b, f"unexpected rows {only_a}; missing rows {only_b}"
