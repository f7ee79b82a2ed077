"""Download planning: the Spark plan against the per-invocation planner."""

import datetime as dt

import pytest

from deedflow.sources import manifest

DATES = [dt.date(2027, 1, 1), dt.date(2024, 1, 15), dt.date(2024, 1, 1), dt.date(2023, 1, 2), dt.date(2023, 1, 1),
         dt.date(1990, 6, 1), dt.date(1991, 3, 3), dt.date(2026, 12, 31), dt.date(2021, 1, 3)]


@pytest.fixture(scope="module")
def runs(spark):
    rows = []
    run_id = 0
    for day in DATES:
        for mode in ("full", "last_week", None, "FULL", "weekly", ""):
            run_id += 1
            rows.append((run_id, dt.datetime.combine(day, dt.time(0, 30)), mode))
    return spark.createDataFrame(rows, "run_id bigint, invoked_at timestamp_ntz, mode string")


def test_matches_single_run_planner(runs):
    got = {}
    for r in manifest.archive_manifest(runs).collect():
        got.setdefault(r.run_id, set()).add((r.kind, r.file_name, r.url))
    for r in runs.collect():
        try:
            want = {(t["kind"], t["file_name"], t["url"]) for t in manifest.plan_downloads(r.mode, r.invoked_at.date())}
        except ValueError:
            want = set()
        assert got.get(r.run_id, set()) == want, (r.mode, r.invoked_at)


def test_known_examples(runs):
    plans = {}
    for r in manifest.archive_manifest(runs).collect():
        plans.setdefault(r.run_id, []).append((r.kind, r.file_name))
    full_2027 = plans[1]
    assert sum(k == "yearly" for k, _ in full_2027) == 37 and not any(k == "weekly" for k, _ in full_2027)
    assert plans[2] == [("weekly", "20261228.zip")]
    full_2024 = sorted(plans[7])
    assert sum(k == "yearly" for k, _ in full_2024) == 34
    assert [f for k, f in full_2024 if k == "weekly"] == ["20240101.zip", "20240108.zip", "20240115.zip"]


def test_unknown_modes_are_rejected(runs):
    rejected = {r.mode for r in manifest.rejected_runs(runs).collect()}
    assert rejected == {"FULL", "weekly", ""}
    with pytest.raises(ValueError):
        manifest.plan_downloads("weekly", dt.date(2024, 1, 1))
