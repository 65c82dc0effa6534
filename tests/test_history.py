"""Rollout of intended changes against a plain scan. Hosts, interfaces and values are made up."""

import os
import random
from datetime import datetime, timedelta

from netweave.operators import history
from netweave.plans import fleet_jobs

FACTS = "struct<address:string,mtu:string,admin_up:string,description:string>"


def _expected(versions, uploads):
    """Rows by looking at every later version and every upload for each change."""
    rows = []
    for i, (at, new) in list(enumerate(versions))[1:]:
        old = versions[i - 1][1]
        for name in old.keys() | new.keys():
            if name in old and name in new:
                found = [(k, f, new[name][k]) for k, f in enumerate(history.COMPARED_FIELDS) if old[name][k] != new[name][k]]
            else:
                found = [(None, "presence", "present" if name in new else None)]
            for k, field, value in found:
                def holds(state, k=k, name=name, value=value):
                    return (name in state) == (value is not None) if k is None else name in state and state[name][k] == value
                end = next((t for t, state in versions[i + 1:] if not holds(state)), None)
                seen = min((t for t, state in uploads if at <= t and (end is None or t < end) and holds(state)), default=None)
                rows.append((name, field, at, value, end, seen))
    return rows


def test_rollout_matches_a_plain_scan(spark):
    rng, start = random.Random(6), datetime(2026, 7, 1)

    def state():
        return {n: ("10.0.0.1/32", rng.choice(["1500", "9000"]), "true", rng.choice([None, "a"]))
                for n in ("Gi1", "Gi2", "Lo0") if rng.random() < 0.7}

    versions, files, facts, running, expected = [], [], [], [], []
    for host in "abcd":
        times = sorted(rng.sample(range(0, 3000, 10), 60))
        history_of, uploads = [], []
        for i, minute in enumerate(times):
            at, now = start + timedelta(minutes=minute), state()
            if rng.random() < 0.5:
                history_of.append((at, now))
            if rng.random() < 0.6:  # sometimes at the very time of a version
                uploads.append((at, state()))
                files.append((host, i, at))
                running += [(host, i, n, f) for n, f in uploads[-1][1].items()]
        versions += [(host, at) for at, _ in history_of]
        facts += [(host, at, n, f) for at, now in history_of for n, f in now.items()]
        expected += [(host, *r) for r in _expected(history_of, uploads)]
    changes = history.with_superseded(history.interface_changes(
        spark.createDataFrame(versions, "host string, at timestamp"),
        spark.createDataFrame(facts, f"host string, at timestamp, interface string, intent {FACTS}")))
    seen = history.running_states(changes, spark.createDataFrame(files, "host string, upload_id long, at timestamp"),
                                  spark.createDataFrame(running, f"host string, upload_id long, interface string, other {FACTS}"))
    found = [tuple(r) for r in history.with_deployed(changes, seen).collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected))
    assert {r[2] for r in found} == {"presence", "mtu", "description"}


def test_rollout_over_tables(spark, data_dir):
    found = fleet_jobs.intent_rollout_times(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert found and len({r[:4] for r in map(tuple, found)}) == len(found)
    for r in found:
        assert r.superseded_at is None or r.changed_at < r.superseded_at
        assert r.deployed_at is None or r.changed_at <= r.deployed_at and not (r.superseded_at and r.deployed_at >= r.superseded_at)
