"""Fraud checks and customer jobs against SQL and plain versions of their rules."""

from __future__ import annotations

import os
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import numpy as np
import pytest

from ledgerstream.operators import name_matching, silence
from ledgerstream.operators.flow_rank import flow_rank
from ledgerstream.operators.name_matching import matching_names
from ledgerstream.operators.rings import returning_money
from ledgerstream.operators.shared_use import used_together
from ledgerstream.operators.volume_changes import volume_alerts, volume_changes
from ledgerstream.plans.workspace import Workspace
from ledgerstream.schemas import TRANSFER_ACTIVITIES, TRANSFER_MESSAGES


def _paid(spark, rows):
    """Made-up transfers from (source, target, second, amount)."""
    at = lambda second: (datetime(2026, 1, 1) + timedelta(seconds=second)).strftime("%Y%m%d%H%M%S%f")
    return spark.createDataFrame([(at(t), "", "SEND", a, b, Decimal(amount), "") for a, b, t, amount in rows], TRANSFER_ACTIVITIES)


def _plain_rings(rows):
    found = {}

    def follow(accounts, now):
        for a, b, t, amount in rows:
            if a == accounts[-1] and t > now and amount > 0:
                if b == accounts[0] and len(accounts) > 2:
                    found[tuple(accounts)] = min(t, found.get(tuple(accounts), t))
                elif b not in accounts and len(accounts) < 5:
                    follow(accounts + [b], t)

    for start in {r[0] for r in rows}:
        follow([start], -1)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_rings_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice("abcdefg"), rng.choice("abcdefg"), rng.randrange(40), rng.choice([5, 5, 5, 0, -1])) for _ in range(110)]
    rows = [r for r in rows if r[0] != r[1]]
    start = datetime(2026, 1, 1)
    found = {tuple(r["accounts"]): (r["returned_at"] - start).total_seconds() for r in returning_money(_paid(spark, rows + rows[:5])).collect()}
    assert found == _plain_rings(rows) and len(found) > 20


def test_flow_rank_equals_the_linear_solution(spark):
    rng = random.Random(3)
    rows = [(f"a{rng.randrange(30)}", f"a{rng.randrange(45)}", k, rng.choice([1, 10, 1000, -3, 0])) for k in range(150)]
    rows += [("a1", "a2", 500, 7), ("a2", "a1", 501, 7), ("hub", "hub", 502, 9)]
    names = sorted({r[0] for r in rows} | {r[1] for r in rows})
    flow = np.zeros((len(names), len(names)))
    for a, b, _, amount in rows:
        if a != b and amount > 0:
            flow[names.index(b), names.index(a)] += amount
    total = flow.sum(axis=0)
    passed = np.where(total > 0, flow / np.where(total > 0, total, 1), 1 / len(names))
    solution = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    found = {r["account"]: r["score"] for r in flow_rank(_paid(spark, rows)).collect()}
    assert sorted(found) == names and sum(found.values()) == pytest.approx(1)
    assert [found[n] for n in names] == pytest.approx(solution.tolist(), rel=1e-3)


def _plain_volume_alerts(volumes, latest):
    days = [volumes.get(min(volumes) + timedelta(k), Decimal(0)) for k in range((latest - min(volumes)).days + 1)]
    start, found = 0, []
    while start + 28 < len(days):
        known = [float(v) for v in days[start:start + 28]]
        mean, spread = np.mean(known), np.std(known)
        up = down = 0.0
        for k in range(start + 28, len(days)):
            if len(set(days[start:start + 28])) == 1:
                up, down = (9, 0) if days[k] > days[start] else (0, 9) if days[k] < days[start] else (0, 0)
            else:
                z = (float(days[k]) - mean) / spread
                up, down = max(0, up + z - .5), max(0, down - z - .5)
            if up > 5 or down > 5:
                found.append((min(volumes) + timedelta(k), "up" if up > 5 else "down", days[k], pytest.approx(mean)))
                break
        else:
            break
        start = k + 1
    return found


def test_volume_alerts_equal_the_plain_rule():
    rng = random.Random(5)
    for kind in range(40):
        day, volumes = date(2026, 1, 1), {}
        for k in range(300):
            if rng.random() < [1, 0.5, 0.05][kind % 3]:
                level = 100 if k < 100 else [100, 160, 20][kind % 3]
                volumes[day + timedelta(k)] = Decimal(level if kind % 5 == 0 else rng.randrange(level // 2, level * 2))
        latest = day + timedelta(320)
        assert list(volume_alerts(volumes, latest)) == _plain_volume_alerts(volumes, latest)


def test_volume_changes_of_planted_accounts(spark):
    day = 86_400
    rows = [(name, "x", k * day + n, 10 + k % 3 + (50 if name == "jumps" and k >= 40 else 0))
            for name in ("steady", "jumps") for k in range(60) for n in range(2)]
    found = [tuple(r) for r in volume_changes(_paid(spark, rows + rows[:9])).collect()]
    assert [r[:3] for r in found] == [("jumps", date(2026, 2, 10), "up")] and found[0][3] == 122
    assert volume_changes(_paid(spark, [])).count() == 0


def test_long_names_are_compared_too(spark):
    rng = random.Random(2)
    long = ["".join(rng.choices("abcdefghij ", k=n)) for n in (70, 85, 100, 400)]
    names = [n for text in long for n in (text, text[:len(text) * 3 // 4], text[5:] + "x")] + ["a", "b", "ab", "A.", "", None]
    uses = spark.createDataFrame([(str(k % 3), n) for k, n in enumerate(names)], "account string, name string")
    grams = lambda n: {f" {n} "[k:k + 3] for k in range(len(n))}
    folded = sorted({" ".join("".join(c if c.isalnum() else " " for c in (n or "").lower()).split()) for n in names} - {""})
    expected = {(a, b) for a in folded for b in folded if a < b
                and 5 * len(grams(a) & grams(b)) >= 3 * len(grams(a) | grams(b))}
    assert {(r["name_a"], r["name_b"]) for r in matching_names(uses).collect()} == expected
    assert len(expected) > 6


def test_names_that_only_share_syllables_are_not_kept_as_candidates(spark, monkeypatch):
    rng = random.Random(8)
    syllables = ["ran", "sha", "ler", "cal", "bex", "tem", "vo", "mir", "dan", "zu", "nes", "qui"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(2, 3)))
    names = sorted({f"{word()} {word()}" for _ in range(600)})
    compared = []

    def candidates(sets, percent, find=name_matching._candidates):
        found = find(sets, percent)
        compared.append(found.count())
        return found

    monkeypatch.setattr(name_matching, "_candidates", candidates)
    grams = [{f" {n} "[k:k + 3] for k in range(len(n))} for n in names]
    expected = {(names[i], names[j]) for i in range(len(names)) for j in range(i + 1, len(names))
                if 5 * len(grams[i] & grams[j]) >= 3 * len(grams[i] | grams[j])}
    found = matching_names(spark.createDataFrame([(n, n) for n in names], "account string, name string"))
    assert {(r["name_a"], r["name_b"]) for r in found.collect()} == expected
    assert len(expected) <= compared[0] < 4 * len(expected)


def test_uses_meet_across_slots_and_at_the_limit(spark):
    minute = 60_000_000
    rows = [("a", "ip", 29), ("b", "ip", 31), ("c", "ip", 61), ("d", "ip", 200), ("a", "other", 30), ("b", "third", 30)]
    found = used_together(spark.createDataFrame([(a, i, t * minute) for a, i, t in rows], "account string, ipaddress string, at long"))
    assert {(r["account_a"], r["account_b"], r["closest_seconds"]) for r in found.collect()} == {("a", "b", 120), ("b", "c", 1800)}


def test_alerts_while_a_stream_runs(spark, scratch):
    """An alert comes without the sender's next message, survives restarts, and a
    late message takes it back."""
    ws = Workspace.create(spark, "silence")
    at = lambda minutes: datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(minutes=minutes)

    def deliver(*messages):
        rows = [(str(m), at(m), None, [("origin", sender)] if sender else [], "") for sender, m in messages]
        spark.createDataFrame(rows, TRANSFER_MESSAGES).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        query = silence.start_silence_alerts(
            spark.readStream.schema(TRANSFER_MESSAGES).parquet(f"{scratch}/topic"), ws.table("slots"), f"{scratch}/alerts",
            ws.path("slots"), f"{scratch}/checkpoint", available_now=True)
        query.awaitTermination()
        latest = max(int(name.removeprefix("batch=")) for name in os.listdir(f"{scratch}/alerts") if name.startswith("batch="))
        return sorted((r["origin"], r["last_seen"].minute, r["resumed_at"] is not None)
                      for r in spark.read.parquet(f"{scratch}/alerts/batch={latest}").collect())

    assert deliver(("a", 1), ("b", 2), ("b", 61), (None, 61)) == []
    assert deliver((None, 63)) == [("a", 1, False)]
    assert deliver((None, 64)) == [("a", 1, False)]
    assert deliver(("a", 90)) == [("a", 1, True)]
    assert deliver(("a", 40)) == []
