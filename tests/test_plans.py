"""Physical plan properties: no Python in any job, no shuffle in line-level
jobs, pruned scans, one scan of the envelopes per pass."""

from __future__ import annotations

import re

import pytest

from ledgerstream.plans import analyses, feed_lines, investigations
from ledgerstream.schemas import TRANSFER_MESSAGES
from ledgerstream.sources import TableSet
from ledgerstream.streaming import windows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*?>)(?:,|$|\s)", plan, flags=re.M)


LINE_LEVEL = [
    feed_lines.read_transfer_messages, feed_lines.read_account_envelopes,
    feed_lines.message_event_time, feed_lines.unwrap_envelopes, feed_lines.decode_payloads,
    feed_lines.explode_transfer_lines, feed_lines.explode_account_lines,
    feed_lines.parse_transfer_lines, feed_lines.parse_account_lines, feed_lines.typed_transfers,
    feed_lines.transfer_rejects, feed_lines.account_rejects, feed_lines.stop_message_cut,
    feed_lines.rebuild_transfers_from_raw, feed_lines.rebuild_account_activity_from_raw,
]


@pytest.mark.parametrize("job", LINE_LEVEL, ids=[j.__name__ for j in LINE_LEVEL])
def test_line_level_jobs_do_not_shuffle(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    assert "Exchange" not in plan
    assert "Python" not in plan and "BatchEvalPython" not in plan and "ArrowEval" not in plan
    assert plan.count("ReadSchema:") == 1


def minute_windows(spark, data_dir):
    return windows.transfers_per_window(TableSet(data_dir).read(spark, "transfer_messages", TRANSFER_MESSAGES))


ANALYSES = [
    analyses.transfer_volume_by_source_account, analyses.reconcile_transfer_counts,
    analyses.reconcile_account_counts, analyses.reject_counts_by_reason,
    analyses.event_time_coverage_by_day, minute_windows,
    investigations.account_activity_sessions, investigations.transfers_after_credential_change,
    investigations.approx_amount_quantiles_by_action, investigations.score_unusual_transfers,
]


@pytest.mark.parametrize("job", ANALYSES, ids=[j.__name__ for j in ANALYSES])
def test_analyses_stay_in_the_jvm(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = _plan(analyses.transfer_volume_by_source_account(spark, tiny_dir))
    assert _scans(plan) == ["struct<srcacct:string,destacct:string,amount:decimal(38,9)>"]
    plan = _plan(feed_lines.typed_transfers(spark, tiny_dir))
    assert _scans(plan) == ["struct<payload:string>"]


def test_aggregations_combine_before_the_shuffle(spark, tiny_dir):
    plan = _plan(analyses.transfer_volume_by_source_account(spark, tiny_dir))
    assert "partial_sum" in plan and "partial_count" in plan


def test_typed_rows_parse_each_line_once(spark, tiny_dir):
    plan = _plan(feed_lines.typed_transfers(spark, tiny_dir))
    assert plan.count("split(rtrim(message") == 1


ACCOUNT_JOBS = [
    feed_lines.unwrap_envelopes, feed_lines.decode_payloads, feed_lines.explode_account_lines,
    feed_lines.parse_account_lines, feed_lines.account_rejects, feed_lines.stop_message_cut,
    analyses.reconcile_account_counts, analyses.reject_counts_by_reason,
    analyses.account_rejects_by_origin,
]


@pytest.mark.parametrize("job", ACCOUNT_JOBS, ids=[j.__name__ for j in ACCOUNT_JOBS])
def test_each_envelope_is_parsed_once(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    assert plan.count("parseJson(") == 1
    assert plan.count("unbase64(") <= 1


SLOTTED = [investigations.account_activity_sessions, investigations.transfers_after_credential_change,
           investigations.status_history, analyses.transfer_ordering_gaps]


@pytest.mark.parametrize("job", SLOTTED, ids=[j.__name__ for j in SLOTTED])
def test_ordered_work_never_takes_a_whole_key(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    windows = [line for line in plan.splitlines() if line.strip().lstrip("+-: ").startswith("Window [")]
    assert windows
    for line in windows:
        partition, order = re.findall(r"\], \[([^\]]*)\], \[([^\]]*)\]", line)[-1]
        assert "_slot" in partition or order.lstrip().startswith("_slot"), line
