"""Analysis jobs over the stored typed tables and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.functions import field0_instant
from ledgerstream.operators import analysis, feed_checks, records
from ledgerstream.schemas import (
    ACCOUNT_ACTIVITIES,
    ACCOUNT_FEED,
    ACCOUNT_ENVELOPES,
    RAW_LINES,
    TRANSFER_ACTIVITIES,
    TRANSFER_MESSAGES,
)
from ledgerstream.operators import errors, loads, messages
from ledgerstream.plans.sql_rules import (
    MESSAGE_EVENT_TIME,
    TRANSFER_LINES,
    ascii_norm,
    field0_time,
    parsed_accounts,
    parsed_transfers,
)
from ledgerstream.plans.workspace import appended_result
from ledgerstream.sources import TableSet


def _transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableSet(data_dir).read(spark, "transfer_activities", TRANSFER_ACTIVITIES)


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableSet(data_dir).read(spark, "account_activities", ACCOUNT_ACTIVITIES)


def _transfer_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableSet(data_dir).read(spark, "transfer_messages", TRANSFER_MESSAGES)


def _account_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableSet(data_dir).read(spark, "account_envelopes", ACCOUNT_ENVELOPES)


# --- transfers -------------------------------------------------------------

def transfer_volume_by_source_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source account: transfers sent, total amount, distinct receivers."""
    return analysis.volume_by_source_account(_transfers(spark, data_dir))


def top_source_accounts_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten source accounts that sent the largest total amount."""
    return analysis.top_source_accounts(_transfers(spark, data_dir), 10)


def daily_transfer_totals_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count and total of transfers per normalised action."""
    return analysis.daily_totals_by_action(_transfers(spark, data_dir))


def transfers_between_account_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total per ordered (source, destination) pair."""
    return analysis.totals_by_account_pair(_transfers(spark, data_dir))


def self_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers whose source and destination account are the same."""
    return analysis.self_transfers(_transfers(spark, data_dir))


def amount_sign_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative, zero and positive amounts per normalised action."""
    return analysis.amount_sign_by_action(_transfers(spark, data_dir))


def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source accounts whose transfers carry several customer names."""
    return analysis.customer_name_variants(_transfers(spark, data_dir))


def transfer_time_from_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct field-0 text of the typed transfers read as a UTC
    microsecond timestamp (NULL when it is not a valid 20-digit time)."""
    texts = _transfers(spark, data_dir).select("timestamp").distinct()
    return texts.withColumn("ts", field0_instant(F.col("timestamp")))


# --- account actions -------------------------------------------------------

def ip_addresses_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, actions and distinct network addresses acting on it."""
    return analysis.addresses_per_account(_actions(spark, data_dir))


def shared_ip_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network addresses used on two or more different accounts."""
    return analysis.shared_addresses(_actions(spark, data_dir))


def account_actions_by_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions of each kind performed by customers, staff and systems."""
    return analysis.actions_by_actor(_actions(spark, data_dir))


def null_actionid_rate_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows with an unreadable action id, per action."""
    return analysis.null_actionid_rate(_actions(spark, data_dir))


def first_and_last_action_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, first and last action id and the number of actions."""
    return analysis.first_and_last_action(_actions(spark, data_dir))


# --- feed health -----------------------------------------------------------

def reconcile_transfer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transfer message: deliveries and how its lines split into typed
    rows and rejects."""
    return feed_checks.transfer_message_counts(_transfer_topic(spark, data_dir))


def reconcile_account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account event: deliveries, envelope error and how its lines split
    into typed rows and rejects."""
    return feed_checks.account_event_counts(_account_topic(spark, data_dir))


def rejects_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer lines and rejects per sending system and publish day."""
    return feed_checks.rejects_by_origin(_transfer_topic(spark, data_dir))


def account_rejects_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account envelopes, failures and line problems per sending system and
    event day."""
    return feed_checks.account_rejects_by_origin(_account_topic(spark, data_dir))


def transfer_ordering_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer messages whose event time falls behind an earlier-published
    message of the same ordering key."""
    return feed_checks.ordering_gaps(_transfer_topic(spark, data_dir))


def ingest_lag_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time lag of transfer messages per sending system and hour."""
    return feed_checks.lag_by_origin(_transfer_topic(spark, data_dir))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker messages delivered more than once, on either feed."""
    return feed_checks.redeliveries(_transfer_topic(spark, data_dir), "message_id", "transfer") \
        .unionByName(feed_checks.redeliveries(_account_topic(spark, data_dir), "event_id", "account"))


def dedupe_transfer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each transfer message, kept by a stream over the topic that knows
    every id it has seen."""
    topic = TableSet(data_dir).stream(spark, "transfer_messages", TRANSFER_MESSAGES)
    return appended_result(feed_checks.dedupe(topic, "message_id"), "dedupe_transfer_messages")


def dedupe_account_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each account event, kept by a stream like that of transfers."""
    topic = TableSet(data_dir).stream(spark, "account_envelopes", ACCOUNT_ENVELOPES)
    return appended_result(feed_checks.dedupe(topic, "event_id"), "dedupe_account_envelopes")


def late_transfer_messages(spark: SparkSession, data_dir: str,
                           lateness_seconds: float = 3600.0) -> DataFrame:
    """Transfer messages whose event time lies more than the allowed
    lateness (default one hour) before their publish time."""
    return feed_checks.late_messages(_transfer_topic(spark, data_dir), lateness_seconds)


def event_time_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publish day: messages with and without event time, and late ones."""
    return feed_checks.event_time_coverage(_transfer_topic(spark, data_dir))


def raw_archive_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each raw archive would parse, and why the rest fail."""
    tables = TableSet(data_dir)
    transfer = records.parse_transfers(tables.read(spark, "transfer_raw", RAW_LINES))
    account = records.parse_account_activity(tables.read(spark, "account_raw", RAW_LINES))
    return feed_checks.archive_outcomes(transfer, "transfer").unionByName(
        feed_checks.archive_outcomes(account, "account"))


def duplicate_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines archived more than once in the raw transfer archive."""
    return feed_checks.duplicate_lines(TableSet(data_dir).read(spark, "transfer_raw", RAW_LINES))


def reject_counts_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects and warnings of both feeds, counted per feed and reason."""
    transfer = errors.line_rejects(
        records.parse_transfers(messages.transfer_lines(_transfer_topic(spark, data_dir))),
        "transfer", "message_id")
    account = loads.load_rejects(loads.classify_accounts(_account_topic(spark, data_dir)),
                                 ACCOUNT_FEED, "event_id")
    return transfer.unionByName(account).groupBy("feed", "reason", "severity").agg(
        F.count(F.lit(1)).alias("rows"))


# --- the same results stated in DuckDB SQL over the stored tables ---------

TRANSFER_VOLUME_BY_SOURCE_ACCOUNT_SQL = """
SELECT srcacct, count(*) AS transfers, sum(amount) AS total_amount,
       count(DISTINCT destacct) AS destinations
FROM transfer_activities GROUP BY srcacct"""

TOP_SOURCE_ACCOUNTS_BY_AMOUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, srcacct) AS INTEGER) AS rank,
       srcacct, total_amount
FROM (SELECT srcacct, sum(amount) AS total_amount FROM transfer_activities GROUP BY srcacct)
ORDER BY total_amount DESC, srcacct LIMIT 10"""

DAILY_TRANSFER_TOTALS_BY_ACTION_SQL = f"""
SELECT CASE WHEN regexp_full_match(substr("timestamp", 1, 8), '[0-9]{{8}}')
            THEN CAST(try_strptime(substr("timestamp", 1, 8), '%Y%m%d') AS DATE) END AS day,
       {ascii_norm("action")} AS action,
       count(*) AS transfers, sum(amount) AS total_amount
FROM transfer_activities GROUP BY ALL"""

TRANSFERS_BETWEEN_ACCOUNT_PAIRS_SQL = """
SELECT srcacct, destacct, count(*) AS transfers, sum(amount) AS total_amount
FROM transfer_activities GROUP BY srcacct, destacct"""

SELF_TRANSFERS_SQL = """
SELECT * FROM transfer_activities WHERE srcacct = destacct"""

AMOUNT_SIGN_BY_ACTION_SQL = f"""
SELECT {ascii_norm("action")} AS action, count(*) AS transfers,
       count(*) FILTER (WHERE amount < 0) AS negative,
       count(*) FILTER (WHERE amount = 0) AS zero,
       count(*) - count(*) FILTER (WHERE amount < 0) - count(*) FILTER (WHERE amount = 0) AS positive
FROM transfer_activities GROUP BY ALL"""

CUSTOMER_NAME_VARIANTS_SQL = """
SELECT srcacct, count(DISTINCT customername) AS names, count(*) AS transfers
FROM transfer_activities GROUP BY srcacct HAVING count(DISTINCT customername) >= 2"""

TRANSFER_TIME_FROM_ID_SQL = f"""
SELECT "timestamp", {field0_time('"timestamp"')} AS ts
FROM (SELECT DISTINCT "timestamp" FROM transfer_activities)"""

IP_ADDRESSES_PER_ACCOUNT_SQL = """
SELECT accountnumber, count(*) AS actions,
       count(DISTINCT CASE WHEN ipaddress <> '' THEN ipaddress END) AS addresses
FROM account_activities GROUP BY accountnumber"""

SHARED_IP_ACCOUNTS_SQL = """
SELECT ipaddress, count(DISTINCT accountnumber) AS accounts, count(*) AS actions
FROM account_activities WHERE ipaddress <> ''
GROUP BY ipaddress HAVING count(DISTINCT accountnumber) >= 2"""

ACCOUNT_ACTIONS_BY_ACTOR_SQL = f"""
SELECT {ascii_norm("actionby")} AS actionby, {ascii_norm("action")} AS action, count(*) AS actions
FROM account_activities GROUP BY ALL"""

NULL_ACTIONID_RATE_BY_ACTION_SQL = f"""
SELECT {ascii_norm("action")} AS action, count(*) AS actions,
       count(*) FILTER (WHERE actionid IS NULL) AS null_actionid,
       CAST(count(*) FILTER (WHERE actionid IS NULL) AS DOUBLE) / count(*) AS null_rate
FROM account_activities GROUP BY ALL"""

FIRST_AND_LAST_ACTION_PER_ACCOUNT_SQL = """
SELECT accountnumber, min(id) AS first_id, max(id) AS last_id, count(*) AS actions
FROM account_activities GROUP BY accountnumber"""

RECONCILE_TRANSFER_COUNTS_SQL = f"""
WITH {TRANSFER_LINES}, {parsed_transfers("transfer_lines", "p")},
d AS (SELECT message_id, count(*) AS deliveries FROM transfer_messages GROUP BY message_id),
c AS (SELECT message_id, count(*) AS n,
             count(*) FILTER (WHERE error IS NULL) AS good,
             count(*) FILTER (WHERE error = 'too_few_fields') AS short,
             count(*) FILTER (WHERE error = 'bad_amount') AS bad
      FROM p GROUP BY message_id)
SELECT d.message_id, d.deliveries,
       CAST(COALESCE(c.n, 0) // d.deliveries AS INTEGER) AS lines,
       CAST(COALESCE(c.good, 0) // d.deliveries AS INTEGER) AS good_lines,
       CAST(COALESCE(c.short, 0) // d.deliveries AS INTEGER) AS too_few_fields,
       CAST(COALESCE(c.bad, 0) // d.deliveries AS INTEGER) AS bad_amount
FROM d LEFT JOIN c USING (message_id)"""

REDELIVERED_MESSAGES_SQL = """
SELECT 'transfer' AS feed, message_id, count(*) AS deliveries
FROM transfer_messages GROUP BY message_id HAVING count(*) >= 2
UNION ALL
SELECT 'account' AS feed, event_id AS message_id, count(*) AS deliveries
FROM account_envelopes GROUP BY event_id HAVING count(*) >= 2"""

DEDUPE_TRANSFER_MESSAGES_SQL = """
SELECT DISTINCT ON (message_id) message_id, publish_time, ordering_key, attributes, payload
FROM transfer_messages"""

DEDUPE_ACCOUNT_ENVELOPES_SQL = """
SELECT DISTINCT ON (event_id) event_id, event_time, source, body FROM account_envelopes"""

LATE_TRANSFER_MESSAGES_SQL = f"""
WITH {MESSAGE_EVENT_TIME}
SELECT DISTINCT message_id, publish_time, event_time,
       (epoch_us(publish_time) - epoch_us(event_time)) / 1e6 AS lag_seconds
FROM message_times
WHERE event_time IS NOT NULL AND epoch_us(publish_time) - epoch_us(event_time) > 3600000000"""

EVENT_TIME_COVERAGE_BY_DAY_SQL = f"""
WITH {MESSAGE_EVENT_TIME},
m AS (SELECT DISTINCT ON (message_id) message_id, CAST(publish_time AS DATE) AS day,
             event_time IS NOT NULL AS has_time,
             COALESCE(epoch_us(publish_time) - epoch_us(event_time) > 3600000000, false) AS late
      FROM message_times)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE has_time) AS with_event_time,
       count(*) FILTER (WHERE NOT has_time) AS without_event_time,
       count(*) FILTER (WHERE late) AS late
FROM m GROUP BY day"""

RAW_ARCHIVE_ERROR_COUNTS_SQL = f"""
WITH {parsed_transfers("transfer_raw", "t")}, {parsed_accounts("account_raw", "a")}
SELECT 'transfer' AS archive, COALESCE(error, 'ok') AS outcome, count(*) AS lines
FROM t GROUP BY ALL
UNION ALL
SELECT 'account' AS archive, COALESCE(error, warning, 'ok') AS outcome, count(*) AS lines
FROM a GROUP BY ALL"""

TRANSFER_ORDERING_GAPS_SQL = f"""
WITH {MESSAGE_EVENT_TIME},
k AS (SELECT DISTINCT ON (message_id) t.message_id, t.publish_time, t.event_time, m.ordering_key
      FROM message_times t JOIN (SELECT DISTINCT message_id, ordering_key FROM transfer_messages) m
           USING (message_id)
      WHERE m.ordering_key IS NOT NULL AND t.event_time IS NOT NULL),
p AS (SELECT *, max(event_time) OVER (PARTITION BY ordering_key ORDER BY publish_time, message_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM k)
SELECT ordering_key, message_id, publish_time, event_time, prior AS prior_max_event_time,
       (epoch_us(prior) - epoch_us(event_time)) / 1e6 AS behind_seconds
FROM p WHERE event_time < prior"""

REJECTS_BY_ORIGIN_SQL = f"""
WITH {TRANSFER_LINES}, {parsed_transfers("transfer_lines", "p")},
m AS (SELECT message_id, payload,
             list_last(list_transform(list_filter(attributes, lambda a: a.key = 'origin'),
                                      lambda a: a.value)) AS origin,
             CAST(timezone('UTC', publish_time) AS DATE) AS day
      FROM transfer_messages),
per_id AS (SELECT message_id, count(*) FILTER (WHERE error = 'too_few_fields') AS short,
                  count(*) FILTER (WHERE error = 'bad_amount') AS bad, count(*) AS n
           FROM p GROUP BY message_id),
d AS (SELECT message_id, count(*) AS deliveries FROM transfer_messages GROUP BY message_id),
one AS (SELECT DISTINCT ON (message_id) message_id, origin, day FROM m)
SELECT one.origin, one.day,
       CAST(COALESCE(sum(per_id.n), 0) AS BIGINT) AS lines,
       CAST(COALESCE(sum(per_id.short), 0) AS BIGINT) AS too_few_fields,
       CAST(COALESCE(sum(per_id.bad), 0) AS BIGINT) AS bad_amount,
       CASE WHEN COALESCE(sum(per_id.n), 0) > 0
            THEN CAST(COALESCE(sum(per_id.short), 0) + COALESCE(sum(per_id.bad), 0) AS DOUBLE)
                 / sum(per_id.n) ELSE 0.0 END AS reject_rate
FROM one JOIN d USING (message_id) LEFT JOIN per_id USING (message_id)
GROUP BY one.origin, one.day"""

DUPLICATE_RAW_LINES_SQL = """
SELECT message, count(*) AS copies FROM transfer_raw
WHERE message IS NOT NULL GROUP BY message HAVING count(*) >= 2"""
