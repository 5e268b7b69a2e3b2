"""Time windows, account state, graphs, sketches and scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.operators import asof, graphs, messages, records, scoring, sessions, sketches, status
from ledgerstream.plans.sql_rules import MESSAGE_EVENT_TIME, ascii_norm, field0_time, parsed_transfers
from ledgerstream.plans.workspace import Workspace, keyed_result
from ledgerstream.schemas import (
    ACCOUNT_ACTIVITIES,
    ACCOUNT_ENVELOPES,
    TRANSFER_ACTIVITIES,
    TRANSFER_MESSAGES,
)
from ledgerstream.sources import TableSet
from ledgerstream.streaming import windows


def _transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableSet(data_dir).read(spark, "transfer_activities", TRANSFER_ACTIVITIES)


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableSet(data_dir).read(spark, "account_activities", ACCOUNT_ACTIVITIES)


def transfers_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested transfers counted and totalled per 60-second event-time
    window, redeliveries counted once: a stream over the topic keeps a table of
    windows current, which is returned as it stands when the topic is read."""
    topic = TableSet(data_dir).stream(spark, "transfer_messages", TRANSFER_MESSAGES)
    return keyed_result(windows.transfers_per_window_stream(topic, "60 seconds"), ["window_start"],
                        "transfers_per_minute")


def account_actions_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested account actions and distinct accounts per event-time hour.  A stream
    keeps the actions of each hour and account, which are summed when asked for."""
    topic = TableSet(data_dir).stream(spark, "account_envelopes", ACCOUNT_ENVELOPES)
    per_account = keyed_result(windows.actions_per_window_stream(topic, "1 hour"),
                               ["window_start", "accountnumber"], "account_actions_per_hour")
    return per_account.groupBy("window_start").agg(
        F.sum("actions").alias("actions"), F.count(F.lit(1)).alias("accounts"))


def current_account_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's latest action: the typed account table merged into a
    new status table, then the account topic's typed lines merged on top."""
    ws = Workspace.create(spark, "current_account_status")
    table = ws.table("account_status")
    status.merge_status(_actions(spark, data_dir), table, ws.path("account_status"))
    topic = TableSet(data_dir).read(spark, "account_envelopes", ACCOUNT_ENVELOPES)
    arriving = records.account_rows(records.parse_account_activity(messages.account_lines(topic)))
    status.merge_status(arriving, table, ws.path("account_status"))
    return spark.table(table).select(*status.STATUS_COLUMNS)


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's status over time, one row per action time with the
    time the next action replaced it."""
    return status.status_history(_actions(spark, data_dir))


def account_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's actions grouped into sessions split by more than 30
    minutes of inactivity."""
    return sessions.account_sessions(_actions(spark, data_dir), gap_seconds=1800)


def transfers_after_credential_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers sent within 24 hours after a password reset or address
    change on the sending account."""
    return asof.transfers_after_change(_transfers(spark, data_dir), _actions(spark, data_dir))


def money_flow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped into clusters connected by transfers in either
    direction; each cluster is named by its smallest account."""
    links = _transfers(spark, data_dir).select(F.col("srcacct").alias("a"), F.col("destacct").alias("b"))
    return graphs.connected_components(links).select(
        F.col("vertex").alias("account"), "component")


def busiest_source_account(transfers: DataFrame) -> str | None:
    """The source account with the most rows, ties to the smallest text."""
    top = (transfers.where(F.col("srcacct").isNotNull()).groupBy("srcacct").count()
           .orderBy(F.col("count").desc(), F.col("srcacct").asc()).limit(1).collect())
    return top[0]["srcacct"] if top else None


def transfer_reach_three_hops(spark: SparkSession, data_dir: str,
                              start: str | None = None) -> DataFrame:
    """Accounts that money from ``start`` (by default the busiest source
    account) reaches in at most three transfers, with the fewest needed."""
    transfers = _transfers(spark, data_dir)
    start = start if start is not None else busiest_source_account(transfers)
    links = transfers.select(F.col("srcacct").alias("a"), F.col("destacct").alias("b"))
    if start is None:
        return spark.createDataFrame([], "account string, hops int")
    return graphs.reach_within(links, start, 3)


def approx_distinct_source_accounts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sending accounts per day."""
    return sketches.approx_distinct_per_day(_transfers(spark, data_dir))


def approx_amount_quantiles_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per action."""
    return sketches.approx_quantiles_by_action(_transfers(spark, data_dir))


def heavy_hitter_source_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source accounts sending at least 1% of all transfers."""
    return sketches.heavy_hitters(_transfers(spark, data_dir), "srcacct", 0.01)


def score_unusual_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed transfer scored for how unusual it is for its account."""
    return scoring.score_transfers(_transfers(spark, data_dir))


# --- the same results stated in DuckDB SQL over the stored tables ---------

TRANSFERS_PER_MINUTE_SQL = f"""
WITH {MESSAGE_EVENT_TIME},
m AS (SELECT DISTINCT ON (message_id) * FROM message_times WHERE event_time IS NOT NULL),
l AS (SELECT message_id, event_time, unnest(lines) AS message
      FROM (SELECT message_id, event_time,
                   CASE WHEN regexp_full_match(payload, '\\n+') THEN []::VARCHAR[]
                        ELSE string_split(rtrim(payload, chr(10)), chr(10)) END AS lines
            FROM m)),
{parsed_transfers("l", "p")}
SELECT make_timestamp(minute_no * 60000000) AS window_start,
       make_timestamp((minute_no + 1) * 60000000) AS window_end,
       count(*) AS transfers, sum(amount) AS total_amount
FROM (SELECT *, epoch_us(event_time) // 60000000 AS minute_no FROM p WHERE error IS NULL)
GROUP BY minute_no"""

ACCOUNT_ACTIVITY_SESSIONS_SQL = f"""
WITH a AS (SELECT accountnumber, {field0_time("id")} AS t FROM account_activities),
b AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL
                       OR epoch_us(t) - epoch_us(lag(t) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
      FROM a WHERE t IS NOT NULL
      WINDOW w AS (PARTITION BY accountnumber ORDER BY t)),
c AS (SELECT *, sum(new) OVER (PARTITION BY accountnumber ORDER BY t
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM b)
SELECT accountnumber, min(t) AS session_start, max(t) AS session_end, count(*) AS actions
FROM c GROUP BY accountnumber, s"""

TRANSFERS_AFTER_CREDENTIAL_CHANGE_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, "timestamp", srcacct, destacct, amount,
                  {field0_time('"timestamp"')} AS tt FROM transfer_activities),
c AS (SELECT accountnumber, id, {field0_time("id")} AS ct FROM account_activities
      WHERE {ascii_norm("action")} IN ('PASSWORD_RESET', 'ADDRESS_CHANGE'))
SELECT any_value(t."timestamp") AS "timestamp", any_value(t.srcacct) AS srcacct,
       any_value(t.destacct) AS destacct, any_value(t.amount) AS amount, max(c.id) AS change_id
FROM t JOIN c ON c.accountnumber = t.srcacct AND c.ct <= t.tt
             AND epoch_us(t.tt) - epoch_us(c.ct) <= 86400000000
WHERE t.tt IS NOT NULL AND c.ct IS NOT NULL
GROUP BY t.rid"""

TRANSFER_REACH_THREE_HOPS_SQL = """
WITH e AS (SELECT DISTINCT srcacct AS a, destacct AS b FROM transfer_activities
           WHERE srcacct IS NOT NULL AND destacct IS NOT NULL),
s AS (SELECT srcacct AS start FROM transfer_activities WHERE srcacct IS NOT NULL
      GROUP BY srcacct ORDER BY count(*) DESC, srcacct LIMIT 1),
h1 AS (SELECT DISTINCT e.b AS account, 1 AS hops FROM e JOIN s ON e.a = s.start),
h2 AS (SELECT DISTINCT e.b AS account, 2 AS hops FROM e JOIN h1 ON e.a = h1.account),
h3 AS (SELECT DISTINCT e.b AS account, 3 AS hops FROM e JOIN h2 ON e.a = h2.account)
SELECT account, CAST(min(hops) AS INTEGER) AS hops
FROM (SELECT * FROM h1 UNION ALL SELECT * FROM h2 UNION ALL SELECT * FROM h3)
WHERE account <> (SELECT start FROM s)
GROUP BY account"""

MONEY_FLOW_COMPONENTS_SQL = """
WITH RECURSIVE
e AS (SELECT srcacct AS a, destacct AS b FROM transfer_activities
      WHERE srcacct IS NOT NULL AND destacct IS NOT NULL
      UNION SELECT destacct, srcacct FROM transfer_activities
      WHERE srcacct IS NOT NULL AND destacct IS NOT NULL),
v AS (SELECT srcacct AS account FROM transfer_activities WHERE srcacct IS NOT NULL
      UNION SELECT destacct FROM transfer_activities WHERE destacct IS NOT NULL),
r(account, other) AS (SELECT account, account FROM v
                      UNION SELECT r.account, e.b FROM r JOIN e ON r.other = e.a)
SELECT account, min(other) AS component FROM r GROUP BY account"""

STATUS_HISTORY_SQL = f"""
WITH a AS (SELECT accountnumber, {field0_time("id")} AS t, id, action, actionid, actionby
           FROM account_activities),
v AS (SELECT *, row_number() OVER (PARTITION BY accountnumber, t
                                   ORDER BY id DESC, action DESC, actionid DESC NULLS LAST,
                                            actionby DESC) AS pick
      FROM a WHERE t IS NOT NULL AND accountnumber IS NOT NULL)
SELECT accountnumber, t AS valid_from,
       lead(t) OVER (PARTITION BY accountnumber ORDER BY t) AS valid_to,
       id, action, actionid, actionby
FROM v WHERE pick = 1"""

HEAVY_HITTER_SOURCE_ACCOUNTS_SQL = """
SELECT srcacct, CAST(count(*) AS DOUBLE) AS est_transfers FROM transfer_activities
GROUP BY srcacct HAVING count(*) >= 0.01 * (SELECT count(*) FROM transfer_activities)"""
