"""Jobs that bring both feeds together per account."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.operators import asof, feed_checks, fraud_features, pseudonyms, timeline
from ledgerstream.plans.sql_rules import ascii_norm, field0_time
from ledgerstream.schemas import ACCOUNT_ACTIVITIES, ACCOUNT_ENVELOPES, TRANSFER_ACTIVITIES
from ledgerstream.session import work_folder
from ledgerstream.sources import TableSet

#: Session setting with the secret key of pseudonyms; Spark redacts settings of such names.
PSEUDONYM_KEY = "spark.ledgerstream.pseudonyms.secret"


def _transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableSet(data_dir).read(spark, "transfer_activities", TRANSFER_ACTIVITIES)


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableSet(data_dir).read(spark, "account_activities", ACCOUNT_ACTIVITIES)


def account_ordering_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account actions delivered after a later action on the same account."""
    return feed_checks.account_ordering_gaps(TableSet(data_dir).read(spark, "account_envelopes", ACCOUNT_ENVELOPES))


def account_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds as one dated timeline per account, written as a table by day beside a
    quarantine table of the activities without a valid time."""
    dated, _ = timeline.write_timeline(_transfers(spark, data_dir), _actions(spark, data_dir),
                                       work_folder(spark, "account_timeline"))
    return dated.select(*timeline.TIMELINE_COLUMNS)


def daily_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts, payments and closing balance of each account and day."""
    return timeline.daily_balances(_transfers(spark, data_dir))


def transfers_while_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers sent from accounts that were frozen or closed at that moment."""
    return asof.transfers_while_blocked(_transfers(spark, data_dir), _actions(spark, data_dir))


def transfer_fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transfer with its account's pace over 24 hours, and whether payee and
    network address are new."""
    return fraud_features.transfer_features(_transfers(spark, data_dir), _actions(spark, data_dir))


def pseudonymised_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both typed tables with tokens for accounts, addresses and names.

    The key is read from the session setting ``PSEUDONYM_KEY``; without it the run makes
    up its own.
    """
    setting = spark.conf.get(PSEUDONYM_KEY, None)
    key = setting.encode() if setting else secrets.token_bytes(32)
    moved = _transfers(spark, data_dir).select(
        F.lit("transfer").alias("feed"), F.col("timestamp").alias("time_id"), "action", "amount",
        F.col("srcacct").alias("_account"), F.col("destacct").alias("_counterparty"),
        F.col("ipaddr").alias("_address"), F.col("customername").alias("_holder"))
    done = _actions(spark, data_dir).select(
        F.lit("account").alias("feed"), F.col("id").alias("time_id"), "action", "actionid", "actionby",
        F.col("accountnumber").alias("_account"), F.col("ipaddress").alias("_address"), F.col("name").alias("_holder"))
    return pseudonyms.with_tokens(moved.unionByName(done, allowMissingColumns=True), key, {
        "account_token": ("account", "_account"), "counterparty_token": ("account", "_counterparty"),
        "address_token": ("address", "_address"), "holder_token": ("name", "_holder"),
    }).select("feed", "time_id", "action", "amount", "actionid", "actionby",
              "account_token", "counterparty_token", "address_token", "holder_token")


# --- the same results stated in DuckDB SQL over the stored tables ---------

_DISTINCT_TRANSFERS = f"""
t AS (SELECT *, {field0_time('"timestamp"')} AS tt FROM (SELECT DISTINCT * FROM transfer_activities))"""

ACCOUNT_TIMELINE_SQL = f"""
WITH {_DISTINCT_TRANSFERS},
a AS (SELECT *, {field0_time("id")} AS tt FROM (SELECT DISTINCT * FROM account_activities))
SELECT srcacct AS account, tt AS event_time, 'sent' AS entry, {ascii_norm("action")} AS action,
       destacct AS counterparty, amount, NULL AS actionid, NULL AS actionby, ipaddr AS ipaddress
FROM t WHERE tt IS NOT NULL
UNION ALL SELECT destacct, tt, 'received', {ascii_norm("action")}, srcacct, amount, NULL, NULL, ipaddr
FROM t WHERE tt IS NOT NULL
UNION ALL SELECT accountnumber, tt, 'action', {ascii_norm("action")}, NULL, NULL, actionid,
                 {ascii_norm("actionby")}, ipaddress
FROM a WHERE tt IS NOT NULL"""

DAILY_ACCOUNT_BALANCES_SQL = f"""
WITH {_DISTINCT_TRANSFERS},
e AS (SELECT srcacct AS account, CAST(tt AS DATE) AS day, 0 AS i, amount AS o FROM t WHERE tt IS NOT NULL
      UNION ALL SELECT destacct, CAST(tt AS DATE), amount, 0 FROM t WHERE tt IS NOT NULL)
SELECT account, day, sum(i) AS paid_in, sum(o) AS paid_out,
       sum(sum(i) - sum(o)) OVER (PARTITION BY account ORDER BY day) AS closing_balance
FROM e GROUP BY account, day"""

TRANSFERS_WHILE_BLOCKED_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, *, {field0_time('"timestamp"')} AS tt FROM transfer_activities),
c AS (SELECT accountnumber, {field0_time("id")} AS ct, {ascii_norm("action")} AS kind FROM account_activities),
j AS (SELECT t.*, c.kind, c.ct, row_number() OVER (
             PARTITION BY rid ORDER BY c.ct DESC, list_position(['CLOSE', 'FREEZE', 'UNFREEZE'], c.kind)) AS pick
      FROM t JOIN c ON c.accountnumber = t.srcacct AND c.ct <= t.tt
      WHERE c.kind IN ('CLOSE', 'FREEZE', 'UNFREEZE'))
SELECT "timestamp", srcacct, destacct, amount, kind AS blocked_by, ct AS block_time
FROM j WHERE pick = 1 AND kind <> 'UNFREEZE'"""

TRANSFER_FRAUD_FEATURES_SQL = f"""
WITH {_DISTINCT_TRANSFERS},
u AS (SELECT srcacct AS account, ipaddr AS ip, tt FROM t
      UNION ALL SELECT accountnumber, ipaddress, {field0_time("id")} FROM account_activities),
f AS (SELECT account, ip, min(tt) AS first_used FROM u GROUP BY account, ip)
SELECT "timestamp", srcacct, destacct, amount, count(*) OVER recent AS sent_24h, sum(amount) OVER recent AS amount_24h,
       min(tt) OVER (PARTITION BY srcacct, destacct) = tt AS new_payee,
       CASE WHEN ipaddr <> '' THEN first_used = tt END AS new_address
FROM t LEFT JOIN f ON f.account = srcacct AND f.ip = ipaddr
WHERE tt IS NOT NULL
WINDOW recent AS (PARTITION BY srcacct ORDER BY epoch_us(tt) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)"""
