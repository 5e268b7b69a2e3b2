"""Streams equal batches; merges and sketches keep their guarantees."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerstream.functions import ascii_upper_trim, field0_date, utc_hour
from ledgerstream.operators import feed_checks, messages, records, sketches, status
from ledgerstream.plans import investigations
from ledgerstream.plans.workspace import Workspace
from ledgerstream.schemas import ACCOUNT_ENVELOPES, TRANSFER_ACTIVITIES, TRANSFER_MESSAGES
from ledgerstream.sources import TableSet, topics
from ledgerstream.streaming import windows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _split_into_files(spark, df, folder, key, parts=3):
    """Write ``df`` as ``parts`` files, copies of one key possibly in
    different files, to drive a file stream one file per trigger."""
    bucket = F.abs(F.xxhash64(key, F.monotonically_increasing_id())) % parts
    tagged = df.withColumn("_b", bucket).coalesce(1)
    for b in range(parts):
        tagged.where(F.col("_b") == b).drop("_b").write.parquet(folder, mode="append")


def _run_to_memory(stream_df, name, mode, checkpoint):
    query = (stream_df.writeStream.format("memory").queryName(name).outputMode(mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def test_read_stream_equals_batch(spark, tiny_dir, scratch):
    batch = topics.read_transfer_messages(TableSet(tiny_dir).read(spark, "transfer_messages",
                                                                  TRANSFER_MESSAGES))
    stream = topics.read_transfer_messages(
        TableSet(tiny_dir).stream(spark, "transfer_messages", TRANSFER_MESSAGES))
    _run_to_memory(stream, "read_stream", "append", os.path.join(scratch, "c"))
    got = spark.table("read_stream")
    assert got.count() == batch.count()
    assert _rows(got.select("message_id", "payload")) == _rows(batch.select("message_id", "payload"))


def test_minute_windows_stream_equals_batch(spark, small_dir, scratch):
    topic = TableSet(small_dir).read(spark, "transfer_messages", TRANSFER_MESSAGES)
    folder = os.path.join(scratch, "topic")
    _split_into_files(spark, topic, folder, "message_id")
    stream = spark.readStream.schema(TRANSFER_MESSAGES).option("maxFilesPerTrigger", 1).parquet(folder)
    _run_to_memory(windows.transfers_per_window_stream(stream), "minutes", "complete",
                   os.path.join(scratch, "c"))
    assert _rows(spark.table("minutes")) == _rows(windows.transfers_per_window(topic))


def test_dedupe_stream_equals_batch(spark, small_dir, scratch):
    topic = TableSet(small_dir).read(spark, "transfer_messages", TRANSFER_MESSAGES)
    folder = os.path.join(scratch, "topic")
    _split_into_files(spark, topic, folder, "message_id")
    stream = spark.readStream.schema(TRANSFER_MESSAGES).option("maxFilesPerTrigger", 1).parquet(folder)
    _run_to_memory(feed_checks.dedupe(stream, "message_id"), "deduped", "append",
                   os.path.join(scratch, "c"))
    got = spark.table("deduped")
    assert got.count() == topic.select("message_id").distinct().count()
    assert _rows(got.select("message_id", "payload")) == \
        _rows(feed_checks.dedupe(topic, "message_id").select("message_id", "payload"))


def test_hourly_actions_stream_gives_batch_result(spark, small_dir, scratch):
    topic = TableSet(small_dir).read(spark, "account_envelopes", ACCOUNT_ENVELOPES)
    folder = os.path.join(scratch, "topic")
    _split_into_files(spark, topic, folder, "event_id")
    stream = spark.readStream.schema(ACCOUNT_ENVELOPES).option("maxFilesPerTrigger", 1).parquet(folder)
    _run_to_memory(windows.actions_per_window_stream(stream), "hourly", "complete",
                   os.path.join(scratch, "c"))
    derived = spark.table("hourly").groupBy("window_start").agg(
        F.sum("actions").alias("actions"), F.count(F.lit(1)).alias("accounts"))
    assert _rows(derived) == _rows(windows.actions_per_window(topic))


def test_hourly_actions_job_gives_batch_result(spark, odd_dir):
    topic = TableSet(odd_dir).read(spark, "account_envelopes", ACCOUNT_ENVELOPES)
    assert _rows(investigations.account_actions_per_hour(spark, odd_dir)) == _rows(windows.actions_per_window(topic))


def test_status_merge_is_order_free_and_idempotent(spark, small_dir):
    actions = TableSet(small_dir).read(spark, "account_activities")
    arriving = records.account_rows(records.parse_account_activity(messages.account_lines(
        TableSet(small_dir).read(spark, "account_envelopes", ACCOUNT_ENVELOPES))))
    ws = Workspace.create(spark, "status")
    a, b = ws.table("a"), ws.table("b")
    status.merge_status(actions, a, ws.path("a"))
    status.merge_status(arriving, a, ws.path("a"))
    status.merge_status(arriving.where(F.col("actionid") % 2 == 0), b, ws.path("b"))
    status.merge_status(actions, b, ws.path("b"))
    status.merge_status(arriving, b, ws.path("b"))
    first = _rows(spark.table(a))
    assert first == _rows(spark.table(b))
    status.merge_status(arriving, a, ws.path("a"))
    assert _rows(spark.table(a)) == first
    exact = actions.select("accountnumber", "id").unionByName(arriving.select("accountnumber", "id")) \
        .groupBy("accountnumber").agg(F.max("id").alias("last_id"))
    assert _rows(spark.table(a).select("accountnumber", "last_id")) == _rows(exact)


def test_heavy_hitter_stream_summary_bound(spark, small_dir, scratch):
    transfers = TableSet(small_dir).read(spark, "transfer_activities", TRANSFER_ACTIVITIES)
    folder = os.path.join(scratch, "transfers")
    _split_into_files(spark, transfers, folder, "srcacct")
    ws = Workspace.create(spark, "hh")
    stream = spark.readStream.schema(TRANSFER_ACTIVITIES).option("maxFilesPerTrigger", 1).parquet(folder)
    sketches.start_heavy_hitter_summary(stream, ws.table("summary"), ws.path("summary"),
                                        os.path.join(scratch, "c"), error=0.0025,
                                        available_now=True).awaitTermination()
    summary = spark.table(ws.table("summary"))
    assert summary.where(F.col("srcacct").isNotNull()).count() <= sketches.summary_size(0.0025)
    reported = {r["srcacct"]: r["est_transfers"] for r in
                sketches.heavy_hitters_from_summary(summary, 0.01, 0.0025).collect()}
    n = transfers.count()
    exact = {r["srcacct"]: r["count"] for r in transfers.groupBy("srcacct").count().collect()}
    for account, c in exact.items():
        if c >= 0.01 * n:
            assert account in reported
        if c < 0.005 * n:
            assert account not in reported
    for account, est in reported.items():
        assert abs(est - exact[account]) <= 0.005 * n


def test_batch_heavy_hitters_are_exact(spark, small_dir):
    transfers = TableSet(small_dir).read(spark, "transfer_activities", TRANSFER_ACTIVITIES)
    n = transfers.count()
    got = {r["srcacct"]: r["est_transfers"] for r in sketches.heavy_hitters(transfers).collect()}
    exact = {r["srcacct"]: r["count"] for r in transfers.groupBy("srcacct").count().collect()
             if r["count"] >= 0.01 * n}
    assert got == {k: float(v) for k, v in exact.items()}


def test_approx_distinct_within_five_percent(spark, small_dir):
    got = {r["day"]: r["est_accounts"] for r in
           investigations.approx_distinct_source_accounts_daily(spark, small_dir).collect()}
    transfers = TableSet(small_dir).read(spark, "transfer_activities", TRANSFER_ACTIVITIES)
    exact = {r["day"]: r["n"] for r in transfers.withColumn("day", field0_date(F.col("timestamp")))
             .where("day IS NOT NULL").groupBy("day").agg(F.count_distinct("srcacct").alias("n")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_quantiles_within_bounds(spark, small_dir):
    transfers = TableSet(small_dir).read(spark, "transfer_activities", TRANSFER_ACTIVITIES)
    got = {r["action"]: r for r in investigations.approx_amount_quantiles_by_action(spark, small_dir).collect()}
    pdf = transfers.select(ascii_upper_trim(F.col("action")).alias("action"),
                           F.col("amount").cast("double").alias("amount")).toPandas()
    for action, group in pdf.groupby("action"):
        values = sorted(group["amount"])
        n = len(values)
        assert got[action]["transfers"] == n

        def exact(q):
            q = min(max(q, 0.0), 1.0)
            for i, v in enumerate(values):
                if i + 1 >= q * n:
                    return v
            return values[-1]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            est = got[action][col]
            low, high = exact(q - 0.01), exact(q + 0.01)
            assert low <= est <= high or abs(est - exact(q)) <= 0.05 * abs(exact(q))


def test_sessions_stream_equals_batch(spark, small_dir, scratch):
    from ledgerstream.operators import sessions
    from ledgerstream.schemas import ACCOUNT_ACTIVITIES
    actions = TableSet(small_dir).read(spark, "account_activities", ACCOUNT_ACTIVITIES)
    folder = os.path.join(scratch, "actions")
    _split_into_files(spark, actions, folder, "accountnumber")
    stream = spark.readStream.schema(ACCOUNT_ACTIVITIES).option("maxFilesPerTrigger", 1).parquet(folder)
    _run_to_memory(sessions.account_sessions_stream(stream), "sessions", "complete",
                   os.path.join(scratch, "c"))
    assert _rows(spark.table("sessions")) == _rows(sessions.account_sessions(actions))


def test_status_merge_stream_equals_batch(spark, small_dir, scratch):
    from ledgerstream.schemas import ACCOUNT_ACTIVITIES
    actions = TableSet(small_dir).read(spark, "account_activities", ACCOUNT_ACTIVITIES)
    folder = os.path.join(scratch, "actions")
    _split_into_files(spark, actions, folder, "accountnumber")
    ws = Workspace.create(spark, "status_stream")
    stream = spark.readStream.schema(ACCOUNT_ACTIVITIES).option("maxFilesPerTrigger", 1).parquet(folder)
    status.start_status_merge(stream, ws.table("s"), ws.path("s"), os.path.join(scratch, "c"),
                              available_now=True).awaitTermination()
    assert _rows(spark.table(ws.table("s"))) == _rows(status.latest_per_account(actions))


def test_minute_windows_kept_in_a_table(spark, small_dir, scratch):
    from ledgerstream.operators.upserts import start_keyed_table
    topic = TableSet(small_dir).read(spark, "transfer_messages", TRANSFER_MESSAGES)
    folder = os.path.join(scratch, "topic")
    _split_into_files(spark, topic, folder, "message_id")
    stream = spark.readStream.schema(TRANSFER_MESSAGES).option("maxFilesPerTrigger", 1).parquet(folder)
    ws = Workspace.create(spark, "windows")
    start_keyed_table(windows.transfers_per_window_stream(stream), ws.table("minutes"),
                      ["window_start"], ws.path("minutes"), os.path.join(scratch, "c"),
                      available_now=True).awaitTermination()
    assert _rows(spark.table(ws.table("minutes"))) == _rows(windows.transfers_per_window(topic))


def test_broker_records_map_to_topic_frames(spark):
    import datetime as dt
    # made-up broker records for the test: two deliveries of one record, one bad value
    rows = [
        (b"GB00", b"t,i,a,s,d,1.5,n\nt,i,a", "transfers", 0, 7, dt.datetime(2026, 1, 1),
         [("timestamp", b"1000"), ("origin", b"gw")]),
        (b"GB00", b"t,i,a,s,d,1.5,n\nt,i,a", "transfers", 0, 7, dt.datetime(2026, 1, 1),
         [("timestamp", b"1000"), ("origin", b"gw")]),
        (None, b"\xff", "transfers", 1, 3, dt.datetime(2026, 1, 2), None),
    ]
    schema = ("key binary, value binary, topic string, partition int, offset long, "
              "timestamp timestamp, headers array<struct<key:string,value:binary>>")
    records_df = spark.createDataFrame(rows, schema)
    msgs = topics.messages_from_broker(records_df)
    assert msgs.schema.simpleString() == TRANSFER_MESSAGES.simpleString()
    got = {r["message_id"]: r for r in msgs.collect()}
    assert set(got) == {"transfers-0-7", "transfers-1-3"}
    assert got["transfers-1-3"]["payload"] == "�" and got["transfers-1-3"]["attributes"] == []
    timed = messages.with_event_time(msgs).where("message_id = 'transfers-0-7'").first()
    assert timed["event_time"] == dt.datetime(1970, 1, 1, 0, 0, 1)
    lines = messages.transfer_lines(msgs)
    assert lines.count() == 5
    env = topics.envelopes_from_broker(records_df)
    assert env.schema.simpleString() == ACCOUNT_ENVELOPES.simpleString()


def test_lag_by_origin_counts_and_bounds(spark, small_dir):
    from ledgerstream.plans import analyses
    got = analyses.ingest_lag_by_origin(spark, small_dir)
    topic = TableSet(small_dir).read(spark, "transfer_messages", TRANSFER_MESSAGES)
    timed = messages.with_event_time(topic).dropDuplicates(["message_id"]).select(
        F.try_element_at(topics.attributes_map(F.col("attributes")), F.lit("origin")).alias("origin"),
        utc_hour(F.col("publish_time")).alias("hour"),
        ((F.unix_micros("publish_time") - F.unix_micros("event_time")) / 1e6).alias("lag")).toPandas()
    rows = {(r["origin"], r["hour"]): r for r in got.collect()}
    assert sum(r["messages"] for r in rows.values()) == topic.select("message_id").distinct().count()
    for (origin, hour), group in timed.groupby(["origin", "hour"], dropna=False):
        row = rows[(None if origin != origin else origin, hour.to_pydatetime())]
        lags = sorted(group["lag"].dropna())
        assert row["messages"] == len(group) and row["timed"] == len(lags)
        if lags:
            assert abs(row["max_lag_seconds"] - lags[-1]) < 1e-6
            assert lags[0] <= row["lag_p50_seconds"] <= lags[-1]


def test_dedupe_stream_drops_copies_after_restart(spark, tiny_dir, scratch):
    topic = TableSet(tiny_dir).read(spark, "transfer_messages", TRANSFER_MESSAGES)
    folder = os.path.join(scratch, "topic")
    topic.coalesce(1).write.parquet(folder, mode="append")
    checkpoint = os.path.join(scratch, "c")
    out = os.path.join(scratch, "out")

    def run():
        stream = spark.readStream.schema(TRANSFER_MESSAGES).parquet(folder)
        (feed_checks.dedupe(stream, "message_id").writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())

    run()
    # every message delivered again after the restart, plus one new message
    again = topic.unionByName(topic.limit(1).withColumn("message_id", F.lit("new-id")))
    again.coalesce(1).write.parquet(folder, mode="append")
    run()
    result = spark.read.schema(TRANSFER_MESSAGES).parquet(out)
    assert result.count() == topic.select("message_id").distinct().count() + 1
    assert result.groupBy("message_id").count().where("count > 1").count() == 0


def test_account_rejects_by_origin_adds_up(spark, small_dir):
    from ledgerstream.plans import analyses, feed_lines
    got = analyses.account_rejects_by_origin(spark, small_dir)
    totals = got.agg(*[F.sum(c).alias(c) for c in
                       ["envelopes", "bad_json", "missing_data", "bad_base64", "lines",
                        "too_few_fields", "bad_action_id"]]).first()
    envelopes = TableSet(small_dir).read(spark, "account_envelopes", ACCOUNT_ENVELOPES)
    rejects = {r["reason"]: r["count"] for r in
               feed_lines.account_rejects(spark, small_dir).groupBy("reason").count().collect()}
    assert totals["envelopes"] == envelopes.count()
    for reason in ("bad_json", "missing_data", "bad_base64", "too_few_fields", "bad_action_id"):
        assert totals[reason] == rejects.get(reason, 0)
    assert totals["lines"] == feed_lines.explode_account_lines(spark, small_dir).count()
    assert got.where(F.col("origin").isNotNull()).count() > 0
