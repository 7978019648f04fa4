"""Trade jobs: decode the stand-in trades topic table and summarise bought and sold amounts.

``trade_messages`` is a table standing in for a topic: ``key``, JSON ``value`` and the
``load_id`` of the insert that added the row.  A trade counts as bought when ``Type`` is
exactly ``BUY`` and as sold when exactly ``SELL``; other types add 0 to both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.codec import decode_json, exact_parts, exact_sum, is_json_object, joined_parts, parse_strict_timestamp
from ledgerflow.operators.projection import split_measure
from ledgerflow.operators.windows import running_sum, sessions
from ledgerflow.operators.watermark import with_watermark_in_force
from ledgerflow.plans.streams import SummaryTable
from ledgerflow.schemas import STAND_IN_TOPIC_SCHEMA, TRADE_FIELDS
from ledgerflow.session import run_dir, table_path, use_utc
from ledgerflow.sources.tables import read_table_stream
from ledgerflow.streaming.late_windows import LateWindows, arrive_in_order
from ledgerflow.streaming.sinks import BucketedUpsert
from ledgerflow.streaming.storage import delete_owned

WINDOW = "15 minutes"
WATERMARK_DELAY = "30 minutes"
SIDES = {"Buy": "BUY", "Sell": "SELL"}
MESSAGE_SCHEMA = STAND_IN_TOPIC_SCHEMA + ", load_id bigint"
BROKER_SESSION_GAP_SECONDS = 10 * 60


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, "trade_messages"))


def decode_trades(messages: DataFrame) -> DataFrame:
    """Typed trade rows; other columns of ``messages`` (such as ``key``, ``load_id``) are kept."""
    rest = [c for c in messages.columns if c != "value"]
    decoded = decode_json(messages, "value", TRADE_FIELDS, "_v").select(
        *rest,
        parse_strict_timestamp(F.col("_v.CreatedTime")).alias("CreatedTime"),
        F.col("_v.Type").alias("Type"),
        F.col("_v.Amount").alias("Amount"),
        F.col("_v.BrokerCode").alias("BrokerCode"),
    )
    return decoded.select("*", *split_measure("Type", "Amount", SIDES))


def window_totals(trades: DataFrame, keys: list[str] | None = None, size: str = WINDOW, extra: list[Column] | None = None) -> DataFrame:
    """Bought and sold totals per tumbling event-time window (and optional keys); untimed
    rows are left out.  Totals are null only when every row of the side had a null amount."""
    keys = keys or []
    timed = trades.where(F.col("CreatedTime").isNotNull())
    out = timed.groupBy(F.window("CreatedTime", size).alias("w"), *keys).agg(
        exact_sum("Buy").alias("TotalBuy"), exact_sum("Sell").alias("TotalSell"), *(extra or [])
    )
    return out.select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), *keys, "TotalBuy", "TotalSell",
                      *[c for c in out.columns if c not in ("w", "TotalBuy", "TotalSell", *keys)])


def trade_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_trades(_messages(spark, tables_dir)).select(
        "CreatedTime", "Type", "Amount", "BrokerCode", "Buy", "Sell"
    )


def summarize_topic_table_stream(spark: SparkSession, topic_table: str, folder: str, name: str) -> DataFrame:
    """Stream a trades topic table into a 15-minute summary table replaced whole each
    micro-batch; the table and checkpoint are reset first.  Returns the final snapshot."""
    summary = SummaryTable(spark, folder, name)
    summary.reset()
    stream = read_table_stream(spark, topic_table, MESSAGE_SCHEMA if "trade_messages" in topic_table else STAND_IN_TOPIC_SCHEMA)
    summary.run(window_totals(decode_trades(stream)))
    return summary.read()


def trade_window_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total bought and sold per 15-minute window, from the trades table read as a stream."""
    use_utc(spark)
    return summarize_topic_table_stream(
        spark, table_path(tables_dir, "trade_messages"), run_dir(spark, "trade-summary"), "trade-summary"
    )


def create_topic_table(spark: SparkSession, folder: str) -> None:
    """Create an empty stand-in topic table ``(key string, value string)`` if absent."""
    try:
        spark.read.parquet(folder).schema
    except Exception:  # absent
        spark.createDataFrame([], STAND_IN_TOPIC_SCHEMA).write.mode("append").parquet(folder)


def insert_loads(messages: DataFrame, folder: str, loads: list[int]) -> None:
    """Insert each load into the topic table, one insert per load, in the given order.

    The messages are first laid out by load (one shuffle), so each insert reads only its
    own load's files through partition pruning and writes them as one file.
    """
    spark = messages.sparkSession
    staged = folder.rstrip("/") + "_by_load"
    messages.select("key", "value", "load_id").repartition("load_id").write.mode("overwrite").partitionBy(
        "load_id"
    ).parquet(staged)
    by_load = spark.read.schema("key string, value string, load_id bigint").parquet(staged)
    for load in loads:
        by_load.where(F.col("load_id") == load).select("key", "value").coalesce(1).write.mode("append").parquet(folder)
    delete_owned(spark, staged)


def load_ids(messages: DataFrame) -> list[int]:
    """The distinct load ids, ascending (one small number per insert)."""
    return [r[0] for r in messages.select("load_id").distinct().orderBy("load_id").collect()]


def trade_topic_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert the trade messages into a stand-in topic table, one insert per load in order,
    while a stream started beforehand copies what it sees; every row is seen exactly once."""
    messages = _messages(spark, tables_dir)
    run = run_dir(spark, "trade-topic-load")
    topic, seen = run + "/topic", run + "/seen"
    create_topic_table(spark, topic)
    watcher = (
        read_table_stream(spark, topic, STAND_IN_TOPIC_SCHEMA)
        .writeStream.format("parquet")
        .queryName("trade-topic-watch-" + run.rsplit("-", 1)[-1])
        .option("checkpointLocation", run + "/watch-checkpoint")
        .trigger(processingTime="2 seconds")
        .start(seen)
    )
    try:
        insert_loads(messages, topic, load_ids(messages))
        watcher.processAllAvailable()
    finally:
        watcher.stop()
    inserted = spark.read.schema(STAND_IN_TOPIC_SCHEMA).parquet(topic)
    watched = spark.read.schema(STAND_IN_TOPIC_SCHEMA).parquet(seen)
    if inserted.count() != watched.count():
        raise RuntimeError("the running stream did not see every inserted row exactly once")
    return inserted


def trade_summary_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the window summary after part of the loads and resume it from its checkpoint
    once the rest have been inserted; the result equals one uninterrupted run."""
    messages = _messages(spark, tables_dir)
    run = run_dir(spark, "trade-summary-resume")
    topic = run + "/topic"
    create_topic_table(spark, topic)
    cut = messages.agg(F.percentile_approx("load_id", 0.5)).first()[0]
    summary = SummaryTable(spark, run, "trade-summary-resume")
    summary.reset()

    def run_once() -> None:
        stream = read_table_stream(spark, topic, STAND_IN_TOPIC_SCHEMA)
        summary.run(window_totals(decode_trades(stream)))

    ordered = messages.orderBy("load_id")
    ordered.where(F.col("load_id") <= cut).select("key", "value").write.mode("append").parquet(topic)
    run_once()
    ordered.where(F.col("load_id") > cut).select("key", "value").write.mode("append").parquet(topic)
    run_once()
    return summary.read()


TOTALS_SCHEMA = "start timestamp_ntz, end timestamp_ntz, TotalBuy double, TotalSell double"
#: Loads in one micro-batch of the watermarked summary: eight days of arrival.
LOADS_AT_ONCE = 200


def watermarked_totals(folder: str) -> LateWindows:
    """Bought and sold totals that leave out trades behind the watermark in force for their load.

    Batches store sums in parts that stay exact, however many batches a window is spread over.
    """
    add, total = [], []
    for side in SIDES:
        parts = {f"{side}_{name}": part for name, part in exact_parts(side).items()}
        add += [F.sum(part).alias(name) for name, part in parts.items()]
        total.append(joined_parts(*(F.sum(name) for name in parts)).alias(f"Total{side}"))
    return LateWindows(folder, decode_trades, "CreatedTime", WATERMARK_DELAY, (WINDOW,), add, total)


def trade_window_late_update(spark: SparkSession, tables_dir: str, loads_at_once: int = LOADS_AT_ONCE) -> DataFrame:
    """Window totals without late trades, kept by a stream that upserts the windows each micro-batch changes."""
    messages, folder = _messages(spark, tables_dir), run_dir(spark, "trade-late-update")
    table = BucketedUpsert(f"{folder}/summary", "start", TOTALS_SCHEMA, 4)
    table.create_if_absent(spark)
    topic, windows = f"{folder}/topic", watermarked_totals(folder)

    def catch_up() -> None:
        windows.update(read_table_stream(spark, topic, MESSAGE_SCHEMA), table, folder.rsplit("/", 1)[1])

    arrive_in_order(messages, topic, loads_at_once, catch_up)
    return table.read(spark).select("start", "end", "TotalBuy", "TotalSell")


def trade_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade rows that arrive behind a 30-minute watermark, written to a side table.

    The watermark in force for a load is the largest event time of the earlier loads minus
    30 minutes; a timed row earlier than it would be late to a watermarked stream, and
    windows it belongs to may already be closed.  ``behind_seconds`` is how far behind.
    """
    timed = decode_trades(_messages(spark, tables_dir)).where(F.col("CreatedTime").isNotNull())
    marked = with_watermark_in_force(timed, "load_id", "CreatedTime", WATERMARK_DELAY)
    behind = F.floor(
        (F.unix_micros(F.col("watermark").cast("timestamp")) - F.unix_micros(F.col("CreatedTime").cast("timestamp")))
        / 1_000_000
    ).cast("bigint")
    late = marked.where(F.col("CreatedTime") < F.col("watermark")).select(
        "key", "CreatedTime", "Type", "Amount", "BrokerCode", "load_id", "watermark", behind.alias("behind_seconds")
    )
    folder = run_dir(spark, "trade-late-rows") + "/late"
    late.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def windowed_stream(stream: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """The streaming form: watermark on event time, 15-minute totals (for update or append
    output modes, which drop rows behind the watermark)."""
    trades = decode_trades(stream).where(F.col("CreatedTime").isNotNull())
    trades = trades.withColumn("CreatedTime", F.col("CreatedTime").cast("timestamp")).withWatermark("CreatedTime", delay)
    return trades.groupBy(F.window("CreatedTime", WINDOW).alias("w")).agg(
        exact_sum("Buy").alias("TotalBuy"), exact_sum("Sell").alias("TotalSell")
    ).select(F.col("w.start").cast("timestamp_ntz").alias("start"), F.col("w.end").cast("timestamp_ntz").alias("end"),
             "TotalBuy", "TotalSell")


def trade_summary_by_broker(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = decode_trades(_messages(spark, tables_dir))
    return window_totals(trades, ["BrokerCode"], extra=[F.count(F.lit(1)).alias("trades")])


def broker_window_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each broker's bought and sold totals per 15-minute window and its share of the
    window's totals (null when the window's total is null or 0).  Rows without a broker
    count toward the window totals but get no row of their own."""
    trades = decode_trades(_messages(spark, tables_dir))
    per_broker = window_totals(trades, ["BrokerCode"]).where(F.col("BrokerCode").isNotNull())
    per_window = window_totals(trades).select(
        "start", F.col("TotalBuy").alias("_wbuy"), F.col("TotalSell").alias("_wsell")
    )
    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) != 0, F.col(part) / F.col(whole))

    return per_broker.join(per_window, "start").select(
        "start", "end", "BrokerCode", "TotalBuy", "TotalSell",
        share("TotalBuy", "_wbuy").alias("buy_share"), share("TotalSell", "_wsell").alias("sell_share"),
    )


def trade_daily_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = decode_trades(_messages(spark, tables_dir)).where(F.col("CreatedTime").isNotNull())
    daily = trades.groupBy(F.to_date("CreatedTime").alias("day")).agg(
        exact_sum("Buy").alias("TotalBuy"), exact_sum("Sell").alias("TotalSell")
    )
    net = F.coalesce("TotalBuy", F.lit(0.0)) - F.coalesce("TotalSell", F.lit(0.0))
    return daily.select("day", "TotalBuy", "TotalSell", net.alias("Net"))


def trade_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = decode_trades(_messages(spark, tables_dir)).where(F.col("CreatedTime").isNotNull())
    t = F.col("Type")
    return trades.groupBy(F.window("CreatedTime", WINDOW).alias("w")).agg(
        F.count(F.when(t == "BUY", 1)).alias("buys"),
        F.count(F.when(t == "SELL", 1)).alias("sells"),
        F.count(F.when(~t.isin("BUY", "SELL") | t.isNull(), 1)).alias("others"),
    ).select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "buys", "sells", "others")


def trade_type_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = decode_trades(_messages(spark, tables_dir))
    return trades.groupBy("Type").agg(
        F.count(F.lit(1)).alias("rows"), exact_sum("Amount").alias("amount")
    ).select("Type", "rows", "amount", F.coalesce(F.col("Type").isin(*SIDES.values()), F.lit(False)).alias("counted"))


def trade_dedup_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window totals counting each distinct (key, value) message once."""
    messages = _messages(spark, tables_dir).select("key", "value").dropDuplicates(["key", "value"])
    return window_totals(decode_trades(messages))


def _daily_broker_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = decode_trades(_messages(spark, tables_dir)).where(
        F.col("CreatedTime").isNotNull() & F.col("BrokerCode").isNotNull()
    )
    vol = F.coalesce(F.col("Buy"), F.lit(0.0)) + F.coalesce(F.col("Sell"), F.lit(0.0))
    return trades.groupBy(F.to_date("CreatedTime").alias("day"), "BrokerCode").agg(exact_sum(vol).alias("volume"))


def trade_broker_top_daily(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    daily = _daily_broker_volume(spark, tables_dir)
    w = Window.partitionBy("day").orderBy(F.col("volume").desc(), F.col("BrokerCode").asc())
    return daily.select("day", F.row_number().over(w).cast("int").alias("rank"), "BrokerCode", "volume").where(
        F.col("rank") <= n
    )


def trade_running_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net bought minus sold per window and the cumulative position in window order.

    The cumulative sum runs over the window summary (one row per 15 minutes of trading),
    in range chunks of window starts with the sums of earlier chunks carried forward, so
    no single task sorts the whole history."""
    windows = window_totals(decode_trades(_messages(spark, tables_dir)))
    net = F.coalesce("TotalBuy", F.lit(0.0)) - F.coalesce("TotalSell", F.lit(0.0))
    nets = windows.select("start", net.alias("net"), F.lit(0).alias("_all"))
    return running_sum(nets, "_all", ["start"], "net", "position").select("start", "net", "position")


def trade_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = decode_trades(_messages(spark, tables_dir)).where(
        F.col("CreatedTime").isNotNull() & F.col("Amount").isNotNull()
    )
    q = F.percentile_approx("Amount", [0.5, 0.9, 0.99], 10000)
    return trades.groupBy(F.to_date("CreatedTime").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"), q.alias("q")
    ).select("day", "trades", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def trade_broker_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = BROKER_SESSION_GAP_SECONDS) -> DataFrame:
    """Bursts of trading per broker: trades less than the gap apart share a session."""
    trades = decode_trades(_messages(spark, tables_dir)).where(
        F.col("CreatedTime").isNotNull() & F.col("BrokerCode").isNotNull()
    )
    vol = F.coalesce(F.col("Buy"), F.lit(0.0)) + F.coalesce(F.col("Sell"), F.lit(0.0))
    return sessions(
        trades.withColumn("vol", vol), "BrokerCode", "CreatedTime", gap_seconds,
        [F.count(F.lit(1)).alias("trades"), exact_sum("vol").alias("volume")],
    )


def trade_reason(value: Column, v: Column) -> Column:
    """The first rule a raw trade message (``value`` text, ``v`` its decoded fields) breaks,
    or null when it can be summarised."""
    return (
        F.when(~is_json_object(value), "unreadable")
        .when(parse_strict_timestamp(v["CreatedTime"]).isNull(), "bad_time")
        .when(~F.coalesce(v["Type"].isin(*SIDES.values()), F.lit(False)), "bad_type")
        .when(v["Amount"].isNull(), "bad_amount")
    )


def trade_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write failing trade messages with their reason to a quarantine table and the others,
    unchanged, to a clean table, in one pass; return the quarantine rows."""
    messages = _messages(spark, tables_dir)
    decoded = decode_json(messages, "value", TRADE_FIELDS, "_v")
    checked = decoded.withColumn("reason", trade_reason(F.col("value"), F.col("_v"))).drop("_v").withColumn(
        "passed", F.col("reason").isNull()
    )
    folder = run_dir(spark, "trade-quarantine") + "/checked"
    checked.write.mode("overwrite").partitionBy("passed").parquet(folder)
    return spark.read.parquet(folder).where(~F.col("passed")).select("key", "load_id", "reason")


def summarize_messages_via_topic_table(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Write ``(key, value)`` trade messages to a stand-in topic table and summarise the
    table read as a stream."""
    use_utc(spark)
    run = run_dir(spark, "trade-topic-summary")
    create_topic_table(spark, run + "/topic")
    messages.select("key", "value").write.mode("append").parquet(run + "/topic")
    return summarize_topic_table_stream(spark, run + "/topic", run, "trade-topic-summary")
