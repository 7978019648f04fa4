"""Jobs over the invoices topic, read whole and bounded (a snapshot of the topic).

The topic is ``invoice_records``: archived connector records.  ``decoded_invoices`` is the
shared first stage: records of topic ``invoices``, each ``(partition, offset)`` once, with the
key as UTF-8 text and the body decoded strictly into the five invoice fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.codec import (
    bytes_to_text,
    exact_sum,
    decode_json,
    is_json_object,
    parse_strict_date,
    utc_date,
    utc_wall_clock,
)
from ledgerflow.operators.aggregates import keyed_total, median_and_spread, quantile_grid, robust_score
from ledgerflow.operators.ranking import dense_rank_desc
from ledgerflow.operators.windows import running_sum, sessions
from ledgerflow.schemas import INVOICE_FIELDS
from ledgerflow.session import run_dir, table_path, use_utc
from ledgerflow.sources.topics import decode_envelope, read_archive

INVOICES_TOPIC = "invoices"
SESSION_GAP_SECONDS = 30 * 60
LATE_BOOKING_DAYS = 30


def topic_records(spark: SparkSession, tables_dir: str, topic: str = INVOICES_TOPIC) -> DataFrame:
    """Records as archived, some of them several times."""
    use_utc(spark)
    return read_archive(spark, table_path(tables_dir, "invoice_records"), topic)


def decoded_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records: ``key, value, topic, timestamp, partition, offset``."""
    return decode_envelope(topic_records(spark, tables_dir)).distinct()


def _flat(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Record and invoice columns, with ``partition`` and ``offset``.  Archive copies are removed
    from these few columns, so that no message body is shuffled."""
    d = decode_envelope(topic_records(spark, tables_dir))
    return d.select(
        "partition", "offset", *[F.col(c if c in d.columns else f"value.{c}").alias(c) for c in columns]
    ).distinct()


def decoded_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``customer_id``, ``timestamp`` and ``amount`` of every record."""
    return _flat(spark, tables_dir, "customer_id", "timestamp", "amount")


def invoice_topic_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded read of the whole invoices topic, decoded."""
    return decoded_invoices(spark, tables_dir).select("key", "value", "topic", "timestamp")


def customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time total per exact customer id (null ids one group); republished messages count."""
    return keyed_total(_flat(spark, tables_dir, "customer_id", "amount"), ["customer_id"], "amount")


def customer_invoice_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _flat(spark, tables_dir, "customer_id", "amount")
    total = exact_sum("amount")
    return f.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("amount").alias("amounts"),
        total.alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        (total / F.count("amount")).alias("avg_amount"),
    )


def customer_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _flat(spark, tables_dir, "customer_id", "timestamp", "amount").withColumn("month", F.trunc(utc_date("timestamp"), "month"))
    return f.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("records"), exact_sum("amount").alias("total_amount")
    )


def _totals_by_date(f: DataFrame, text_col: str, out: str) -> DataFrame:
    return (
        f.withColumn(out, parse_strict_date(F.col(text_col)))
        .groupBy(out)
        .agg(F.count(F.lit(1)).alias("invoices"), exact_sum("amount").alias("total_amount"))
    )


def invoice_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice count and amount per invoice date; unreadable dates form one null row."""
    f = _flat(spark, tables_dir, "invoice_date", "amount").withColumn("_d", F.col("invoice_date"))
    return _totals_by_date(f.drop("invoice_date"), "_d", "invoice_date")


def invoice_due_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice count and amount falling due per due date; unreadable dates form one null row."""
    f = _flat(spark, tables_dir, "due_date", "amount").withColumn("_d", F.col("due_date"))
    return _totals_by_date(f.drop("due_date"), "_d", "due_date")


def invoice_hourly_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _flat(spark, tables_dir, "timestamp", "amount")
    return f.groupBy(F.window(utc_wall_clock("timestamp"), "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records"), exact_sum("amount").alias("total_amount")
    ).select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "records", "total_amount")


def customer_first_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _flat(spark, tables_dir, "customer_id", "invoice_id", "timestamp").where(F.col("customer_id").isNotNull())
    return f.groupBy("customer_id").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("invoice_id").alias("invoices"),
    )


def heavy_hitter_customers(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Customers with at least ``min_share`` of all records (the topic's hot keys)."""
    counts = _flat(spark, tables_dir, "customer_id").groupBy("customer_id").agg(F.count(F.lit(1)).alias("records"))
    total = counts.agg(F.sum("records")).scalar()
    return counts.where(
        F.col("customer_id").isNotNull() & (F.col("records") >= F.lit(min_share) * total)
    ).select("customer_id", "records", (F.col("records") / total).alias("share"))


def distinct_customers_daily_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Records and approximate distinct customers per UTC day (HyperLogLog++)."""
    f = _flat(spark, tables_dir, "customer_id", "timestamp").where(F.col("customer_id").isNotNull())
    return f.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
    )


def _ranked_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _flat(spark, tables_dir, "customer_id", "amount")
    exact = F.try_sum(F.col("amount").try_cast("decimal(38,18)"))
    return (
        f.groupBy("customer_id")
        .agg(exact_sum("amount").alias("total_amount"), exact.alias("_exact"))
        .where(F.col("customer_id").isNotNull() & F.col("total_amount").isNotNull())
        .withColumn("_order", F.coalesce(F.col("_exact").cast("double"), F.col("total_amount")))
    )


def top_customers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` largest totals; equal totals ordered by customer id.  Spark keeps a top-n per
    partition and merges them, so no task sorts every customer."""
    top = _ranked_totals(spark, tables_dir).orderBy(
        F.col("total_amount").desc(), F.col("_exact").desc(), F.col("customer_id").asc()
    ).limit(n)
    w = Window.orderBy(F.col("total_amount").desc(), F.col("_exact").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "total_amount")


def customer_total_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of every customer by exact total, largest first, and its share of the sum."""
    totals = _ranked_totals(spark, tables_dir).withColumn("_key", F.struct("total_amount", "_exact"))
    ranked = dense_rank_desc(totals, "_key")
    grand = totals.agg(exact_sum("total_amount")).scalar()
    return ranked.select("customer_id", "total_amount", "rank", F.try_divide("total_amount", F.lit(grand)).alias("share"))


def customer_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total per customer after each record, in (timestamp, partition, offset) order."""
    f = _flat(spark, tables_dir, "customer_id", "timestamp", "amount").where(F.col("customer_id").isNotNull())
    running = running_sum(f, "customer_id", ["timestamp", "partition", "offset"], "amount", "running_total")
    return running.select("customer_id", "partition", "offset", "timestamp", "amount", "running_total")


def customer_activity_sessions(
    spark: SparkSession, tables_dir: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Activity sessions per customer: records less than the gap apart share a session."""
    f = _flat(spark, tables_dir, "customer_id", "timestamp", "amount").where(F.col("customer_id").isNotNull()).withColumn("ts", utc_wall_clock("timestamp"))
    return sessions(
        f, "customer_id", "ts", gap_seconds,
        [F.count(F.lit(1)).alias("records"), exact_sum("amount").alias("total_amount")],
    )


def invoice_dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per invoice id: latest timestamp, then partition, then offset."""
    f = _flat(spark, tables_dir, "invoice_id", "customer_id", "amount", "invoice_date", "due_date", "timestamp").where(F.col("invoice_id").isNotNull())
    latest = F.max(
        F.struct("timestamp", "partition", "offset", "customer_id", "amount", "invoice_date", "due_date")
    )
    return f.groupBy("invoice_id").agg(latest.alias("k"), F.count(F.lit(1)).alias("copies")).select(
        "invoice_id", "k.customer_id", "k.amount", "k.invoice_date", "k.due_date", "k.timestamp", "copies"
    )


def customer_totals_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per customer counting each invoice id once (its latest record)."""
    f = _flat(spark, tables_dir, "invoice_id", "customer_id", "amount")
    kept = invoice_dedup_latest(spark, tables_dir).select("customer_id", "amount")
    unnumbered = f.where(F.col("invoice_id").isNull()).select("customer_id", "amount")
    return kept.unionByName(unnumbered).groupBy("customer_id").agg(
        exact_sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("invoices")
    )


def quarantine_reason(text: Column, value: Column) -> Column:
    """The first rule a decoded invoice record breaks, or null when it passes."""

    def blank(field: str) -> Column:
        c = value[field]
        return c.isNull() | (F.trim(c) == "")

    return (
        F.when(~is_json_object(text), "unreadable")
        .when(blank("invoice_id"), "missing_invoice_id")
        .when(blank("customer_id"), "missing_customer_id")
        .when(value["amount"].isNull(), "bad_amount")
        .when(parse_strict_date(value["invoice_date"]).isNull(), "bad_invoice_date")
    )


def invoice_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate decoded records: clean ones go to a clean table, failing ones to a quarantine
    table with the first rule they break.  Both are written in one pass, as two partitions
    of one checked table."""
    records = topic_records(spark, tables_dir).withColumn("_text", bytes_to_text("value"))
    decoded = decode_json(records, "_text", INVOICE_FIELDS, "_value")
    checked = decoded.select(
        bytes_to_text("key").alias("key"), F.col("_value").alias("value"), "topic", "timestamp", "partition", "offset",
        quarantine_reason(F.col("_text"), F.col("_value")).alias("reason"),
    ).distinct().withColumn("passed", F.col("reason").isNull())
    folder = run_dir(spark, "invoice-quarantine") + "/checked"
    checked.write.mode("overwrite").partitionBy("passed").parquet(folder)
    table = spark.read.parquet(folder)
    return table.where(~F.col("passed")).select("partition", "offset", "reason")


def clean_invoices(spark: SparkSession, checked_folder: str) -> DataFrame:
    """The records of a checked table that broke no rule."""
    return spark.read.parquet(checked_folder).where(F.col("passed")).select("key", "value", "topic", "timestamp")


def invoice_key_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _flat(spark, tables_dir, "key", "customer_id")
    return f.where(~F.col("key").eqNullSafe(F.col("customer_id"))).select("partition", "offset", "key", "customer_id")


def invoice_booking_lag(spark: SparkSession, tables_dir: str, late_days: int = LATE_BOOKING_DAYS) -> DataFrame:
    f = _flat(spark, tables_dir, "invoice_date", "timestamp").withColumn("_inv", parse_strict_date(F.col("invoice_date")))
    f = f.where(F.col("_inv").isNotNull()).withColumn("day", utc_date("timestamp"))
    lag = F.datediff("day", "_inv")
    return f.withColumn("lag", lag).groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count(F.when(F.col("lag") > late_days, 1)).alias("late_records"),
        F.avg("lag").alias("avg_lag_days"),
    )


def customer_totals_reconcile(spark: SparkSession, tables_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Existing gold totals against totals recomputed from the topic: same, changed, new, missing."""
    recomputed = customer_totals(spark, tables_dir).where(F.col("customer_id").isNotNull())
    prior = spark.read.parquet(table_path(tables_dir, "customer_totals")).where(F.col("customer_id").isNotNull())
    p = prior.select("customer_id", F.col("total_amount").alias("prior_total"))
    r = recomputed.select("customer_id", F.col("total_amount").alias("new_total"), F.lit(True).alias("_seen"))
    both = p.join(r, "customer_id", "left")
    same = (F.col("prior_total").isNull() & F.col("new_total").isNull()) | (
        F.abs(F.col("prior_total") - F.col("new_total")) <= tolerance
    )
    status = (
        F.when(F.col("_seen").isNull(), "missing")
        .when(F.coalesce(same, F.lit(False)), "same")
        .otherwise("changed")
    )
    known = both.select("customer_id", "prior_total", "new_total", status.alias("status"))
    new = r.join(p, "customer_id", "left_anti").select(
        "customer_id", F.lit(None).cast("double").alias("prior_total"), "new_total", F.lit("new").alias("status")
    )
    return known.unionByName(new)


def invoice_amount_anomaly(
    spark: SparkSession, tables_dir: str, threshold: float = 5.0, min_invoices: int = 5
) -> DataFrame:
    """Invoices far outside their customer's usual amounts.

    An invoice is flagged when its ``robust_score`` against its customer's amounts exceeds
    ``threshold``.  Customers with fewer than ``min_invoices`` amounts have no usual amount yet;
    theirs are compared with the amounts of all customers.
    """
    f = _flat(spark, tables_dir, "customer_id", "invoice_id", "timestamp", "amount")
    f = f.where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull())
    everyone = f.agg(quantile_grid("amount")).scalar()
    grids = f.groupBy("customer_id").agg(quantile_grid("amount").alias("own"), F.count(F.lit(1)).alias("n"))
    usual = grids.withColumn("grid", F.when(F.col("n") >= min_invoices, F.col("own")).otherwise(everyone))
    usual = usual.select("customer_id", *median_and_spread("grid"))
    scored = f.join(usual, "customer_id").withColumn("score", robust_score("amount"))
    return scored.where(F.col("score") > threshold).select(
        "customer_id", "invoice_id", "partition", "offset", "timestamp", "amount", "median", "mad", "score"
    )
