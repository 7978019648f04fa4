"""Sensor jobs: decode the stand-in sensor topic table, window peaks, lateness and profiles.

``sensor_messages`` stands in for a topic: the key is the sensor id, the JSON value holds
``CreatedTime`` text and a numeric ``Reading``; ``load_id`` numbers the inserts.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.codec import decode_json, exact_sum, parse_strict_timestamp
from ledgerflow.operators.aggregates import median_and_spread, quantile_grid, robust_score
from ledgerflow.operators.spread import spread_join
from ledgerflow.operators.watermark import with_watermark_in_force
from ledgerflow.operators.windows import changes_in_number, sessions, silences
from ledgerflow.plans.streams import SummaryTable
from ledgerflow.schemas import SENSOR_FIELDS, STAND_IN_TOPIC_SCHEMA
from ledgerflow.session import run_dir, table_path, use_utc
from ledgerflow.sources.tables import read_table_stream
from ledgerflow.streaming.late_windows import LateWindows, arrive_in_order
from ledgerflow.streaming.sinks import BucketedUpsert

SIZE, SLIDE = "15 minutes", "5 minutes"
WATERMARK_DELAY = "30 minutes"
SILENCE_MINUTES = 30
MESSAGE_SCHEMA = STAND_IN_TOPIC_SCHEMA + ", load_id bigint"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, "sensor_messages"))


def decode_sensors(messages: DataFrame) -> DataFrame:
    """``ID`` (the key unchanged), ``CreatedTime`` (strict, UTC), ``Reading``; other columns
    of ``messages`` except the key and value are kept."""
    rest = [c for c in messages.columns if c not in ("key", "value")]
    return decode_json(messages, "value", SENSOR_FIELDS, "_v").select(
        F.col("key").alias("ID"),
        parse_strict_timestamp(F.col("_v.CreatedTime")).alias("CreatedTime"),
        F.col("_v.Reading").alias("Reading"),
        *rest,
    )


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_sensors(_messages(spark, tables_dir))


def sensor_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded(spark, tables_dir).select("ID", "CreatedTime", "Reading")


def peak_windows(readings: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Largest reading per sliding 15-minute window starting every 5 minutes (and keys);
    untimed rows are left out, null readings ignored."""
    keys = keys or []
    timed = readings.where(F.col("CreatedTime").isNotNull())
    return timed.groupBy(F.window("CreatedTime", SIZE, SLIDE).alias("w"), *keys).agg(
        F.max("Reading").alias("MaxReading")
    ).select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), *keys, "MaxReading")


def peak_stream(stream: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Streaming form: declared watermark, sliding 15/5-minute peak readings.

    In complete output mode nothing is dropped; update and append modes drop rows behind
    the watermark and evict closed windows from state.
    """
    readings = decode_sensors(stream).where(F.col("CreatedTime").isNotNull())
    readings = readings.withColumn("CreatedTime", F.col("CreatedTime").cast("timestamp")).withWatermark(
        "CreatedTime", delay
    )
    return readings.groupBy(F.window("CreatedTime", SIZE, SLIDE).alias("w")).agg(
        F.max("Reading").alias("MaxReading")
    ).select(
        F.col("w.start").cast("timestamp_ntz").alias("start"),
        F.col("w.end").cast("timestamp_ntz").alias("end"),
        "MaxReading",
    )


def run_peak_summary(spark: SparkSession, topic_table: str, schema: str, name: str) -> SummaryTable:
    """Reset and run the complete-mode peak summary over a sensor topic table."""
    summary = SummaryTable(spark, run_dir(spark, name), name)
    summary.reset()
    summary.run(peak_stream(read_table_stream(spark, topic_table, schema)))
    return summary


def sensor_window_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak reading per sliding window from the sensor table read as a stream, in complete
    output mode with a declared 30-minute watermark (late rows are kept)."""
    use_utc(spark)
    return run_peak_summary(spark, table_path(tables_dir, "sensor_messages"), MESSAGE_SCHEMA, "sensor-peak").read()


def sensor_summary_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh snapshot of the peak summary table after its stream caught up, by window start."""
    use_utc(spark)
    summary = run_peak_summary(spark, table_path(tables_dir, "sensor_messages"), MESSAGE_SCHEMA, "sensor-summary")
    return summary.read().orderBy("start")


PEAK_SCHEMA = "start timestamp_ntz, end timestamp_ntz, MaxReading double"
#: Loads in one micro-batch of the watermarked summaries: about three and a half days of arrival.
LOADS_AT_ONCE = 1000


def watermarked_peaks(folder: str) -> LateWindows:
    """Sliding peak readings that leave out rows behind the watermark in force for their load."""
    peak = [F.max("Reading").alias("MaxReading")], [F.max("MaxReading").alias("MaxReading")]
    return LateWindows(folder, decode_sensors, "CreatedTime", WATERMARK_DELAY, (SIZE, SLIDE), *peak)


def sensor_peak_update_mode(spark: SparkSession, tables_dir: str, loads_at_once: int = LOADS_AT_ONCE) -> DataFrame:
    """Peak windows kept by a stream that upserts the windows each micro-batch changes."""
    messages, folder = _messages(spark, tables_dir), run_dir(spark, "sensor-peak-update")
    table = BucketedUpsert(f"{folder}/summary", "start", PEAK_SCHEMA, 4)
    table.create_if_absent(spark)
    topic, windows = f"{folder}/topic", watermarked_peaks(folder)

    def catch_up() -> None:
        windows.update(read_table_stream(spark, topic, MESSAGE_SCHEMA), table, folder.rsplit("/", 1)[1])

    arrive_in_order(messages, topic, loads_at_once, catch_up)
    return table.read(spark).select("start", "end", "MaxReading")


def sensor_peak_append_mode(spark: SparkSession, tables_dir: str, loads_at_once: int = LOADS_AT_ONCE) -> DataFrame:
    """Peak windows written by a stream once the watermark has closed them, and never changed."""
    messages, folder = _messages(spark, tables_dir), run_dir(spark, "sensor-peak-append")
    spark.createDataFrame([], PEAK_SCHEMA).write.parquet(f"{folder}/summary/batch=-1")
    topic, windows = f"{folder}/topic", watermarked_peaks(folder)

    def catch_up() -> None:
        windows.append(read_table_stream(spark, topic, MESSAGE_SCHEMA), f"{folder}/summary", folder.rsplit("/", 1)[1])

    arrive_in_order(messages, topic, loads_at_once, catch_up)
    return spark.read.schema(f"{PEAK_SCHEMA}, batch int").parquet(f"{folder}/summary").select("start", "end", "MaxReading")


def sensor_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows behind the watermark in force when their load arrives, written to a side table."""
    timed = _decoded(spark, tables_dir).where(F.col("CreatedTime").isNotNull())
    marked = with_watermark_in_force(timed, "load_id", "CreatedTime", WATERMARK_DELAY)
    late = marked.where(F.col("CreatedTime") < F.col("watermark")).select(
        "ID", "CreatedTime", "load_id", "watermark",
        F.floor(
            (F.unix_micros(F.col("watermark").cast("timestamp")) - F.unix_micros(F.col("CreatedTime").cast("timestamp")))
            / 1_000_000
        ).cast("bigint").alias("behind_seconds"),
    )
    folder = run_dir(spark, "sensor-late-rows") + "/late"
    late.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def sensor_peak_by_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = peak_windows(_decoded(spark, tables_dir), ["ID"])
    return p.select("start", "end", "ID", "MaxReading")


def sensor_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    timed = _decoded(spark, tables_dir).where(F.col("CreatedTime").isNotNull())
    total = exact_sum("Reading")
    return timed.groupBy(F.window("CreatedTime", SIZE).alias("w"), "ID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("Reading").alias("readings"),
        F.min("Reading").alias("min_reading"),
        F.max("Reading").alias("max_reading"),
        (total / F.count("Reading")).alias("avg_reading"),
    ).select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "ID", "rows", "readings",
             "min_reading", "max_reading", "avg_reading")


def _complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _decoded(spark, tables_dir)
    return d.where(F.col("ID").isNotNull() & F.col("CreatedTime").isNotNull() & F.col("Reading").isNotNull())


def sensor_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _complete(spark, tables_dir)
    return d.groupBy("ID").agg(
        F.max(F.struct("CreatedTime", "Reading")).alias("k"), F.count(F.lit(1)).alias("readings")
    ).select("ID", "k.CreatedTime", "k.Reading", "readings")


def sensor_silence_gaps(spark: SparkSession, tables_dir: str, minutes: int = SILENCE_MINUTES) -> DataFrame:
    """Neighbouring distinct message times of a sensor more than ``minutes`` apart."""
    d = _decoded(spark, tables_dir).where(F.col("ID").isNotNull() & F.col("CreatedTime").isNotNull())
    return silences(d, "ID", "CreatedTime", minutes * 60)


def sensor_silent_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sensors are silent at the same time, from each moment at which this changes."""
    return changes_in_number(sensor_silence_gaps(spark, tables_dir), "gap_start", "gap_end", "silent")


def sensor_session_activity(spark: SparkSession, tables_dir: str, gap_minutes: int = SILENCE_MINUTES) -> DataFrame:
    """Bursts of readings per sensor: timed rows less than ``gap_minutes`` apart share a
    session.  ``session_end`` is the last time plus the gap; ``readings`` counts rows and
    ``peak`` is the largest non-null reading."""
    d = _decoded(spark, tables_dir).where(F.col("ID").isNotNull() & F.col("CreatedTime").isNotNull())
    return sessions(
        d, "ID", "CreatedTime", gap_minutes * 60,
        [F.count(F.lit(1)).alias("readings"), F.max("Reading").alias("peak")],
    )


def sensor_spikes(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    """Readings more than ``k`` deviations from their sensor's mean; a sensor with most of the readings is spread over tasks."""
    d = _complete(spark, tables_dir)
    # Mean and population deviation in two exact passes, so they do not depend on row order.
    means = d.groupBy("ID").agg((exact_sum("Reading") / F.count(F.lit(1))).alias("mean"))
    dev = (F.col("Reading") - F.col("mean")) * (F.col("Reading") - F.col("mean"))
    stats = spread_join(d, means, "ID").groupBy("ID", "mean").agg(F.sqrt(exact_sum(dev) / F.count(F.lit(1))).alias("stddev"))
    j = spread_join(d, stats.where(F.col("stddev") > 0), "ID")
    z = (F.col("Reading") - F.col("mean")) / F.col("stddev")
    return j.where(F.abs(F.col("Reading") - F.col("mean")) > F.lit(k) * F.col("stddev")).select(
        "ID", "CreatedTime", "Reading", "mean", "stddev", z.alias("z")
    )


def sensor_reading_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _complete(spark, tables_dir)
    q = F.percentile_approx("Reading", [0.5, 0.95], 10000)
    return d.groupBy("ID", F.to_date("CreatedTime").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("q")
    ).select("ID", "day", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def sensor_distinct_per_hour(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    d = _decoded(spark, tables_dir).where(F.col("ID").isNotNull() & F.col("CreatedTime").isNotNull())
    return d.groupBy(F.window("CreatedTime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("ID", rsd).alias("sensors")
    ).select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "rows", "sensors")


def sensor_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (key, value) message once, with the first load that brought it."""
    m = _messages(spark, tables_dir)
    distinct = m.groupBy("key", "value").agg(F.min("load_id").alias("first_load"), F.count(F.lit(1)).alias("copies"))
    return decode_sensors(distinct).select("ID", "CreatedTime", "Reading", "first_load", "copies")


def sensor_anomaly_model(spark: SparkSession, tables_dir: str, threshold: float = 4.0) -> DataFrame:
    """Score every timed reading against its sensor's normal profile.

    The profile is learned per sensor and hour of day: median and median absolute deviation
    of readings (approximate quantiles), robust to the sentinels and spikes the data holds.
    A reading is anomalous when its ``robust_score`` exceeds ``threshold``, or when it is the
    ``-9999.0`` sentinel.
    """
    d = _complete(spark, tables_dir).withColumn("hour", F.hour("CreatedTime"))
    grids = d.groupBy("ID", "hour").agg(quantile_grid("Reading").alias("grid"))
    scored = d.join(grids.select("ID", "hour", *median_and_spread("grid")), ["ID", "hour"]).withColumn("score", robust_score("Reading"))
    return scored.select("ID", "CreatedTime", "Reading", "hour", "median", "mad", "score").withColumn(
        "anomaly", (F.col("score") > threshold) | (F.col("Reading") == -9999.0)
    )


def sensor_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster sensors by daily profile: mean reading per hour of day, sentinels excluded and
    missing hours filled with the sensor's overall mean.  k-means iterates until the centres
    stop moving, which is when assignments have settled.  One feature row per sensor is iterated
    over, so the iterations cost little next to the aggregation that builds the profiles."""
    d = _complete(spark, tables_dir).where(F.col("Reading") != -9999.0)
    per_hour = d.groupBy("ID", F.hour("CreatedTime").alias("hour")).agg(F.avg("Reading").alias("m"))
    overall = d.groupBy("ID").agg(F.avg("Reading").alias("overall"), F.count(F.lit(1)).alias("readings"))
    wide = per_hour.groupBy("ID").pivot("hour", list(range(24))).agg(F.first("m"))
    wide = wide.join(overall, "ID")
    hours = [str(h) for h in range(24)]
    filled = wide.select("ID", "readings", "overall", *[F.coalesce(F.col(h), F.col("overall")).alias(f"h{h}") for h in hours])
    features = VectorAssembler(inputCols=[f"h{h}" for h in hours], outputCol="features").transform(filled)
    cached = features.persist()
    try:
        if cached.isEmpty():  # nothing to cluster
            return features.select("ID", F.lit(0).alias("cluster"), "readings", F.col("overall").alias("mean_reading"))
        model = KMeans(k=k, seed=seed, maxIter=1_000_000, tol=1e-9, featuresCol="features", predictionCol="cluster").fit(cached)
    finally:
        cached.unpersist()
    out = model.transform(features)
    return out.select("ID", F.col("cluster").cast("int").alias("cluster"), "readings", F.col("overall").alias("mean_reading"))


def summarize_messages_via_topic_table(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Write ``(key, value)`` sensor messages to a stand-in topic table and run the peak
    summary stream over it."""
    use_utc(spark)
    folder = run_dir(spark, "sensor-topic") + "/topic"
    messages.select("key", "value").write.mode("append").parquet(folder)
    return run_peak_summary(spark, folder, STAND_IN_TOPIC_SCHEMA, "sensor-topic-summary").read()
