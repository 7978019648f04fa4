"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a complete query over the input tables registered as views under their
own names; the tests run it beside the Spark job and compare the results.  The shared
``WITH`` blocks decode messages with the same rules as the jobs: exact field names, a
field of the wrong JSON type is null, event times only from ``yyyy-MM-dd HH:mm:ss`` text.
"""

_NUMBER_TYPES = "('DOUBLE','UBIGINT','BIGINT','HUGEINT','UHUGEINT','INTEGER')"


def _text(src: str, field: str, ok: str = "is_obj") -> str:
    j = f"CASE WHEN {ok} THEN {src} END"
    return f"CASE WHEN json_type({j}, '$.{field}') = 'VARCHAR' THEN json_extract_string({j}, '$.{field}') END"


def _number(src: str, field: str, ok: str = "is_obj") -> str:
    j = f"CASE WHEN {ok} THEN {src} END"
    return f"CASE WHEN json_type({j}, '$.{field}') IN {_NUMBER_TYPES} THEN CAST(json_extract({j}, '$.{field}') AS DOUBLE) END"


def _strict_time(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"
    )


def _strict_date(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({expr} AS DATE) END"


def _exact_sum(expr: str) -> str:
    """Sum of each value's shortest decimal text, rounded once to the nearest double."""
    return f"CAST(CAST(SUM(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18))) AS VARCHAR) AS DOUBLE)"


# Records of topic invoices, each (partition, offset) once, bodies decoded.
INVOICES_DECODED = f"""
rec AS (
  SELECT * FROM invoice_records WHERE topic = 'invoices'
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") = 1
), txt AS (
  SELECT "partition", "offset", "timestamp", key, value, try(decode(value)) AS body FROM rec
), obj AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_obj FROM txt
), inv AS (
  SELECT "partition", "offset", "timestamp", key, value, body, is_obj,
    {_text('body', 'invoice_id')} AS invoice_id,
    {_text('body', 'customer_id')} AS customer_id,
    {_number('body', 'amount')} AS amount,
    {_text('body', 'invoice_date')} AS invoice_date,
    {_text('body', 'due_date')} AS due_date
  FROM obj
)"""

CUSTOMER_TOTALS_SQL = f"""WITH {INVOICES_DECODED}
SELECT customer_id, {_exact_sum('amount')} AS total_amount FROM inv GROUP BY customer_id"""

CUSTOMER_INVOICE_STATS_SQL = f"""WITH {INVOICES_DECODED}
SELECT customer_id, count(*) AS records, count(amount) AS amounts, {_exact_sum('amount')} AS total_amount,
       min(amount) AS min_amount, max(amount) AS max_amount, {_exact_sum('amount')} / count(amount) AS avg_amount
FROM inv GROUP BY customer_id"""

CUSTOMER_MONTHLY_TOTALS_SQL = f"""WITH {INVOICES_DECODED}
SELECT customer_id, CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month,
       count(*) AS records, {_exact_sum('amount')} AS total_amount
FROM inv GROUP BY ALL"""

INVOICE_DAILY_TOTALS_SQL = f"""WITH {INVOICES_DECODED}
SELECT {_strict_date('invoice_date')} AS invoice_date, count(*) AS invoices, {_exact_sum('amount')} AS total_amount
FROM inv GROUP BY 1"""

INVOICE_DUE_SCHEDULE_SQL = f"""WITH {INVOICES_DECODED}
SELECT {_strict_date('due_date')} AS due_date, count(*) AS invoices, {_exact_sum('amount')} AS total_amount
FROM inv GROUP BY 1"""

INVOICE_HOURLY_AMOUNTS_SQL = f"""WITH {INVOICES_DECODED}
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")) AS start,
       time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")) + INTERVAL 1 HOUR AS "end",
       count(*) AS records, {_exact_sum('amount')} AS total_amount
FROM inv GROUP BY 1, 2"""

CUSTOMER_FIRST_LAST_SQL = f"""WITH {INVOICES_DECODED}
SELECT customer_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS records,
       count(DISTINCT invoice_id) AS invoices
FROM inv WHERE customer_id IS NOT NULL GROUP BY customer_id"""

HEAVY_HITTER_CUSTOMERS_SQL = f"""WITH {INVOICES_DECODED},
c AS (SELECT customer_id, count(*) AS records FROM inv GROUP BY customer_id),
t AS (SELECT sum(records) AS total FROM c)
SELECT customer_id, records, records / total AS share FROM c, t
WHERE customer_id IS NOT NULL AND records >= 0.01 * total"""

INVOICE_DEDUP_LATEST_SQL = f"""WITH {INVOICES_DECODED},
k AS (
  SELECT *, count(*) OVER (PARTITION BY invoice_id) AS copies FROM inv WHERE invoice_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT invoice_id, customer_id, amount, invoice_date, due_date, "timestamp", copies FROM k"""

CUSTOMER_TOTALS_DEDUP_SQL = f"""WITH {INVOICES_DECODED},
k AS (
  SELECT customer_id, amount FROM inv WHERE invoice_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
  UNION ALL
  SELECT customer_id, amount FROM inv WHERE invoice_id IS NULL
)
SELECT customer_id, {_exact_sum('amount')} AS total_amount, count(*) AS invoices FROM k GROUP BY customer_id"""

INVOICE_BOOKING_LAG_SQL = f"""WITH {INVOICES_DECODED},
l AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, {_strict_date('invoice_date')} AS d FROM inv
)
SELECT day, count(*) AS records, CAST(max(day - d) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE day - d > 30) AS late_records, avg(day - d) AS avg_lag_days
FROM l WHERE d IS NOT NULL GROUP BY day"""

TOP_CUSTOMERS_SQL = f"""WITH {INVOICES_DECODED},
t AS (SELECT customer_id, {_exact_sum('amount')} AS total_amount FROM inv GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_id ASC) AS INTEGER) AS rank, customer_id, total_amount
FROM t WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL
ORDER BY total_amount DESC, customer_id ASC LIMIT 10"""

CUSTOMER_TOTAL_RANK_SQL = f"""WITH {INVOICES_DECODED},
t AS (SELECT customer_id, {_exact_sum('amount')} AS total_amount FROM inv GROUP BY customer_id),
k AS (SELECT * FROM t WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL)
SELECT customer_id, total_amount, CAST(dense_rank() OVER (ORDER BY total_amount DESC) AS INTEGER) AS rank,
       total_amount / (SELECT {_exact_sum('total_amount')} FROM k) AS share
FROM k"""

CUSTOMER_RUNNING_TOTAL_SQL = f"""WITH {INVOICES_DECODED}
SELECT customer_id, "partition", "offset", "timestamp", amount,
       CAST(CAST(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,18))) OVER (PARTITION BY customer_id
            ORDER BY "timestamp", "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS VARCHAR) AS DOUBLE) AS running_total
FROM inv WHERE customer_id IS NOT NULL"""

CUSTOMER_ACTIVITY_SESSIONS_SQL = f"""WITH {INVOICES_DECODED},
o AS (
  SELECT customer_id, timezone('UTC', "timestamp") AS ts, amount,
         lag(timezone('UTC', "timestamp")) OVER (PARTITION BY customer_id ORDER BY "timestamp") AS prev
  FROM inv WHERE customer_id IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY customer_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT customer_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS records,
       {_exact_sum('amount')} AS total_amount
FROM s GROUP BY customer_id, sid"""

INVOICE_QUARANTINE_SQL = f"""WITH {INVOICES_DECODED}
SELECT "partition", "offset",
  CASE WHEN NOT is_obj THEN 'unreadable'
       WHEN invoice_id IS NULL OR trim(invoice_id) = '' THEN 'missing_invoice_id'
       WHEN customer_id IS NULL OR trim(customer_id) = '' THEN 'missing_customer_id'
       WHEN amount IS NULL THEN 'bad_amount'
       ELSE 'bad_invoice_date' END AS reason
FROM inv
WHERE NOT is_obj OR invoice_id IS NULL OR trim(invoice_id) = '' OR customer_id IS NULL OR trim(customer_id) = ''
   OR amount IS NULL OR ({_strict_date('invoice_date')}) IS NULL"""

CUSTOMER_TOTALS_RECONCILE_SQL = f"""WITH {INVOICES_DECODED},
r AS (SELECT customer_id, {_exact_sum('amount')} AS new_total FROM inv WHERE customer_id IS NOT NULL GROUP BY customer_id),
p AS (SELECT customer_id, total_amount AS prior_total FROM customer_totals WHERE customer_id IS NOT NULL)
SELECT p.customer_id, p.prior_total, r.new_total,
  CASE WHEN r.customer_id IS NULL THEN 'missing'
       WHEN (p.prior_total IS NULL AND r.new_total IS NULL) OR abs(p.prior_total - r.new_total) <= 0.005 THEN 'same'
       ELSE 'changed' END AS status
FROM p LEFT JOIN r ON p.customer_id = r.customer_id
UNION ALL
SELECT r.customer_id, NULL, r.new_total, 'new' FROM r WHERE r.customer_id NOT IN (SELECT customer_id FROM p)"""

CUSTOMER_TOTALS_MERGE_SQL = f"""WITH {INVOICES_DECODED},
s AS (SELECT customer_id, {_exact_sum('amount')} AS total_amount, true AS matched FROM inv GROUP BY customer_id)
SELECT t.customer_id, CASE WHEN s.matched THEN s.total_amount ELSE t.total_amount END AS total_amount
FROM customer_totals t LEFT JOIN s ON t.customer_id IS NOT DISTINCT FROM s.customer_id
UNION ALL
SELECT s.customer_id, s.total_amount FROM s
WHERE NOT EXISTS (SELECT 1 FROM customer_totals t WHERE t.customer_id IS NOT DISTINCT FROM s.customer_id)"""

TOPIC_RECORD_COUNTS_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS records, count(*) AS archive_rows,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM invoice_records GROUP BY topic, "partition\""""

OFFSET_GAP_REPORT_SQL = """WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM invoice_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1"""

TOPIC_DAILY_VOLUME_SQL = """WITH r AS (
  SELECT * FROM invoice_records
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1
)
SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS records,
       coalesce(sum(octet_length(value)), 0) AS value_bytes, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(DISTINCT key) AS distinct_keys
FROM r GROUP BY ALL"""

# Trade messages decoded.
TRADES_DECODED = f"""
m AS (
  SELECT key, value, load_id, coalesce(CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT', false) AS is_obj
  FROM trade_messages
), t AS (
  SELECT key, value, load_id, is_obj,
    {_strict_time(_text('value', 'CreatedTime'))} AS CreatedTime,
    {_text('value', 'Type')} AS Type,
    {_number('value', 'Amount')} AS Amount,
    {_text('value', 'BrokerCode')} AS BrokerCode
  FROM m
), d AS (
  SELECT *, CASE WHEN Type = 'BUY' THEN Amount ELSE 0.0 END AS Buy,
            CASE WHEN Type = 'SELL' THEN Amount ELSE 0.0 END AS Sell
  FROM t
)"""

TRADE_DECODE_SQL = f"""WITH {TRADES_DECODED}
SELECT CreatedTime, Type, Amount, BrokerCode, Buy, Sell FROM d"""

TRADE_WINDOW_SUMMARY_SQL = f"""WITH {TRADES_DECODED}
SELECT time_bucket(INTERVAL 15 MINUTE, CreatedTime) AS start,
       time_bucket(INTERVAL 15 MINUTE, CreatedTime) + INTERVAL 15 MINUTE AS "end",
       {_exact_sum('Buy')} AS TotalBuy, {_exact_sum('Sell')} AS TotalSell
FROM d WHERE CreatedTime IS NOT NULL GROUP BY 1, 2"""

TRADE_SUMMARY_BY_BROKER_SQL = f"""WITH {TRADES_DECODED}
SELECT time_bucket(INTERVAL 15 MINUTE, CreatedTime) AS start,
       time_bucket(INTERVAL 15 MINUTE, CreatedTime) + INTERVAL 15 MINUTE AS "end", BrokerCode,
       {_exact_sum('Buy')} AS TotalBuy, {_exact_sum('Sell')} AS TotalSell, count(*) AS trades
FROM d WHERE CreatedTime IS NOT NULL GROUP BY 1, 2, 3"""

TRADE_DAILY_NET_SQL = f"""WITH {TRADES_DECODED}
SELECT CAST(CreatedTime AS DATE) AS day, {_exact_sum('Buy')} AS TotalBuy, {_exact_sum('Sell')} AS TotalSell,
       coalesce({_exact_sum('Buy')}, 0) - coalesce({_exact_sum('Sell')}, 0) AS Net
FROM d WHERE CreatedTime IS NOT NULL GROUP BY 1"""

TRADE_WINDOW_COUNTS_SQL = f"""WITH {TRADES_DECODED}
SELECT time_bucket(INTERVAL 15 MINUTE, CreatedTime) AS start,
       time_bucket(INTERVAL 15 MINUTE, CreatedTime) + INTERVAL 15 MINUTE AS "end",
       count(*) FILTER (WHERE Type = 'BUY') AS buys, count(*) FILTER (WHERE Type = 'SELL') AS sells,
       count(*) FILTER (WHERE Type IS NULL OR Type NOT IN ('BUY', 'SELL')) AS others
FROM d WHERE CreatedTime IS NOT NULL GROUP BY 1, 2"""

TRADE_TYPE_AUDIT_SQL = f"""WITH {TRADES_DECODED}
SELECT Type, count(*) AS rows, {_exact_sum('Amount')} AS amount, coalesce(Type IN ('BUY', 'SELL'), false) AS counted
FROM d GROUP BY Type"""

TRADE_DEDUP_SUMMARY_SQL = TRADE_WINDOW_SUMMARY_SQL.replace(
    "FROM trade_messages", "FROM (SELECT DISTINCT key, value, 0 AS load_id FROM trade_messages)"
)

TRADE_BROKER_TOP_DAILY_SQL = f"""WITH {TRADES_DECODED},
v AS (
  SELECT CAST(CreatedTime AS DATE) AS day, BrokerCode, {_exact_sum('coalesce(Buy, 0) + coalesce(Sell, 0)')} AS volume
  FROM d WHERE CreatedTime IS NOT NULL AND BrokerCode IS NOT NULL GROUP BY 1, 2
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY volume DESC, BrokerCode ASC) AS INTEGER) AS rank,
       BrokerCode, volume
FROM v QUALIFY rank <= 3"""

TRADE_RUNNING_POSITION_SQL = f"""WITH {TRADES_DECODED},
w AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, CreatedTime) AS start,
         coalesce({_exact_sum('Buy')}, 0) - coalesce({_exact_sum('Sell')}, 0) AS net
  FROM d WHERE CreatedTime IS NOT NULL GROUP BY 1
)
SELECT start, net,
       CAST(CAST(sum(CAST(CAST(net AS VARCHAR) AS DECIMAL(38,18))) OVER (ORDER BY start
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS VARCHAR) AS DOUBLE) AS position
FROM w"""

TRADE_BROKER_SESSIONS_SQL = f"""WITH {TRADES_DECODED},
o AS (
  SELECT BrokerCode, CreatedTime, coalesce(Buy, 0) + coalesce(Sell, 0) AS vol,
         lag(CreatedTime) OVER (PARTITION BY BrokerCode ORDER BY CreatedTime) AS prev
  FROM d WHERE CreatedTime IS NOT NULL AND BrokerCode IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR CreatedTime - prev >= INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY BrokerCode ORDER BY CreatedTime RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT BrokerCode, min(CreatedTime) AS session_start, max(CreatedTime) + INTERVAL 10 MINUTE AS session_end,
       count(*) AS trades, {_exact_sum('vol')} AS volume
FROM s GROUP BY BrokerCode, sid"""

BROKER_WINDOW_SHARE_SQL = f"""WITH {TRADES_DECODED},
b AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, CreatedTime) AS start, BrokerCode,
         {_exact_sum('Buy')} AS TotalBuy, {_exact_sum('Sell')} AS TotalSell
  FROM d WHERE CreatedTime IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, CreatedTime) AS start, {_exact_sum('Buy')} AS wbuy, {_exact_sum('Sell')} AS wsell
  FROM d WHERE CreatedTime IS NOT NULL GROUP BY 1
)
SELECT b.start, b.start + INTERVAL 15 MINUTE AS "end", BrokerCode, TotalBuy, TotalSell,
       CASE WHEN wbuy <> 0 THEN TotalBuy / wbuy END AS buy_share,
       CASE WHEN wsell <> 0 THEN TotalSell / wsell END AS sell_share
FROM b JOIN w USING (start) WHERE BrokerCode IS NOT NULL"""

TRADE_QUARANTINE_SQL = f"""WITH {TRADES_DECODED}
SELECT key, load_id,
  CASE WHEN NOT is_obj THEN 'unreadable' WHEN CreatedTime IS NULL THEN 'bad_time'
       WHEN Type IS NULL OR Type NOT IN ('BUY', 'SELL') THEN 'bad_type' ELSE 'bad_amount' END AS reason
FROM d WHERE NOT is_obj OR CreatedTime IS NULL OR Type IS NULL OR Type NOT IN ('BUY', 'SELL') OR Amount IS NULL"""

TRADE_TOPIC_LOAD_SQL = "SELECT key, value FROM trade_messages"

# Sensor messages decoded.
SENSORS_DECODED = f"""
m AS (
  SELECT key, value, load_id, coalesce(CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT', false) AS is_obj
  FROM sensor_messages
), d AS (
  SELECT key AS ID, load_id, {_strict_time(_text('value', 'CreatedTime'))} AS CreatedTime,
         {_number('value', 'Reading')} AS Reading
  FROM m
)"""

SENSOR_DECODE_SQL = f"""WITH {SENSORS_DECODED} SELECT ID, CreatedTime, Reading FROM d"""

SENSOR_WINDOW_PEAK_SQL = f"""WITH {SENSORS_DECODED},
x AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, CreatedTime) - i * INTERVAL 5 MINUTE AS start, Reading
  FROM d, range(3) r(i) WHERE CreatedTime IS NOT NULL
)
SELECT start, start + INTERVAL 15 MINUTE AS "end", max(Reading) AS MaxReading FROM x GROUP BY start"""

SENSOR_PEAK_BY_SENSOR_SQL = f"""WITH {SENSORS_DECODED},
x AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, CreatedTime) - i * INTERVAL 5 MINUTE AS start, ID, Reading
  FROM d, range(3) r(i) WHERE CreatedTime IS NOT NULL
)
SELECT start, start + INTERVAL 15 MINUTE AS "end", ID, max(Reading) AS MaxReading FROM x GROUP BY start, ID"""

SENSOR_WINDOW_STATS_SQL = f"""WITH {SENSORS_DECODED}
SELECT time_bucket(INTERVAL 15 MINUTE, CreatedTime) AS start,
       time_bucket(INTERVAL 15 MINUTE, CreatedTime) + INTERVAL 15 MINUTE AS "end", ID,
       count(*) AS rows, count(Reading) AS readings, min(Reading) AS min_reading, max(Reading) AS max_reading,
       {_exact_sum('Reading')} / count(Reading) AS avg_reading
FROM d WHERE CreatedTime IS NOT NULL GROUP BY 1, 2, 3"""

SENSOR_LATEST_READING_SQL = f"""WITH {SENSORS_DECODED},
c AS (SELECT * FROM d WHERE ID IS NOT NULL AND CreatedTime IS NOT NULL AND Reading IS NOT NULL)
SELECT ID, CreatedTime, Reading, readings FROM (
  SELECT *, count(*) OVER (PARTITION BY ID) AS readings,
         row_number() OVER (PARTITION BY ID ORDER BY CreatedTime DESC, Reading DESC) AS rn FROM c
) WHERE rn = 1"""

SENSOR_SILENCE_GAPS_SQL = f"""WITH {SENSORS_DECODED},
t AS (SELECT DISTINCT ID, CreatedTime FROM d WHERE ID IS NOT NULL AND CreatedTime IS NOT NULL),
n AS (SELECT ID, CreatedTime AS gap_start, lead(CreatedTime) OVER (PARTITION BY ID ORDER BY CreatedTime) AS gap_end FROM t)
SELECT ID, gap_start, gap_end, CAST(floor(epoch(gap_end - gap_start) / 60) AS BIGINT) AS gap_minutes
FROM n WHERE gap_end - gap_start > INTERVAL 30 MINUTE"""

SENSOR_SESSION_ACTIVITY_SQL = f"""WITH {SENSORS_DECODED},
o AS (
  SELECT ID, CreatedTime, Reading, lag(CreatedTime) OVER (PARTITION BY ID ORDER BY CreatedTime) AS prev
  FROM d WHERE ID IS NOT NULL AND CreatedTime IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR CreatedTime - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY ID ORDER BY CreatedTime RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT ID, min(CreatedTime) AS session_start, max(CreatedTime) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS readings, max(Reading) AS peak
FROM s GROUP BY ID, sid"""

SENSOR_SPIKES_SQL = f"""WITH {SENSORS_DECODED},
c AS (SELECT * FROM d WHERE ID IS NOT NULL AND CreatedTime IS NOT NULL AND Reading IS NOT NULL),
means AS (SELECT ID, {_exact_sum('Reading')} / count(*) AS mean FROM c GROUP BY ID),
v AS (
  SELECT ID, mean, sqrt({_exact_sum('(Reading - mean) * (Reading - mean)')} / count(*)) AS stddev
  FROM c JOIN means USING (ID) GROUP BY ID, mean
)
SELECT c.ID, CreatedTime, Reading, mean, stddev, (Reading - mean) / stddev AS z
FROM c JOIN v USING (ID) WHERE stddev > 0 AND abs(Reading - mean) > 3 * stddev"""

SENSOR_DEDUP_SQL = f"""WITH g AS (
  SELECT key, value, min(load_id) AS first_load, count(*) AS copies FROM sensor_messages GROUP BY key, value
), m AS (
  SELECT key, value, first_load, copies, coalesce(CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT', false) AS is_obj FROM g
)
SELECT key AS ID, {_strict_time(_text('value', 'CreatedTime'))} AS CreatedTime, {_number('value', 'Reading')} AS Reading,
       first_load, copies
FROM m"""

# Per load, the watermark in force: the largest event time of earlier loads minus 30 minutes.
SENSORS_WATERMARKED = f"""{SENSORS_DECODED},
timed AS (SELECT * FROM d WHERE CreatedTime IS NOT NULL),
per_load AS (SELECT load_id, max(CreatedTime) AS mx FROM timed GROUP BY load_id),
marks AS (
  SELECT load_id, max(mx) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 30 MINUTE AS watermark
  FROM per_load
),
wm AS (SELECT timed.*, marks.watermark FROM timed JOIN marks USING (load_id))"""

SENSOR_LATE_ROWS_SQL = f"""WITH {SENSORS_WATERMARKED}
SELECT ID, CreatedTime, load_id, watermark, CAST(floor(epoch(watermark - CreatedTime)) AS BIGINT) AS behind_seconds
FROM wm WHERE CreatedTime < watermark"""

SENSOR_PEAK_UPDATE_MODE_SQL = f"""WITH {SENSORS_WATERMARKED},
x AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, CreatedTime) - i * INTERVAL 5 MINUTE AS start, Reading, watermark
  FROM wm, range(3) r(i)
)
SELECT start, start + INTERVAL 15 MINUTE AS "end", max(Reading) AS MaxReading
FROM x WHERE watermark IS NULL OR start + INTERVAL 15 MINUTE > watermark GROUP BY start"""

SENSOR_PEAK_APPEND_MODE_SQL = f"""WITH {SENSORS_WATERMARKED},
x AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, CreatedTime) - i * INTERVAL 5 MINUTE AS start, Reading, watermark
  FROM wm, range(3) r(i)
),
f AS (SELECT max(CreatedTime) - INTERVAL 30 MINUTE AS final_mark FROM timed)
SELECT start, start + INTERVAL 15 MINUTE AS "end", max(Reading) AS MaxReading
FROM x WHERE watermark IS NULL OR start + INTERVAL 15 MINUTE > watermark GROUP BY start
HAVING start + INTERVAL 15 MINUTE <= (SELECT final_mark FROM f)"""

TRADES_WATERMARKED = f"""{TRADES_DECODED},
timed AS (SELECT * FROM d WHERE CreatedTime IS NOT NULL),
per_load AS (SELECT load_id, max(CreatedTime) AS mx FROM timed GROUP BY load_id),
marks AS (
  SELECT load_id, max(mx) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 30 MINUTE AS watermark
  FROM per_load
),
wm AS (SELECT timed.*, marks.watermark FROM timed JOIN marks USING (load_id))"""

TRADE_LATE_ROWS_SQL = f"""WITH {TRADES_WATERMARKED}
SELECT key, CreatedTime, Type, Amount, BrokerCode, load_id, watermark,
       CAST(floor(epoch(watermark - CreatedTime)) AS BIGINT) AS behind_seconds
FROM wm WHERE CreatedTime < watermark"""

TRADE_WINDOW_LATE_UPDATE_SQL = f"""WITH {TRADES_WATERMARKED}
SELECT time_bucket(INTERVAL 15 MINUTE, CreatedTime) AS start,
       time_bucket(INTERVAL 15 MINUTE, CreatedTime) + INTERVAL 15 MINUTE AS "end",
       {_exact_sum('Buy')} AS TotalBuy, {_exact_sum('Sell')} AS TotalSell
FROM wm WHERE watermark IS NULL OR time_bucket(INTERVAL 15 MINUTE, CreatedTime) + INTERVAL 15 MINUTE > watermark
GROUP BY 1, 2"""

CSV_HEADER_AUDIT_SQL = """WITH h AS (
  SELECT path, body, regexp_replace(split_part(body, chr(10), 1), chr(13) || '$', '') AS header FROM csv_files
), n AS (
  SELECT *, list_transform(string_split(header, ','), lambda x: lower(trim(x))) AS names FROM h
)
SELECT path,
  CASE WHEN NOT (list_contains(names, 'id') AND list_contains(names, 'existing_column')) THEN 'missing'
       WHEN header = 'id,existing_column' THEN 'standard'
       WHEN names = ['id', 'existing_column'] THEN 'renamed'
       WHEN names = ['existing_column', 'id'] THEN 'reordered'
       ELSE 'extra_columns' END AS kind,
  CAST(len(list_filter(string_split(body, chr(10))[2:], lambda x: trim(regexp_replace(x, chr(13) || '$', '')) <> '')) AS BIGINT)
    AS data_lines
FROM n"""

CSV_ROW_COUNTS_SQL = """WITH f AS (
  SELECT path,
    CAST(len(list_filter(string_split(body, chr(10))[2:], lambda x: trim(regexp_replace(x, chr(13) || '$', '')) <> ''))
      AS BIGINT) AS rows
  FROM csv_files
)
SELECT path, rows FROM f UNION ALL SELECT NULL, CAST(sum(rows) AS BIGINT) FROM f"""

CUSTOMER_TOTALS_LIVE_SQL = f"""WITH {INVOICES_DECODED},
amounts AS (
  SELECT CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week, customer_id,
         CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,18)) AS amount
  FROM inv
), weeks AS (SELECT DISTINCT week FROM amounts), totals AS (
  SELECT weeks.week, customer_id, count(*) AS rows, CAST(CAST(sum(amount) AS VARCHAR) AS DOUBLE) AS total
  FROM weeks JOIN amounts ON amounts.week <= weeks.week GROUP BY ALL
)
SELECT week, CAST(sum(rows) AS BIGINT) AS bronze_rows, count(*) AS customers, {_exact_sum('total')} AS total_amount
FROM totals GROUP BY week"""

CUSTOMER_TOTALS_HISTORY_SQL = f"""WITH {INVOICES_DECODED},
daily AS (
  SELECT customer_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
         sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,18))) AS amount
  FROM inv WHERE customer_id IS NOT NULL GROUP BY ALL
), running AS (
  SELECT customer_id, day, sum(amount) OVER (PARTITION BY customer_id ORDER BY day) AS total FROM daily
), changed AS (
  SELECT * FROM running
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY day) = 1
       OR total IS DISTINCT FROM lag(total) OVER (PARTITION BY customer_id ORDER BY day)
)
SELECT customer_id, day AS valid_from, CAST(lead(day) OVER (PARTITION BY customer_id ORDER BY day) - 1 AS DATE) AS valid_to,
       CAST(CAST(total AS VARCHAR) AS DOUBLE) AS total_amount
FROM changed"""

INVOICE_PRIOR_TOTAL_JOIN_SQL = f"""WITH {INVOICES_DECODED},
prior AS (SELECT customer_id, max(total_amount) AS prior_total FROM customer_totals WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT inv."partition", inv."offset", inv.customer_id, amount, prior.customer_id IS NOT NULL AS known, prior_total
FROM inv LEFT JOIN prior ON inv.customer_id = prior.customer_id"""

SENSOR_SILENT_COUNT_SQL = f"""WITH gaps AS ({SENSOR_SILENCE_GAPS_SQL}),
steps AS (
  SELECT "at", sum(more) AS more
  FROM (SELECT gap_start AS "at", 1 AS more FROM gaps UNION ALL SELECT gap_end, -1 FROM gaps)
  GROUP BY "at" HAVING sum(more) != 0
)
SELECT "at", CAST(sum(more) OVER (ORDER BY "at") AS BIGINT) AS silent FROM steps"""

INVOICE_CREATE_LAG_SQL = """WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "timestampType" FROM invoice_records
), lags AS (
  SELECT *, greatest(coalesce(epoch_us(max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us("timestamp"), 0), 0) AS lag
  FROM rec
)
SELECT topic, "partition", CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS records,
       count(*) FILTER (lag > 0) AS behind, max(lag) // 1000000 AS max_lag_seconds,
       CAST(sum(lag) AS DOUBLE) / count(*) / 1000000 AS avg_lag_seconds
FROM lags WHERE "timestampType" = 0 GROUP BY ALL"""
