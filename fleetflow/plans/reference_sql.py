"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant is a query over the feed's tables registered as views under
their names (``raw_trips``, ``legacy_trips``, ``api_pages``,
``ingest_state``, ``loaded_trips``).  The tests run them with DuckDB next to
the Spark jobs of the same name and compare the results; they are written
independently of the Spark code, in plain set-based SQL.
"""

from __future__ import annotations


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _num(x: str) -> str:
    s = _strip(x)
    return rf"(CASE WHEN regexp_matches({s}, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast({s} AS DOUBLE) END)"


def _ts(x: str) -> str:
    s = _strip(x)
    shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
    zoned = r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
    return (
        f"(CASE WHEN regexp_matches({s}, '{shape}') THEN "
        f"CASE WHEN regexp_matches({s}, '{zoned}') THEN timezone('UTC', try_cast({s} AS TIMESTAMPTZ)) "
        f"ELSE try_cast({s} AS TIMESTAMP) END END)"
    )


def _valid_day(x: str) -> str:
    return f"(regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND try_strptime({x}, '%Y-%m-%d') IS NOT NULL)"


def _time_part(x: str) -> str:
    return f"coalesce(strftime({x}, '%Y-%m-%dT%H:%M:%SZ'), '')"


def _number_part(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL OR isnan({x}) THEN '' WHEN isinf({x}) AND {x} > 0 THEN 'inf' "
        f"WHEN isinf({x}) THEN '-inf' ELSE printf('%.15g', {x}) END)"
    )


def _text_part(x: str) -> str:
    t = f"lower({_strip(x)})"
    return f"(CASE WHEN {t} IS NULL OR {t} IN ('none', 'nan', 'nat') THEN '' ELSE {t} END)"


def _area_part(x: str) -> str:
    n = _num(x)
    return f"(CASE WHEN {n} IS NOT NULL THEN {_number_part(n)} ELSE {_text_part(x)} END)"


def _key(start: str, end: str, taxi: str, pickup: str, dropoff: str, miles: str, fare: str) -> str:
    parts = [
        _time_part(start),
        _time_part(end),
        _text_part(taxi),
        _area_part(pickup),
        _area_part(dropoff),
        _number_part(miles),
        _number_part(fare),
    ]
    return f"sha256(concat_ws('||', {', '.join(parts)}))"


_RAW_KEY = _key(
    _ts("trip_start_timestamp"),
    _ts("trip_end_timestamp"),
    "taxi_id",
    "pickup_community_area",
    "dropoff_community_area",
    _num("trip_miles"),
    _num("fare"),
)

# Business key of every raw line.
BUSINESS_KEY = f"SELECT part_file, line_no, {_RAW_KEY} AS business_key FROM raw_trips"

def _latest_days(source: str = "raw_trips") -> str:
    return f"SELECT dt FROM (SELECT DISTINCT dt FROM {source} WHERE {_valid_day('dt')}) ORDER BY dt DESC LIMIT 7"


_LATEST_DAYS = _latest_days()

# The seven latest valid raw days.
LATEST_PARTITIONS = f"""
SELECT dt, CAST(row_number() OVER (ORDER BY dt DESC) AS INTEGER) AS recency_rank, rows
FROM (SELECT dt, count(*) AS rows FROM raw_trips WHERE dt IN ({_LATEST_DAYS}) GROUP BY dt)
"""


def _staging(day_filter: str, source: str = "raw_trips") -> str:
    return f"""
WITH typed AS (
  SELECT dt, part_file, line_no, trip_id, taxi_id,
         {_ts('trip_start_timestamp')} AS trip_start_timestamp,
         {_ts('trip_end_timestamp')} AS trip_end_timestamp,
         {_num('trip_seconds')} AS trip_seconds, {_num('trip_miles')} AS trip_miles,
         pickup_community_area, dropoff_community_area,
         {_num('fare')} AS fare, {_num('tips')} AS tips,
         tolls, extras, trip_total, payment_type, company
  FROM {source} WHERE {_valid_day('dt')} AND {day_filter}
), keyed AS (
  SELECT *, {_key('trip_start_timestamp', 'trip_end_timestamp', 'taxi_id', 'pickup_community_area',
                   'dropoff_community_area', 'trip_miles', 'fare')} AS business_key
  FROM typed
), kept AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (PARTITION BY dt, business_key ORDER BY part_file, line_no) = 1
), th AS (
  SELECT dt, quantile_cont(trip_miles, 0.999) AS t_miles, quantile_cont(fare, 0.999) AS t_fare,
         quantile_cont(trip_seconds, 0.999) AS t_seconds
  FROM kept GROUP BY dt
)
SELECT kept.dt, business_key, trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds,
       trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total,
       payment_type, company,
       CAST(trip_start_timestamp AS DATE) AS trip_date,
       CAST(hour(trip_start_timestamp) AS INTEGER) AS trip_hour,
       CAST(isodow(trip_start_timestamp) - 1 AS INTEGER) AS weekday,
       coalesce(isodow(trip_start_timestamp) - 1 >= 5, false) AS is_weekend,
       coalesce(trip_miles > t_miles, false) AS outlier_trip_miles,
       coalesce(fare > t_fare, false) AS outlier_fare,
       coalesce(trip_seconds > t_seconds, false) AS outlier_trip_seconds
FROM kept LEFT JOIN th ON kept.dt = th.dt
"""


# Staging of the seven latest valid raw days.
STAGE_RECENT_DAYS = _staging(f"dt IN ({_LATEST_DAYS})")
# Staging of every valid raw day.
STAGE_BACKFILL_ALL_DAYS = _staging("true")

# Per-day and total counts of staging the seven latest days.
STAGE_AUDIT = f"""
WITH staged AS ({STAGE_RECENT_DAYS}),
per_day AS (
  SELECT r.dt, count(DISTINCT r.part_file) AS files, count(*) AS rows_in,
         (SELECT count(*) FROM staged s WHERE s.dt = r.dt) AS rows_out
  FROM raw_trips r WHERE r.dt IN ({_LATEST_DAYS}) GROUP BY r.dt
)
SELECT dt, files, rows_in, rows_out, rows_in - rows_out AS duplicates_removed FROM per_day
UNION ALL
SELECT NULL, sum(files)::BIGINT, sum(rows_in)::BIGINT, sum(rows_out)::BIGINT, sum(rows_in - rows_out)::BIGINT FROM per_day
"""

# Exact daily thresholds per measure over all valid days, and rows above them.
OUTLIER_THRESHOLDS_DAILY = f"""
WITH staged AS ({STAGE_BACKFILL_ALL_DAYS}),
long AS (
  SELECT dt, 'trip_miles' AS measure, trip_miles AS v FROM staged
  UNION ALL SELECT dt, 'fare', fare FROM staged
  UNION ALL SELECT dt, 'trip_seconds', trip_seconds FROM staged
), th AS (
  SELECT dt, measure, count(v) AS values_count, quantile_cont(v, 0.999) AS threshold FROM long GROUP BY dt, measure
)
SELECT th.dt, th.measure, th.values_count, th.threshold,
       (SELECT count(*) FROM long l WHERE l.dt = th.dt AND l.measure = th.measure AND l.v > th.threshold) AS flagged
FROM th
"""

_MONEY = "DECIMAL(30,10)"


def _exact(x: str) -> str:
    return f"coalesce(CAST({x} AS {_MONEY}), 0)"


_N = "count(*)"
_R = f"sum({_exact('fare')} + {_exact('tips')})"
_S = f"sum({_exact('trip_seconds')})"
_T = f"sum({_exact('tips')})"

_FLEET = f"""
  {_N} AS total_trips,
  CAST({_R} AS DOUBLE) AS total_revenue,
  CAST({_S} AS DOUBLE) AS total_trip_seconds,
  CAST({_S} AS DOUBLE) / 3600.0 AS total_trip_hours,
  CASE WHEN {_S} > 0 THEN CAST({_R} AS DOUBLE) / (CAST({_S} AS DOUBLE) / 3600.0) END AS revenue_per_active_hour,
  CAST({_R} AS DOUBLE) / {_N} AS avg_revenue_per_trip,
  (CAST({_S} AS DOUBLE) / 60.0) / {_N} AS avg_trip_minutes,
  CASE WHEN {_R} > 0 THEN CAST({_T} AS DOUBLE) / CAST({_R} AS DOUBLE) END AS tips_ratio
"""

_PRODUCTIVITY = f"""
  {_N} AS total_trips,
  CAST({_R} AS DOUBLE) AS total_revenue,
  CAST({_S} AS DOUBLE) / 3600.0 AS total_trip_hours,
  CASE WHEN {_S} > 0 THEN CAST({_R} AS DOUBLE) / (CAST({_S} AS DOUBLE) / 3600.0) END AS revenue_per_active_hour
"""


def _label(c: str) -> str:
    return f"coalesce(nullif(CAST({c} AS VARCHAR), ''), 'unknown')"


# Fleet KPIs per trip day.
DAILY_KPIS = f"SELECT trip_date, {_FLEET} FROM loaded_trips WHERE trip_date IS NOT NULL GROUP BY trip_date"
# Fleet KPIs per trip day and hour.
HOURLY_KPIS = (
    f"SELECT trip_date, trip_hour, {_FLEET} FROM loaded_trips WHERE trip_date IS NOT NULL GROUP BY trip_date, trip_hour"
)
# Productivity per taxi and day.
TAXI_DAILY_KPIS = (
    f"SELECT trip_date, {_label('taxi_id')} AS taxi_id, {_PRODUCTIVITY} FROM loaded_trips "
    f"WHERE trip_date IS NOT NULL GROUP BY trip_date, {_label('taxi_id')}"
)
# Productivity per pickup area and day.
ZONE_DAILY_KPIS = (
    f"SELECT trip_date, {_label('pickup_community_area')} AS pickup_community_area, {_PRODUCTIVITY} "
    f"FROM loaded_trips WHERE trip_date IS NOT NULL GROUP BY trip_date, {_label('pickup_community_area')}"
)
# Trips and revenue per payment type and day.
PAYMENT_MIX_DAILY = (
    f"SELECT trip_date, {_label('payment_type')} AS payment_type, {_N} AS total_trips, "
    f"CAST({_R} AS DOUBLE) AS total_revenue FROM loaded_trips WHERE trip_date IS NOT NULL "
    f"GROUP BY trip_date, {_label('payment_type')}"
)

# Daily headline figures with the top-10 taxi and top-3 zone revenue shares.
EXECUTIVE_KPIS = f"""
WITH daily AS ({DAILY_KPIS}), taxi AS ({TAXI_DAILY_KPIS}), zone AS ({ZONE_DAILY_KPIS}),
top_taxi AS (
  SELECT trip_date, CAST(sum(CAST(total_revenue AS {_MONEY})) AS DOUBLE) AS top_rev FROM (
    SELECT trip_date, total_revenue FROM taxi
    QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY total_revenue DESC) <= 10
  ) GROUP BY trip_date
), top_zone AS (
  SELECT trip_date, CAST(sum(CAST(total_revenue AS {_MONEY})) AS DOUBLE) AS top_rev FROM (
    SELECT trip_date, total_revenue FROM zone
    QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY total_revenue DESC) <= 3
  ) GROUP BY trip_date
)
SELECT d.trip_date, d.total_revenue, d.total_trip_hours,
       CASE WHEN d.total_trip_hours <> 0 THEN d.total_revenue / d.total_trip_hours END AS revenue_per_active_hour,
       CASE WHEN d.total_revenue <> 0 THEN t.top_rev / d.total_revenue END AS revenue_share_top_10_taxis,
       CASE WHEN d.total_revenue <> 0 THEN z.top_rev / d.total_revenue END AS revenue_share_top_3_zones
FROM daily d LEFT JOIN top_taxi t ON d.trip_date = t.trip_date LEFT JOIN top_zone z ON d.trip_date = z.trip_date
"""

# Trips of one taxi joined into shifts wherever at most four hours lie between them.
TAXI_SHIFTS = f"""
WITH t AS (
  SELECT taxi_id, trip_start_timestamp AS began, fare, tips, trip_seconds,
         greatest(trip_start_timestamp, coalesce(trip_end_timestamp, trip_start_timestamp)) AS ended
  FROM loaded_trips WHERE trip_start_timestamp IS NOT NULL AND taxi_id <> ''
), o AS (
  SELECT *, coalesce(began > max(ended) OVER (PARTITION BY taxi_id ORDER BY began, ended ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     + INTERVAL 4 HOUR, true) AS opens FROM t
), n AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY taxi_id ORDER BY began, ended ROWS UNBOUNDED PRECEDING) AS shift FROM o
), s AS (
  SELECT taxi_id, min(began) AS shift_start, max(ended) AS shift_end, count(*) AS trips, CAST({_R} AS DOUBLE) AS total_revenue,
         (epoch_us(max(ended)) - epoch_us(min(began))) / 3.6e9 AS shift_hours, CAST({_S} AS DOUBLE) / 3600.0 AS driving_hours
  FROM n GROUP BY taxi_id, shift
)
SELECT *, CASE WHEN shift_hours <> 0 THEN total_revenue / shift_hours END AS revenue_per_shift_hour FROM s
"""

# Payment types' shares of their day's trips and revenue.
PAYMENT_MIX_SHARE = f"""
WITH p AS ({PAYMENT_MIX_DAILY})
SELECT trip_date, payment_type, total_trips, total_revenue,
       total_trips / sum(total_trips) OVER (PARTITION BY trip_date) AS trip_share,
       CASE WHEN sum(CAST(total_revenue AS {_MONEY})) OVER (PARTITION BY trip_date) <> 0
            THEN total_revenue / CAST(sum(CAST(total_revenue AS {_MONEY})) OVER (PARTITION BY trip_date) AS DOUBLE)
       END AS revenue_share
FROM p
"""

# Differences of the four finer marts to the daily mart, per day.
MART_RECONCILIATION = f"""
WITH daily AS ({DAILY_KPIS}),
sums AS (
  SELECT 'hourly_kpis' AS mart, trip_date, sum(total_trips) AS trips, sum(CAST(total_revenue AS {_MONEY})) AS rev FROM ({HOURLY_KPIS}) GROUP BY trip_date
  UNION ALL SELECT 'taxi_daily_kpis', trip_date, sum(total_trips), sum(CAST(total_revenue AS {_MONEY})) FROM ({TAXI_DAILY_KPIS}) GROUP BY trip_date
  UNION ALL SELECT 'zone_daily_kpis', trip_date, sum(total_trips), sum(CAST(total_revenue AS {_MONEY})) FROM ({ZONE_DAILY_KPIS}) GROUP BY trip_date
  UNION ALL SELECT 'payment_mix_daily', trip_date, sum(total_trips), sum(CAST(total_revenue AS {_MONEY})) FROM ({PAYMENT_MIX_DAILY}) GROUP BY trip_date
), grid AS (
  SELECT d.trip_date, m.mart, d.total_trips, d.total_revenue FROM daily d
  CROSS JOIN (VALUES ('hourly_kpis'), ('taxi_daily_kpis'), ('zone_daily_kpis'), ('payment_mix_daily')) m(mart)
)
SELECT g.trip_date, g.mart, CAST(coalesce(s.trips, 0) - g.total_trips AS BIGINT) AS trips_diff,
       coalesce(CAST(s.rev AS DOUBLE), 0) - g.total_revenue AS revenue_diff
FROM grid g LEFT JOIN sums s ON g.trip_date = s.trip_date AND g.mart = s.mart
"""

# Per recorded page offset: attempts, failures and rows delivered.
API_PAGE_AUDIT = """
WITH last_ok AS (
  SELECT page_offset, body FROM api_pages WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY page_offset ORDER BY attempt DESC) = 1
)
SELECT a.page_offset, count(*) AS attempts,
       count(*) FILTER (WHERE http_status <> 200) AS failures,
       count(*) FILTER (WHERE http_status = 429) AS rate_limited,
       count(*) FILTER (WHERE http_status = 200) AS successes,
       coalesce(max(json_array_length(l.body)), 0)::BIGINT AS rows_delivered,
       min(requested_at) AS first_requested, max(requested_at) AS last_requested
FROM api_pages a LEFT JOIN last_ok l ON a.page_offset = l.page_offset
GROUP BY a.page_offset
"""

# Foreign export columns renamed to snake case (the second trip_miles column is dropped).
NORMALIZE_COLUMNS = """
SELECT TripID AS trip_id, taxiID AS taxi_id, TripStartTimestamp AS trip_start_timestamp,
       TripEndTimestamp AS trip_end_timestamp, TripSeconds AS trip_seconds, TripMiles AS trip_miles,
       PickupCommunityArea AS pickup_community_area, DropoffCommunityArea AS dropoff_community_area,
       Fare AS fare, Tips AS tips, Tolls AS tolls, Extras AS extras, TripTotal AS trip_total,
       PaymentType AS payment_type, Company AS company, exportBatchID AS export_batch_id
FROM legacy_trips
"""

# Raw lines and renamed export rows as one feed.
UNION_BY_NAME = f"""
SELECT dt, part_file, line_no, trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds,
       trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total,
       payment_type, company, pickup_centroid_location, NULL::VARCHAR AS export_batch_id
FROM raw_trips
UNION ALL
SELECT NULL, NULL, NULL, trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
       pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type,
       company, NULL, export_batch_id
FROM ({NORMALIZE_COLUMNS})
"""

# Raw lines whose fields do not parse, with the reasons.
QUARANTINE_INVALID_ROWS = f"""
SELECT part_file, line_no, dt, reasons FROM (
  SELECT part_file, line_no, dt, concat_ws(',',
    CASE WHEN coalesce({_strip('trip_start_timestamp')} <> '', false) AND {_ts('trip_start_timestamp')} IS NULL THEN 'trip_start_timestamp' END,
    CASE WHEN coalesce({_strip('trip_end_timestamp')} <> '', false) AND {_ts('trip_end_timestamp')} IS NULL THEN 'trip_end_timestamp' END,
    CASE WHEN coalesce({_strip('trip_miles')} <> '', false) AND {_num('trip_miles')} IS NULL THEN 'trip_miles' END,
    CASE WHEN coalesce({_strip('fare')} <> '', false) AND {_num('fare')} IS NULL THEN 'fare' END,
    CASE WHEN coalesce({_strip('tips')} <> '', false) AND {_num('tips')} IS NULL THEN 'tips' END,
    CASE WHEN coalesce({_strip('trip_seconds')} <> '', false) AND {_num('trip_seconds')} IS NULL THEN 'trip_seconds' END,
    CASE WHEN NOT coalesce({_valid_day('dt')}, false) THEN 'dt' END) AS reasons
  FROM raw_trips
) WHERE reasons <> ''
"""

_KEYED_VALID = f"SELECT *, {_RAW_KEY} AS business_key FROM raw_trips WHERE {_valid_day('dt')}"

# Trips delivered more than once with differing non-key fields.
CONFLICTING_REDELIVERIES = f"""
WITH k AS ({_KEYED_VALID})
SELECT dt, business_key, count(*) AS copies,
       count(DISTINCT (tips, trip_seconds, payment_type, company, trip_id, extras, tolls, trip_total)) AS variants,
       arg_min_null(tips, (part_file, line_no)) AS first_tips,
       arg_max_null(tips, (part_file, line_no)) AS last_tips
FROM k GROUP BY dt, business_key
HAVING count(DISTINCT (tips, trip_seconds, payment_type, company, trip_id, extras, tolls, trip_total)) >= 2
"""

# Per valid raw day: lines that arrived after the day's first file.
LATE_ARRIVALS_REPORT = f"""
WITH k AS ({_KEYED_VALID}),
day AS (SELECT dt, min(part_file) AS first_file, count(DISTINCT part_file) AS files, count(*) AS rows FROM k GROUP BY dt),
firsts AS (SELECT dt, business_key, min(part_file) AS key_file FROM k GROUP BY dt, business_key)
SELECT d.dt, d.first_file, d.files, d.rows,
       (SELECT count(*) FROM k WHERE k.dt = d.dt AND k.part_file > d.first_file) AS late_rows,
       (SELECT count(*) FROM firsts f WHERE f.dt = d.dt AND f.key_file > d.first_file) AS late_new,
       (SELECT count(*) FROM k WHERE k.dt = d.dt AND k.part_file > d.first_file)
         - (SELECT count(*) FROM firsts f WHERE f.dt = d.dt AND f.key_file > d.first_file) AS late_copies
FROM day d
"""

_TRIP_COLUMNS = (
    "business_key, trip_start_timestamp, trip_end_timestamp, trip_date, trip_hour, weekday, is_weekend, "
    "trip_miles, fare, tips, trip_seconds, pickup_community_area, dropoff_community_area, taxi_id, "
    "payment_type, company, trip_id, trip_total, extras, tolls, outlier_trip_miles, outlier_fare, "
    "outlier_trip_seconds"
)


def _area_label(c: str) -> str:
    return rf"regexp_replace({_strip(c)}, '^([+-]?[0-9]+)\.0+$', '\1')"


def _clean(c: str, n: int) -> str:
    return f"substr(nullif({_strip(c)}, ''), 1, {n})"


def conformed(staged_sql: str) -> str:
    """Staged rows (as produced by ``staged_sql``) conformed to the trip table columns, with ``dt``."""
    return f"""
SELECT lower({_strip('business_key')}) AS business_key,
       CAST(trip_start_timestamp AS TIMESTAMP) AS trip_start_timestamp,
       CAST(trip_end_timestamp AS TIMESTAMP) AS trip_end_timestamp,
       trip_date, trip_hour, weekday, is_weekend, trip_miles, fare, tips, trip_seconds,
       {_area_label('pickup_community_area')} AS pickup_community_area,
       {_area_label('dropoff_community_area')} AS dropoff_community_area,
       {_clean('taxi_id', 64)} AS taxi_id, {_clean('payment_type', 64)} AS payment_type,
       {_clean('company', 128)} AS company, {_clean('trip_id', 64)} AS trip_id,
       {_num('trip_total')} AS trip_total, {_num('extras')} AS extras, {_num('tolls')} AS tolls,
       outlier_trip_miles, outlier_fare, outlier_trip_seconds, dt
FROM ({staged_sql})
WHERE lower({_strip('business_key')}) <> ''
"""


def upserted(staged_sql: str) -> str:
    """loaded_trips after upserting the staged rows of ``staged_sql`` (run clock 2024-04-30T07:00Z)."""
    return f"""
WITH latest AS (
  SELECT * FROM ({conformed(staged_sql)})
  QUALIFY row_number() OVER (PARTITION BY business_key ORDER BY dt DESC) = 1
), new_rows AS (
  SELECT {_TRIP_COLUMNS}, TIMESTAMPTZ '2024-04-30 07:00:00+00' AS loaded_at FROM latest
)
SELECT {_TRIP_COLUMNS}, loaded_at FROM loaded_trips
WHERE business_key NOT IN (SELECT business_key FROM new_rows)
UNION ALL
SELECT * FROM new_rows
"""


_CONFORMED_RECENT = f"""
SELECT lower({_strip('business_key')}) AS business_key,
       CAST(trip_start_timestamp AS TIMESTAMP) AS trip_start_timestamp,
       CAST(trip_end_timestamp AS TIMESTAMP) AS trip_end_timestamp,
       trip_date, trip_hour, weekday, is_weekend, trip_miles, fare, tips, trip_seconds,
       {_area_label('pickup_community_area')} AS pickup_community_area,
       {_area_label('dropoff_community_area')} AS dropoff_community_area,
       {_clean('taxi_id', 64)} AS taxi_id, {_clean('payment_type', 64)} AS payment_type,
       {_clean('company', 128)} AS company, {_clean('trip_id', 64)} AS trip_id,
       {_num('trip_total')} AS trip_total, {_num('extras')} AS extras, {_num('tolls')} AS tolls,
       outlier_trip_miles, outlier_fare, outlier_trip_seconds, dt
FROM ({STAGE_RECENT_DAYS})
WHERE lower({_strip('business_key')}) <> ''
"""

# The trip table after upserting the seven latest staged days into loaded_trips.
LOAD_UPSERT_TRIPS = f"""
WITH latest AS (
  SELECT * FROM ({_CONFORMED_RECENT})
  QUALIFY row_number() OVER (PARTITION BY business_key ORDER BY dt DESC) = 1
), new_rows AS (
  SELECT {_TRIP_COLUMNS}, TIMESTAMPTZ '2024-04-30 07:00:00+00' AS loaded_at FROM latest
)
SELECT {_TRIP_COLUMNS}, loaded_at FROM loaded_trips
WHERE business_key NOT IN (SELECT business_key FROM new_rows)
UNION ALL
SELECT * FROM new_rows
"""

# Counts of that upsert.
LOAD_AUDIT = f"""
WITH b AS ({_CONFORMED_RECENT}),
after AS ({LOAD_UPSERT_TRIPS}),
n AS (SELECT (SELECT count(*) FROM after) - (SELECT count(*) FROM loaded_trips) AS grown)
SELECT count(DISTINCT b.dt) AS partitions, count(*) AS attempted,
       greatest(max(n.grown), 0)::BIGINT AS inserted,
       greatest(count(*) - greatest(max(n.grown), 0), 0)::BIGINT AS updated
FROM b, n
"""

_COMPARED = [c.strip() for c in _TRIP_COLUMNS.split(",") if c.strip() != "business_key"]


def _named(condition: str) -> str:
    return "concat_ws(',', " + ", ".join(f"CASE WHEN {condition.format(c=c)} THEN '{c}' END" for c in _COMPARED) + ")"


# Every trip that the load wrote: whether it is new, which columns differ from before and which lost their value.
LOAD_CHANGE_LOG = f"""
WITH pairs AS (
  SELECT n.business_key, o.business_key IS NOT NULL AS held,
         {_named("o.business_key IS NOT NULL AND n.{c} IS DISTINCT FROM o.{c}")} AS changed_columns,
         {_named("n.{c} IS NULL AND o.{c} IS NOT NULL")} AS lost_columns
  FROM ({LOAD_UPSERT_TRIPS}) n LEFT JOIN loaded_trips o ON n.business_key = o.business_key
  WHERE n.business_key IN (SELECT business_key FROM ({_CONFORMED_RECENT}))
)
SELECT business_key, CASE WHEN NOT held THEN 'inserted' WHEN changed_columns <> '' THEN 'updated' ELSE 'unchanged' END AS change,
       changed_columns, lost_columns
FROM pairs
"""

# Approximate distinct taxis per day: the exact count it estimates, and exact trips.
EXACT_ACTIVE_TAXIS_DAILY = """
SELECT trip_date, count(DISTINCT nullif(taxi_id, '')) AS active_taxis, count(*) AS trips
FROM loaded_trips WHERE trip_date IS NOT NULL GROUP BY trip_date
"""

_FEED = (
    "trip_id", "taxi_id", "trip_start_timestamp", "trip_end_timestamp", "trip_seconds", "trip_miles",
    "pickup_community_area", "dropoff_community_area", "fare", "tips", "tolls", "extras", "trip_total",
    "payment_type", "company",
)
_CLOCK = "TIMESTAMPTZ '2024-04-30 07:00:00+00'"


def _pulled(bound: str) -> str:
    """Objects of each offset's last successful page with page position, start and day, from ``bound`` on."""
    fields = ", ".join(f"obj->>'{f}' AS {f}" for f in _FEED)
    return f"""
WITH pages AS (
  SELECT page_offset, body FROM api_pages WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY page_offset ORDER BY attempt DESC) = 1
), objs AS (
  SELECT page_offset, unnest(CAST(body AS JSON[])) AS obj,
         unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
  FROM pages
), rows AS (
  SELECT page_offset, pos, {fields}, CAST(obj->'pickup_centroid_location' AS VARCHAR) AS pickup_centroid_location,
         timezone('UTC', {_ts("obj->>'trip_start_timestamp'")}) AS start_utc
  FROM objs
)
SELECT page_offset, pos, strftime(start_utc, '%Y-%m-%d') AS dt, {', '.join(_FEED)}, pickup_centroid_location, start_utc
FROM rows WHERE start_utc >= ({bound})
"""


_STATE_BOUND = (
    "SELECT coalesce((SELECT last_watermark FROM ingest_state WHERE last_run_utc IS NOT NULL "
    "ORDER BY last_run_utc DESC LIMIT 1) - INTERVAL 6 HOUR, "
    f"date_trunc('second', {_CLOCK} - INTERVAL 60 DAY))"
)
_FIRST_BOUND = f"SELECT date_trunc('second', {_CLOCK} - INTERVAL 60 DAY)"

# Rows of an incremental pull from the saved cursor minus six hours.
INGEST_API_PULL = f"SELECT dt, {', '.join(_FEED)}, pickup_centroid_location FROM ({_pulled(_STATE_BOUND)})"
# Rows of a first pull (no cursor): the last 60 days before the run clock.
INGEST_FIRST_RUN = f"SELECT dt, {', '.join(_FEED)}, pickup_centroid_location FROM ({_pulled(_FIRST_BOUND)})"
# The cursor record saved by the incremental pull.
INGEST_WATERMARK_ADVANCE = f"""
SELECT coalesce(
         date_trunc('second', (SELECT max(start_utc) FROM ({_pulled(_STATE_BOUND)}))),
         (SELECT last_watermark FROM ingest_state WHERE last_run_utc IS NOT NULL ORDER BY last_run_utc DESC LIMIT 1),
         ({_STATE_BOUND})) AS last_watermark,
       {_CLOCK} AS last_run_utc,
       (SELECT count(*) FROM ({_pulled(_STATE_BOUND)})) AS rows_downloaded
"""

def _extended_raw() -> str:
    """raw_trips plus the incremental pull, appended as later files (one per page and day)."""
    fields = ", ".join(_FEED)
    pulled = _pulled(_STATE_BOUND)
    first = (
        "(SELECT 1 + coalesce(max(try_cast(regexp_extract(part_file, '^part-([0-9]+)', 1) AS BIGINT)), 0) "
        "FROM raw_trips)"
    )
    return f"""
SELECT dt, part_file, line_no, {fields}, pickup_centroid_location FROM raw_trips
UNION ALL
SELECT p.dt, printf('part-%05d.jsonl.gz', {first} + f.file_rank - 1) AS part_file,
       row_number() OVER (PARTITION BY p.page_offset, p.dt ORDER BY p.pos) AS line_no,
       {', '.join('p.' + c for c in _FEED)}, p.pickup_centroid_location
FROM ({pulled}) p
JOIN (SELECT page_offset, dt, row_number() OVER (ORDER BY page_offset, dt) AS file_rank
      FROM (SELECT DISTINCT page_offset, dt FROM ({pulled}))) f
  ON p.page_offset = f.page_offset AND p.dt = f.dt
"""


_MART_SQL = {
    "daily_kpis": DAILY_KPIS,
    "hourly_kpis": HOURLY_KPIS,
    "taxi_daily_kpis": TAXI_DAILY_KPIS,
    "zone_daily_kpis": ZONE_DAILY_KPIS,
    "payment_mix_daily": PAYMENT_MIX_DAILY,
    "executive_kpis": EXECUTIVE_KPIS,
}
_MART_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS mart, (SELECT count(*) FROM ({sql})) AS n" for name, sql in _MART_SQL.items()
)

# Rows per mart written by the mart rebuild.
BUILD_MARTS = f"SELECT mart, n AS row_count FROM ({_MART_COUNTS})"
# Rows per mart exported as CSV.
EXPORT_MARTS_CSV = f"SELECT mart, n AS rows_exported FROM ({_MART_COUNTS})"
# Rows found in each export folder against the mart's rows.
EXPORT_AUDIT = f"SELECT mart, n AS rows_written, n AS rows_expected FROM ({_MART_COUNTS})"

_DAYS_OF_MARTS = " UNION ALL ".join(
    f"SELECT '{name}' AS mart, trip_date, count(*) AS n, sum(total_revenue) AS revenue "
    f"FROM ({sql.replace('loaded_trips', 'changed')}) GROUP BY trip_date"
    for name, sql in _MART_SQL.items()
)
# Each mart's rows on the days that the upsert changed: those of its batch and of the stored rows it replaced.
REFRESH_TOUCHED_MARTS = f"""
WITH changed AS MATERIALIZED ({LOAD_UPSERT_TRIPS}),
written AS (SELECT business_key, trip_date FROM changed WHERE loaded_at = TIMESTAMPTZ '2024-04-30 07:00:00+00'),
touched AS (
  SELECT trip_date FROM written
  UNION SELECT l.trip_date FROM loaded_trips l JOIN written w ON l.business_key = w.business_key
),
marts AS ({_DAYS_OF_MARTS})
SELECT m.mart, t.trip_date, coalesce(d.n, 0) AS row_count, d.revenue AS total_revenue
FROM (SELECT DISTINCT mart FROM marts) m CROSS JOIN touched t
LEFT JOIN marts d ON d.mart = m.mart AND d.trip_date = t.trip_date
WHERE t.trip_date IS NOT NULL
"""

# Failing rows per trip date and check of the trip table.
DATA_QUALITY_GATE = """
WITH checked AS (
  SELECT trip_date, unnest([
    {'name': 'key_format', 'failed': NOT regexp_full_match(business_key, '[0-9a-f]{64}')},
    {'name': 'start_missing', 'failed': trip_start_timestamp IS NULL},
    {'name': 'calendar', 'failed': trip_start_timestamp IS NOT NULL AND (
      trip_date IS DISTINCT FROM trip_start_timestamp::DATE OR trip_hour IS DISTINCT FROM hour(trip_start_timestamp)
      OR weekday IS DISTINCT FROM isodow(trip_start_timestamp) - 1 OR is_weekend IS DISTINCT FROM (isodow(trip_start_timestamp) > 5))},
    {'name': 'end_before_start', 'failed': trip_end_timestamp < trip_start_timestamp},
    {'name': 'negative', 'failed': least(trip_miles, fare, tips, trip_seconds) < 0},
    {'name': 'text_length', 'failed': greatest(length(taxi_id), length(payment_type), length(trip_id)) > 64 OR length(company) > 128}
  ]) AS c FROM loaded_trips
)
SELECT trip_date, c.name AS check_name, count(*) AS rows_checked, count(*) FILTER (c.failed) AS rows_failed
FROM checked GROUP BY ALL
"""

_EXTENDED = f"({_extended_raw()})"
# The trip table after the whole refresh: pull, stage the seven latest days of the extended raw layer, upsert.
REFRESH_ALL = upserted(_staging(f"dt IN ({_latest_days(_EXTENDED)})", _EXTENDED))

# Jobs stated by the SQL above.
BY_JOB = {
    "business_key": BUSINESS_KEY,
    "latest_partitions": LATEST_PARTITIONS,
    "stage_recent_days": STAGE_RECENT_DAYS,
    "stage_backfill_all_days": STAGE_BACKFILL_ALL_DAYS,
    "stage_audit": STAGE_AUDIT,
    "outlier_thresholds_daily": OUTLIER_THRESHOLDS_DAILY,
    "daily_kpis": DAILY_KPIS,
    "hourly_kpis": HOURLY_KPIS,
    "taxi_daily_kpis": TAXI_DAILY_KPIS,
    "zone_daily_kpis": ZONE_DAILY_KPIS,
    "taxi_shifts": TAXI_SHIFTS,
    "payment_mix_daily": PAYMENT_MIX_DAILY,
    "executive_kpis": EXECUTIVE_KPIS,
    "payment_mix_share": PAYMENT_MIX_SHARE,
    "mart_reconciliation": MART_RECONCILIATION,
    "api_page_audit": API_PAGE_AUDIT,
    "normalize_columns": NORMALIZE_COLUMNS,
    "union_by_name": UNION_BY_NAME,
    "quarantine_invalid_rows": QUARANTINE_INVALID_ROWS,
    "conflicting_redeliveries": CONFLICTING_REDELIVERIES,
    "late_arrivals_report": LATE_ARRIVALS_REPORT,
    "load_upsert_trips": LOAD_UPSERT_TRIPS,
    "load_audit": LOAD_AUDIT,
    "load_change_log": LOAD_CHANGE_LOG,
    "ingest_api_pull": INGEST_API_PULL,
    "ingest_first_run": INGEST_FIRST_RUN,
    "ingest_watermark_advance": INGEST_WATERMARK_ADVANCE,
    "refresh_all": REFRESH_ALL,
    "build_marts": BUILD_MARTS,
    "export_marts_csv": EXPORT_MARTS_CSV,
    "export_audit": EXPORT_AUDIT,
    "refresh_touched_marts": REFRESH_TOUCHED_MARTS,
    "data_quality_gate": DATA_QUALITY_GATE,
}
