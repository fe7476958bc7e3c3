"""DuckDB statements of what the queries return, used to check the Spark jobs.

Each statement is one query over views named like the input tables
(``messages``, ``meter_readings``, ``plug_readings``, ``register_readings``,
``registers``, ``devices``, ``sites``). They state the results in the most
direct way, with windows over whole series, which is exactly what the Spark
jobs avoid for scale; agreeing results show that the day-partitioned plans
with carried boundaries compute the same thing.

DuckDB reads a repeated autumn wall-clock hour as the later instant, so the
meter time conversion below moves such times one hour back to the earlier one.
"""

from __future__ import annotations

_ZONE = "'Europe/Berlin'"
_AFTER = "TIMESTAMPTZ '2024-06-01 00:00:00+00'"


def _latest(*fields: str, table: str, order: str = "written_at") -> str:
    return ",\n".join(
        f"(max({{'w': {order}, 'v': {f}}}) FILTER (WHERE {f} IS NOT NULL)).v AS {f}" for f in fields
    ) + f"\n    FROM {table}"


MERGED_METER = f"""merged_meter AS (
    SELECT site_id, time,
    {_latest('watt', 'kwh_total_in', 'kwh_total_out', table='meter_readings')}
    GROUP BY site_id, time
)"""

MERGED_PLUG = f"""merged_plug AS (
    SELECT site_id, room, time,
    {_latest('watt_now', 'watt_last', 'kwh_total', table='plug_readings')}
    GROUP BY site_id, room, time
)"""

MERGED_PV = """merged_pv AS (
    SELECT p.site_id, p.time, p.watt_now, p.watt_last, p.kwh_total
    FROM merged_plug p JOIN sites s ON p.site_id = s.site_id AND p.room = s.pv_room
)"""


def _series_chain(meter: str, pv: str) -> str:
    """CTEs from two merged series (`meter`, `pv`) to the repaired minutes and daily tables."""
    return f"""
meter_rates AS (
    SELECT site_id, time, watt, kwh_total_in, kwh_total_out,
           (epoch_us(time) - lag(epoch_us(time)) OVER w) / 1e6 AS elapsed,
           (kwh_total_in - lag(kwh_total_in) OVER w) / ((epoch_us(time) - lag(epoch_us(time)) OVER w) / 1e6) AS rate_in,
           (kwh_total_out - lag(kwh_total_out) OVER w) / ((epoch_us(time) - lag(epoch_us(time)) OVER w) / 1e6) AS rate_out
    FROM {meter} WINDOW w AS (PARTITION BY site_id ORDER BY time)
),
meter_derived AS (
    SELECT *, (rate_in - rate_out) * 1000 * 3600 AS derived FROM meter_rates
),
meter_buckets AS (
    SELECT site_id, to_timestamp((epoch_us(time) // 60000000) * 60) AS time,
           avg(watt) AS watt, avg(derived) AS derived,
           arg_max(kwh_total_in, time) FILTER (WHERE kwh_total_in IS NOT NULL) AS kwh_total_in,
           arg_max(kwh_total_out, time) FILTER (WHERE kwh_total_out IS NOT NULL) AS kwh_total_out
    FROM meter_derived GROUP BY 1, 2
),
meter_dense AS (
    SELECT g.site_id, g.time, b.watt, b.derived, b.kwh_total_in, b.kwh_total_out
    FROM (SELECT site_id, unnest(generate_series(min(time), max(time), INTERVAL 1 MINUTE)) AS time
          FROM meter_buckets GROUP BY site_id) g
    LEFT JOIN meter_buckets b USING (site_id, time)
),
meter_est AS (
    SELECT *, last_value(derived IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY time DESC
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS estimate
    FROM meter_dense
),
meter_filled AS (
    SELECT site_id, time, round_even(coalesce(watt, estimate) * 10, 0) / 10 AS watt, kwh_total_in, kwh_total_out
    FROM meter_est
),
pv_derived AS (
    SELECT site_id, time, watt_last, kwh_total,
           (kwh_total - lag(kwh_total) OVER w) / ((epoch_us(time) - lag(epoch_us(time)) OVER w) / 1e6) * 1000 * 3600 AS derived
    FROM {pv} WINDOW w AS (PARTITION BY site_id ORDER BY time)
),
pv_smooth AS (
    SELECT *, round_even(avg(derived) OVER (PARTITION BY site_id ORDER BY time
              ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) * 1000, 0) / 1000 AS smoothed
    FROM pv_derived
),
pv_buckets AS (
    SELECT site_id, to_timestamp((epoch_us(time) // 60000000) * 60) AS time,
           avg(watt_last) AS watt_last, avg(smoothed) AS smoothed,
           arg_max(kwh_total, time) FILTER (WHERE kwh_total IS NOT NULL) AS kwh_total
    FROM pv_smooth GROUP BY 1, 2
),
pv_dense AS (
    SELECT g.site_id, g.time, b.watt_last, b.smoothed, b.kwh_total
    FROM (SELECT site_id, unnest(generate_series(min(time), max(time), INTERVAL 1 MINUTE)) AS time
          FROM pv_buckets GROUP BY site_id) g
    LEFT JOIN pv_buckets b USING (site_id, time)
),
pv_filled AS (
    SELECT site_id, time,
           round_even(coalesce(watt_last, last_value(smoothed IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY time DESC
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) * 10, 0) / 10 AS watt_last,
           kwh_total
    FROM pv_dense
),
aligned AS (
    SELECT coalesce(m.site_id, p.site_id) AS site_id, coalesce(m.time, p.time) AS time, m.watt AS meter, p.watt_last AS pv
    FROM meter_filled m FULL OUTER JOIN pv_filled p ON m.site_id = p.site_id AND m.time = p.time
),
minutes AS (
    SELECT site_id, time, meter, pv,
           CASE WHEN meter + pv < 0 THEN 0.0 ELSE meter + pv END AS load
    FROM aligned
),
savings AS (
    SELECT *, least(load, pv) AS saving, least(load, pv) / 60 / 1000 AS kwh_saved FROM minutes
),
meter_first AS (
    SELECT site_id, CAST(timezone({_ZONE}, time) AS DATE) AS day,
           arg_min(kwh_total_in, time) FILTER (WHERE kwh_total_in IS NOT NULL) AS first_in,
           arg_min(kwh_total_out, time) FILTER (WHERE kwh_total_out IS NOT NULL) AS first_out
    FROM {meter} GROUP BY 1, 2
),
meter_days AS (
    SELECT g.site_id, g.day, f.first_in, f.first_out
    FROM (SELECT site_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
          FROM meter_first GROUP BY site_id) g
    LEFT JOIN meter_first f USING (site_id, day)
),
meter_delta AS (
    SELECT site_id, day,
           lead(first_in) OVER w - first_in AS kwh_in,
           lead(first_out) OVER w - first_out AS kwh_out
    FROM meter_days WINDOW w AS (PARTITION BY site_id ORDER BY day)
),
pv_first AS (
    SELECT site_id, CAST(timezone({_ZONE}, time) AS DATE) AS day,
           arg_min(kwh_total, time) FILTER (WHERE kwh_total IS NOT NULL) AS first_pv
    FROM {pv} GROUP BY 1, 2
),
pv_days AS (
    SELECT g.site_id, g.day, f.first_pv
    FROM (SELECT site_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
          FROM pv_first GROUP BY site_id) g
    LEFT JOIN pv_first f USING (site_id, day)
),
pv_delta AS (
    SELECT site_id, day, lead(first_pv) OVER (PARTITION BY site_id ORDER BY day) - first_pv AS kwh_pv FROM pv_days
),
energy AS (
    SELECT coalesce(m.site_id, p.site_id) AS site_id, coalesce(m.day, p.day) AS day,
           round_even(m.kwh_in * 1000, 0) / 1000 AS kwh_in,
           round_even(m.kwh_out * 1000, 0) / 1000 AS kwh_out,
           round_even(p.kwh_pv * 1000, 0) / 1000 AS kwh_pv
    FROM meter_delta m FULL OUTER JOIN pv_delta p ON m.site_id = p.site_id AND m.day = p.day
),
saved_sum AS (
    SELECT site_id, CAST(timezone({_ZONE}, time) AS DATE) AS day, sum(kwh_saved) AS kwh_saved FROM savings GROUP BY 1, 2
),
saved AS (
    SELECT g.site_id, g.day, round_even(coalesce(s.kwh_saved, 0) * 10, 0) / 10 AS kwh_saved
    FROM (SELECT site_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
          FROM saved_sum GROUP BY site_id) g
    LEFT JOIN saved_sum s USING (site_id, day)
),
daily AS (
    SELECT coalesce(e.site_id, s.site_id) AS site_id, coalesce(e.day, s.day) AS day,
           e.kwh_in, e.kwh_out, e.kwh_pv, s.kwh_saved
    FROM energy e FULL OUTER JOIN saved s ON e.site_id = s.site_id AND e.day = s.day
),
report AS (
    SELECT * FROM (SELECT *, max(day) OVER (PARTITION BY site_id) AS last_day FROM daily) WHERE day < last_day
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


_WHOLE = _with(MERGED_METER, MERGED_PLUG, MERGED_PV, _series_chain("merged_meter", "merged_pv"))

_NOW = "(SELECT max(time) FROM (SELECT time FROM merged_meter UNION ALL SELECT time FROM merged_pv))"
_WINDOWED = _with(
    MERGED_METER,
    MERGED_PLUG,
    MERGED_PV,
    f"""kept_meter AS (SELECT * FROM merged_meter WHERE time > {_AFTER} AND time > {_NOW} - INTERVAL 30 DAY)""",
    f"""kept_pv AS (SELECT * FROM merged_pv WHERE time > {_AFTER} AND time > {_NOW} - INTERVAL 30 DAY)""",
    _series_chain("kept_meter", "kept_pv"),
)

_LAST_DAY_METER = _with(
    MERGED_METER,
    MERGED_PLUG,
    MERGED_PV,
    """kept_meter AS (SELECT * FROM merged_meter WHERE time > (SELECT max(time) FROM merged_meter) - INTERVAL 1 DAY)""",
    """kept_pv AS (SELECT * FROM merged_pv WHERE time > (SELECT max(time) FROM merged_pv) - INTERVAL 1 DAY)""",
    _series_chain("kept_meter", "kept_pv"),
)

STORE_MERGE_METER = _with(MERGED_METER) + "\nSELECT * FROM merged_meter"
STORE_MERGE_PLUG = _with(MERGED_PLUG) + "\nSELECT * FROM merged_plug"
SELECT_PV_ROOM = _with(MERGED_PLUG, MERGED_PV) + "\nSELECT * FROM merged_pv"
SERIES_ORDER = STORE_MERGE_METER + " ORDER BY site_id, time"

FILTER_TIME = (
    _with(MERGED_METER)
    + "\nSELECT * FROM merged_meter WHERE time > "
    + _AFTER
    + " AND time > (SELECT max(time) FROM merged_meter) - INTERVAL 30 DAY"
)

UTC_TO_LOCAL = _with(MERGED_METER) + f"""
SELECT site_id, time, timezone({_ZONE}, time) AS local_time, CAST(timezone({_ZONE}, time) AS DATE) AS day
FROM merged_meter"""

FORMAT_UTC = _with(MERGED_METER) + """
SELECT site_id, time, strftime(timezone('UTC', time), '%Y-%m-%dT%H:%M:%SZ') AS time_text FROM merged_meter"""

COUNTER_SPAN = _with(MERGED_METER) + """
SELECT site_id, max(kwh_total_in) - min(kwh_total_in) AS span_in, max(kwh_total_out) - min(kwh_total_out) AS span_out
FROM merged_meter GROUP BY site_id"""

ELAPSED_SECONDS = _WHOLE + "\nSELECT site_id, time, elapsed FROM meter_rates"
COUNTER_RATE = _WHOLE + "\nSELECT site_id, time, rate_in, rate_out FROM meter_rates"
METER_COUNTER_POWER = _WHOLE + "\nSELECT site_id, time, derived FROM meter_derived"
PV_COUNTER_POWER = _WHOLE + "\nSELECT site_id, time, derived FROM pv_derived"
PV_RATE_SMOOTHING = _WHOLE + "\nSELECT site_id, time, smoothed FROM pv_smooth"
RESAMPLE_METER_MINUTES = _WHOLE + "\nSELECT site_id, time, watt, derived, kwh_total_in, kwh_total_out FROM meter_buckets"
RESAMPLE_PV_MINUTES = _WHOLE + "\nSELECT site_id, time, watt_last, smoothed, kwh_total FROM pv_buckets"
DENSIFY_METER_MINUTES = _WHOLE + "\nSELECT site_id, time, watt, derived, kwh_total_in, kwh_total_out FROM meter_dense"
FILL_BACKWARD_ESTIMATE = _WHOLE + "\nSELECT site_id, time, estimate FROM meter_est"
FILL_METER_GAPS = _WHOLE + "\nSELECT site_id, time, watt, kwh_total_in, kwh_total_out FROM meter_filled"
FILL_PV_GAPS = _WHOLE + "\nSELECT site_id, time, watt_last, kwh_total FROM pv_filled"
GAP_MINUTES = _WHOLE + "\nSELECT site_id, time, watt FROM meter_filled WHERE kwh_total_in IS NULL"
ALIGN_MINUTES = _WHOLE + "\nSELECT site_id, time, meter, pv FROM aligned"
SELF_CONSUMPTION = _WHOLE + "\nSELECT site_id, time, meter, pv, load, saving, kwh_saved FROM savings"
TOTAL_IMPORT = _WHOLE + """
SELECT site_id, coalesce(sum(CASE WHEN meter < 0 THEN 0.0 ELSE meter END), 0) / 1000 / 60 AS kwh_import
FROM savings GROUP BY site_id"""
SMOOTH_POWER = _WHOLE + """
SELECT site_id, time,
       avg(meter + pv) OVER w AS smooth_sum,
       avg(pv) OVER w AS smooth_pv
FROM aligned WINDOW w AS (PARTITION BY site_id ORDER BY time ROWS BETWEEN 8 PRECEDING AND CURRENT ROW)"""
DAILY_FIRST_COUNTERS = _WHOLE + "\nSELECT site_id, day, first_in, first_out FROM meter_days"
NEXT_DAY_DELTA = _WHOLE + "\nSELECT site_id, day, kwh_in, kwh_out FROM meter_delta"
DAILY_IMPORT_EXPORT = _WHOLE + """
SELECT site_id, day, round_even(kwh_in * 1000, 0) / 1000 AS kwh_in, round_even(kwh_out * 1000, 0) / 1000 AS kwh_out
FROM (SELECT *, max(day) OVER (PARTITION BY site_id) AS last_day FROM meter_delta) WHERE day < last_day"""
DAILY_ENERGY = _WHOLE + "\nSELECT site_id, day, kwh_in, kwh_out, kwh_pv FROM energy"
DAILY_SAVED_ENERGY = _WHOLE + "\nSELECT site_id, day, kwh_saved FROM saved"
ALIGN_DAYS = _WHOLE + "\nSELECT site_id, day, kwh_in, kwh_out, kwh_pv, kwh_saved FROM daily"
DROP_LAST_DAY = _WHOLE + "\nSELECT site_id, day, kwh_in, kwh_out, kwh_pv, kwh_saved FROM report"
DAILY_SAVINGS_REPORT = _WINDOWED + "\nSELECT site_id, day, kwh_in, kwh_out, kwh_pv, kwh_saved FROM report"
MINUTE_REPORT = _WINDOWED + "\nSELECT site_id, time, meter, pv, load, saving FROM savings"
BACKFILL_METER_GAPS = _LAST_DAY_METER + "\nSELECT site_id, time, watt FROM meter_filled WHERE kwh_total_in IS NULL"
BACKFILL_PV_GAPS = _LAST_DAY_METER + """
SELECT f.site_id, s.pv_room AS room, f.time, f.watt_last
FROM pv_filled f JOIN sites s ON f.site_id = s.site_id WHERE f.kwh_total IS NULL"""

# ---------------------------------------------------------------- messages

_METER_TOPIC = "'tele/tasmota_MT681/SENSOR'"
_PLUG_TOPIC = "regexp_full_match(topic, '[^/]*/status/switch:0')"

FILTER_TOPICS = f"SELECT * FROM messages WHERE topic = {_METER_TOPIC} OR {_PLUG_TOPIC}"

ROUTE_TOPICS = f"""
SELECT DISTINCT seq, topic,
       CASE WHEN topic = {_METER_TOPIC} THEN 'meter' WHEN {_PLUG_TOPIC} THEN 'plug' END AS kind
FROM messages"""

TOPIC_DEVICE = "SELECT DISTINCT seq, topic, split_part(topic, '/', 1) AS device FROM messages"

EXTRACT_POWER = f"""
SELECT DISTINCT seq,
       CAST(trunc(TRY_CAST(trim(regexp_extract(payload, '"Power_cur":([^,}}]*)', 1)) AS DOUBLE)) AS INTEGER) AS power
FROM messages WHERE topic = {_METER_TOPIC} AND payload IS NOT NULL"""

# One row per subscribed message (copies included) with its parsed fields and reject reason.
_CLASSIFIED = f"""classified AS (
    SELECT m.*, d.room,
           CASE WHEN m.topic = {_METER_TOPIC} THEN 'meter' ELSE 'plug' END AS kind,
           CASE WHEN json_valid(m.payload) THEN m.payload END AS vp
    FROM messages m
    LEFT JOIN (SELECT DISTINCT site_id, device, room FROM devices) d
      ON m.topic <> {_METER_TOPIC} AND d.site_id = m.site_id AND d.device = split_part(m.topic, '/', 1)
    WHERE m.topic = {_METER_TOPIC} OR regexp_full_match(m.topic, '[^/]*/status/switch:0')
),
objects AS (
    SELECT *, coalesce(json_type(vp) = 'OBJECT', false) AS is_object FROM classified
),
fields AS (
    SELECT *,
           CASE WHEN is_object THEN json_extract_string(vp, '$.Time') END AS local_text,
           CASE WHEN is_object THEN TRY_CAST(json_extract_string(vp, '$.MT681.Power_cur') AS DOUBLE) END AS power,
           CASE WHEN is_object THEN TRY_CAST(json_extract_string(vp, '$.MT681.Total_in') AS DOUBLE) END AS t_in,
           CASE WHEN is_object THEN TRY_CAST(json_extract_string(vp, '$.MT681.Total_out') AS DOUBLE) END AS t_out,
           CASE WHEN is_object THEN TRY_CAST(json_extract_string(vp, '$.apower') AS DOUBLE) END AS apower,
           CASE WHEN is_object THEN TRY_CAST(json_extract_string(vp, '$.aenergy.total') AS DOUBLE) END AS total,
           CASE WHEN is_object AND regexp_full_match(json_extract_string(vp, '$.aenergy.minute_ts'), '\\s*[+-]?[0-9]+\\s*')
                THEN TRY_CAST(trim(json_extract_string(vp, '$.aenergy.minute_ts')) AS BIGINT) END AS minute_ts,
           CASE WHEN is_object AND json_type(vp, '$.aenergy.by_minute') = 'ARRAY'
                 AND coalesce(list_bool_and(list_transform(json_extract_string(vp, '$.aenergy.by_minute[*]'),
                                                           lambda x: TRY_CAST(x AS DOUBLE) IS NOT NULL)), true)
                THEN list_transform(json_extract_string(vp, '$.aenergy.by_minute[*]'), lambda x: TRY_CAST(x AS DOUBLE))
           END AS by_minute
    FROM objects
),
timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(local_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-2][0-9]:[0-5][0-9]:[0-5][0-9]')
                THEN TRY_CAST(replace(local_text, 'T', ' ') AS TIMESTAMP) END AS wall
    FROM fields
),
converted AS (
    SELECT *,
           CASE WHEN timezone({_ZONE}, timezone({_ZONE}, wall) - INTERVAL 1 HOUR) = wall
                THEN timezone({_ZONE}, wall) - INTERVAL 1 HOUR ELSE timezone({_ZONE}, wall) END AS meter_time
    FROM timed
),
decoded AS (
    SELECT *,
           CASE
             WHEN kind = 'plug' AND room IS NULL THEN 'unknown_device'
             WHEN NOT is_object THEN 'invalid_json'
             WHEN kind = 'meter' AND (local_text IS NULL OR power IS NULL OR t_in IS NULL OR t_out IS NULL) THEN 'missing_field'
             WHEN kind = 'plug' AND (apower IS NULL OR total IS NULL OR by_minute IS NULL OR minute_ts IS NULL) THEN 'missing_field'
             WHEN kind = 'plug' AND len(by_minute) < 2 THEN 'short_by_minute'
             WHEN kind = 'meter' AND meter_time IS NULL THEN 'bad_time'
           END AS reason
    FROM converted
)"""

DECODE_METER = _with(_CLASSIFIED) + """
SELECT DISTINCT seq, site_id, meter_time AS time, power AS watt, t_in AS kwh_total_in, t_out AS kwh_total_out
FROM decoded WHERE kind = 'meter' AND reason IS NULL"""

DECODE_PLUG = _with(_CLASSIFIED) + """
SELECT DISTINCT seq, site_id, room, to_timestamp(minute_ts) AS time, apower AS watt_now,
       round_even(by_minute[2] * 60 / 1000 * 10, 0) / 10 AS watt_last,
       round_even(total / 1000 * 1000, 0) / 1000 AS kwh_total
FROM decoded WHERE kind = 'plug' AND reason IS NULL"""

MESSAGE_REJECTS = _with(_CLASSIFIED) + """
SELECT DISTINCT seq, site_id, topic, payload, received_at, reason FROM decoded WHERE reason IS NOT NULL"""

LOOKUP_ROOM = f"""
SELECT DISTINCT m.seq, m.site_id, split_part(m.topic, '/', 1) AS device, d.room
FROM messages m JOIN (SELECT DISTINCT site_id, device, room FROM devices) d
  ON d.site_id = m.site_id AND d.device = split_part(m.topic, '/', 1)
WHERE {_PLUG_TOPIC}"""

UNKNOWN_DEVICES = f"""
SELECT DISTINCT m.seq, m.site_id, split_part(m.topic, '/', 1) AS device, m.topic
FROM messages m
WHERE {_PLUG_TOPIC}
  AND NOT EXISTS (SELECT 1 FROM devices d WHERE d.site_id = m.site_id AND d.device = split_part(m.topic, '/', 1))"""

INGEST_MESSAGES_BATCH = _with(
    _CLASSIFIED,
    """meter_points AS (
    SELECT site_id, meter_time AS time, power AS watt, t_in AS kwh_total_in, t_out AS kwh_total_out, received_at, seq
    FROM decoded WHERE kind = 'meter' AND reason IS NULL
)""",
    """plug_points AS (
    SELECT site_id, room, to_timestamp(minute_ts) AS time, apower AS watt_now,
           round_even(by_minute[2] * 60 / 1000 * 10, 0) / 10 AS watt_last,
           round_even(total / 1000 * 1000, 0) / 1000 AS kwh_total, received_at, seq
    FROM decoded WHERE kind = 'plug' AND reason IS NULL
)""",
) + """
SELECT 'meter' AS kind, site_id, NULL::VARCHAR AS room, time,
       (max({'r': received_at, 's': seq, 'v': watt}) FILTER (WHERE watt IS NOT NULL)).v AS watt,
       (max({'r': received_at, 's': seq, 'v': kwh_total_in}) FILTER (WHERE kwh_total_in IS NOT NULL)).v AS kwh_total_in,
       (max({'r': received_at, 's': seq, 'v': kwh_total_out}) FILTER (WHERE kwh_total_out IS NOT NULL)).v AS kwh_total_out,
       NULL::DOUBLE AS watt_now, NULL::DOUBLE AS watt_last, NULL::DOUBLE AS kwh_total
FROM meter_points GROUP BY site_id, time
UNION ALL
SELECT 'plug', site_id, room, time, NULL, NULL, NULL,
       (max({'r': received_at, 's': seq, 'v': watt_now}) FILTER (WHERE watt_now IS NOT NULL)).v,
       (max({'r': received_at, 's': seq, 'v': watt_last}) FILTER (WHERE watt_last IS NOT NULL)).v,
       (max({'r': received_at, 's': seq, 'v': kwh_total}) FILTER (WHERE kwh_total IS NOT NULL)).v
FROM plug_points GROUP BY site_id, room, time"""

# ---------------------------------------------------------------- registers

SCALE_REGISTERS = """
SELECT r.site_id, r.time, r.code, g.name,
       round_even(r.raw_value / g.divisor * pow(10, g.digits), 0) / pow(10, g.digits) AS value
FROM register_readings r JOIN registers g ON r.code = g.code"""

INGEST_REGISTER_READINGS = f"""
WITH scaled AS ({SCALE_REGISTERS})
SELECT site_id, time,
       max(value) FILTER (WHERE name = 'watt') AS watt,
       max(value) FILTER (WHERE name = 'kwh_total_in') AS kwh_total_in,
       max(value) FILTER (WHERE name = 'kwh_total_out') AS kwh_total_out
FROM scaled WHERE name IN ('kwh_total_in', 'watt', 'kwh_total_out')
GROUP BY site_id, time"""

# ---------------------------------------------------------------- stores that several steps write to


def _overlay(base: str, later: str, keys: str, *fields: str) -> str:
    """Points of `base` with those of `later` written over them, field by field."""
    values = ", ".join(f"coalesce(l.{f}, b.{f}) AS {f}" for f in fields)
    return f"(SELECT {keys}, {values} FROM {base} b FULL JOIN {later} l USING ({keys}))"


_METER = ("site_id, time", "watt", "kwh_total_in", "kwh_total_out")
_PLUG = ("site_id, room, time", "watt_now", "watt_last", "kwh_total")


def _pv_of(plugs: str) -> str:
    return f"(SELECT p.* FROM {plugs} p JOIN sites s ON p.site_id = s.site_id AND p.room = s.pv_room)"


def _chain_over(meter: str, pv: str, now: str, days: int, result: str) -> str:
    """`result` from the repair and report of the last `days` before `now`."""
    return f"""(WITH kept_meter AS (SELECT * FROM {meter} WHERE time > {_AFTER} AND time > {now} - INTERVAL {days} DAY),
kept_pv AS (SELECT * FROM {pv} WHERE time > {_AFTER} AND time > {now} - INTERVAL {days} DAY),
{_series_chain("kept_meter", "kept_pv")}
{result})"""


def _estimates(meter: str, pv: str, now: str) -> tuple[str, str]:
    """What a backfill of the last day before `now` writes to the meter and plug stores."""
    of_meter = "SELECT site_id, time, watt, NULL::DOUBLE AS kwh_total_in, NULL::DOUBLE AS kwh_total_out FROM meter_filled WHERE kwh_total_in IS NULL"
    of_pv = """SELECT f.site_id, s.pv_room AS room, f.time, NULL::DOUBLE AS watt_now, f.watt_last, NULL::DOUBLE AS kwh_total
FROM pv_filled f JOIN sites s ON f.site_id = s.site_id WHERE f.kwh_total IS NULL"""
    return _chain_over(meter, pv, now, 1, of_meter), _chain_over(meter, pv, now, 1, of_pv)


_REPORT = "SELECT site_id, day, kwh_in, kwh_out, kwh_pv, kwh_saved FROM report"
_LATEST = "(SELECT max(time) FROM (SELECT time FROM {} UNION ALL SELECT time FROM {}))"

_KNOWN = _with(
    MERGED_METER,
    MERGED_PLUG,
    MERGED_PV,
    f"ingested AS MATERIALIZED ({INGEST_MESSAGES_BATCH})",
    f"known_meter AS MATERIALIZED {_overlay('merged_meter', "(FROM ingested WHERE kind = 'meter')", *_METER)}",
    f"known_plug AS MATERIALIZED {_overlay('merged_plug', "(FROM ingested WHERE kind = 'plug')", *_PLUG)}",
    f"known_pv AS MATERIALIZED {_pv_of('known_plug')}",
    f"registered AS MATERIALIZED ({INGEST_REGISTER_READINGS})",
)

MESSAGE_SOURCE_SCAN = "SELECT * FROM messages"

COMPACT_STORES = """
SELECT 'meter' AS store, CAST(timezone('UTC', time) AS DATE) AS date, count(*) AS rows_before, count(DISTINCT (site_id, time)) AS rows_after
FROM meter_readings GROUP BY 2
UNION ALL
SELECT 'plug', CAST(timezone('UTC', time) AS DATE), count(*), count(DISTINCT (site_id, room, time)) FROM plug_readings GROUP BY 2"""

DAILY_ENERGY_STREAM = f"""{_KNOWN}
SELECT * FROM {_chain_over("known_meter", "merged_pv", "now()", 100_000, """
SELECT site_id, day, round_even(kwh_in * 1000, 0) / 1000 AS kwh_in, round_even(kwh_out * 1000, 0) / 1000 AS kwh_out
FROM (SELECT *, max(day) OVER (PARTITION BY site_id) AS last_day FROM meter_delta) WHERE day < last_day""")}"""

LIVE_SITE_STATUS = f"""{_KNOWN},
grid AS (SELECT site_id, max(time) AS meter_time, arg_max(watt, time) AS grid_watt FROM ingested WHERE kind = 'meter' GROUP BY site_id),
roof AS (SELECT site_id, max(time) AS pv_time, arg_max(watt_now, time) AS pv_watt FROM {_pv_of("(FROM ingested WHERE kind = 'plug')")} GROUP BY site_id)
SELECT site_id, meter_time, grid_watt, pv_time, pv_watt,
       CASE WHEN grid_watt + pv_watt < 0 THEN 0 ELSE grid_watt + pv_watt END AS load_watt
FROM grid FULL JOIN roof USING (site_id)"""

LATE_MESSAGE_INGEST = INGEST_MESSAGES_BATCH.replace("SELECT 'meter' AS kind", """
, late AS (
    SELECT 'meter' AS kind, site_id, '' AS room, time FROM meter_points WHERE received_at > time + INTERVAL 1 HOUR
    UNION SELECT 'plug', site_id, room, time FROM plug_points WHERE received_at > time + INTERVAL 1 HOUR
)
SELECT p.* FROM (SELECT 'meter' AS kind""") + """) p
WHERE (p.kind, p.site_id, coalesce(p.room, ''), p.time) IN (SELECT (kind, site_id, room, time) FROM late)"""

INGEST_THEN_REPORT = f"{_KNOWN}\nSELECT * FROM {_chain_over('known_meter', 'known_pv', _LATEST.format('known_meter', 'known_pv'), 30, _REPORT)}"

BACKFILL_IDEMPOTENCE = f"""{_with(MERGED_METER, MERGED_PLUG, MERGED_PV)}
SELECT * FROM {_overlay("merged_meter", _estimates("merged_meter", "merged_pv", "(SELECT max(time) FROM merged_meter)")[0], *_METER)}"""


def _backfilled_report(before: str, meter: str, plugs: str, pv: str, now: str) -> str:
    """The report after a backfill of the last day of `meter` and `pv`."""
    of_meter, of_pv = _estimates(meter, pv, now)
    return f"""{before},
filled_meter AS MATERIALIZED {_overlay(meter, of_meter, *_METER)},
filled_plug AS MATERIALIZED {_overlay(plugs, of_pv, *_PLUG)}
SELECT * FROM {_chain_over("filled_meter", _pv_of("filled_plug"), now, 30, _REPORT)}"""


BACKFILL_THEN_REPORT = _backfilled_report(_with(MERGED_METER, MERGED_PLUG, MERGED_PV), "merged_meter", "merged_plug", "merged_pv", _NOW)

INGEST_REGISTER_THEN_REPORT = f"""{_KNOWN},
all_meter AS MATERIALIZED {_overlay("merged_meter", "registered", *_METER)}
SELECT * FROM {_chain_over("all_meter", "merged_pv", _LATEST.format("all_meter", "merged_plug"), 30, _REPORT)}
WHERE site_id IN (SELECT site_id FROM sites WHERE meter_kind = 'registers')"""

NIGHTLY_FLEET_REPORT = _backfilled_report(
    f"{_KNOWN},\nall_meter AS MATERIALIZED {_overlay('known_meter', 'registered', *_METER)}", "all_meter", "known_plug", "known_pv", _LATEST.format("all_meter", "known_plug")
)


QUERY_SQL: dict[str, str] = {
    "store_merge_meter": STORE_MERGE_METER,
    "store_merge_plug": STORE_MERGE_PLUG,
    "select_pv_room": SELECT_PV_ROOM,
    "series_order": SERIES_ORDER,
    "filter_time": FILTER_TIME,
    "report_snapshot": FILTER_TIME,
    "tsv_snapshot_scan": STORE_MERGE_METER,
    "utc_to_local": UTC_TO_LOCAL,
    "format_utc": FORMAT_UTC,
    "counter_span": COUNTER_SPAN,
    "elapsed_seconds": ELAPSED_SECONDS,
    "counter_rate": COUNTER_RATE,
    "meter_counter_power": METER_COUNTER_POWER,
    "pv_counter_power": PV_COUNTER_POWER,
    "pv_rate_smoothing": PV_RATE_SMOOTHING,
    "resample_meter_minutes": RESAMPLE_METER_MINUTES,
    "resample_pv_minutes": RESAMPLE_PV_MINUTES,
    "densify_meter_minutes": DENSIFY_METER_MINUTES,
    "fill_backward_estimate": FILL_BACKWARD_ESTIMATE,
    "fill_meter_gaps": FILL_METER_GAPS,
    "fill_pv_gaps": FILL_PV_GAPS,
    "gap_minutes": GAP_MINUTES,
    "align_minutes": ALIGN_MINUTES,
    "self_consumption": SELF_CONSUMPTION,
    "total_import": TOTAL_IMPORT,
    "smooth_power": SMOOTH_POWER,
    "daily_first_counters": DAILY_FIRST_COUNTERS,
    "next_day_delta": NEXT_DAY_DELTA,
    "daily_import_export": DAILY_IMPORT_EXPORT,
    "daily_energy": DAILY_ENERGY,
    "daily_saved_energy": DAILY_SAVED_ENERGY,
    "align_days": ALIGN_DAYS,
    "drop_last_day": DROP_LAST_DAY,
    "daily_savings_report": DAILY_SAVINGS_REPORT,
    "report_tsv_export": DAILY_SAVINGS_REPORT,
    "minute_report_export": MINUTE_REPORT,
    "backfill_meter_gaps": BACKFILL_METER_GAPS,
    "backfill_pv_gaps": BACKFILL_PV_GAPS,
    "filter_topics": FILTER_TOPICS,
    "route_topics": ROUTE_TOPICS,
    "topic_device": TOPIC_DEVICE,
    "extract_power": EXTRACT_POWER,
    "decode_meter": DECODE_METER,
    "decode_plug": DECODE_PLUG,
    "message_rejects": MESSAGE_REJECTS,
    "lookup_room": LOOKUP_ROOM,
    "unknown_devices": UNKNOWN_DEVICES,
    "ingest_messages_batch": INGEST_MESSAGES_BATCH,
    "ingest_messages_stream": INGEST_MESSAGES_BATCH,
    "ingest_stream_restart": INGEST_MESSAGES_BATCH,
    "stream_rejects": MESSAGE_REJECTS,
    "scale_registers": SCALE_REGISTERS,
    "ingest_register_readings": INGEST_REGISTER_READINGS,
    "ingest_register_stream": INGEST_REGISTER_READINGS,
    "message_source_scan": MESSAGE_SOURCE_SCAN,
    "compact_stores": COMPACT_STORES,
    "daily_energy_stream": DAILY_ENERGY_STREAM,
    "live_site_status": LIVE_SITE_STATUS,
    "late_message_ingest": LATE_MESSAGE_INGEST,
    "ingest_then_report": INGEST_THEN_REPORT,
    "backfill_idempotence": BACKFILL_IDEMPOTENCE,
    "backfill_then_report": BACKFILL_THEN_REPORT,
    "ingest_register_then_report": INGEST_REGISTER_THEN_REPORT,
    "nightly_fleet_report": NIGHTLY_FLEET_REPORT,
}
