"""Runnable jobs: each reads the tables under a data folder and returns its result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per name (``messages.parquet``, ``meter_readings.parquet``, ...). Jobs
that write (ingest, backfill, exports, snapshots, streams) write into a fresh
folder under the session's ``spark.checkpoint.dir`` and return what they
read back.

Time parameters: the report uses the lower bound 2024-06-01 and a look-back
from ``now``. A job has no wall clock to trust, so ``now`` is taken from the
data: the latest reading time in the stores the job reads (one scalar
aggregate). The 30-day report then covers the stores' last month, and a
backfill the last day that has readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.constants import DEFAULT_AFTER, METER_FIELDS, METER_TOPIC, REPORT_LOOKBACK_SECONDS
from meterflow.functions import payloads as P
from meterflow.functions import scalars as S
from meterflow.operators import decode, filters, joins, timeseries
from meterflow.operators.registers import scale_registers as scale
from meterflow.plans import backfill as bf
from meterflow.plans import energy, ingest, repair, summary
from meterflow.session import materialize, scratch_folder, use_utc
from meterflow.sources import messages as msg
from meterflow.sources import snapshot, store, tsv

KEYS = ["site_id"]
DAY_COLUMNS = ["site_id", "day", "kwh_in", "kwh_out", "kwh_pv", "kwh_saved"]


# ---------------------------------------------------------------- inputs

def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table with its declared schema."""
    use_utc(spark)
    declared = {
        "messages": schemas.MESSAGES,
        "meter_readings": schemas.METER_READINGS,
        "plug_readings": schemas.PLUG_READINGS,
        "register_readings": schemas.REGISTER_READINGS,
        "registers": schemas.REGISTERS,
        "devices": schemas.DEVICES,
        "sites": schemas.SITES,
    }[name]
    return store.read_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet", declared)


def merged_meter(spark, data_dir, reused: bool = True) -> DataFrame:
    """Merged meter series; `reused` materializes it for plans that read it in several branches."""
    m = store.merge_meter(table(spark, data_dir, "meter_readings"))
    return materialize(m) if reused else m


def merged_pv(spark, data_dir, reused: bool = True) -> DataFrame:
    """Merged PV series; `reused` materializes it for plans that read it in several branches."""
    p = store.merged_pv(table(spark, data_dir, "plug_readings"), table(spark, data_dir, "sites"))
    return materialize(p) if reused else p


def latest_time(*frames: DataFrame):
    """Latest `time` over the given frames (a single scalar)."""
    values = [filters.scalar_instant(f.agg(F.max("time"))) for f in frames]
    values = [v for v in values if v is not None]
    return max(values) if values else None


def report_after() -> dt.datetime:
    return dt.datetime.fromisoformat(DEFAULT_AFTER).replace(tzinfo=dt.timezone.utc)


def _distinct_seq(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["seq"])


# ---------------------------------------------------------------- messages

def message_source_scan(spark, data_dir):
    """The landed message log, read with its declared schema."""
    return table(spark, data_dir, "messages")


def filter_topics(spark, data_dir):
    """Messages on the meter topic or a plug status topic; repeats kept."""
    return filters.filter_topics(table(spark, data_dir, "messages"))


def route_topics(spark, data_dir):
    """Decoder kind each message's topic selects: 'meter', 'plug' or null."""
    m = _distinct_seq(table(spark, data_dir, "messages").select("seq", "topic"))
    return filters.route_topics(m).select("seq", "topic", "kind")


def topic_device(spark, data_dir):
    """First topic level of each message."""
    m = _distinct_seq(table(spark, data_dir, "messages").select("seq", "topic"))
    return m.select("seq", "topic", S.topic_device("topic").alias("device"))


def _classified(spark, data_dir) -> DataFrame:
    return decode.classify(table(spark, data_dir, "messages"), table(spark, data_dir, "devices"))


def decode_meter(spark, data_dir):
    """Decoded meter messages: UTC time, net power and the two counters."""
    d = decode.decoded_meter(_classified(spark, data_dir))
    return _distinct_seq(d).select("seq", "site_id", "time", "watt", "kwh_total_in", "kwh_total_out")


def decode_plug(spark, data_dir):
    """Decoded plug status messages with their room."""
    d = decode.decoded_plug(_classified(spark, data_dir))
    return _distinct_seq(d).select("seq", "site_id", "room", "time", "watt_now", "watt_last", "kwh_total")


def lookup_room(spark, data_dir):
    """Plug status messages of registered devices, with the device's room."""
    known, _ = joins.lookup_room(table(spark, data_dir, "messages").select("seq", "site_id", "topic"),
                                 table(spark, data_dir, "devices"))
    return _distinct_seq(known).select("seq", "site_id", "device", "room")


def unknown_devices(spark, data_dir):
    """Plug status messages whose device is not registered for their site."""
    _, unknown = joins.lookup_room(table(spark, data_dir, "messages").select("seq", "site_id", "topic"),
                                   table(spark, data_dir, "devices"))
    return _distinct_seq(unknown).select("seq", "site_id", "device", "topic")


def message_rejects(spark, data_dir):
    """Subscribed messages that cannot be decoded, each with its first failing reason."""
    return _distinct_seq(decode.rejects(_classified(spark, data_dir)))


def _plug_values(spark, data_dir) -> DataFrame:
    """What the plug status messages hold; repeats kept, so that they can go once the rows are small."""
    m = table(spark, data_dir, "messages").filter(S.is_plug_status_topic("topic"))
    return decode.plug_values(m.select("seq", "payload"))


def epoch_to_utc(spark, data_dir):
    """Plug payload epoch seconds (aenergy.minute_ts) as instants."""
    p = _plug_values(spark, data_dir).filter(F.col("minute_ts").isNotNull())
    return _distinct_seq(p.select("seq", "minute_ts")).select("seq", "minute_ts", F.timestamp_seconds("minute_ts").alias("time"))


def plug_temperature(spark, data_dir):
    """Device temperature in Celsius from plug status payloads."""
    return _distinct_seq(_plug_values(spark, data_dir).filter("is_json").select("seq", "temperature"))


def minute_energy_to_watts(spark, data_dir):
    """Per-minute energy array as mean watts, and the stable last-minute value."""
    p = _plug_values(spark, data_dir).filter(F.col("by_minute").isNotNull())
    out = _distinct_seq(p.select("seq", S.minute_energy_to_watts("by_minute").alias("watts")))
    return out.select("seq", "watts", F.get("watts", 1).alias("watt_last"))


def wh_to_kwh(spark, data_dir):
    """Plug energy counter from Wh to kWh, 3 decimals."""
    p = _plug_values(spark, data_dir).filter(F.col("total").isNotNull())
    return _distinct_seq(p.select("seq", S.wh_to_kwh("total").alias("kwh_total")))


def local_to_utc(spark, data_dir):
    """Meter wall-clock Time text converted to UTC instants."""
    m = table(spark, data_dir, "messages").filter(F.col("topic") == METER_TOPIC)
    m = decode.evaluate_once(m.select("seq", "payload"), _top=P.parse_object("payload", P.PAYLOAD_TOP))
    text = m.select("seq", P.valid_object(F.col("_top")).getField("Time").alias("local_text"))
    text = _distinct_seq(text.filter(F.col("local_text").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")))
    return text.select("seq", "local_text", S.local_to_utc("local_text").alias("time"))


def extract_power(spark, data_dir):
    """Whole watts pulled out of raw meter text, broken JSON included."""
    m = table(spark, data_dir, "messages").filter((F.col("topic") == METER_TOPIC) & F.col("payload").isNotNull())
    return _distinct_seq(m.select("seq", "payload")).select("seq", S.extract_power("payload").alias("power"))


# ---------------------------------------------------------------- stores

def store_merge_meter(spark, data_dir):
    """The meter log merged into one point per site and second, latest write per field."""
    return merged_meter(spark, data_dir, reused=False)


def store_merge_plug(spark, data_dir):
    """The plug log merged into one point per site, room and minute, latest write per field."""
    return store.merge_plug(table(spark, data_dir, "plug_readings"))


def meter_points(spark, data_dir):
    """Stored meter rows as generic points (measurement, tags, fields, time)."""
    return store.meter_points(table(spark, data_dir, "meter_readings"))


def plug_points(spark, data_dir):
    """Stored plug rows as generic points tagged with the room."""
    return store.plug_points(table(spark, data_dir, "plug_readings"))


def select_pv_room(spark, data_dir):
    """Each site's merged PV plug series."""
    return store.select_pv_room(table(spark, data_dir, "plug_readings"), table(spark, data_dir, "sites"))


def series_order(spark, data_dir):
    """Merged meter series sorted by site and time."""
    return timeseries.order_by_time(merged_meter(spark, data_dir, reused=False), KEYS)


def filter_time(spark, data_dir, after=None, now=None, lookback_seconds: int = REPORT_LOOKBACK_SECONDS, before=None):
    """Merged meter rows in a look-back window; by default the 30 days before the latest reading, after 2024-06-01."""
    m = merged_meter(spark, data_dir, reused=False)
    now = now or latest_time(table(spark, data_dir, "meter_readings"))
    return filters.filter_time(m, after=after or report_after(), now=now, lookback_seconds=lookback_seconds, before=before)


def utc_to_local(spark, data_dir):
    """Merged meter instants as Europe/Berlin wall-clock time and local day."""
    m = merged_meter(spark, data_dir, reused=False)
    local = S.utc_to_local("time")
    return m.select("site_id", "time", local.alias("local_time"), F.to_date(local).alias("day"))


def format_utc(spark, data_dir):
    """Merged meter instants rendered as UTC text with a trailing Z."""
    return merged_meter(spark, data_dir, reused=False).select("site_id", "time", S.format_utc("time").alias("time_text"))


def tsv_snapshot_scan(spark, data_dir):
    """Merged meter rows written as a TSV snapshot and read back with declared types."""
    folder = scratch_folder(spark, "tsv-snapshot")
    tsv.tsv_sink(merged_meter(spark, data_dir, reused=False), folder)
    return tsv.tsv_scan(spark, folder, schemas.METER)


# ---------------------------------------------------------------- series steps

def _prev_meter(spark, data_dir) -> DataFrame:
    return timeseries.with_previous(merged_meter(spark, data_dir), KEYS, ["kwh_total_in", "kwh_total_out"])


def elapsed_seconds(spark, data_dir):
    """Seconds since each site's previous merged meter reading."""
    return _prev_meter(spark, data_dir).select("site_id", "time", timeseries.elapsed_seconds().alias("elapsed"))


def counter_rate(spark, data_dir):
    """kWh per second of each meter counter since the previous reading."""
    return _prev_meter(spark, data_dir).select(
        "site_id", "time",
        timeseries.counter_rate("kwh_total_in").alias("rate_in"),
        timeseries.counter_rate("kwh_total_out").alias("rate_out"),
    )


def meter_counter_power(spark, data_dir):
    """Net grid watts implied by the meter counters since the previous reading."""
    return repair.meter_counter_power(merged_meter(spark, data_dir), KEYS).select("site_id", "time", "derived")


def pv_counter_power(spark, data_dir):
    """PV watts implied by the PV plug's counter since the previous reading."""
    return repair.pv_counter_power(merged_pv(spark, data_dir), KEYS).select("site_id", "time", "derived")


def pv_rate_smoothing(spark, data_dir):
    """Counter-derived PV watts smoothed over nine readings."""
    return repair.pv_rate_smoothing(merged_pv(spark, data_dir), KEYS).select("site_id", "time", "smoothed")


def resample_meter_minutes(spark, data_dir):
    """Meter minute buckets: mean watt, mean derived watt, last counters."""
    b = repair.resample_meter(merged_meter(spark, data_dir), KEYS)
    return b.select("site_id", "time", "watt", "derived", "kwh_total_in", "kwh_total_out")


def resample_pv_minutes(spark, data_dir):
    """PV minute buckets: mean watt_last, mean smoothed estimate, last counter."""
    return repair.resample_pv(merged_pv(spark, data_dir), KEYS).select("site_id", "time", "watt_last", "smoothed", "kwh_total")


def densify_meter_minutes(spark, data_dir):
    """Meter minute buckets with every empty minute in between listed."""
    return repair.densified_meter(merged_meter(spark, data_dir), KEYS)


def fill_backward_estimate(spark, data_dir):
    """Each meter minute's counter estimate, filled backward from the next minute that has one."""
    return repair.backward_estimate(merged_meter(spark, data_dir), KEYS)


def fill_meter_gaps(spark, data_dir):
    """Complete one-minute meter power series with estimated gaps."""
    return repair.fill_meter_gaps(merged_meter(spark, data_dir), KEYS)


def fill_pv_gaps(spark, data_dir):
    """Complete one-minute PV power series with estimated gaps."""
    return repair.fill_pv_gaps(merged_pv(spark, data_dir), KEYS)


def gap_minutes(spark, data_dir):
    """Repaired meter minutes without a real counter reading."""
    return repair.meter_gap_estimates(merged_meter(spark, data_dir), KEYS)


def counter_span(spark, data_dir):
    """Increase of each meter counter over the whole period per site."""
    return timeseries.counter_span(merged_meter(spark, data_dir, reused=False), KEYS,
                                   {"span_in": "kwh_total_in", "span_out": "kwh_total_out"})


def daily_first_counters(spark, data_dir):
    """First meter counter readings of each local day, empty days listed."""
    return energy.daily_first_counters(merged_meter(spark, data_dir, reused=False), KEYS)


def next_day_delta(spark, data_dir):
    """Daily counter increase from one local day's first reading to the next day's."""
    return energy.meter_daily_delta(merged_meter(spark, data_dir, reused=False), KEYS)


def daily_import_export(spark, data_dir):
    """kWh imported and exported per site and local day, the last day left out."""
    return energy.daily_import_export(merged_meter(spark, data_dir, reused=False), KEYS)


# ---------------------------------------------------------------- energy

def _minutes(spark, data_dir) -> DataFrame:
    return energy.repaired_minutes(merged_meter(spark, data_dir), merged_pv(spark, data_dir), KEYS)


def align_minutes(spark, data_dir):
    """Repaired meter and PV minutes on the union of their times."""
    m = repair.fill_meter_gaps(merged_meter(spark, data_dir), KEYS)
    p = repair.fill_pv_gaps(merged_pv(spark, data_dir), KEYS)
    return joins.align_minutes(m, p, KEYS)


def self_consumption(spark, data_dir):
    """Per minute: load, PV share of it, and that share in kWh."""
    return _minutes(spark, data_dir).select("site_id", "time", "meter", "pv", "load", "saving", "kwh_saved")


def total_import(spark, data_dir):
    """Grid import in kWh per site over the whole repaired series."""
    return energy.total_import(_minutes(spark, data_dir), KEYS)


def smooth_power(spark, data_dir):
    """Nine-minute trailing means of load (meter + pv) and of pv, before clipping."""
    return energy.smooth_power(align_minutes(spark, data_dir), KEYS)


def daily_energy(spark, data_dir):
    """Daily import, export and PV production from raw counters, 3 decimals."""
    return energy.daily_energy(merged_meter(spark, data_dir), merged_pv(spark, data_dir), KEYS)


def daily_saved_energy(spark, data_dir):
    """PV energy used on site per local day, 1 decimal."""
    return energy.daily_saved_energy(_minutes(spark, data_dir), KEYS)


def align_days(spark, data_dir):
    """Daily energy and daily savings on the union of their days."""
    return energy.daily_table(merged_meter(spark, data_dir), merged_pv(spark, data_dir), KEYS)


def drop_last_day(spark, data_dir):
    """The aligned daily table without each site's last day."""
    return timeseries.drop_last_day(align_days(spark, data_dir), KEYS)


def stored_now(spark, data_dir):
    """Latest reading time of the meter store and the PV plugs.

    Merging never adds or removes a time, so the raw tables give the same
    value as the merged series with a scan of one column.
    """
    pv = table(spark, data_dir, "plug_readings").join(
        store.pv_rooms(table(spark, data_dir, "sites")), ["site_id", "room"], "left_semi")
    return latest_time(table(spark, data_dir, "meter_readings"), pv)


def report_inputs(spark, data_dir, after=None, now=None, snapshots: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Merged meter and PV series of the report window.

    Only rows inside the window are merged. The result is kept under
    `snapshots` and reused by later reports for three hours.
    """
    after, now = after or report_after(), now or stored_now(spark, data_dir)
    snapshots = snapshots or scratch_folder(spark, "snapshots")

    def kept(name: str, merge) -> DataFrame:
        rows = energy.report_window(table(spark, data_dir, name), after, now)
        params = {"source": f"{data_dir}/{name}", "after": str(after), "lookback_s": REPORT_LOOKBACK_SECONDS}
        return snapshot.cached_snapshot(spark, lambda: merge(rows), snapshots, params, now or after)

    return kept("meter_readings", store.merge_meter), kept("plug_readings", lambda p: store.merged_pv(p, table(spark, data_dir, "sites")))


def write_report(spark, meter: DataFrame, pv: DataFrame, folder: str) -> DataFrame:
    """Write the daily report and each site's total import as TSV under `folder`; return the report."""
    minutes = materialize(energy.repaired_minutes(meter, pv, KEYS).select("site_id", "time", "meter", "kwh_saved"))
    tsv.tsv_sink(energy.total_import(minutes, KEYS), f"{folder}/total_import")
    days = joins.align_days(energy.daily_energy(meter, pv, KEYS), energy.daily_saved_energy(minutes, KEYS), KEYS)
    tsv.tsv_sink(timeseries.drop_last_day(days, KEYS).select(*DAY_COLUMNS), f"{folder}/days", single_file=True)
    return tsv.tsv_scan(spark, f"{folder}/days", schemas.DAILY_REPORT)


def daily_savings_report(spark, data_dir, after=None, now=None, snapshots: str | None = None, folder: str | None = None):
    """Per site and local day over the last 30 days: import, export, PV and saved kWh."""
    meter, pv = report_inputs(spark, data_dir, after, now, snapshots)
    return write_report(spark, meter, pv, folder or scratch_folder(spark, "daily-report"))


def report_tsv_export(spark, data_dir, folder: str | None = None):
    """The daily report written as TSV with a header and read back."""
    return daily_savings_report(spark, data_dir, folder=folder)


def minute_report_export(spark, data_dir, after=None, now=None):
    """Per-minute meter, PV, load and saving over the report window, written as TSV."""
    meter, pv = report_inputs(spark, data_dir, after, now)
    out = energy.repaired_minutes(meter, pv, KEYS).select("site_id", "time", "meter", "pv", "load", "saving")
    folder = scratch_folder(spark, "minute-report")
    tsv.tsv_sink(out, folder)
    return tsv.tsv_scan(spark, folder, schemas.MINUTE_REPORT)


def _stores(spark, data_dir, folder: str, after=None) -> tuple[DataFrame, DataFrame]:
    """Meter and plug store rows: the stored tables and what was written under `folder`, there only dates from `after` on."""
    meter = store.read_appended(spark, f"{folder}/meter_readings", ingest.METER_STORE, after)
    plug = store.read_appended(spark, f"{folder}/plug_readings", ingest.PLUG_STORE, after)
    return _meter_rows(spark, data_dir).unionByName(meter), _plug_rows(spark, data_dir).unionByName(plug)


def _now(meter: DataFrame, plugs: DataFrame, sites: DataFrame):
    """Latest time of the meters and PV plugs."""
    return latest_time(meter, plugs.join(store.pv_rooms(sites), ["site_id", "room"], "left_semi"))


def _report_of(spark, data_dir, folder: str, sites: DataFrame, now, after=None, only: DataFrame | None = None) -> DataFrame:
    """The report over all store rows, or those of the sites in `only`; they are cut to its window before they are merged."""
    after = filters.as_utc(after or report_after())
    start = max(after, filters.as_utc(now) - dt.timedelta(seconds=REPORT_LOOKBACK_SECONDS)) if now else after
    meter, plugs = (energy.report_window(rows, after, now) for rows in _stores(spark, data_dir, folder, start))
    if only is not None:
        meter, plugs = (rows.join(only.select("site_id"), "site_id", "left_semi") for rows in (meter, plugs))
    merged = materialize(ingest.merged_meter_store(meter)), materialize(store.merged_pv(plugs, sites, ingest.STORE_ORDER))
    return write_report(spark, *merged, scratch_folder(spark, "daily-report"))


def report_snapshot(spark, data_dir, folder: str | None = None, now=None):
    """The report's meter query, reused from a snapshot younger than three hours."""
    m = merged_meter(spark, data_dir, reused=False)
    now = now or latest_time(table(spark, data_dir, "meter_readings"))
    after = report_after()
    folder = folder or scratch_folder(spark, "snapshots")
    params = {"source": f"{data_dir}/meter_readings", "after": after.isoformat(), "lookback_s": REPORT_LOOKBACK_SECONDS}

    def build() -> DataFrame:
        return energy.report_window(m, after, now)

    return snapshot.cached_snapshot(spark, build, folder, params, now)


# ---------------------------------------------------------------- summaries

def site_fleet_summary(spark, data_dir, after=None, now=None, lookback_seconds: int = REPORT_LOOKBACK_SECONDS, before=None):
    """Import, export, PV and saved kWh per site over a window, with the number of repaired minutes."""
    meter, plugs = table(spark, data_dir, "meter_readings"), table(spark, data_dir, "plug_readings")
    after, now = after or report_after(), now or latest_time(meter, plugs)

    def window(rows: DataFrame) -> DataFrame:
        return filters.filter_time(rows, after=after, now=now, lookback_seconds=lookback_seconds, before=before)

    pv = store.merged_pv(window(plugs), table(spark, data_dir, "sites"))
    return summary.site_totals(materialize(store.merge_meter(window(meter))), materialize(pv), KEYS)


def pv_self_sufficiency(spark, data_dir):
    """Share of each local day's household load that PV covered."""
    return summary.pv_cover(_minutes(spark, data_dir), KEYS)


def repair_energy_check(spark, data_dir):
    """Daily import by the meter's counter and by the repaired power series, with the number of repaired minutes."""
    return summary.repair_check(merged_meter(spark, data_dir), KEYS)


def room_energy_breakdown(spark, data_dir):
    """Daily kWh of each metered room and its share of the household's use."""
    sites = table(spark, data_dir, "sites")
    rooms = table(spark, data_dir, "plug_readings").join(store.pv_rooms(sites), ["site_id", "room"], "left_anti")
    return summary.room_energy(store.merge_plug(rooms), merged_meter(spark, data_dir), merged_pv(spark, data_dir), sites)


# ---------------------------------------------------------------- backfill

def _meter_rows(spark, data_dir) -> DataFrame:
    return ingest.as_meter_store(table(spark, data_dir, "meter_readings"))


def _plug_rows(spark, data_dir) -> DataFrame:
    return ingest.as_plug_store(table(spark, data_dir, "plug_readings"))


def _backfill_meter(spark, data_dir, folder: str, now) -> tuple[DataFrame, int]:
    """Estimates for the meter's gaps of the last day, and how many of them were new to the stores under `folder`."""
    recent, _ = _stores(spark, data_dir, folder, bf.day_before(now))
    merged = materialize(ingest.merged_meter_store(bf.last_day(recent, now)))
    estimates = materialize(bf.meter_backfill_rows(merged, now))
    stamp = bf.stamp_after(_stores(spark, data_dir, folder)[0])
    return estimates, bf.write_estimates(spark, estimates, f"{folder}/meter_readings", ingest.METER_STORE, stamp, merged)


def _backfill_pv(spark, data_dir, folder: str, sites: DataFrame, now) -> DataFrame:
    """Estimates for the PV plugs' gaps of the last day; those new to the stores under `folder` are written there."""
    _, recent = _stores(spark, data_dir, folder, bf.day_before(now))
    merged = materialize(store.merged_pv(bf.last_day(recent, now), sites, ingest.STORE_ORDER))
    estimates = materialize(bf.pv_backfill_rows(merged, sites, now))
    stamp = bf.stamp_after(_stores(spark, data_dir, folder)[1])
    bf.write_estimates(spark, estimates, f"{folder}/plug_readings", ingest.PLUG_STORE, stamp, merged)
    return estimates


def backfill_meter_gaps(spark, data_dir, now=None, folder: str | None = None):
    """Estimates for the meter's gap minutes of the last day; those that the store lacks are appended to it."""
    folder = folder or scratch_folder(spark, "backfill-meter")
    estimates, _ = _backfill_meter(spark, data_dir, folder, now or latest_time(_stores(spark, data_dir, folder)[0]))
    return estimates.select("site_id", "time", "watt")


def backfill_pv_gaps(spark, data_dir, now=None, folder: str | None = None):
    """Estimates, with the PV room, for the PV series' gap minutes of the last day; those that the store lacks are appended to it."""
    folder, sites = folder or scratch_folder(spark, "backfill-pv"), table(spark, data_dir, "sites")
    if now is None:
        now = latest_time(_stores(spark, data_dir, folder)[1].join(store.pv_rooms(sites), ["site_id", "room"], "left_semi"))
    return _backfill_pv(spark, data_dir, folder, sites, now).select("site_id", "room", "time", "watt_last")


def backfill_then_report(spark, data_dir, after=None, now=None):
    """The daily report after writing the last day's meter and PV estimates back."""
    folder, sites = scratch_folder(spark, "backfill-report"), table(spark, data_dir, "sites")
    now = now or stored_now(spark, data_dir)
    _backfill_meter(spark, data_dir, folder, now)
    _backfill_pv(spark, data_dir, folder, sites, now)
    return _report_of(spark, data_dir, folder, sites, now, after)


def backfill_idempotence(spark, data_dir, now=None):
    """The merged meter store after repeating the backfill until it has nothing new to write."""
    folder = scratch_folder(spark, "backfill-rounds")
    now = now or latest_time(_meter_rows(spark, data_dir))
    while _backfill_meter(spark, data_dir, folder, now)[1]:
        pass
    return ingest.merged_meter_store(_stores(spark, data_dir, folder)[0])


def compact_stores(spark, data_dir, folder: str | None = None):
    """Take both reading tables into stores that hold each point once; rows before and after per store and UTC date.

    With a `folder` that holds such stores already, only dates with new rows are merged again.
    """
    if folder is None:
        folder = scratch_folder(spark, "compacted")
        store.append_rows(_meter_rows(spark, data_dir), f"{folder}/meter_readings", ingest.METER_STORE)
        store.append_rows(_plug_rows(spark, data_dir), f"{folder}/plug_readings", ingest.PLUG_STORE)
    meter = ingest.compact_meter_store(spark, f"{folder}/meter_readings").select(F.lit("meter").alias("store"), "*")
    plug = ingest.compact_plug_store(spark, f"{folder}/plug_readings").select(F.lit("plug").alias("store"), "*")
    return meter.unionByName(plug)


# ---------------------------------------------------------------- ingest

def ingest_messages_batch(spark, data_dir):
    """The whole message log decoded and upserted into the stores; the merged points."""
    folder = scratch_folder(spark, "ingest")
    stamp = bf.stamp_after(table(spark, data_dir, "meter_readings"))
    return ingest.ingest_messages(spark, table(spark, data_dir, "messages"), table(spark, data_dir, "devices"),
                                  folder, stamp)


def ingest_then_report(spark, data_dir, after=None, now=None):
    """The daily report over the stores extended by the ingested message log."""
    folder, sites = scratch_folder(spark, "ingest-report"), table(spark, data_dir, "sites")
    stamp = bf.stamp_after(_meter_rows(spark, data_dir), _plug_rows(spark, data_dir))
    ingest.ingest_batch(table(spark, data_dir, "messages"), table(spark, data_dir, "devices"), folder, stamp)
    return _report_of(spark, data_dir, folder, sites, now or _now(*_stores(spark, data_dir, folder), sites), after)


def ingest_register_then_report(spark, data_dir, after=None, now=None):
    """The daily report of register sites after their raw registers are ingested."""
    folder, stamp = scratch_folder(spark, "registers-report"), bf.stamp_after(_meter_rows(spark, data_dir))
    ingest.ingest_registers(table(spark, data_dir, "register_readings"), table(spark, data_dir, "registers"), folder, stamp)
    sites = table(spark, data_dir, "sites").filter(F.col("meter_kind") == "registers")
    return _report_of(spark, data_dir, folder, sites, now or latest_time(*_stores(spark, data_dir, folder)), after, only=sites)


def nightly_fleet_report(spark, data_dir, after=None, now=None):
    """Take in messages and registers, backfill the last day's gaps, then report over everything known.

    Each step's rows are stamped after all rows before them.
    """
    folder, sites = scratch_folder(spark, "nightly"), table(spark, data_dir, "sites")
    stamp = lambda: bf.stamp_after(*_stores(spark, data_dir, folder))
    ingest.ingest_batch(table(spark, data_dir, "messages"), table(spark, data_dir, "devices"), folder, stamp())
    ingest.ingest_registers(table(spark, data_dir, "register_readings"), table(spark, data_dir, "registers"), folder, stamp())
    now = now or latest_time(*_stores(spark, data_dir, folder))
    _backfill_meter(spark, data_dir, folder, now)
    _backfill_pv(spark, data_dir, folder, sites, now)
    return _report_of(spark, data_dir, folder, sites, now, after)


def scale_registers(spark, data_dir):
    """Raw register readings named and scaled by the register dimension."""
    return scale(table(spark, data_dir, "register_readings"), table(spark, data_dir, "registers"))


def ingest_register_readings(spark, data_dir):
    """Meter points from raw registers, upserted into the meter store; the merged points."""
    folder = scratch_folder(spark, "registers")
    stamp = bf.stamp_after(table(spark, data_dir, "meter_readings"))
    ingest.ingest_registers(table(spark, data_dir, "register_readings"), table(spark, data_dir, "registers"),
                            folder, stamp)
    return register_points(spark, folder)


def register_points(spark, folder: str) -> DataFrame:
    """Meter points of a register store: all rows of one instant combined, largest value per field."""
    rows = store.read_appended(spark, f"{folder}/meter_readings", ingest.METER_STORE)
    return rows.groupBy("site_id", "time").agg(*[F.max(f).alias(f) for f in METER_FIELDS])


# ---------------------------------------------------------------- streams

def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _streamed(data_dir: str, name: str) -> str:
    """An input table as a stream's source: streams read folders or patterns, and a table may be a single file."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _stream_ingest(spark, data_dir, folder: str, upkeep=()) -> str:
    from meterflow.streaming.ingest import start_message_ingest

    use_utc(spark)
    stamp = bf.stamp_after(table(spark, data_dir, "meter_readings"))
    devices = table(spark, data_dir, "devices")
    _await(start_message_ingest(spark, _streamed(data_dir, "messages"), devices, f"{folder}/store", f"{folder}/checkpoint", stamp, upkeep=upkeep))
    return f"{folder}/store"


def ingest_messages_stream(spark, data_dir):
    """The message log ingested as a stream; the merged meter and plug points."""
    store_folder = _stream_ingest(spark, data_dir, scratch_folder(spark, "stream-ingest"))
    return ingest.read_ingested(spark, store_folder)


def stream_rejects(spark, data_dir):
    """The quarantine written by the streaming ingest."""
    store_folder = _stream_ingest(spark, data_dir, scratch_folder(spark, "stream-rejects"))
    return ingest.read_quarantine(spark, store_folder)


def daily_energy_stream(spark, data_dir, after=None, folder: str | None = None):
    """Daily import and export over the stored readings and the streamed messages.

    `streaming.current` keeps the days under `folder` current with every
    micro-batch, and `current_days` reads them at any time.
    """
    from meterflow.streaming import current

    folder, after = folder or scratch_folder(spark, "stream-days"), after or report_after()
    keep = current.keep_days(f"{folder}/days", after)
    keep(_meter_rows(spark, data_dir), None)
    _stream_ingest(spark, data_dir, folder, [keep])
    return current.current_days(spark, f"{folder}/days")


def live_site_status(spark, data_dir, folder: str | None = None):
    """Each site's present grid power, PV power and load, kept current with every micro-batch of messages."""
    from meterflow.streaming import current

    folder = folder or scratch_folder(spark, "stream-status")
    _stream_ingest(spark, data_dir, folder, [current.keep_status(f"{folder}/status", table(spark, data_dir, "sites"))])
    return current.current_status(spark, f"{folder}/status")


def ingest_stream_restart(spark, data_dir):
    """Streaming ingest stopped with messages pending, restarted from its checkpoint, and a part replayed."""
    from meterflow.streaming.ingest import message_handler, start_message_ingest

    folder = scratch_folder(spark, "stream-restart")
    landing, checkpoint, store_folder = f"{folder}/landing", f"{folder}/checkpoint", f"{folder}/store"
    messages, devices = table(spark, data_dir, "messages"), table(spark, data_dir, "devices")
    stamp = bf.stamp_after(table(spark, data_dir, "meter_readings"))
    middle = messages.approxQuantile("seq", [0.5], 0.01)
    first = messages.filter(F.col("seq") <= middle[0]) if middle else messages
    msg.land_messages(first, landing)
    if middle:
        msg.land_messages(messages.filter(F.col("seq") > middle[0]), landing)
    # the next file would only follow after an hour, so the stream is stopped between two batches
    running = start_message_ingest(spark, landing, devices, store_folder, checkpoint, stamp, max_files_per_trigger=1, available_now=False, every="1 hour")
    while not running.lastProgress:
        running.awaitTermination(1)
    running.stop()
    _await(start_message_ingest(spark, landing, devices, store_folder, checkpoint, stamp))
    message_handler(devices, store_folder, stamp)(first, 0)
    return ingest.read_ingested(spark, store_folder)


def late_message_ingest(spark, data_dir):
    """Streamed points set by at least one message landed over an hour after the point's time."""
    store_folder = _stream_ingest(spark, data_dir, scratch_folder(spark, "stream-late"))
    meter = store.read_appended(spark, f"{store_folder}/meter_readings", ingest.METER_STORE)
    plug = store.read_appended(spark, f"{store_folder}/plug_readings", ingest.PLUG_STORE)
    late = (F.unix_micros("received_at") - F.unix_micros("time")) > 3600 * 1_000_000
    keys = (
        meter.filter(late).select(F.lit("meter").alias("kind"), "site_id", F.lit("").alias("_room"), "time")
        .unionByName(plug.filter(late).select(F.lit("plug").alias("kind"), "site_id", F.col("room").alias("_room"), "time"))
        .distinct()
    )
    points = ingest.read_ingested(spark, store_folder).withColumn("_room", F.coalesce("room", F.lit("")))
    return points.join(keys, ["kind", "site_id", "_room", "time"], "left_semi").drop("_room")


def ingest_register_stream(spark, data_dir):
    """Raw register rows ingested as a stream; the combined meter points."""
    from meterflow.streaming.ingest import start_register_ingest

    folder = scratch_folder(spark, "register-stream")
    stamp = bf.stamp_after(table(spark, data_dir, "meter_readings"))
    q = start_register_ingest(spark, _streamed(data_dir, "register_readings"), table(spark, data_dir, "registers"), f"{folder}/store",
                              f"{folder}/checkpoint", stamp)
    _await(q)
    return register_points(spark, f"{folder}/store")
