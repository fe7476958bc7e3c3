"""Names and settings shared by the jobs.

These values define what the devices send and how the stores are laid out,
so they must stay exactly as the devices and dashboards expect them.
"""

# Local zone of the device clocks and of the report's calendar days.
LOCAL_ZONE = "Europe/Berlin"

# MQTT topic of the grid meter's sensor messages.
METER_TOPIC = "tele/tasmota_MT681/SENSOR"
# MQTT topic filter of the smart plugs' status messages ('+' is one level).
PLUG_TOPIC_FILTER = "+/status/switch:0"

# Measurement names of the two point series.
METER_MEASUREMENT = "tasmota_MT681"
PLUG_MEASUREMENT = "Shelly3"

# Field keys of the point maps, in the spelling the store uses.
METER_FIELD_KEYS = {"watt": "watt", "kwh_total_in": "kWh_total_in", "kwh_total_out": "kWh_total_out"}
PLUG_FIELD_KEYS = {"watt_now": "watt_now", "watt_last": "watt_last", "kwh_total": "kWh_total"}

# Value columns of the two stores.
METER_FIELDS = ("watt", "kwh_total_in", "kwh_total_out")
PLUG_FIELDS = ("watt_now", "watt_last", "kwh_total")
PV_FIELDS = ("watt_last", "kwh_total")

# Register names that form the meter table when raw registers are scaled.
METER_REGISTER_NAMES = ("kwh_total_in", "watt", "kwh_total_out")

# Report window: the default lower bound and the look-back from `now`.
DEFAULT_AFTER = "2024-06-01 00:00:00"
REPORT_LOOKBACK_SECONDS = 30 * 24 * 3600
BACKFILL_LOOKBACK_SECONDS = 24 * 3600

# A stored query result is reused while it is younger than this many seconds.
SNAPSHOT_MAX_AGE_SECONDS = 3 * 3600

# Rows in the trailing mean that smooths counter-derived PV power.
PV_SMOOTHING_ROWS = 9

# Decimals of the rounded outputs.
WATT_DIGITS = 1
KWH_DIGITS = 3
SAVED_DIGITS = 1
SMOOTHED_DIGITS = 3
