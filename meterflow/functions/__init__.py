"""Column expressions: unit conversions, time conversions, rounding and payload fields."""

from meterflow.functions.scalars import (
    clip_lower,
    epoch_to_utc,
    extract_power,
    fill_from,
    format_utc,
    is_plug_status_topic,
    local_date,
    local_to_utc,
    minute_energy_to_watts,
    minute_start,
    round_half_even,
    row_min,
    second_start,
    topic_device,
    topic_matches,
    utc_to_local,
    watt_minutes_to_kwh,
    wh_to_kwh,
)
