"""meterflow: electricity-meter and solar telemetry as Spark DataFrame jobs.

The package decodes device messages into typed, UTC-stamped readings, merges
append-only reading logs into one point per key, repairs gaps in power series
from cumulative energy counters, and reports per site and local day how much
energy was imported, exported, produced by a balcony PV system and used on
site. Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function keyed by site, so one household and a fleet run the same plan.
"""

__version__ = "0.1.0"
