"""tripyard: taxi trip analytics as composable Spark DataFrame jobs.

Validates and lands monthly trip files, cleans trips, builds the hourly demand
and daily revenue marts and fare-model features, answers zone, fare, tip and
payment report questions over the marts, and keeps a live table of sliding
window zone demand from the trip event stream.
"""

__version__ = "0.1.0"
