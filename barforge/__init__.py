"""barforge: market-bar ingestion, quality checks and analytics on Apache Spark.

Raw JSON quote payloads become typed open/high/low/close/volume bars in an
append-only Bronze table; Silver keeps the latest version of every bar with
validity flags; Gold holds daily KPIs per symbol; window measures and alerts are
computed from Gold. Everything is a DataFrame -> DataFrame function composed
with the public PySpark API, so Catalyst plans the whole job at once.
"""

__version__ = "0.1.0"
