"""trafficlake: road-traffic sensor analytics on Spark.

Readings from roadside sensors arrive on a message topic, are archived in a
JSON raw zone partitioned by date and zone, and feed KPI tables (traffic per
zone, speed per road, congestion rankings) published as Parquet and JDBC
tables.  Every transformation is a plain ``DataFrame -> DataFrame`` function
built from Spark's own column expressions, so batch jobs and Structured
Streaming queries share the same code.

Subpackages:

* ``functions``  column expressions: reading-time parsing, zone keys, strict
  JSON decoding of messages.
* ``operators``  DataFrame transformations: KPIs, profiles, data quality,
  sequence detection, message handling, legacy-lake inspection.
* ``sources``    readers and writers: tables, the raw zone, the topic, sinks.
* ``streaming``  Structured Streaming jobs: archiving, live KPIs, alerts.
* ``plans``      runnable jobs over a folder of tables, one per report.
"""

from trafficlake.schema import READING_COLUMNS, READING_SCHEMA

__all__ = ["READING_COLUMNS", "READING_SCHEMA"]
