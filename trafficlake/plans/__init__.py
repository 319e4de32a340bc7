"""Runnable reports and jobs over a lake folder.

Each function takes ``(spark, root)``: ``root`` is a folder holding the
stored tables (``readings.parquet``, ``traffic_messages.parquet``,
``raw_batches.parquet``, ``consumer_offsets.parquet``).  Reports return a
lazy DataFrame; jobs that write return a small report DataFrame and take
their output locations from :func:`trafficlake.session.work_dir`.
"""
