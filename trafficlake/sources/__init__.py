"""Readers and writers: stored tables, the raw zone, the topic and the KPI sinks."""
