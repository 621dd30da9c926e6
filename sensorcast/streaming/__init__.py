"""Structured Streaming jobs: payload ingest, hourly join, alerting, forecasting.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch idempotently (file sink, or a ``foreachBatch`` write keyed by
the batch id), so stopping and restarting neither loses nor repeats rows.
"""
