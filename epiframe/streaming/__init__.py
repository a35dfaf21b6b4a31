"""Structured Streaming jobs that keep the clean tables and reports current.

Raw reports arrive as files in release order.  Each micro-batch is upserted
into a stored clean table (see :mod:`epiframe.plans.merge`), and the reports
derived from it are recomputed only for the keys the batch touched.  Progress
is checkpointed by Spark; every store records the micro-batch ids it applied,
so a batch replayed after a failure or restart is recognised and changes
nothing, and late rows are never dropped.
"""
