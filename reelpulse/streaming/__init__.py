"""Structured Streaming shell around the batch operators.

A streaming query reads queue records (from the message queue or from an
archive folder), and each micro-batch is decoded and enriched once, then fed to
the enabled tasks in order inside ``foreachBatch``; the offset ledger is saved
only after every task has stored its rows.
"""
