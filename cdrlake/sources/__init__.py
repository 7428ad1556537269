"""Readers and writers: delivery log, CSV stores, warehouse table, reports."""
