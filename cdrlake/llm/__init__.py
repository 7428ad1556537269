"""Preparation of text for training language models: cleaning, de-duplication, formatting, packing.

Every module holds one operator with a general interface, and a job of
(spark, data folder) that applies it to a whole table.
"""
