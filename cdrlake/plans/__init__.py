"""Named jobs: each reads a data folder (the delivery log tables ``landed_files``,
``cdr_lines`` and ``tariff`` as Parquet) and returns a lazy DataFrame.

Modules also hold DuckDB SQL stating what some jobs compute; the tests run
that SQL over the same tables and compare.
"""
