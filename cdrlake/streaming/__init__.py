"""Structured Streaming: landing ingest and continuously updated reports.

The input is the landing feed: one row per line of every delivered file
(``delivery_id, file_name, landed_at, line_end, line_no, line``), with a
single row of NULL ``line_no`` for a delivery without lines. Feed files are
appended by the upload agent in arrival order; station CSV folders can be
turned into the same rows with ``feed.station_file_stream``.

Every job runs ``foreachBatch``: the batch's deliveries are appended to the
raw store (folders by file date and batch id) and each report gets a signed
delta (+ new content, - content a re-sent file replaces) written under the
batch id, folded into snapshots now and then. Re-running a batch after a
failure rewrites the same folders, so results are exactly-once across
restarts, and a batch's cost follows its own size rather than the history.
"""
