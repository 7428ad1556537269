"""Streaming jobs over the landing feed.

``ingest`` (landing feed) and ``ingest_station_files`` (station CSV drops)
start one query whose micro-batches update the raw store and the chosen
views; ``run_to_end`` runs once over what has landed. Each view defines the
signed delta a batch contributes; the store tells which earlier content a
re-sent name replaces.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cdrlake.functions.names import file_time_columns, is_station_file
from cdrlake.functions.periods import month_label
from cdrlake.operators.topk import check_k, top_k
from cdrlake.plans.reports import read_saved_reports
from cdrlake.schema import CDR_LINES_SCHEMA, LANDED_FILES_SCHEMA
from cdrlake.session import hadoop_path
from cdrlake.sources.landing_log import cdr_records, loaded_deliveries, parse_records
from cdrlake.streaming.feed import feed_stream, numbered_lines, station_file_stream
from cdrlake.streaming.saved_reports import SavedReports
from cdrlake.streaming.state import DeltaLogTable, last_commit, numbered_children

DELIVERY_COLUMNS = ["delivery_id", "file_name", "landed_at", "line_end"]


@dataclass
class Batch:
    """What one micro-batch brings, with the content it replaces."""
    spark: SparkSession
    batch_id: int
    feed: DataFrame                 # all feed rows of the batch
    new_records: DataFrame          # records of the batch's winning deliveries
    replaced_records: DataFrame     # records those deliveries replace in the store
    new_deliveries: DataFrame       # winning deliveries (loaded names only)
    replaced_deliveries: DataFrame  # store deliveries they replace
    store: RawStore                 # with the batch in it
    dates: list                     # file dates of the batch, None for undated names

    def signed_records(self) -> DataFrame:
        return (self.new_records.withColumn("sign", F.lit(1))
                .unionByName(self.replaced_records.withColumn("sign", F.lit(-1))))


@dataclass
class RawStore:
    """Loaded deliveries and their lines, partitioned by file date and batch.

    A re-sent file keeps its name and therefore its date, so the content it
    replaces is found by reading only the batch's dates. Each batch writes
    its own (date, batch) folders with dynamic overwrite, so a replay
    rewrites exactly what it wrote before.
    """
    root: str

    @property
    def deliveries_path(self) -> str:
        return f"{self.root.rstrip('/')}/landed_files"

    @property
    def lines_path(self) -> str:
        return f"{self.root.rstrip('/')}/cdr_lines"

    def _read(self, spark: SparkSession, path: str, schema, before: int | None,
              dates: list | None) -> DataFrame:
        fs_schema = T.StructType(list(schema.fields) + [
            T.StructField("file_date", T.DateType()), T.StructField("batch_id", T.IntegerType())])
        fs, p = hadoop_path(spark, path)
        if not fs.exists(p):
            return spark.createDataFrame([], schema)
        df = spark.read.schema(fs_schema).parquet(path)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        if dates is not None:
            known = [d for d in dates if d is not None]
            cond = F.col("file_date").isin(*known) if known else F.lit(False)
            if len(known) < len(dates):
                cond = cond | F.col("file_date").isNull()
            df = df.where(cond)
        return df.select(*schema.fieldNames())

    def deliveries(self, spark: SparkSession, before: int | None = None,
                   dates: list | None = None) -> DataFrame:
        return self._read(spark, self.deliveries_path, LANDED_FILES_SCHEMA, before, dates)

    def lines(self, spark: SparkSession, before: int | None = None,
              dates: list | None = None) -> DataFrame:
        return self._read(spark, self.lines_path, CDR_LINES_SCHEMA, before, dates)

    def records(self, spark: SparkSession, before: int | None = None, dates: list | None = None) -> DataFrame:
        """Typed call records of the latest delivery of every name."""
        return cdr_records(self.deliveries(spark, before, dates), self.lines(spark, before, dates))

    def append(self, batch_id: int, deliveries: DataFrame, lines: DataFrame) -> None:
        for df, path, name in ((deliveries, self.deliveries_path, "file_name"),
                               (lines, self.lines_path, "src_file")):
            (df.withColumn("file_date", file_time_columns(F.col(name))["file_date"])
             .withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("file_date", "batch_id").parquet(path))

    def current_files(self, spark: SparkSession) -> DataFrame:
        """Latest delivery of every loaded name with all its lines (empty ones included)."""
        latest = loaded_deliveries(self.deliveries(spark))
        lines = self.lines(spark)
        return (lines.join(latest.select("delivery_id", "line_end"), "delivery_id")
                .select(F.col("src_file").alias("file_name"), "line_no", "line", "line_end"))


def _prepare(spark: SparkSession, feed: DataFrame, batch_id: int, store: RawStore) -> Batch:
    station = feed.where(is_station_file(F.col("file_name")))
    deliveries = station.select(*DELIVERY_COLUMNS).distinct()
    landed = loaded_deliveries(deliveries)
    lines = (station.where(F.col("line_no").isNotNull())
             .select("delivery_id", F.col("file_name").alias("src_file"), "line_no", "line"))
    # The batch's file dates: one small distinct list that prunes the store.
    dates = [r[0] for r in landed.select(
        file_time_columns(F.col("file_name"))["file_date"]).distinct().collect()]
    before = loaded_deliveries(store.deliveries(spark, before=batch_id, dates=dates))
    # What landed earlier than the store's content of that name changes nothing.
    latest = loaded_deliveries(landed.unionByName(before)).select("delivery_id")
    winners = landed.join(latest, "delivery_id", "left_semi")
    win_lines = lines.join(winners.select("delivery_id"), "delivery_id", "left_semi")
    replaced = before.join(winners.select("file_name"), "file_name", "left_semi")
    replaced_lines = store.lines(spark, before=batch_id, dates=dates).join(
        replaced.select("delivery_id"), "delivery_id", "left_semi")
    store.append(batch_id, deliveries, lines)
    return Batch(spark, batch_id, feed, parse_records(win_lines), parse_records(replaced_lines),
                 winners, replaced, store, dates)


@dataclass
class View:
    """A report kept up to date: a signed delta per batch into a versioned table."""
    table: DeltaLogTable
    delta: Callable[[Batch], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    appends: bool = False  # True: the delta is appended per batch (never summed)
    empty: str = ""        # DDL schema of the state, for reading before any batch

    def apply(self, batch: Batch) -> None:
        if self.appends:
            (self.delta(batch).write.mode("overwrite")
             .parquet(f"{self.table.root}/batch_id={batch.batch_id}"))
        else:
            self.table.apply(batch.spark, batch.batch_id, self.delta(batch))

    def read(self, spark: SparkSession) -> DataFrame:
        if self.appends:
            ids = numbered_children(spark, self.table.root, "batch_id=")
            state = spark.read.parquet(
                *[f"{self.table.root}/batch_id={i}" for i in ids]) if ids else None
        else:
            state = self.table.current(spark)
        if state is None:
            state = spark.createDataFrame([], self.empty)
        return self.finish(state)


@dataclass
class Pipeline:
    """The raw store plus views and saved reports, advanced together by one streaming query."""
    work_dir: str
    views: dict[str, View] = field(default_factory=dict)
    archive_dir: str | None = None
    report_root: str | None = None
    k: int = 10  # length of the saved rankings

    @property
    def store(self) -> RawStore:
        return RawStore(f"{self.work_dir.rstrip('/')}/store")

    @property
    def checkpoint(self) -> str:
        return f"{self.work_dir.rstrip('/')}/checkpoint"

    @property
    def reports(self) -> SavedReports | None:
        return self.report_root and SavedReports(self.store, _view_root(self.work_dir, "reports"), self.report_root, self.k)

    def process(self, feed: DataFrame, batch_id: int) -> None:
        spark = feed.sparkSession
        self.archive_loaded(spark)
        held = [feed.persist()]
        if "line_no" not in feed.columns:
            held.append(numbered_lines(feed).persist())
        feed = held[-1]
        try:
            batch = _prepare(spark, feed, batch_id, self.store)
            for part in [*self.views.values(), self.reports]:
                if part:
                    part.apply(batch)
            if self.archive_dir:
                loaded = feed.groupBy("path").agg(F.bool_and(is_station_file(F.col("file_name"))).alias("loaded"))
                (loaded.where("loaded").select("path").write.mode("overwrite")
                 .text(f"{self.work_dir.rstrip('/')}/loaded/batch_id={batch_id}"))
        finally:
            for df in held:
                df.unpersist()

    def archive_loaded(self, spark: SparkSession) -> None:
        """Move the landed files of all finished batches to the archive, under their full path.

        Files with any name that isn't loaded stay. A batch counts as finished once
        the query has recorded it, so a stop never archives what is still to be read.
        """
        if not self.archive_dir:
            return
        root, last = self.work_dir.rstrip("/"), last_commit(spark, self.checkpoint)
        done = set(numbered_children(spark, f"{root}/archived", "batch_id="))
        for batch_id in numbered_children(spark, f"{root}/loaded", "batch_id="):
            if batch_id > last or batch_id in done:
                continue
            for (path,) in spark.read.text(f"{root}/loaded/batch_id={batch_id}").collect():
                source = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI(path))
                fs, target = hadoop_path(spark, self.archive_dir.rstrip("/") + source.toUri().getPath())
                if fs.exists(source):
                    fs.mkdirs(target.getParent())
                    if not fs.rename(source, target):
                        raise OSError(f"{path} can't be moved to {target}")
            fs, marker = hadoop_path(spark, f"{root}/archived/batch_id={batch_id}")
            fs.mkdirs(marker)

    def finish(self, query: StreamingQuery) -> None:
        """Wait for the end of a one-shot run and archive its last batch."""
        query.awaitTermination()
        if query.exception():
            raise query.exception()
        self.archive_loaded(SparkSession.active())

    def start(self, feed: DataFrame, once: bool = True, interval: str | None = None) -> StreamingQuery:
        """Run once over what has landed (``once``) or every ``interval``."""
        writer = feed.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if once else writer.trigger(
            processingTime=interval or "1 minute")
        return writer.start()


def _view_root(work_dir: str, name: str) -> str:
    return f"{work_dir.rstrip('/')}/views/{name}"


def station_totals_view(work_dir: str) -> View:
    """Records and seconds per station over the current content of the store."""
    def delta(b: Batch) -> DataFrame:
        s = F.col("sign")
        return b.signed_records().groupBy("station_id").agg(
            F.sum(s).alias("n_records"),
            F.sum(s * F.coalesce(F.col("duration").cast("bigint"), F.lit(0))).alias("dur_sum"),
            F.sum(F.when(F.col("duration").isNotNull(), s).otherwise(0)).alias("dur_n"))

    def finish(state: DataFrame) -> DataFrame:
        return state.select("station_id", F.col("n_records").cast("bigint"),
                            F.when(F.col("dur_n") > 0, F.col("dur_sum")).cast("bigint")
                            .alias("total_duration_sec"))

    table = DeltaLogTable(_view_root(work_dir, "station_totals"), ["station_id"],
                           ["n_records", "dur_sum", "dur_n"], "n_records")
    return View(table, delta, finish,
                empty="station_id string, n_records bigint, dur_sum bigint, dur_n bigint")


def monthly_revenue_view(work_dir: str) -> View:
    """Records and revenue per month and service; late files update their month."""
    def delta(b: Batch) -> DataFrame:
        s = F.col("sign")
        dated = b.signed_records().where(F.col("file_date").isNotNull())
        return dated.groupBy(month_label(F.col("file_date")).alias("report_month"),
                             "service_type").agg(
            F.sum(s).alias("n_records"),
            F.sum(s * F.coalesce(F.col("cost"), F.lit(0.0))).alias("rev_sum"),
            F.sum(F.when(F.col("cost").isNotNull(), s).otherwise(0)).alias("rev_n"))

    def finish(state: DataFrame) -> DataFrame:
        return state.select("report_month", "service_type", F.col("n_records").cast("bigint"),
                            F.when(F.col("rev_n") > 0, F.col("rev_sum")).alias("total_revenue"))

    table = DeltaLogTable(_view_root(work_dir, "monthly_revenue"),
                           ["report_month", "service_type"], ["n_records", "rev_sum", "rev_n"],
                           "n_records")
    return View(table, delta, finish, empty="report_month string, service_type string, "
                "n_records bigint, rev_sum double, rev_n bigint")


def hourly_arrivals_view(work_dir: str, expected: int = 150) -> View:
    """Hourly station files with records per (date, hour) against those expected."""
    def files(records: DataFrame) -> DataFrame:
        return (records.where(F.col("file_hour").isNotNull())
                .select("file_date", "file_hour", "src_file").distinct())

    def delta(b: Batch) -> DataFrame:
        signed = (files(b.new_records).withColumn("sign", F.lit(1))
                  .unionByName(files(b.replaced_records).withColumn("sign", F.lit(-1))))
        return signed.groupBy("file_date", "file_hour").agg(F.sum("sign").alias("n_files"))

    def finish(state: DataFrame) -> DataFrame:
        return (state.select("file_date", "file_hour", F.col("n_files").cast("bigint"))
                .withColumn("expected", F.lit(int(expected)))
                .withColumn("is_complete", F.col("n_files") >= F.col("expected"))
                .orderBy("file_date", "file_hour"))

    table = DeltaLogTable(_view_root(work_dir, "hourly_arrivals"), ["file_date", "file_hour"],
                           ["n_files"], "n_files")
    return View(table, delta, finish, empty="file_date date, file_hour int, n_files bigint")


def caller_counts_view(work_dir: str, k: int = 10) -> View:
    """Per-caller record and voice-call counts; read as the top-K ranking."""
    check_k(k)

    def delta(b: Batch) -> DataFrame:
        s = F.col("sign")
        return b.signed_records().groupBy("caller_prefix_full").agg(
            F.sum(s).alias("total_transactions"),
            F.sum(F.when(F.col("service_type") == "Call", s).otherwise(0)).alias("total_calls"))

    def finish(state: DataFrame) -> DataFrame:
        counts = state.select("caller_prefix_full",
                              F.col("total_transactions").cast("bigint"),
                              F.col("total_calls").cast("bigint"))
        return top_k(counts, ["total_transactions"], ["caller_prefix_full"], k)

    table = DeltaLogTable(_view_root(work_dir, "caller_counts"), ["caller_prefix_full"],
                           ["total_transactions", "total_calls"], "total_transactions")
    return View(table, delta, finish, empty="caller_prefix_full string, "
                "total_transactions bigint, total_calls bigint")


def late_file_alerts_view(work_dir: str) -> View:
    """One alert per delivery of a dated station file landing after its month closed."""
    def delta(b: Batch) -> DataFrame:
        d = b.feed.select(*DELIVERY_COLUMNS).distinct().where(is_station_file(F.col("file_name")))
        file_date = file_time_columns(F.col("file_name"))["file_date"]
        month_end = F.add_months(F.trunc(file_date, "month"), 1).cast("timestamp_ntz")
        return (d.where(file_date.isNotNull() & (F.col("landed_at") >= month_end))
                .select("delivery_id", "file_name", "landed_at",
                        month_label(file_date).alias("report_month")))

    def finish(alerts: DataFrame) -> DataFrame:
        return alerts.select("delivery_id", "file_name", "landed_at", "report_month")

    table = DeltaLogTable(_view_root(work_dir, "late_file_alerts"), ["delivery_id"], [], "")
    return View(table, delta, finish, appends=True, empty="delivery_id bigint, "
                "file_name string, landed_at timestamp_ntz, report_month string")


def landed_volume_view(work_dir: str) -> View:
    """Deliveries and non-empty lines per hour of arrival, every delivery counted."""
    def delta(b: Batch) -> DataFrame:
        per_delivery = b.feed.groupBy("delivery_id", "landed_at").agg(
            F.count_if(F.col("line_no").isNotNull() & (F.col("line") != "")).alias("n"))
        return per_delivery.groupBy(
            F.date_trunc("hour", F.col("landed_at")).cast("timestamp_ntz").alias("window_start")
        ).agg(F.count(F.lit(1)).alias("n_deliveries"), F.sum("n").alias("n_lines"))

    def finish(state: DataFrame) -> DataFrame:
        return state.select("window_start", F.col("n_deliveries").cast("bigint"),
                            F.col("n_lines").cast("bigint")).orderBy("window_start")

    table = DeltaLogTable(_view_root(work_dir, "landed_volume"), ["window_start"],
                           ["n_deliveries", "n_lines"], "n_deliveries")
    return View(table, delta, finish,
                empty="window_start timestamp_ntz, n_deliveries bigint, n_lines bigint")


VIEWS = {
    "station_totals": station_totals_view,
    "monthly_revenue": monthly_revenue_view,
    "hourly_arrivals": hourly_arrivals_view,
    "top_callers": caller_counts_view,
    "late_file_alerts": late_file_alerts_view,
    "landed_volume": landed_volume_view,
}


def _views(work_dir: str, views: list[str] | dict[str, View] | None) -> dict[str, View]:
    """Views given by name, or as objects with ``apply`` and ``read``."""
    return dict(views) if isinstance(views, dict) else {name: VIEWS[name](work_dir) for name in views or []}


def ingest(spark: SparkSession, feed_dir: str, work_dir: str, views: list[str] | dict[str, View] | None = None,
           once: bool = True, interval: str | None = None,
           max_files_per_trigger: int | None = None,
           archive_dir: str | None = None, **saved) -> tuple[Pipeline, StreamingQuery]:
    """Start loading the landing feed into the raw store under ``work_dir``.

    Progress lives in ``<work_dir>/checkpoint``: a restart resumes after the
    last completed batch, and a run with nothing new changes nothing. With
    ``archive_dir``, loaded files move there once their batch is finished. With
    ``report_root`` (and ``k``), every batch also updates the saved reports there.
    """
    p = Pipeline(work_dir, _views(work_dir, views), archive_dir, **saved)
    return p, p.start(feed_stream(spark, feed_dir, max_files_per_trigger), once, interval)


def ingest_station_files(spark: SparkSession, landing_dir: str, work_dir: str,
                         views: list[str] | dict[str, View] | None = None, once: bool = True,
                         interval: str | None = None, glob: str = "Telecom-*.csv",
                         max_files_per_trigger: int | None = None,
                         archive_dir: str | None = None, **saved) -> tuple[Pipeline, StreamingQuery]:
    """Start loading station CSV files dropped in ``landing_dir`` (subfolders included
    when the path is a glob such as ``landing/*``).

    Only names matching ``glob`` are read; others stay where they are. With
    ``archive_dir`` each loaded file is moved there after its batch. A later
    upload of a name must land under a new path (for example a new upload
    folder) to be seen as a re-send; it then replaces the earlier content.
    """
    p = Pipeline(work_dir, _views(work_dir, views), archive_dir, **saved)
    return p, p.start(station_file_stream(spark, landing_dir, glob, max_files_per_trigger), once, interval)


def load_station_files(spark: SparkSession, landing_dir: str, work_dir: str,
                       archive_dir: str | None = None) -> DataFrame:
    """Load the station CSV files that have landed, once; return the deliveries in the store.

    Reports then run over ``<work_dir>/store``.
    """
    p, query = ingest_station_files(spark, landing_dir, work_dir, archive_dir=archive_dir)
    p.finish(query)
    return p.store.deliveries(spark)


def landing_to_reports(spark: SparkSession, landing_dir: str, work_dir: str, report_root: str,
                       archive_dir: str | None = None, k: int = 10, interval: str | None = None,
                       station_files: bool = True) -> DataFrame:
    """The whole scheduled run: load what has landed, archive it, and update every saved report.

    Runs once, or with ``interval`` (such as '10 minutes') until it is stopped. A
    stop at any point loses and repeats nothing. Returns all saved reports in one
    table (see ``plans.reports.read_saved_reports``). ``station_files`` tells
    station CSV files from a Parquet landing feed.
    """
    start = ingest_station_files if station_files else ingest
    p, query = start(spark, landing_dir, work_dir, once=interval is None, interval=interval,
                     archive_dir=archive_dir, report_root=report_root, k=k)
    p.finish(query)
    return read_saved_reports(spark, report_root)


def run_to_end(spark: SparkSession, feed_dir: str, work_dir: str,
               views: list[str] | dict[str, View] | None = None, max_files_per_trigger: int | None = 1,
               archive_dir: str | None = None) -> Pipeline:
    """One-shot run over everything that has landed; waits for the end."""
    p, q = ingest(spark, feed_dir, work_dir, views, once=True,
                  max_files_per_trigger=max_files_per_trigger, archive_dir=archive_dir)
    p.finish(q)
    return p
