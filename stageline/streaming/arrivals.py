"""Continuous staging: restage a dataset whenever a newer complete batch can load.

Delivery records (``export_files``) are read as a Structured Streaming file
source; each micro-batch is handled by :class:`ArrivalStager` in
``foreachBatch``:

1. The epoch's deliveries and the status of their files (parsed against the
   static ``export_lines`` table) are appended to state folders, one folder
   per epoch, overwritten if the epoch is replayed.
2. For every delivery of a touched batch folder (dataset, day) the plan works
   out whether the folder would load *as of that arrival*: a running count of
   current bad files and of current distinct headers, ordered by arrival.
   Each arrival only adds its own file and retires the file it overwrote, so
   this is a handful of window sums, not a pairing of arrivals with files.
3. Among the epoch's arrivals that would load, the latest one of the newest
   day replaces the dataset's table, unless an even newer day is staged.

The stream's checkpoint records processed offsets, so a restart resumes after
the last processed arrival and ends in the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageline.plans import staging as S
from stageline.plans.materialize import checkpoint_root
from stageline.plans.parse import ParsedExports
from stageline.sources.landing import Landing, read_landing

ORDER = ["received_at", "file_id"]
FOLDER = ["dataset", "batch_date"]
STAGED_SCHEMA = "dataset string, batch_date date, received_at timestamp, file_id bigint, path string, row_count bigint, epoch bigint"


class ArrivalStager:
    """``foreachBatch`` handler staging datasets as their deliveries arrive."""

    def __init__(self, spark: SparkSession, lines: DataFrame, state_dir: str, namespace: str = S.DEFAULT_NAMESPACE, sink=None):
        self.spark = spark
        self.lines = lines
        self.state = state_dir.rstrip("/")
        self.namespace = namespace
        self.sink = sink or S.CatalogSink()

    def _read(self, name: str, schema: str | None = None) -> DataFrame | None:
        path = f"{self.state}/{name}"
        try:
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            return reader.parquet(path)
        except Exception:  # nothing recorded yet
            return None

    def process(self, arrivals: DataFrame, epoch_id: int) -> None:
        spark = self.spark
        cols = ["file_id", "dataset", "batch_date", "path", "received_at"]
        arrivals.select(*cols).write.mode("overwrite").parquet(f"{self.state}/deliveries/epoch={epoch_id}")
        new = spark.read.parquet(f"{self.state}/deliveries/epoch={epoch_id}")
        parsed = ParsedExports(self.lines, new, keep_cells=False)
        parsed.status.select("file_id", "valid", "column_names").write.mode("overwrite").parquet(
            f"{self.state}/file_status/epoch={epoch_id}"
        )
        parsed.release()
        seen = self._read("deliveries").select(*cols)
        status = self._read("file_status").select("file_id", "valid", "column_names")
        touched = new.select(*FOLDER).distinct()
        folder_deliveries = seen.join(touched, FOLDER, "left_semi")
        verdicts = loadable_as_of(folder_deliveries, status)
        ok = verdicts.join(new.select("file_id"), "file_id", "left_semi").where("loadable")

        staged = self._read("staged", STAGED_SCHEMA)
        best = ok.groupBy("dataset").agg(
            F.max_by(F.struct(*FOLDER, *ORDER), F.struct("batch_date", *ORDER)).alias("c")
        ).select("dataset", "c.batch_date", "c.received_at", "c.file_id")
        if staged is not None:
            current = staged.groupBy("dataset").agg(F.max_by("batch_date", "epoch").alias("staged_date"))
            best = best.join(current, "dataset", "left").where(
                F.col("staged_date").isNull() | (F.col("batch_date") >= F.col("staged_date"))
            )
        rows = []
        for c in best.collect():
            membership = (
                seen.where(
                    (F.col("dataset") == c.dataset)
                    & (F.col("batch_date") == F.lit(c.batch_date))
                    & (
                        (F.col("received_at") < F.lit(c.received_at))
                        | ((F.col("received_at") == F.lit(c.received_at)) & (F.col("file_id") <= F.lit(c.file_id)))
                    )
                )
                .groupBy("path")
                .agg(F.max_by(F.struct(*cols), F.struct(*ORDER)).alias("d"))
                .select("d.dataset", "d.batch_date", "d.file_id")
            )
            done, failed = S.stage_batches(
                spark, Landing(seen, self.lines), membership, tuple(FOLDER),
                lambda b: self.namespace, lambda b: b.key[0], self.sink,
            )
            table = done.get((c.dataset, c.batch_date))
            if table is not None:
                rows.append((c.dataset, c.batch_date, c.received_at, c.file_id, table.path, table.row_count, epoch_id))
        spark.createDataFrame(rows, STAGED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{self.state}/staged/epoch={epoch_id}"
        )

    def staged_rows(self, dataset: str) -> DataFrame:
        """Rows of the snapshot last staged for ``dataset``."""
        staged = self._read("staged", STAGED_SCHEMA)
        last = staged.where(F.col("dataset") == dataset).orderBy(F.col("epoch").desc(), F.col("batch_date").desc()).first()
        if last is None:
            raise S.StagingError(f"{dataset}: nothing staged")
        return self.spark.read.parquet(last.path)


def loadable_as_of(deliveries: DataFrame, status: DataFrame) -> DataFrame:
    """For every delivery: would its batch folder load right after it arrived?

    A folder loads when every current file (latest per path) is valid and the
    valid files share one header.  Arrival ``a`` makes its file current and
    retires the previous delivery of its path; running sums over the folder in
    arrival order track the number of bad current files and, per header, the
    number of current files with it.
    """
    by_path = Window.partitionBy("path").orderBy(*ORDER)
    d = deliveries.join(status, "file_id", "left").select(
        "*",
        F.lag("file_id").over(by_path).alias("prev_id"),
    )
    prev = status.select(
        F.col("file_id").alias("prev_id"),
        F.col("valid").alias("prev_valid"),
        F.col("column_names").alias("prev_names"),
    )
    d = d.join(prev, "prev_id", "left")
    valid = F.coalesce(F.col("valid"), F.lit(False))
    prev_bad = F.when(F.col("prev_id").isNull(), F.lit(0)).otherwise(
        F.when(F.coalesce(F.col("prev_valid"), F.lit(False)), F.lit(0)).otherwise(F.lit(1))
    )
    d = d.withColumn("bad_delta", F.when(valid, F.lit(0)).otherwise(F.lit(1)) - prev_bad)

    # Header events: +1 for the arrival's header, -1 for the retired file's.
    plus = d.where(valid).select(*FOLDER, *ORDER, F.col("column_names").alias("names"), F.lit(1).alias("delta"))
    minus = d.where(F.coalesce(F.col("prev_valid"), F.lit(False))).select(
        *FOLDER, *ORDER, F.col("prev_names").alias("names"), F.lit(-1).alias("delta")
    )
    events = plus.unionByName(minus).groupBy(*FOLDER, *ORDER, "names").agg(F.sum("delta").alias("delta"))
    per_header = Window.partitionBy(*FOLDER, "names").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    counted = events.select("*", F.sum("delta").over(per_header).alias("now"))
    before = F.col("now") - F.col("delta")
    distinct_delta = (
        F.when((before <= 0) & (F.col("now") > 0), F.lit(1))
        .when((before > 0) & (F.col("now") <= 0), F.lit(-1))
        .otherwise(F.lit(0))
    )
    header_steps = counted.groupBy(*FOLDER, *ORDER).agg(F.sum(distinct_delta).alias("header_delta"))

    steps = d.select(*FOLDER, *ORDER, "bad_delta").join(header_steps, [*FOLDER, *ORDER], "left")
    in_folder = Window.partitionBy(*FOLDER).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    running = steps.select(
        *FOLDER,
        *ORDER,
        F.sum("bad_delta").over(in_folder).alias("bad_files"),
        F.sum(F.coalesce("header_delta", F.lit(0))).over(in_folder).alias("headers"),
    )
    return running.select(
        *FOLDER, *ORDER, ((F.col("bad_files") == 0) & (F.col("headers") == 1)).alias("loadable")
    )


def delivery_stream(spark: SparkSession, base_dir: str, schema) -> DataFrame:
    """``export_files`` as a stream: a folder of Parquet files, or one file."""
    path = f"{base_dir.rstrip('/')}/export_files.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "export_files.parquet").parquet(base_dir)


def run_arrivals(spark: SparkSession, base_dir: str, state_dir: str, namespace: str = S.DEFAULT_NAMESPACE) -> ArrivalStager:
    """Process every delivery record available under ``base_dir`` and stop.

    New delivery files dropped into the folder are picked up by the next
    call, which resumes from the stream checkpoint under ``state_dir``.
    """
    landing = read_landing(spark, base_dir)
    stager = ArrivalStager(spark, landing.lines, state_dir, namespace)
    stream = delivery_stream(spark, base_dir, landing.files.schema)
    query = (
        stream.writeStream.foreachBatch(stager.process)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stager


def stream_stage_arrivals(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stage deliveries as they arrive; return the deal_info rows finally staged."""
    if state_dir is None:
        root = checkpoint_root(spark)
        if not root:
            raise ValueError("stream_stage_arrivals needs state_dir or spark.checkpoint.dir")
        import uuid

        state_dir = f"{root.rstrip('/')}/arrivals-{uuid.uuid4().hex}"
    stager = run_arrivals(spark, base_dir, state_dir)
    from stageline.jobs import ascii_columns

    return ascii_columns(stager.staged_rows("deal_info"))
