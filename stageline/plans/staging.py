"""Staging loads: validate a batch, infer its types, replace its table.

* :func:`stage_batches` loads any number of batches with one parse: per-batch
  validation and types are small aggregates collected to the driver (one row
  per batch, one per column); rows go straight from the parsed records to the
  sink, one write job per distinct schema.
* :func:`stage_batch` is the daily load of one dataset's newest (or given) day.
* :func:`stage_request` runs one entry of the trigger log.
* :func:`replay_requests` replays the whole log in order and can resume.

A batch that fails validation raises :class:`StagingError` before anything is
written, so the previous table stays as it was.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stageline.functions.missing import nullify_markers
from stageline.functions.names import dedupe_case_insensitive
from stageline.functions.types import cast_value
from stageline.operators.batches import batch_status, batch_types
from stageline.operators.deliveries import request_names
from stageline.plans.parse import ParsedExports
from stageline.sinks import catalog
from stageline.sources.landing import Landing, current_deliveries, exists

DEFAULT_NAMESPACE = "stage"


class StagingError(RuntimeError):
    """A load that was refused; nothing was written for it."""


@dataclass
class Batch:
    """A validated, typed batch ready to write."""

    key: tuple
    loadable: bool
    files: int
    data_rows: int
    columns: list = field(default_factory=list)  # [(name, type)] in header order
    reason: str | None = None

    @property
    def signature(self) -> tuple:
        return tuple(self.columns)


@dataclass
class StagedTable:
    namespace: str
    name: str
    path: str
    schema: StructType
    row_count: int

    @property
    def column_count(self) -> int:
        return len(self.schema.fields)

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows this load published (stable even if the table is replaced later)."""
        return catalog.read_snapshot(spark, self.path, self.schema)


class CatalogSink:
    """Writes batches as external Parquet tables in the Spark catalog."""

    #: What was written once can be published again.
    keeps_snapshots = True

    def prepare(self, spark: SparkSession, namespace: str) -> None:
        catalog.ensure_namespace(spark, namespace)

    def write_group(self, spark: SparkSession, namespace: str, name: str, data: DataFrame, helper: str, numbered: dict) -> dict:
        """Write batches of one schema, told apart by column ``helper``; returns key -> snapshot folder."""
        space = catalog.namespace_location(spark, namespace).rstrip("/")
        root = f"{space}/{name}__snapshots/{uuid.uuid4().hex[:16]}"
        data.write.partitionBy(helper).parquet(root)
        paths = {key: f"{root}/{helper}={number}" for key, number in numbered.items()}
        for path in paths.values():
            if not exists(spark, path):  # no row, no file: leave one that holds the schema
                spark.createDataFrame([], data.drop(helper).schema).write.parquet(path)
        return paths

    def publish(self, spark: SparkSession, namespace: str, name: str, path: str, schema: StructType) -> None:
        catalog.point_table(spark, namespace, name, path, schema)


def table_columns(columns: list) -> list:
    """Names as written: collisions that differ only in case get a suffix."""
    names = dedupe_case_insensitive([n for n, _ in columns])
    return [(n, t) for n, (_, t) in zip(names, columns)]


def evaluate_batches(parsed: ParsedExports, membership: DataFrame, keys: tuple) -> dict:
    """Validation and column types of every batch, keyed by its key tuple.

    One collect: a row per column of each loadable batch, and a single row
    (no column) for each batch that cannot load.
    """
    status = batch_status(parsed, membership, keys)
    types = batch_types(parsed, membership, keys, status=status).select(
        *keys, "column_no", "column_name", "data_type"
    )
    rows = status.select(*keys, "loadable", "files", "bad_files", "headers", "data_rows").join(
        types, list(keys), "left"
    )
    batches: dict = {}
    cols: dict = {}
    for r in rows.collect():
        key = tuple(r[k] for k in keys)
        if key not in batches:
            reason = None
            if not r.loadable:
                reason = f"{r.bad_files} bad file(s)" if r.bad_files else f"{r.headers} different header(s)"
            batches[key] = Batch(key, bool(r.loadable), r.files, int(r.data_rows or 0), [], reason)
        if r.column_no is not None:
            cols.setdefault(key, []).append((r.column_no, r.column_name, r.data_type))
    for key, c in cols.items():
        batches[key].columns = [(n, t) for _, n, t in sorted(c)]
    return batches


#: So many refused files are named in an error; ``validate_export_files`` lists all.
NAMED_FILES = 10


def explain_failures(parsed: ParsedExports, membership: DataFrame, keys: tuple, failed: dict) -> dict:
    """Per failed batch: its refused files and their faults, read in one job."""
    if not failed:
        return {}
    bad = membership.join(parsed.status.where("not valid").select("file_id", "path", "error"), "file_id")
    order = Window.partitionBy(*keys).orderBy("path", "file_id")
    listed = bad.select(*keys, "path", "error", F.row_number().over(order).alias("no"), F.count("*").over(Window.partitionBy(*keys)).alias("n"))
    texts: dict = {}
    for r in listed.where(F.col("no") <= NAMED_FILES).orderBy("no").collect():
        key = tuple(r[k] for k in keys)
        more = f"; and {r.n - r.no} more, listed by validate_export_files" if r.no == NAMED_FILES < r.n else ""
        texts[key] = texts.get(key, "") + ("; " if key in texts else "") + f"{r.path}: {r.error}{more}"
    return {key: text for key, text in texts.items() if key in failed}


def write_batches(
    spark: SparkSession,
    parsed: ParsedExports,
    membership: DataFrame,
    keys: tuple,
    batches: list,
    namespace_of,
    name_of,
    sink=None,
) -> tuple[dict, dict]:
    """Write loadable batches: one job per (table, schema).

    Returns key -> where the rows lie, and key -> reason for those that could
    not be written.  Batches sharing a schema are written together, partitioned
    by a batch number, so replaying many days costs a handful of jobs.
    """
    sink = sink or CatalogSink()
    paths: dict = {}
    failed: dict = {}
    groups: dict = {}
    for b in batches:
        groups.setdefault((namespace_of(b), name_of(b), b.signature), []).append(b)
    for (namespace, name, signature), group in groups.items():
        numbered = {b.key: i for i, b in enumerate(group)}
        rows = spark.createDataFrame([(*k, i) for k, i in numbered.items()], [*keys, "batch_number"])
        numbers = membership.join(F.broadcast(rows), list(keys)).select("file_id", "batch_number")
        data = parsed.join_files(parsed.data_records, numbers)
        columns = table_columns(list(signature))
        # a helper name that no column of the files has
        taken = {n.lower() for n, _ in columns}
        helper = next(h for h in ("batch" + "_" * k for k in range(len(taken) + 1)) if h not in taken)
        cells = [cast_value(nullify_markers(F.get("cells", F.lit(i))), t).alias(n) for i, (n, t) in enumerate(columns)]
        try:
            sink.prepare(spark, namespace)
            paths.update(
                sink.write_group(spark, namespace, name, data.select(*cells, F.col("batch_number").alias(helper)), helper, numbered)
            )
        except Exception as e:  # another table's batches are still written
            failed.update((b.key, reason_of(e)) for b in group)
    return paths, failed


def reason_of(error: Exception) -> str:
    """The first line of what went wrong."""
    return f"{type(error).__name__}: {str(error).strip().splitlines()[0] if str(error).strip() else ''}"


def stage_batches(
    spark: SparkSession,
    landing: Landing,
    membership: DataFrame,
    keys: tuple,
    namespace_of,
    name_of,
    sink=None,
    parse_options: dict | None = None,
) -> tuple[dict, dict]:
    """Validate, type and publish every batch of ``membership``.

    Returns ``(staged, failed)``: key -> :class:`StagedTable` and
    key -> reason.  Each loadable batch replaces its table independently: one
    that can't be written or published keeps its old table, and the others are
    still replaced.
    """
    sink = sink or CatalogSink()
    files = membership.select("file_id").distinct()
    parsed = ParsedExports(landing.lines, _with_meta(landing, files), **(parse_options or {}))
    try:
        batches = evaluate_batches(parsed, membership, keys)
        failed = {k: b.reason or "not loadable" for k, b in batches.items() if not b.loadable}
        for k, detail in explain_failures(parsed, membership, keys, failed).items():
            failed[k] = f"{failed[k]}: {detail}"
        loadable = [b for b in batches.values() if b.loadable]
        paths, unwritten = write_batches(spark, parsed, membership, keys, loadable, namespace_of, name_of, sink)
    finally:
        parsed.release()
    failed.update(unwritten)
    staged = {}
    for b in loadable:
        if b.key in unwritten:
            continue
        schema = _schema(table_columns(b.columns))
        try:
            sink.publish(spark, namespace_of(b), name_of(b), paths[b.key], schema)
        except Exception as e:
            failed[b.key] = reason_of(e)
            continue
        staged[b.key] = StagedTable(namespace_of(b), name_of(b), paths[b.key], schema, b.data_rows)
    return staged, failed


def _with_meta(landing: Landing, files: DataFrame) -> DataFrame:
    return landing.files.join(files, "file_id", "left_semi")


def _schema(columns: list) -> StructType:
    from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField

    kinds = {"bigint": LongType(), "double": DoubleType(), "boolean": BooleanType(), "string": StringType()}
    return StructType([StructField(n, kinds[t], True) for n, t in columns])


def batch_membership(deliveries: DataFrame, dataset: str, batch_date) -> DataFrame:
    """Membership table of one dataset-day from a deliveries table."""
    d = deliveries.where((F.col("dataset") == dataset) & (F.col("batch_date") == F.lit(batch_date)))
    return d.select("dataset", "batch_date", "file_id")


def newest_batch_date(deliveries: DataFrame, dataset: str):
    row = deliveries.where(F.col("dataset") == dataset).agg(F.max("batch_date")).first()
    return row[0] if row else None


def stage_batch(
    spark: SparkSession,
    landing: Landing,
    dataset: str,
    batch_date=None,
    namespace: str = DEFAULT_NAMESPACE,
    table: str | None = None,
    as_of=None,
    sink=None,
    parse_options: dict | None = None,
) -> StagedTable:
    """Load one dataset's batch (newest day unless given) into ``namespace.table``.

    Raises :class:`StagingError` when the day has no files or any file fails
    validation or the headers differ; the table is then left unchanged.
    """
    deliveries = current_deliveries(landing.files, None if as_of is None else F.lit(as_of))
    if batch_date is None:
        batch_date = newest_batch_date(deliveries, dataset)
        if batch_date is None:
            raise StagingError(f"{dataset}: no export files")
    membership = batch_membership(deliveries, dataset, batch_date)
    keys = ("dataset", "batch_date")
    staged, failed = stage_batches(
        spark, landing, membership, keys, lambda b: namespace, lambda b: table or dataset, sink, parse_options
    )
    key = (dataset, batch_date)
    if key in failed:
        raise StagingError(f"{dataset} {batch_date}: {failed[key]}")
    if key not in staged:
        raise StagingError(f"{dataset} {batch_date}: no export files")
    return staged[key]


def request_membership(landing: Landing, requests: DataFrame) -> DataFrame:
    """Per (request, table name): the deliveries the request sees.

    A request sees, for each path of its day and dataset, the latest delivery
    received at or before it started.  The request log is small, so it is
    broadcast against the delivery table.
    """
    req = F.broadcast(request_names(requests))
    f = landing.files
    cand = f.join(
        req,
        (f["dataset"] == req["table_name"])
        & (f["batch_date"] == req["logical_date"])
        & (f["received_at"] <= req["requested_at"]),
    )
    return cand.groupBy("request_id", "table_name", "path").agg(
        F.max_by("file_id", F.struct("received_at", "file_id")).alias("file_id")
    )


def latest_loadable_request(spark: SparkSession, landing: Landing, parse_options: dict | None = None) -> int | None:
    """The latest request that has names and whose names would all load, or None.

    All requests are checked in one parse; nothing is staged.
    """
    keys = ("request_id", "table_name")
    names = request_names(landing.requests).select(*keys, "requested_at").distinct()
    membership = request_membership(landing, landing.requests)
    whole = names.join(membership.select(*keys).distinct().withColumn("found", F.lit(True)), list(keys), "left")
    whole = whole.groupBy("request_id", "requested_at").agg(F.count("*").alias("n"), F.count("found").alias("found")).where("n = found")
    asked = {r.request_id: r.n for r in whole.orderBy(F.desc("requested_at"), F.desc("request_id")).collect()}
    membership = membership.join(whole.select("request_id"), "request_id", "left_semi")
    parsed = ParsedExports(landing.lines, _with_meta(landing, membership.select("file_id").distinct()), **(parse_options or {}))
    loadable = [r.request_id for r in batch_status(parsed, membership, keys).where("loadable").select("request_id").collect()]
    parsed.release()
    return next((request for request, n in asked.items() if loadable.count(request) == n), None)


def stage_request(spark: SparkSession, landing: Landing, request_id: int, sink=None, parse_options=None) -> DataFrame:
    """Run one load request: stage each named table of its day, then report.

    Tables load independently; the summary lists those loaded.  If any name
    failed (no files, or a refused batch) a :class:`StagingError` naming each
    is raised after the loaded tables are published.
    """
    sink = sink or CatalogSink()
    reqs = landing.requests.where(F.col("request_id") == F.lit(request_id))
    req = reqs.first()
    if req is None:
        raise StagingError(f"no load request {request_id}")
    namespace = req.namespace or DEFAULT_NAMESPACE
    sink.prepare(spark, namespace)
    names = list(dict.fromkeys(req.names))
    keys = ("request_id", "table_name")
    membership = request_membership(landing, reqs)
    staged, failed = stage_batches(
        spark, landing, membership, keys, lambda b: namespace, lambda b: b.key[1], sink, parse_options
    )
    rows, errors = [], []
    for name in names:
        key = (request_id, name)
        if key in staged:
            t = staged[key]
            rows.append((name, t.row_count, t.column_count))
        else:
            errors.append(f"{name} ({failed.get(key, 'no export files')})")
    summary = spark.createDataFrame(rows, "table_name string, row_count bigint, column_count bigint")
    if errors:
        raise StagingError("load request %s failed for: %s" % (request_id, ", ".join(errors)))
    return summary


OUTCOME_SCHEMA = "request_id bigint, table_name string, outcome string, row_count bigint"


def replay_requests(
    spark: SparkSession,
    landing: Landing,
    state_dir: str,
    sink=None,
    parse_options: dict | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Replay the trigger log in order, as the daily runs would have.

    Requests run in ``requested_at`` order (ties: request_id), each staging
    its names from the deliveries it could see; a failed name leaves its
    table as the previous loaded request left it.  Outcomes do not depend on
    table state, so all of them come from one parse of every file any request
    sees.  Batches are then written one job per (table, schema), and tables
    are re-pointed request by request.

    Progress is recorded under ``state_dir`` (one small Parquet file per
    finished request); a later call skips recorded requests and resumes with
    the next one.  ``stop_after`` ends the run after that many requests.
    Returns the outcome log: request_id, table_name, outcome, row_count.
    """
    sink = sink or CatalogSink()
    log_path = f"{state_dir.rstrip('/')}/outcomes"
    done = _finished_requests(spark, log_path)
    pointed: dict = {}
    requests = landing.requests
    names = request_names(requests)
    keys = ("request_id", "table_name")
    membership = request_membership(landing, requests)
    order = names.select("request_id", "requested_at", "namespace", "table_name").collect()
    plan: dict = {}
    for r in order:
        plan.setdefault((r.requested_at, r.request_id), (r.namespace, []))[1].append(r.table_name)
    pending = [k for k in sorted(plan) if k[1] not in done][:stop_after]
    if not pending:
        return spark.read.schema(OUTCOME_SCHEMA).json(log_path)
    # only files that a pending request sees are parsed
    membership = membership.where(F.col("request_id").isin([rid for _, rid in pending]))
    files = membership.select("file_id").distinct()
    parsed = ParsedExports(landing.lines, _with_meta(landing, files), **(parse_options or {}))
    batches = evaluate_batches(parsed, membership, keys)
    todo = [
        batches[(rid, n)]
        for _, rid in pending
        for n in plan[(_, rid)][1]
        if (rid, n) in batches and batches[(rid, n)].loadable
    ]
    # Requests that saw the same files stage the same rows: write each
    # distinct file set once.
    ns_of = {rid: plan[(ts, rid)][0] for ts, rid in plan}
    same = _batch_aliases(todo, membership, keys) if sink.keeps_snapshots else {b.key: b.key for b in todo}
    paths, unwritten = write_batches(
        spark, parsed, membership, keys, [b for b in todo if same[b.key] == b.key],
        lambda b: ns_of[b.key[0]], lambda b: b.key[1], sink,
    )
    parsed.release()
    for ts, rid in pending:
        namespace, tables = plan[(ts, rid)]
        sink.prepare(spark, namespace)
        rows = []
        for name in dict.fromkeys(tables):
            b = batches.get((rid, name))
            loaded = b is not None and b.loadable and same[b.key] not in unwritten
            # A retry that saw the same files re-publishes the same
            # snapshot; the table already shows it.
            if loaded and pointed.get((namespace, name)) != paths[same[b.key]]:
                try:
                    sink.publish(spark, namespace, name, paths[same[b.key]], _schema(table_columns(b.columns)))
                    pointed[(namespace, name)] = paths[same[b.key]]
                except Exception:  # the next table is still replaced
                    loaded = False
            rows.append((rid, name, "loaded", b.data_rows) if loaded else (rid, name, "failed", None))
        _record_outcomes(spark, log_path, rid, rows)
    return spark.read.schema(OUTCOME_SCHEMA).json(log_path)


def _record_outcomes(spark: SparkSession, log_path: str, request_id: int, rows: list) -> None:
    """Write one request's outcomes as a small JSON-lines file.

    The file is written under a temporary name and renamed, so a stop leaves
    either the whole record or none; no Spark job is needed per request.
    """
    import json

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    final = jvm.org.apache.hadoop.fs.Path(f"{log_path}/request-{request_id}.json")
    temp = jvm.org.apache.hadoop.fs.Path(f"{log_path}/.request-{request_id}.json.tmp")
    fs = final.getFileSystem(conf)
    text = "".join(
        json.dumps({"request_id": r[0], "table_name": r[1], "outcome": r[2], "row_count": r[3]}) + "\n" for r in rows
    )
    out = fs.create(temp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    fs.rename(temp, final)


def _finished_requests(spark: SparkSession, log_path: str) -> set:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(log_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return set()
    done = set()
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("request-") and name.endswith(".json"):
            done.add(int(name[len("request-"):-len(".json")]))
    return done


def _file_sets(batches: list, membership: DataFrame, keys: tuple) -> dict:
    """A fingerprint of each batch's file set, computed in Spark.

    Two independent 64-bit hash sums plus the count and bounds identify a set
    of file ids; only one small row per batch reaches the driver.
    """
    if not batches:
        return {}
    wanted = membership.select(*keys, "file_id").distinct()
    sets = wanted.groupBy(*keys).agg(
        F.count("file_id").alias("n"),
        F.sum(F.xxhash64("file_id").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("file_id").cast("decimal(38,0)")).alias("h2"),
        F.min("file_id").alias("lo"),
        F.max("file_id").alias("hi"),
    )
    return {tuple(r[k] for k in keys): (r.n, r.h1, r.h2, r.lo, r.hi) for r in sets.collect()}


def _batch_aliases(batches: list, membership: DataFrame, keys: tuple) -> dict:
    """Map each batch key to the key of the first batch with the same files and schema."""
    sets = _file_sets(batches, membership, keys)
    first: dict = {}
    alias = {}
    for b in batches:
        sig = (b.key[1], sets.get(b.key), b.signature)
        alias[b.key] = first.setdefault(sig, b.key)
    return alias
