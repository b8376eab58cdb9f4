"""Ready-made jobs over a landing folder, one per report or load.

Every job takes a SparkSession and the folder holding ``export_files``,
``export_lines`` and ``load_requests`` (Parquet) and returns a DataFrame.
Loads write to the session's catalog (namespace ``stage`` unless the request
names another) and return the rows they published.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageline.functions.names import transliterate
from stageline.operators import batches as B
from stageline.operators import reports as R
from stageline.operators.faults import locate_export_faults as _locate
from stageline.operators.profile import profile_table
from stageline.operators.deliveries import missed_late_deliveries as _missed
from stageline.plans import staging as S
from stageline.plans.history import History, update_history
from stageline.plans.materialize import checkpoint_root
from stageline.plans.parse import ParsedExports
from stageline.plans.records import DEAL_COLUMNS, PRODUCT_COLUMNS, latest_records, versions
from stageline.plans.rescue import rescue_refused_files as _rescue
from stageline.plans.statistics import DeliveryStatistics
from stageline.plans.statistics import reload_differences as _differences
from stageline.plans.statistics import types_of_past_loads as _past_types
from stageline.sinks import catalog
from stageline.sinks.jdbc import JdbcSink
from stageline.sources.landing import current_deliveries, read_landing
from stageline.sources.landing import resolve_landing_files as _resolve
from stageline.sources.lines import decode_lines
from stageline.sources.lines import detect_delimiters as _detect
from stageline.sources.lines import detect_encodings as _encodings


def _parsed(spark: SparkSession, base_dir: str, keep_cells: bool = True) -> ParsedExports:
    landing = read_landing(spark, base_dir)
    return ParsedExports(landing.lines, current_deliveries(landing.files), keep_cells=keep_cells)


def _day_membership(parsed: ParsedExports) -> DataFrame:
    return parsed.deliveries.select("dataset", "batch_date", "file_id")


def ascii_columns(df: DataFrame) -> DataFrame:
    """Rename Cyrillic column names to their Latin spelling."""
    return df.toDF(*[transliterate(c) for c in df.columns])


# -- landing and parsing reports ------------------------------------------


def resolve_landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return _resolve(read_landing(spark, base_dir).files)


def detect_delimiters(spark: SparkSession, base_dir: str) -> DataFrame:
    return _detect(read_landing(spark, base_dir).lines)


def detect_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    landing = read_landing(spark, base_dir)
    return _encodings(landing.files, landing.lines)


def decode_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode_lines(read_landing(spark, base_dir).lines)


def assemble_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.assemble_records(_parsed(spark, base_dir))


def validate_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.validate_export_files(_parsed(spark, base_dir))


def locate_export_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    return _locate(_parsed(spark, base_dir, keep_cells=False))


def scan_delimited_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.scan_delimited_files(_parsed(spark, base_dir))


def header_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.header_column_names(_parsed(spark, base_dir))


def normalize_missing_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.normalize_missing_markers(_parsed(spark, base_dir))


def find_ragged_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.find_ragged_records(_parsed(spark, base_dir))


def profile_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.profile_export_files(_parsed(spark, base_dir))


def validate_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _parsed(spark, base_dir)
    s = B.batch_status(p, _day_membership(p))
    return s.select("dataset", "batch_date", "files", "bad_files", "headers", "loadable")


def infer_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _parsed(spark, base_dir)
    return B.batch_types(p, _day_membership(p)).select(
        "dataset", "batch_date", F.col("column_no").cast("int"), "column_name", "data_type", "non_null"
    )


def apply_inferred_types(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _parsed(spark, base_dir)
    return B.apply_inferred_types(p, _day_membership(p))


def staged_schema_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _parsed(spark, base_dir)
    return B.staged_schema_changes(p, _day_membership(p))


def missed_late_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    landing = read_landing(spark, base_dir)
    return _missed(landing.files, landing.requests)


# -- histories --------------------------------------------------------------


def _state_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a job's state under the session's checkpoint folder."""
    root = checkpoint_root(spark)
    if not root:
        raise ValueError(f"{name} needs a folder for its state or spark.checkpoint.dir")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _deal_history(spark: SparkSession, base_dir: str, state_dir: str) -> History:
    return update_history(spark, read_landing(spark, base_dir), "deal_info", DEAL_COLUMNS, f"{state_dir}/deal_history")


def stage_deal_history(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keep the records of every readable deal_info file of all days in view stage.deal_history.

    The history lies under ``state_dir`` and a later run adds to it.  Files that
    were refused are listed with a reason in view stage.deal_history_refused.
    """
    history = _deal_history(spark, base_dir, state_dir or _state_folder(spark, "histories"))
    history.publish(S.DEFAULT_NAMESPACE, "deal_history")
    return ascii_columns(history.records)


def latest_deals(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The current state of all deals: each one's newest record, with typed values."""
    state_dir = state_dir or _state_folder(spark, "histories")
    latest = latest_records(spark, _deal_history(spark, base_dir, state_dir), "deal_id", f"{state_dir}/latest_deals")
    return ascii_columns(latest.select(*DEAL_COLUMNS, "batch_date"))


def product_versions(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every version of each product's data, with the days on which it held."""
    folder = f"{state_dir or _state_folder(spark, 'histories')}/product_history"
    history = update_history(spark, read_landing(spark, base_dir), "product_info", PRODUCT_COLUMNS, folder, all_columns=True)
    return versions(history, "product_id")


def rescue_refused_files(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The sound records of files that are refused or garbled, with a fault for each of the others.

    Faulty records are set aside with their original bytes in view
    stage.faulty_records.  Both are written to ``folder``, a new one for each run.
    """
    folder = folder or _state_folder(spark, "rescued")
    records, _ = _rescue(read_landing(spark, base_dir), folder)
    catalog.ensure_namespace(spark, S.DEFAULT_NAMESPACE)
    catalog.publish_view(spark, S.DEFAULT_NAMESPACE, "faulty_records", f"{folder}/set_aside")
    return records


def types_of_past_loads(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The column types that every past load request staged, from statistics kept under ``state_dir``."""
    kept = DeliveryStatistics(spark, f"{state_dir or _state_folder(spark, 'statistics')}/deliveries")
    return _past_types(read_landing(spark, base_dir), kept)


def reload_differences(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Rows that loading a past day again would add or remove, as files came late or were replaced."""
    kept = DeliveryStatistics(spark, f"{state_dir or _state_folder(spark, 'statistics')}/deliveries")
    landing = read_landing(spark, base_dir)
    return _differences(landing, current_deliveries(landing.files), kept)


# -- loads ------------------------------------------------------------------


def _stage(spark: SparkSession, base_dir: str, dataset: str, batch_date=None) -> S.StagedTable:
    return S.stage_batch(spark, read_landing(spark, base_dir), dataset, batch_date)


def stage_deal_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the newest deal_info day into stage.deal_info; return its rows."""
    return ascii_columns(_stage(spark, base_dir, "deal_info").read(spark))


def stage_product_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the newest product_info day into stage.product_info; return its rows."""
    return ascii_columns(_stage(spark, base_dir, "product_info").read(spark))


def deal_totals_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the newest deal_info day, then count deals and sum amounts per status."""
    staged = _stage(spark, base_dir, "deal_info").read(spark)
    return staged.groupBy("status").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("amount").cast("double").alias("amount")
    )


def loadable_days(spark: SparkSession, base_dir: str, dataset: str) -> list:
    """Days of ``dataset`` whose current batch passes validation, oldest first."""
    landing = read_landing(spark, base_dir)
    p = ParsedExports(landing.lines, current_deliveries(landing.files).where(F.col("dataset") == dataset), keep_cells=False)
    days = sorted(r.batch_date for r in B.batch_status(p, _day_membership(p)).where("loadable").select("batch_date").collect())
    p.release()
    return days


def replace_stage_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the last loadable deal_info day before the two-column change
    (2025-03-17), then the newest day: the table's columns are replaced."""
    days = [d for d in loadable_days(spark, base_dir, "deal_info") if d < dt.date(2025, 3, 17)]
    if days:
        _stage(spark, base_dir, "deal_info", days[-1])
    return ascii_columns(_stage(spark, base_dir, "deal_info").read(spark))


def failed_reload_keeps_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the last loadable deal_info day before 2025-04-14, then try the
    2025-04-14 batch; a refused batch leaves the staged table as it was."""
    days = [d for d in loadable_days(spark, base_dir, "deal_info") if d < dt.date(2025, 4, 14)]
    loaded = _stage(spark, base_dir, "deal_info", days[-1]) if days else None
    try:
        loaded = _stage(spark, base_dir, "deal_info", dt.date(2025, 4, 14))
    except S.StagingError:
        pass
    if loaded is None:
        raise S.StagingError("deal_info: no loadable batch")
    return ascii_columns(spark.table(catalog.table_name(S.DEFAULT_NAMESPACE, "deal_info")))


def create_stage_namespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create every namespace the load requests name (null means stage)."""
    requests = read_landing(spark, base_dir).requests
    spaces = requests.select(F.coalesce(F.col("namespace"), F.lit(S.DEFAULT_NAMESPACE)).alias("namespace")).distinct()
    for r in spaces.collect():
        catalog.ensure_namespace(spark, r.namespace)
    return spaces


def stage_daily_tables(spark: SparkSession, base_dir: str, request_id: int) -> DataFrame:
    """Run one load request (see :func:`stageline.plans.staging.stage_request`)."""
    return S.stage_request(spark, read_landing(spark, base_dir), request_id)


def run_load_requests(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Replay the whole trigger log; progress is kept under ``state_dir``
    (default: a new folder under the session's checkpoint folder)."""
    if state_dir is None:
        state_dir = _state_folder(spark, "load-requests")
    return S.replay_requests(spark, read_landing(spark, base_dir), state_dir)


def stage_latest_request(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the latest load request whose names all load; without one nothing is staged and no row returned."""
    request_id = S.latest_loadable_request(spark, read_landing(spark, base_dir))
    if request_id is None:
        return spark.createDataFrame([], "table_name string, row_count bigint, column_count bigint")
    return stage_daily_tables(spark, base_dir, request_id)


def embedded_database() -> tuple[str, dict]:
    """URL and properties of a new in-memory Derby database: private to this JVM, no server."""
    return f"jdbc:derby:memory:stageline_{uuid.uuid4().hex[:12]};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def stage_deal_info_jdbc(spark: SparkSession, base_dir: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Stage the newest deal_info day into table stage.deal_info of a database.

    ``url``/``properties`` name the database (for PostgreSQL, a
    ``jdbc:postgresql://...`` URL and user/password).  Without them an
    embedded in-memory Derby database is used.  Returns the table read back.
    """
    if url is None:
        url, properties = embedded_database()
    sink = JdbcSink(url, properties)
    staged = S.stage_batch(spark, read_landing(spark, base_dir), "deal_info", sink=sink)
    return ascii_columns(sink.read(spark, staged.namespace, staged.name))


def replace_table_atomically(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish deal_info loads as the view stage.deal_info_published.

    The last loadable day before the newest is published first, then the
    newest day.  Each load writes a complete snapshot before one
    ``CREATE OR REPLACE VIEW`` switches readers to it, so a reader sees the
    whole old rows or the whole new rows, never a gap or a partial table.
    Returns the rows readers see after the second publication.
    """
    landing = read_landing(spark, base_dir)
    days = loadable_days(spark, base_dir, "deal_info")
    name = "deal_info_published"
    for day in days[-2:]:
        staged = S.stage_batch(spark, landing, "deal_info", day, table=f"{name}__load")
        catalog.publish_view(spark, staged.namespace, name, staged.path)
    return ascii_columns(spark.table(catalog.table_name(S.DEFAULT_NAMESPACE, name)))


def profile_staged_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the newest deal_info and product_info days and profile every column."""
    landing = read_landing(spark, base_dir)
    out = None
    for name in ("deal_info", "product_info"):
        staged = S.stage_batch(spark, landing, name)
        prof = profile_table(staged.read(spark), name)
        out = prof if out is None else out.unionByName(prof)
    return out
