"""Spark session helpers, the shared work folder and snapshot writes."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AS_OF_CONF = "spark.tradecast.asOf"


def build_session(master: str = "local[*]", app: str = "tradecast",
                  shuffle_partitions: int = 8, extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs are written for.

    UTC session time, adaptive execution with partition coalescing and skew
    handling, Arrow for pandas exchange, and the web UI off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for snapshots, models and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
        elif spark.sparkContext.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="tradecast-")
            spark.sparkContext.setCheckpointDir(root)
        else:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    else:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the work root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/tradecast/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def write_snapshot(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at a new path and return the table read back.

    Reading back cuts the lineage, so later steps never recompute the
    inputs and never read a path that is being replaced.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def resolve_as_of(spark: SparkSession, sales: DataFrame | None = None,
                  as_of: str | _dt.date | None = None) -> _dt.date:
    """The reporting date of a run.

    An explicit value wins, then the session setting ``spark.tradecast.asOf``,
    then the day after the latest ledger activity (created or updated).
    """
    if as_of is not None:
        return _to_date(as_of)
    configured = spark.conf.get(AS_OF_CONF, None)
    if configured:
        return _to_date(configured)
    if sales is None:
        raise ValueError("as_of is needed when no ledger is given")
    latest = sales.agg(
        F.max(F.greatest(F.col("created_at"), F.col("updated_at"))).alias("t"),
        F.max("sale_date").alias("d"),
    ).first()
    candidates = [v.date() if isinstance(v, _dt.datetime) else v for v in latest if v is not None]
    if not candidates:
        return _dt.date.today()
    return max(candidates) + _dt.timedelta(days=1)


def _to_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def as_of_timestamp(as_of) -> _dt.datetime:
    """Midnight UTC of a reporting date, or the timestamp itself."""
    if isinstance(as_of, _dt.datetime):
        return as_of if as_of.tzinfo else as_of.replace(tzinfo=_dt.timezone.utc)
    d = _to_date(as_of)
    return _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)
