"""Session settings and shared storage for jobs that write tables."""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession

# Settings the operators rely on: adaptive execution splits the hot customer's
# partitions in joins, and ANSI mode makes strict casts fail loudly.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "panelprep", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings panelprep expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, stream checkpoints and lineage cuts below it, so
    every executor sees the same files. Without that setting, a folder in
    the SQL warehouse is used.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        # The warehouse folder is the cluster's shared table storage.
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_panelprep"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """Fixed output folder of a named job below the shared folder."""
    return f"{shared_dir(spark)}/panelprep/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never reused. Names sort by time."""
    return f"{job_dir(spark, name)}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df):
    """Materialize ``df`` to the shared checkpoint folder and return it.

    Reliable checkpoints survive executor loss, unlike local checkpoints.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_token(path: str) -> str:
    """A short stable name for an input folder, to keep jobs over different
    inputs apart below one shared folder."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def write_run_table(df, name: str, fmt: str = "parquet", **options):
    """Write ``df`` to a fresh run folder of job ``name`` and read it back.

    Every run writes a new folder, so a stopped run's partial files are never
    read and nothing earlier is deleted.
    """
    spark = df.sparkSession
    out = run_dir(spark, name)
    w = df.write.format(fmt)
    for k, v in options.items():
        w = w.option(k, v)
    w.save(out)
    return out


def publish(spark: SparkSession, written: str, name: str, source: str) -> str:
    """Moves the finished folder ``written`` to the fixed place of job ``name`` over the
    input ``source``, and returns that place.

    The place holds one run's output at any time: a rerun replaces it, and a run that
    stops early never reaches it. An earlier output is moved to a folder named after
    this run beside it; removing old ones is left to the owner of the shared folder.
    """
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    home = f"{job_dir(spark, name)}/{path_token(source)}"
    place, earlier = fs.Path(f"{home}/current"), fs.Path(f"{home}/before-{written.rsplit('/', 1)[1]}")
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(place.getParent())
    if files.exists(place):
        files.rename(place, earlier)
    if not files.rename(fs.Path(written), place):
        raise OSError(f"{written} could not be moved to {place}")
    return place.toString()


def write_output(df, name: str, source: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as the output of job ``name`` over ``source``; see :func:`publish`."""
    return publish(df.sparkSession, write_run_table(df, name, fmt, **options), name, source)
