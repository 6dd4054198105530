"""Session construction and the shared working folder.

``build_session`` gives the settings the jobs are tuned for. ``work_dir``
returns the shared folder a job may write intermediate tables, streaming
checkpoints and run outputs to: the cluster names it in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Repeated JSON keys keep their last value when
# lines are decoded into variants (see ``sources.jsonlines``).
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(app_name: str = "storefront", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**JOB_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the decoders and reports depend on."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Deliveries are written split in two by outcome: without this, Spark sorts every row first.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "8")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate outputs of this application.

    Read from ``spark.checkpoint.dir``. When a local session has none, a new
    temporary folder is created and registered as the checkpoint folder; a
    cluster session without the setting is an error, because machine-local
    folders are not visible to every executor.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="storefront-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared working folder."""
    base = work_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop


def drop_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the caller has made in the same run."""
    files, folder = _file_system(spark, path)
    files.delete(folder, True)


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that Spark has finished writing."""
    files, folder = _file_system(spark, path)
    if not files.exists(folder):
        return []
    inside = [status.getPath() for status in files.listStatus(folder) if status.isDirectory()]
    success = spark._jvm.org.apache.hadoop.fs.Path
    return [entry.getName() for entry in inside if files.exists(success(entry, "_SUCCESS"))]
