"""Spark session setup and the shared directory where jobs store intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillflow.storage.folders import temporary_subfolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# These settings do not affect results; jobs also run in an externally created session.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keep streaming state on disk rather than on the heap, and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streaming jobs replan every micro-batch, so cache and share generated code and keep plan descriptions short.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_scoped_temp_dir: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def build_session(
    app_name: str = "tillflow", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and resources are left to ``spark-submit`` or ``conf``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | (conf or {}))
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Falls back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return sc.getCheckpointDir()


def _get_application_dir(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark).rstrip('/')}/tillflow-{spark.sparkContext.applicationId}"


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{_scoped_temp_dir.get() or _get_application_dir(spark)}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_work(spark: SparkSession) -> Iterator[None]:
    """Delete work directories allocated inside the block on exit, so they do not accumulate in long-running jobs."""
    with temporary_subfolder(spark, _get_application_dir(spark)) as temp_dir:
        token = _scoped_temp_dir.set(temp_dir)
        try:
            yield
        finally:
            _scoped_temp_dir.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage, storing the result so that it survives executor loss.

    Unlike ``checkpoint()``, a Parquet copy supports column pruning and gives the optimizer accurate size statistics,
    so Spark broadcasts it in a join only if it is small.
    """
    path = new_work_dir(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_isolated_conf(rows: DataFrame, conf: dict[str, str]) -> DataFrame:
    """Rebind ``rows`` to a new session so that ``conf`` does not affect concurrent jobs."""
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in (inherited_conf | conf).items():
        isolated_session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
