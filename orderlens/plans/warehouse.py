"""Versioned output tables with an append-only commit manifest.

Every run writes its outputs to fresh folders (``{root}/{name}/run={run_id}``) and then commits
them by appending one small manifest file listing all of them. Readers resolve each output to
its latest committed version, so the outputs of one run become visible together, a run that
stops half-way leaves the previous outputs in force, and a rerun simply commits a new version.
Only Spark reads and writes are used, so the same code works on any Hadoop-compatible store.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

MANIFEST_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("output_name", StringType(), False),
        StructField("path", StringType(), False),
        StructField("row_count", LongType(), True),
    ]
)


class OutputMissing(FileNotFoundError):
    """An input table has never been committed, or its folder is gone."""


class OutputEmpty(ValueError):
    """An input table's folder holds no readable data files."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    A session that runs on one machine only gets a temporary folder when none is set; on a cluster
    that is an error, because executors could not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="orderlens-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs need a shared folder for their outputs")
    return root.rstrip("/")


def default_root(spark: SparkSession, data_dir: str, job: str = "warehouse") -> str:
    """Output root for jobs run over ``data_dir``: a folder under the shared folder keyed by the input path.

    The key ends with a hash of the whole path, so paths that differ only in punctuation stay apart.
    """
    path = data_dir.rstrip("/")
    key = re.sub(r"[^A-Za-z0-9]+", "_", path)[-80:].strip("_") + "-" + hashlib.sha256(path.encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/orderlens/{job}/{key}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back, so later steps don't recompute it."""
    path = f"{shared_root(df.sparkSession)}/orderlens/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run_id() -> str:
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Versioned tables under ``root`` with a manifest at ``{root}/_manifest``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, run_id: str) -> str:
        return f"{self.root}/{name}/run={run_id}"

    def write(self, df: DataFrame, name: str, run_id: str) -> str:
        """Write ``df`` as Parquet to this run's folder for ``name``; returns the path."""
        path = self.path(name, run_id)
        df.write.mode("overwrite").parquet(path)
        return path

    def commit(self, run_id: str, outputs: dict[str, str], counts: dict[str, int] | None = None) -> None:
        """Make ``outputs`` (name -> path) current together with one manifest file."""
        counts = counts or {}
        rows = [(run_id, name, path, counts.get(name)) for name, path in outputs.items()]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_manifest"
        )

    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/_manifest")
        except AnalysisException:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def current(self) -> dict[str, tuple[str, str, int | None]]:
        """Latest committed ``(run_id, path, row_count)`` per output name (a few rows per run)."""
        latest = self.manifest().groupBy("output_name").agg(
            F.max_by(F.struct("run_id", "path", "row_count"), "run_id").alias("v")
        )
        return {r.output_name: (r.v.run_id, r.v.path, r.v.row_count) for r in latest.collect()}

    def read_all(self, name: str, schema: StructType) -> DataFrame:
        """All committed versions of ``name`` together, for outputs that grow by what each run adds."""
        paths = [row.path for row in self.manifest().where(F.col("output_name") == name).select("path").distinct().collect()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the current version of ``name``; distinct errors, naming it, when missing or empty."""
        entry = self.current().get(name)
        if entry is None:
            raise OutputMissing(f"File not found: {self.root}/{name} (no committed version)")
        return read_table_folder(self.spark, entry[1], schema)


def read_table_folder(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet folder, telling a missing folder from one without data files."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        if schema is not None:
            df.limit(0).collect()
        return df
    except AnalysisException as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text:
            raise OutputMissing(f"File not found: {path}") from exc
        if "UNABLE_TO_INFER_SCHEMA" in text or "Unable to infer schema" in text:
            raise OutputEmpty(f"Table is empty: {path}") from exc
        raise
