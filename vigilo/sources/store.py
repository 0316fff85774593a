"""Run folders and safe table commits.

Parquet has no ``DELETE`` or ``UPDATE``: a cleanup job writes the surviving
rows as a new table.  Every job gets its own *run folder* under the
cluster's shared ``spark.checkpoint.dir``; all tables, staging folders and
snapshots a job writes live there, so executors on any machine see them and
a lost executor's work is simply recomputed.

A :class:`RunStore` remembers every path it created.  It only ever removes
or replaces paths it created itself in the same run; paths handed in by a
caller, a setting or the data are never deleted.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must be set to a folder every
    executor can reach.  Only a local-mode session, where driver and
    executors share one machine, may fall back to a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vigilo-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def materialize(df: DataFrame, name: str = "frame") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` does, but computes the
    frame a single time, and the copy survives the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark).rstrip('/')}/vigilo-frames/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    p, fs = _jvm_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths matching a file system pattern."""
    p, fs = _jvm_fs(spark, pattern)
    location = pattern[: len(pattern) - len(path_of(pattern))]
    return sorted(location + path_of(s.getPath().toString()) for s in fs.globStatus(p) or [])


def path_of(location: str) -> str:
    """The path in a location, without its scheme and authority."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(?=/)", "", location)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Small control files (run markers), read on the driver through the file system; ``None`` when absent."""
    p, fs = _jvm_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


class RunStore:
    """A run folder plus the set of paths this run created."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        base = root or f"{shared_root(spark).rstrip('/')}/vigilo-runs"
        self.root = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
        self._owned: set[str] = set()

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "RunStore":
        """A store writing into an existing state folder, e.g. to resume an earlier run.

        Nothing already in ``folder`` counts as created by this run, so it is
        never removed or overwritten; new files go to fresh names.
        """
        store = cls.__new__(cls)
        store.spark = spark
        store.root = folder.rstrip("/")
        store._owned = set()
        return store

    # ------------------------------------------------------------------ paths
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *[p.strip("/") for p in parts]])

    def owns(self, path: str) -> bool:
        """Whether this run created ``path`` or a folder above it (may be asked while other threads claim paths)."""
        path = path.rstrip("/")
        ends = [len(path), *[i for i, c in enumerate(path) if c == "/"]]
        return any(path[:end] in self._owned for end in ends)

    def claim(self, path: str) -> str:
        """Record that this run created ``path``."""
        self._owned.add(path.rstrip("/"))
        return path

    def claim_folder(self, path: str) -> str:
        """Claim a folder about to be written, together with its parents that don't exist yet."""
        top = path.rstrip("/")
        if path_exists(self.spark, top):
            return path
        while top != self.root and not path_exists(self.spark, top.rsplit("/", 1)[0]):
            top = top.rsplit("/", 1)[0]
        self.claim(top)
        return path

    # ----------------------------------------------------------------- writes
    def write(
        self,
        df: DataFrame,
        path: str,
        *,
        partition_by: Sequence[str] | None = None,
        fmt: str = "parquet",
        mode: str = "overwrite",
        options: dict | None = None,
    ) -> str:
        """Write ``df`` to a path inside the run folder and claim it."""
        if not path.startswith(self.root):
            raise ValueError(f"{path} is outside the run folder {self.root}")
        if mode == "overwrite" and path_exists(self.spark, path) and not self.owns(path):
            raise PermissionError(f"refusing to overwrite {path}: not created by this run")
        writer = df.write.mode(mode).format(fmt)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return self.claim(path)

    def write_text(self, path: str, text: str) -> str:
        """A small control file, such as a progress marker."""
        if not path.startswith(self.root):
            raise ValueError(f"{path} is outside the run folder {self.root}")
        p, fs = _jvm_fs(self.spark, path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return self.claim(path)

    def commit(self, df: DataFrame, path: str, **kwargs) -> str:
        """Replace the table at ``path`` with ``df`` through a staging folder.

        ``df`` may read from ``path`` itself: it is materialised in staging
        first, then the old folder is removed and staging renamed into place.
        """
        staging = f"{path.rstrip('/')}.__staging-{uuid.uuid4().hex[:8]}"
        self.write(df, staging, **kwargs)
        if path_exists(self.spark, path):
            self.remove(path)
        self.rename(staging, path)
        return path

    # ---------------------------------------------------------- file system
    def remove(self, path: str) -> None:
        if not self.owns(path):
            raise PermissionError(f"refusing to remove {path}: not created by this run")
        p, fs = _jvm_fs(self.spark, path)
        fs.delete(p, True)

    def remove_all(self, paths: Iterable[str]) -> list[str]:
        done = []
        for path in paths:
            self.remove(path)
            done.append(path)
        return done

    def rename(self, src: str, dst: str) -> None:
        if not self.owns(src):
            raise PermissionError(f"refusing to move {src}: not created by this run")
        if path_exists(self.spark, dst) and not self.owns(dst):
            raise PermissionError(f"refusing to replace {dst}: not created by this run")
        jvm = self.spark.sparkContext._jvm
        s, fs = _jvm_fs(self.spark, src)
        d = jvm.org.apache.hadoop.fs.Path(dst)
        fs.mkdirs(d.getParent())
        if not fs.rename(s, d):
            raise OSError(f"rename {src} -> {dst} failed")
        self._owned.discard(src.rstrip("/"))
        self.claim(dst)
