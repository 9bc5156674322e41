"""Where the warehouse keeps its datasets, and how it writes and finds them safely.

Every dataset is written under ``<root>/<dataset>/build=<build>/attempt=<stamp>``.
``build`` is a fingerprint of the inputs (and of the dataset's own parameters), so the
same inputs always map to the same build, and a restarted job finds the work it has
already committed. A write is visible to readers only once Spark's output committer has
written ``_SUCCESS`` into its attempt folder, so nobody ever reads a half-written dataset;
an attempt that was stopped half-way is simply never chosen.

Readers find current datasets through releases. A release is one small file that names the
folders of all its datasets. It is written under another name and then renamed, so that it
appears complete or not at all, and the latest one counts: all datasets change together.

The root is the shared folder the cluster names in ``spark.checkpoint.dir`` (or an
explicit ``spark.examforge.warehouse``); it must be visible to every executor.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import tempfile
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WAREHOUSE_CONF = "spark.examforge.warehouse"

# Bump when the meaning of a written dataset changes, so old builds are not reused.
FORMAT_VERSION = "1"


@functools.cache
def code_version() -> str:
    """A fingerprint of this library's source, part of every build id: datasets written
    by another version of the code are never reused."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1(FORMAT_VERSION.encode("utf-8"))
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode("utf-8") + fh.read())
    return digest.hexdigest()[:12]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the session; only a local-mode session with none configured gets a fresh
    private folder, which is then also made its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="examforge-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, with its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse datasets."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        checkpoint_root(spark)
        return explicit.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/examforge-warehouse"


def _hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem that serves ``path`` (HDFS, object stores, local files)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def files_in(spark: SparkSession, paths: Sequence[str], pattern: str | None = None) -> list[str]:
    """The files that ``paths`` (files, folders or globs) name; ``pattern`` selects files inside folders.

    As for Spark's readers, names that start with ``_`` or ``.`` do not count.
    """
    found = []
    for path in paths:
        fs, hpath = _hadoop_fs(spark, path)
        for entry in fs.globStatus(hpath) or []:
            inside = [entry] if entry.isFile() else fs.globStatus(_hadoop_fs(spark, f"{entry.getPath()}/{pattern or '*'}")[1])
            found += [st.getPath() for st in inside or [] if st.isFile()]
    return sorted(str(p) for p in found if p.getName()[0] not in "_.")


def first_line(spark: SparkSession, path: str, encoding: str) -> str:
    """The first line of a text file, without reading the rest; '' if the file is empty."""
    fs, hpath = _hadoop_fs(spark, path)
    java = spark.sparkContext._jvm.java.io
    reader = java.BufferedReader(java.InputStreamReader(fs.open(hpath), encoding))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def _list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of every file under ``path``, via file metadata only."""
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        raise FileNotFoundError(path)
    out = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return out


def input_fingerprint(spark: SparkSession, paths: Sequence[str], *params: str) -> str:
    """A short fingerprint of the files under ``paths`` (names, sizes, modification times)
    and of ``params``. Only file-system metadata is read, never the data."""
    digest = hashlib.sha1(code_version().encode("utf-8"))
    for path in sorted(paths):
        for entry in sorted(_list_files(spark, path)):
            digest.update(repr(entry).encode("utf-8"))
    for p in params:
        digest.update(b"|" + p.encode("utf-8"))
    return digest.hexdigest()[:16]


def derive_build(*parts: str) -> str:
    """A build id for a dataset derived from other builds and parameters."""
    return hashlib.sha1("|".join([code_version(), *parts]).encode("utf-8")).hexdigest()[:16]


def _committed_attempts(spark: SparkSession, build_dir: str) -> list[str]:
    """Attempt folders of a build whose write was committed (they hold ``_SUCCESS``)."""
    fs, pattern = _hadoop_fs(spark, f"{build_dir}/attempt=*/_SUCCESS")
    found = fs.globStatus(pattern)
    if not found:
        return []
    return sorted(st.getPath().getParent().toString() for st in found)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """A new small file that appears complete or not at all."""
    fs, target = _hadoop_fs(spark, path)
    _, draft = _hadoop_fs(spark, f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(draft, target):
        raise OSError(f"{draft} could not be renamed to {path}")


def _read_text(spark: SparkSession, path: str) -> str:
    fs, target = _hadoop_fs(spark, path)
    stream = fs.open(target)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


class Release:
    """The datasets of one release: a reader that keeps it never sees those of another."""

    def __init__(self, spark: SparkSession, name: str, folders: Mapping[str, str]):
        self.spark, self.name, self.folders = spark, name, dict(folders)

    def read(self, dataset: str) -> DataFrame:
        if dataset not in self.folders:
            raise FileNotFoundError(f"dataset {dataset} has not been released")
        return _read_parquet(self.spark, self.folders[dataset])


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A written dataset. Partitioned ones keep their schema beside the data, since a
    partitioned write without rows leaves no file to take it from."""
    fs, schema = _hadoop_fs(spark, f"{path}/_schema.json")
    if not fs.exists(schema):
        return spark.read.parquet(path)
    known = T.StructType.fromJson(json.loads(_read_text(spark, f"{path}/_schema.json")))
    return spark.read.schema(known).parquet(path)


class Datasets:
    """Versioned, restart-safe Parquet datasets under one root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self._written: dict[str, str] = {}  # folders that this object wrote, by their plain path

    def build_dir(self, name: str, build: str) -> str:
        return f"{self.root}/{name}/build={build}"

    def committed_path(self, name: str, build: str) -> str | None:
        """Folder of the newest committed attempt of this build, or None."""
        attempts = _committed_attempts(self.spark, self.build_dir(name, build))
        return attempts[-1] if attempts else None

    def write(self, df: DataFrame, name: str, build: str, partition_by: Sequence[str] = (),
              reuse: bool = True) -> str:
        """Write ``df`` as this build of dataset ``name`` and return its folder.

        With ``reuse`` an already committed attempt of the same build is returned as is,
        which is what makes a restarted job skip finished steps without duplicating rows.
        """
        if reuse:
            done = self.committed_path(name, build)
            if done:
                return done
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        path = f"{self.build_dir(name, build)}/attempt={stamp}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if partition_by:
            _write_text(self.spark, f"{path}/_schema.json", df.schema.json())
        self._written[_hadoop_fs(self.spark, path)[1].toUri().getPath()] = path
        return path

    def materialize(self, name: str, build: str, make, partition_by: Sequence[str] = ()) -> DataFrame:
        """Read the committed build of ``name``, computing and writing it with ``make()`` first
        when there is none. ``make`` is only called when the work is actually needed."""
        path = self.committed_path(name, build)
        if path is None:
            path = self.write(make(), name, build, partition_by, reuse=False)
        return _read_parquet(self.spark, path)

    def read(self, name: str, build: str) -> DataFrame:
        path = self.committed_path(name, build)
        if path is None:
            raise FileNotFoundError(f"dataset {name} has no committed build {build}")
        return _read_parquet(self.spark, path)

    def publish(self, builds: Mapping[str, str]) -> Release:
        """Make the committed builds (dataset -> build) the current release, all at once.

        Fails before anything changes if one of them is not committed. Datasets of earlier
        releases that ``builds`` does not name are not part of the new one.
        """
        folders = {}
        for name, build in builds.items():
            path = self.committed_path(name, build)
            if path is None:
                raise FileNotFoundError(f"dataset {name} has no committed build {build}")
            folders[name] = path
        names = self._releases()
        number = int(names[-1].split("-")[1]) + 1 if names else 1
        release = f"release-{number:09d}-{uuid.uuid4().hex[:8]}"
        _write_text(self.spark, f"{self.root}/_releases/{release}", json.dumps(folders, sort_keys=True))
        return Release(self.spark, release, folders)

    def _releases(self) -> list[str]:
        """Names of all releases, oldest first."""
        fs, pattern = _hadoop_fs(self.spark, f"{self.root}/_releases/release-*")
        return sorted(st.getPath().getName() for st in fs.globStatus(pattern) or [])

    def release(self) -> Release:
        """The current release, whatever inputs it was built from."""
        names = self._releases()
        if not names:
            raise FileNotFoundError(f"nothing has been released under {self.root}")
        return Release(self.spark, names[-1], json.loads(_read_text(self.spark, f"{self.root}/_releases/{names[-1]}")))

    def current(self, name: str) -> DataFrame:
        """Dataset ``name`` of the current release. To read several that belong together,
        keep the ``release``."""
        return self.release().read(name)

    def retire(self, old: Release) -> list[str]:
        """Retire the builds of ``old`` that the current release does not use.

        Those that this object wrote are deleted. The folders of others are returned: whoever
        runs the warehouse can remove them once no reader needs them.
        """
        kept = set(self.release().folders.values())
        left = []
        for path in sorted(set(old.folders.values()) - kept):
            own = self._written.pop(_hadoop_fs(self.spark, path)[1].toUri().getPath(), None)
            if own is None:
                left.append(path)
            else:
                fs, folder = _hadoop_fs(self.spark, own)
                fs.delete(folder, True)
        return left

    def scratch(self, name: str) -> str:
        """A new, unique folder for one run's intermediate or demonstration output."""
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{self.root}/_runs/{name}/{stamp}-{uuid.uuid4().hex[:8]}"
