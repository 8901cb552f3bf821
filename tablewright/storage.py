"""File and directory utilities for the cluster's shared file system.

Paths are resolved with Spark's Hadoop configuration, so any scheme Spark can write to is supported.
"""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import ConfigError, UnreadableFileError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_PARALLEL_MOVES = 8

# Marker files and staging directories that writers create alongside data files.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_(spark_|common_)?metadata|_(committed|started|staging)_\w+"
    r"|\.spark-staging-.*|\..*\.crc"
)

_materialization_folder: ContextVar[str | None] = ContextVar(
    "copies_folder", default=None
)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's file listing skips a file or directory with this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


class FileSystem:
    """Hadoop file system wrapper for metadata operations. Only deletes directories it created."""

    def __init__(self, spark: SparkSession):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._created: set[str] = set()

    def _resolve(self, location: str):
        path = self._path_class(location)
        return path.getFileSystem(self._settings), path

    def uri(self, location: str) -> str:
        """Return the fully qualified URI, as Spark reports it in ``_metadata.file_path``."""
        fs, path = self._resolve(location)
        return self._path_class(fs.makeQualified(path).toString()).toUri().toString()

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the paths, relative to ``folder``, matching a glob with one segment per level."""
        depth = pattern.count("/") + 1
        matches = (
            status.getPath().toString() for status in self._glob(folder, pattern)
        )
        return sorted("/".join(location.split("/")[-depth:]) for location in matches)

    def _glob(self, folder: str, pattern: str):
        fs, path = self._resolve(f"{escape_glob(folder)}/{pattern}")
        return fs.globStatus(path) or ()

    def is_folder(self, location: str) -> bool:
        """Return whether the location is an existing directory."""
        fs, path = self._resolve(location)
        return fs.isDirectory(path)

    def hidden_files(self, folder: str, prefix: str = "") -> list[str]:
        """Return the files that Spark skips when listing a directory, excluding writer metadata.

        Only relative paths that begin with ``prefix`` are searched.
        """
        hidden_paths = set()
        for depth in count():
            level_glob = escape_glob(prefix) + "*/" * depth
            if not self._glob(folder, f"{level_glob}*"):
                return sorted(hidden_paths)
            for path in self.find(folder, f"{level_glob}[._]*"):
                if is_hidden(path.rpartition("/")[2]):
                    hidden_paths.update(self._data_files(folder, path))

    def _data_files(self, folder: str, path: str) -> Iterator[str]:
        if any(map(_METADATA_FILE_PATTERN.fullmatch, path.split("/"))):
            return
        if not self.is_folder(f"{folder}/{path}"):
            yield path
        for child in self.find(folder, f"{escape_glob(path)}/*"):
            yield from self._data_files(folder, child)

    def refuse_hidden(self, folder: str, prefix: str, regex: str) -> None:
        """Raise ``UnreadableFileError`` if any of the :meth:`hidden_files` matches ``regex``."""
        if skipped := [
            f for f in self.hidden_files(folder, prefix) if re.fullmatch(regex, f)
        ]:
            raise UnreadableFileError(folder, skipped)

    def read_text(self, location: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        fs, path = self._resolve_unchecked(location)
        if not fs.exists(path):
            return ""
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode(errors="replace")

    def write_text(self, location: str, text: str) -> None:
        """Write a small text file, overwriting any existing content."""
        fs, path = self._resolve_unchecked(location)
        with closing(fs.create(path, True)) as stream:
            stream.write(text.encode())

    def _resolve_unchecked(self, location: str):
        """Resolve a path, bypassing local checksums, which make partial writes unreadable."""
        fs, path = self._resolve(location)
        has_checksums = fs.getUri().getScheme() == "file" and "getChecksumFile" in dir(
            fs
        )
        return fs.getRawFileSystem() if has_checksums else fs, path

    def create(self, folder: str) -> str:
        """Create a directory that :meth:`release` can later delete. It must not already exist."""
        fs, path = self._resolve(folder)
        if fs.exists(path):
            raise FileExistsError(folder)
        fs.mkdirs(path)
        self._created.add(folder)
        return folder

    def create_hidden(self, parent: str) -> str:
        """Create a staging directory hidden from readers of ``parent``. See :meth:`create`."""
        return self.create(f"{parent}/_staging_{uuid.uuid4().hex[:12]}")

    def release(self, folder: str) -> None:
        """Delete a directory made by :meth:`create`. This is a no-op for any other directory."""
        self.release_parts(folder, [""])
        self._created.discard(folder)

    def release_parts(self, folder: str, subfolders: Iterable[str]) -> None:
        """Delete subdirectories of ``folder``, only if it was made by :meth:`create`."""
        for subfolder in subfolders if folder in self._created else ():
            fs, path = self._resolve(f"{folder}/{subfolder}")
            fs.delete(path, True)

    def move_all(self, targets: Mapping[str, str]) -> None:
        """Move files to their target paths in parallel. Existing files are never overwritten."""
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(self._move, targets.keys(), targets.values()))

    def _move(self, source: str, target: str) -> None:
        fs, path = self._resolve(target)
        if fs.exists(path):
            raise FileExistsError(target)
        fs.mkdirs(path.getParent())
        if not fs.rename(self._path_class(source), path):
            raise OSError(f"could not move {source} to {target}")


@cache
def _local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="tablewright-")


def _shared_root(spark: SparkSession) -> str:
    """Return the shared root for intermediate data. Local mode falls back to a temp directory."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ConfigError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return (root or _local_temp_root()).rstrip("/")


def shared_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared directory for intermediate data."""
    return f"{_shared_root(spark)}/tablewright/{prefix}_{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, for results that must outlive the call.

    The checkpoint files are tied to the returned DataFrame. Spark deletes them once it is no
    longer referenced, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_shared_root(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    The result survives executor loss and gives Spark accurate size statistics for join planning.
    If ``folder`` is omitted, the enclosing :func:`owning_copies` block, if any, handles cleanup.
    """
    folder = (
        folder
        or _materialization_folder.get()
        or shared_folder(df.sparkSession, "rows")
    )
    location = f"{folder}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory on shared storage and delete it on exit."""
    fs = FileSystem(spark)
    folder = fs.create(shared_folder(spark, "scratch"))
    try:
        yield folder
    finally:
        fs.release(folder)


@contextmanager
def owning_copies(spark: SparkSession) -> Iterator[None]:
    """Make :func:`materialize` default to a temporary directory that is deleted on exit."""
    with scratch_folder(spark) as folder:
        token = _materialization_folder.set(folder)
        try:
            yield
        finally:
            _materialization_folder.reset(token)
