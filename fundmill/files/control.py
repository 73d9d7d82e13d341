"""Read and write small control files through the Hadoop FileSystem API."""

import posixpath
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``Path`` class, a ``Path`` instance for ``path``, and its ``FileSystem``."""
    sc = spark.sparkContext
    path_class = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
    hadoop_path = path_class(path)
    return (
        path_class,
        hadoop_path,
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()),
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file rather than a directory."""
    _, hadoop_path, fs = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    _, hadoop_path, fs = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


class ControlDirectory:
    """A directory of small text files that are written atomically, so readers never see a partial file."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._context = spark.sparkContext
        self._path_of, self._folder, fs = _resolve_hadoop_path(spark, path)
        self._scheme = fs.getUri().getScheme()
        # The local file system stores checksums in a sidecar file, which cannot be replaced atomically with the data.
        self._files = fs.getRawFileSystem() if self._scheme == "file" else fs

    def exists(self, name: str = ".") -> bool:
        """Return whether the directory, or the named entry in it, exists. Does not list the directory."""
        return self._files.exists(self._path_of(self._folder, name))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths under the directory that match a glob pattern such as ``*/name``."""
        statuses = self._files.globStatus(self._path_of(self._folder, pattern))
        return [status.getPath().toString() for status in statuses or ()]

    def read(self, name: str) -> str | None:
        """Return the contents of a file, or None if it does not exist."""
        if not self.exists(name):
            return None
        stream = self._files.open(self._path_of(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        """Atomically create or overwrite a file: directly on object stores, via a temp file and rename elsewhere."""
        staging_name = posixpath.join(posixpath.dirname(name), f".{uuid4().hex}")
        staging_name = (
            staging_name if self._scheme in ("file", "hdfs", "viewfs") else name
        )
        stream = self._files.create(self._path_of(self._folder, staging_name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if staging_name == name:
            return
        if self._scheme == "file" or not self.exists(name):
            self.rename(staging_name, name)
            return
        hadoop_fs = self._context._jvm.org.apache.hadoop.fs
        options = self._context._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(
            self._path_of(self._folder, staging_name),
            self._path_of(self._folder, name),
            options,
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory."""
        if not self._files.rename(
            self._path_of(self._folder, name), self._path_of(self._folder, new_name)
        ):
            raise OSError(f"cannot rename {self.path}/{name} to {new_name}")
