"""Directory utilities for any file system that Spark supports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, Spark ignores files more than a week older than the latest file it has seen.
_FILE_STREAM_OPTIONS = {"maxFileAge": "100000d", "recursiveFileLookup": True}


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    **options: int | str,
) -> DataFrame:
    """Stream every file under a path exactly once, regardless of modification time."""
    return spark.readStream.load(
        path, file_format, schema, **_FILE_STREAM_OPTIONS, **options
    )


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self.file_system = self._path_class(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def locate(self, name: str):
        """Return the Hadoop path of an entry."""
        return self._path_class(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self.file_system.exists(self.locate(name))

    def names(self, subdir: str = "") -> list[str]:
        """List entry names in this directory or ``subdir``. Return an empty list if it is missing."""
        if not self.has(subdir):
            return []
        statuses = self.file_system.listStatus(self.locate(subdir))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM, because one Py4J call per entry is slow for large directories.
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def rename(self, source: str, target: str) -> None:
        """Rename a file or subdirectory."""
        if not self.file_system.rename(self.locate(source), self.locate(target)):
            raise OSError(f"could not rename {source} to {target} in {self.path}")
