"""File operations missing from the DataFrame API, built on Hadoop to work on any file system Spark supports."""

import re
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Matches Spark's part files, staging directories and partition directories.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-[0-9]|_temporary$|\.spark-staging|\w+=")


class Folder:
    """A directory on a Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def address(self) -> str:
        """Return the fully qualified URI, such as ``hdfs://host/path``."""
        return self._system.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Return the directory's depth below the file system root."""
        return self._system.makeQualified(self._path).depth()

    def contains(self, other: "Folder") -> bool:
        """Return whether ``other`` is this directory or one of its descendants."""
        return f"{other.address()}/".startswith(f"{self.address().rstrip('/')}/")

    def create(self) -> bool:
        """Create the directory if needed and return whether it now exists."""
        return self._system.mkdirs(self._path)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._path):
            return []
        # Concatenate the paths in the JVM, since fetching each one over Py4J takes about a millisecond.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path)
        )
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def tree(self) -> DataFrame:
        """List the ``address`` of the directory and all descendants, including hidden ones. Paths stay in the JVM."""
        wrap = self._jvm.scala.Predef.genericWrapArray
        listing = self._jvm.scala.collection.mutable.StringBuilder()
        for depth in count():
            if not (
                statuses := self._system.globStatus(self._path.suffix("/*" * depth))
            ):
                break
            wrap(
                self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
            ).addString(listing, "", "\0", "\0")
        uris = wrap(
            self._jvm.java.util.regex.Pattern.compile("\0").split(listing)
        ).toSeq()
        dataset = self._spark._jsparkSession.createDataset(
            uris, self._jvm.org.apache.spark.sql.Encoders.STRING()
        )
        return DataFrame(dataset.toDF(), self._spark).toDF("address")

    def change_endings(self, old_suffix: str, new_suffix: str) -> None:
        """Replace the file name suffix of the Spark part files in this directory."""
        for name in self.names():
            if name.startswith("part-") and name.endswith(old_suffix):
                if not self._system.rename(
                    self._child(name),
                    self._child(name.removesuffix(old_suffix) + new_suffix),
                ):
                    raise OSError(f"could not rename {name} in {self._path}")

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = self._child(f"_draft.{name}")
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._child(name)):
            raise OSError(f"could not publish {name} in {self._path}")

    def require_replaceable(self) -> None:
        """Raise unless the directory is new or holds only Spark output, so a mistyped path cannot cause data loss."""
        if self.has("_SUCCESS"):
            return
        if self._system.isFile(self._path) or not all(
            map(_SPARK_OUTPUT_PATTERN.match, self.names())
        ):
            raise FileExistsError(
                f"{self._path} holds files that are no earlier output; choose another path"
            )


class TemporaryFolder(Folder):
    """A directory that is created on construction and deleted on application exit. It must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._system.exists(self._path):
            raise FileExistsError(path)
        self.create()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately instead of on exit."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def count_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their paths from the JVM."""
    return len(df._jdf.inputFiles())


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's input files."""
    return sum(Folder(df.sparkSession, unquote(uri)).size() for uri in df.inputFiles())


def read_parquet_schema(df: DataFrame) -> str:
    """Read the native Parquet schema from the footer of a DataFrame's first input file."""
    sc = df.sparkSession.sparkContext
    first_file = sc._jvm.org.apache.hadoop.fs.Path(
        sc._jvm.java.net.URI(df._jdf.inputFiles()[0])
    )
    reader = sc._jvm.org.apache.parquet.hadoop.ParquetFileReader
    return (
        reader.readFooter(sc._jsc.hadoopConfiguration(), first_file)
        .getFileMetaData()
        .getSchema()
        .toString()
    )
