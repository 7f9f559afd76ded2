"""Basic file operations on any file system that Spark can access."""

from contextlib import closing

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed through the Hadoop FileSystem API, so HDFS and object stores work too."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._spark = spark
        self._text = path
        self._path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def row_groups(self) -> int:
        """Return the number of row groups in this Parquet file."""
        parquet = self._spark.sparkContext._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path, self._files.getConf()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return len(reader.getRowGroups())

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def write_text(self, text: str) -> None:
        """Create or overwrite the file. Fails if the path is a directory."""
        with closing(self._files.create(self._path, True)) as stream:
            stream.write(bytearray(text.encode("utf-8")))

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


class ManagedPath(SharedPath):
    """A path owned by this process, which must not already exist. The library only deletes managed paths."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)

    def discard(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


class ManagedFolder(ManagedPath):
    """A new directory that is deleted by ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.make_folder()
        self._files.deleteOnExit(self._path)
