"""File operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

# Prices and indicators have high cardinality, so the default codec compresses them poorly.
PARQUET_CODEC = "zstd"

_COPY_BUFFER_BYTES = 1 << 20


class Files:
    """Wrapper for the Hadoop file system at ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted, non-hidden entry names, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def stamps(self, path: str) -> list[tuple[str, int, int]]:
        """Return the name, size and modification time of a file, or of each entry in a folder."""
        entries = self._fs.listStatus(self._path(path))
        return sorted(
            (e.getPath().getName(), e.getLen(), e.getModificationTime())
            for e in entries
        )

    def total_bytes(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        with closing(self._fs.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def concatenate(self, part_paths: Sequence[str], path: str) -> None:
        """Concatenate files into a new file in the same folder.

        HDFS does this by relinking blocks. Elsewhere the bytes are streamed through a buffer.
        """
        target = self._path(path)
        sources = [self._path(part_path) for part_path in part_paths]
        sources = [
            source for source in sources if self._fs.getFileStatus(source).getLen() > 0
        ]
        if self._fs.hasPathCapability(target, "fs.capability.paths.concat"):
            self.write_text(path, "")
            self._fs.concat(target, self._java_array(self._path, sources))
            return
        with closing(self._fs.create(target, False)) as output:
            for source in sources:
                with closing(self._fs.open(source)) as stream:
                    self._hadoop.io.IOUtils.copyBytes(
                        stream, output, _COPY_BUFFER_BYTES
                    )

    def publish(self, staged_path: str, path: str) -> None:
        """Rename a staged file to its final path, overwriting any existing file."""
        if self.is_folder(path):
            raise IsADirectoryError(f"Can't write a file to {path}: it is a folder")
        rename = self._hadoop.fs.Options.Rename
        context = self._hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self._conf
        )
        options = self._java_array(rename, [rename.OVERWRITE])
        context.rename(self._path(staged_path), self._path(path), options)

    def _java_array(self, java_class, items: Sequence):
        array = self._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array


class TemporaryFolder(Files):
    """A uniquely named temporary folder. The library never deletes anything else.

    It is deleted by ``remove``, on leaving its ``with`` block, or when the application exits.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._folder = self._path(self.path)
        self._fs.mkdirs(self._folder)
        self._fs.deleteOnExit(self._folder)

    def remove(self) -> None:
        self._fs.delete(self._folder, True)
        self._fs.cancelDeleteOnExit(self._folder)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_: object) -> None:
        self.remove()
