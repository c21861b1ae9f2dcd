"""File system access for small control files on the driver and raster files on the executors."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import Request, urlopen
from uuid import uuid4

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, resolved using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths, relative to this directory, that match a glob pattern."""
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._glob(pattern)
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError rather than overwrite an existing file."""
        temp_path = self._child(f".draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory and delete it when the context exits."""
        temp_dir = self._child(f"temporary-{uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)

    def _child(self, name: str):
        return self._path_type(self._path, name)

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []


class SequentialJsonFiles:
    """JSON files numbered consecutively from 0, so the latest can be found without a directory listing."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def has(self, index: int) -> bool:
        return self._folder.exists(f"{index:08d}.json")

    def count(self) -> int:
        upper_bound = 1
        while self.has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            upper_bound - 1,
            key=lambda i: not self.has(i),
        )

    def read(self, index: int) -> str:
        return self._folder.read_text(f"{index:08d}.json")

    def add(self, index: int, text: str) -> None:
        self._folder.add_text(f"{index:08d}.json", text)


class FileSystemPool:
    """A per-task cache of connections to Arrow file systems: local or mounted, S3, GCS, Azure and HDFS."""

    def __init__(self) -> None:
        self._connected = {}

    def children(self, uri: str) -> list[fs.FileInfo]:
        filesystem, path = self._locate(uri)
        return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))

    def open(self, uri: str) -> AbstractContextManager:
        """Open a file for byte-range reads with `read_at`. HTTP(S) URLs are also supported."""
        if uri.startswith(("https://", "http://")):
            return nullcontext(_HttpFile(uri))
        filesystem, path = self._locate(uri)
        return filesystem.open_input_file(path)

    @contextmanager
    def create(self, uri: str) -> Iterator[NativeFile]:
        """Open an output stream to a temporary file, and rename it to `uri` once the write completes."""
        filesystem, path = self._locate(uri)
        parent_dir = path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.draft-{uuid4().hex}"
        filesystem.create_dir(parent_dir)
        with filesystem.open_output_stream(temp_path) as file:
            yield file
        filesystem.move(temp_path, path)

    def put(self, uri: str, chunks: Iterable[bytes]) -> int:
        """Write a file atomically and return its size in bytes."""
        with self.create(uri) as file:
            return sum(map(file.write, chunks))

    def _locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        if uri.startswith(("/", "file:")):
            return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
        scheme, _, authority, path = uri.split("/", 3)
        root = f"{'s3:' if scheme == 's3a:' else scheme}//{authority}/"
        if root not in self._connected:
            self._connected[root] = fs.FileSystem.from_uri(root)
        filesystem, prefix = self._connected[root]
        return filesystem, f"{prefix.rstrip('/')}/{path}"


class _HttpFile:
    def __init__(self, url: str) -> None:
        self._url = url

    def read_at(self, size: int, offset: int) -> bytes:
        """Fetch a byte range. Transient errors fail the task, which Spark then retries."""
        if size == 0:
            return b""
        request = Request(
            self._url, headers={"Range": f"bytes={offset}-{offset + size - 1}"}
        )
        try:
            with urlopen(request, timeout=60) as response:
                if response.status != HTTPStatus.PARTIAL_CONTENT:
                    raise ValueError("the server does not serve byte ranges")
                return response.read()
        except HTTPError as error:
            if error.code == HTTPStatus.NOT_FOUND:
                raise FileNotFoundError(self._url) from error
            if error.code == HTTPStatus.REQUESTED_RANGE_NOT_SATISFIABLE:
                return b""
            raise
