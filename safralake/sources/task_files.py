"""Direct file I/O from Spark tasks, on any file system that PyArrow supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from safralake.session import register_pickle_by_value
from safralake.storage import list_child_names, get_qualified_path

register_pickle_by_value(__name__)


def require_empty_dir(spark: SparkSession, folder: str) -> str:
    """Return the qualified path of ``folder``. Raise if non-empty, to protect existing output."""
    if list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return get_qualified_path(spark, folder)


def _resolve_arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if path.startswith("s3a://"):
        path = "s3" + path.removeprefix("s3a")
    return pyarrow.fs.FileSystem.from_uri(quote(path, safe="/:@"))


def is_pyarrow_accessible(spark: SparkSession, folder: str) -> bool:
    """Return whether PyArrow can access a directory. Spark also reads Hadoop-only file systems."""
    try:
        fs, fs_path = _resolve_arrow_path(get_qualified_path(spark, folder))
        return fs.get_file_info(fs_path).type == pyarrow.fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads. ``path`` must be a fully qualified Hadoop path."""
    fs, fs_path = _resolve_arrow_path(path)
    return fs.open_input_file(fs_path)


class StorageFailure(Exception):
    """A file system error. Unlike a corrupt file, it must fail the task so Spark retries it."""


@contextmanager
def _wrap_storage_errors(path: str) -> Iterator[None]:
    try:
        yield
    except OSError as error:
        raise StorageFailure(f"Could not read {path}") from error


class RangeReader:
    """A reader that behaves like ``io.BytesIO`` but fetches only the requested byte ranges."""

    def __init__(self, path: str):
        with _wrap_storage_errors(path):
            self._file = open_file(path)
            self._path, self._size, self._position = path, self._file.size(), 0

    def read(self, n_bytes: int = -1) -> bytes:
        """Read up to ``n_bytes`` from the current position, or to end of file if negative."""
        remaining = max(self._size - self._position, 0)
        n_bytes = remaining if n_bytes < 0 else min(n_bytes, remaining)
        with _wrap_storage_errors(self._path):
            data = self._file.read_at(n_bytes, self._position) if n_bytes else b""
        self._position += len(data)
        return data

    def seek(self, offset: int, whence: int = 0) -> int:
        """Seek to an offset relative to the start, the current position or the end."""
        if whence == 0 and offset < 0:
            raise ValueError(f"Negative position {offset}")
        self._position = max(offset + (0, self._position, self._size)[whence], 0)
        return self._position

    def tell(self) -> int:
        """Return the current position."""
        return self._position

    def seekable(self) -> bool:
        """Return ``True``; seeking is always supported."""
        return True

    def close(self) -> None:
        """Close the underlying file."""
        self._file.close()


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it, so a failed task leaves no partial output.

    A retried task writes to the same name and overwrites the previous attempt's file.
    """
    fs, fs_path = _resolve_arrow_path(folder)
    fs.create_dir(fs_path)
    temp_path = f"{fs_path}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{fs_path}/{name}")
