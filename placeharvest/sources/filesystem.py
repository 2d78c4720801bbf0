"""File system access that works the same on the driver and on executors.

A *location* is a fully qualified Spark path (``hdfs://host/a b``, ``s3a://bucket/key``,
``file:/mnt/x``). It is interpreted literally, with no percent-decoding or glob expansion.
The only escape is for non-UTF-8 bytes in a name: each is encoded as NUL, which no file name can
contain, followed by two hexadecimal digits.
"""

import errno
import hashlib
import os
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import NativeFile, OSFile, fs
from pyspark.sql import SparkSession

_LOCATION = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*)|(?=/))(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_COPY_BUFFER_BYTES = 8 << 20
_FINGERPRINT_BYTES = 1 << 14
_HASHED_NAME_PATTERN = re.compile(r".{,25}~[0-9a-f]{40}(\.name)?", re.DOTALL)


class FileEntry(NamedTuple):
    name: str
    is_folder: bool
    n_bytes: int = 0
    modified_ns: int | None = None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its file system, so Spark and Python tasks resolve it the same way."""
    path = os.fspath(path)
    if _LOCATION.fullmatch(path):
        return path
    default_fs = spark.sql("SET fs.defaultFS").first()["value"]
    if default_fs.startswith("file:"):
        return "file:" + os.path.abspath(path)
    if not path.startswith("/"):
        raise ValueError(f"{path!r} must be absolute to be found on {default_fs}")
    return default_fs.rstrip("/") + path


def join(location: str, *names: str) -> str:
    return "/".join([location.rstrip("/"), *names])


def literal_glob(location: str) -> str:
    """Escape a location for Spark's readers, which treat it as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def to_display_name(name: str) -> str:
    r"""Format a name for display and tables, escaping non-UTF-8 bytes in the form ``\xb5``."""
    return name.replace("\0", r"\x")


def list_folder(location: str) -> Iterator[FileEntry]:
    """List a folder's direct children (none if it is missing). Folder symlinks are not followed."""
    file_system, path = _resolve(location)
    if isinstance(file_system, fs.LocalFileSystem):
        return _list_local_folder(_encode_path(path))
    return (
        FileEntry(
            info.base_name,
            info.type == fs.FileType.Directory,
            info.size or 0,
            info.mtime_ns,
        )
        for info in file_system.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
    )


def resolve_target_name(location: str) -> str | None:
    """Return a file's intended name (see ``AtomicFileWriter``), or None for a sidecar file."""
    folder, _, name = location.rpartition("/")
    if match := _HASHED_NAME_PATTERN.fullmatch(name):
        sidecar = location if match[1] else join(folder, _sidecar_name(name))
        target_name = b"".join(
            read_range(sidecar, 0, get_file_size(sidecar) or 0)
        ).decode(errors="replace")
        if name in (
            _shorten_name(target_name),
            _sidecar_name(_shorten_name(target_name)),
        ):
            return None if match[1] else target_name
    return to_display_name(name)


def get_file_size(location: str) -> int | None:
    try:
        with open_file(location) as file:
            return file.size()
    except FileNotFoundError:
        return None


def open_file(location: str) -> NativeFile:
    file_system, path = _resolve(location)
    if not isinstance(file_system, fs.LocalFileSystem):
        return file_system.open_input_file(path)
    try:
        return OSFile(_encode_path(path))
    except OSError as error:
        if not _is_name_too_long(error):
            raise
        folder, _, name = path.rpartition("/")
        return OSFile(_encode_path(join(folder, _shorten_name(name))))


def read_range(
    location: str, start: int, end: int, step: int = _COPY_BUFFER_BYTES
) -> Iterator[bytes]:
    """Yield the byte range ``[start, end)`` in chunks of up to ``step`` bytes."""
    if start < end:
        with open_file(location) as file:
            for offset in range(start, end, step):
                yield file.read_at(min(step, end - offset), offset)


def fingerprint(location: str, length: int) -> int | None:
    """Hash the head and tail of a file's first ``length`` bytes, or return None if unavailable.

    This detects a replaced file, or inserted or removed bytes, at constant cost.
    """
    try:
        with open_file(location) as file:
            if file.size() < length:
                return None
            n_bytes = min(length, _FINGERPRINT_BYTES)
            head_and_tail = file.read_at(n_bytes, 0) + file.read_at(
                n_bytes, length - n_bytes
            )
    except (FileNotFoundError, PermissionError):
        return None
    return int.from_bytes(
        hashlib.blake2b(head_and_tail, digest_size=8).digest(), signed=True
    )


def fingerprints(locations: pa.Array, lengths: pa.Array) -> pa.Array:
    """Apply ``fingerprint`` element-wise. Null inputs return null without opening a file."""
    pairs = zip(locations.to_pylist(), lengths.to_pylist())
    return pa.array(
        [None if None in pair else fingerprint(*pair) for pair in pairs], pa.int64()
    )


def open_after(location: str, length: int) -> BinaryIO | NativeFile | None:
    """Open a file to append in place after its first ``length`` bytes, or return None if unable.

    On a mounted file system, data left past that offset by an interrupted writer is truncated, so
    repeating a write is idempotent. HDFS can only append at the end of a file, and object stores
    cannot append at all.
    """
    file_system, path = _resolve(location)
    if (
        isinstance(file_system, fs.HadoopFileSystem)
        and get_file_size(location) == length
    ):
        return file_system.open_append_stream(path, compression=None)
    is_locally_writable = isinstance(file_system, fs.LocalFileSystem) and os.access(
        _encode_path(path), os.W_OK
    )
    if not is_locally_writable or get_file_size(location) < length:
        return None
    stream = open(os.open(_encode_path(path), os.O_WRONLY | os.O_DSYNC), "wb")
    stream.truncate(stream.seek(length))
    return stream


def create_file(location: str) -> NativeFile:
    file_system, path = _resolve(location)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 16)


def write_bytes(location: str, content: bytes) -> None:
    with create_file(location) as stream:
        stream.write(content)


class AtomicFileWriter:
    """Context manager for writing a file that appears at ``location`` only once it is complete.

    The file is staged in ``work_folder``, hidden from input listings, or in the target folder if
    that is on another volume. If the file system rejects the name as too long, a shortened name is
    used, the intended name is saved in a sidecar file, and ``location`` is set to the new path.
    """

    def __init__(self, location: str, work_folder: str):
        self.location = location
        folder = make_folder(location.rpartition("/")[0])
        temp_name = f".draft-{uuid.uuid4().hex}"
        self._draft = join(
            (
                work_folder
                if _get_volume_id(work_folder) == _get_volume_id(folder)
                else folder
            ),
            temp_name,
        )

    def __enter__(self) -> NativeFile:
        self._stream = create_file(self._draft)
        return self._stream

    def __exit__(self, exc_type, *_exc_info) -> None:
        self._stream.close()
        if exc_type:
            remove_created_path(self._draft)
            return
        folder, _, name = self.location.rpartition("/")
        try:
            _move(self._draft, self.location)
        except OSError as error:
            if not _is_name_too_long(error):
                raise
            self.location = join(folder, _shorten_name(name))
            write_bytes(join(folder, _sidecar_name(_shorten_name(name))), name.encode())
            _move(self._draft, self.location)


def remove_created_path(location: str) -> None:
    """Delete a file or folder. Use only for new paths that the caller created during this run."""
    file_system, path = _resolve(location)
    file_type = file_system.get_file_info(path).type
    if file_type != fs.FileType.NotFound:
        (
            file_system.delete_dir
            if file_type == fs.FileType.Directory
            else file_system.delete_file
        )(path)


def remove_created_file(location: str) -> None:
    """Like ``remove_created_path``, for ``AtomicFileWriter`` output, whose name may be shortened."""
    folder, _, name = location.rpartition("/")
    shortened_paths = [
        join(folder, file_name)
        for file_name in (_shorten_name(name), _sidecar_name(_shorten_name(name)))
    ]
    for path in (
        [location] if get_file_size(shortened_paths[0]) is None else shortened_paths
    ):
        if get_file_size(path) is not None:
            remove_created_path(path)


def make_folder(location: str) -> str:
    file_system, path = _resolve(location)
    file_system.create_dir(path)
    return location


@contextmanager
def temporary_folder(parent: str) -> Iterator[str]:
    """Create a temporary folder in ``parent`` and delete it on exit."""
    location = make_folder(join(parent, f"scratch-{uuid.uuid4().hex}"))
    try:
        yield location
    finally:
        remove_created_path(location)


def _shorten_name(name: str) -> str:
    return f"{name[:24]}~{hashlib.sha1(name.encode()).hexdigest()}"


def _sidecar_name(short_name: str) -> str:
    return f".{short_name}.name"


def _is_name_too_long(error: OSError) -> bool:
    return error.errno == errno.ENAMETOOLONG or "toolong" in str(error).lower().replace(
        " ", ""
    )


def _get_volume_id(folder: str) -> tuple:
    """Return a folder's volume ID. Files can be renamed between folders with the same ID."""
    file_system, path = _resolve(folder)
    return file_system, (
        os.stat(_encode_path(path)).st_dev
        if isinstance(file_system, fs.LocalFileSystem)
        else 0
    )


def _move(source: str, target: str) -> None:
    (file_system, source_path), (_, target_path) = _resolve(source), _resolve(target)
    if isinstance(file_system, fs.LocalFileSystem):
        shutil.move(_encode_path(source_path), _encode_path(target_path))
    else:
        file_system.move(source_path, target_path)


def _encode_path(path: str) -> bytes:
    return re.sub(
        rb"\0([89a-f][0-9a-f])", lambda match: bytes([int(match[1], 16)]), path.encode()
    )


def _decode_path(name: bytes) -> str:
    text = name.decode(errors="surrogateescape")
    return re.sub("[\udc80-\udcff]", lambda match: f"\0{ord(match[0]) & 0xFF:x}", text)


def _list_local_folder(path: bytes) -> Iterator[FileEntry]:
    try:
        entries = os.scandir(path)
    except (FileNotFoundError, NotADirectoryError):
        return
    with entries:
        for entry in entries:
            name = _decode_path(entry.name)
            if entry.is_dir(follow_symlinks=False):
                yield FileEntry(name, True)
            elif entry.is_file():
                try:
                    yield FileEntry(
                        name, False, entry.stat().st_size, entry.stat().st_mtime_ns
                    )
                except FileNotFoundError:
                    continue


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    match = _LOCATION.fullmatch(location)
    if match is None:
        raise ValueError(
            f"{location!r} names no file system; pass it through qualify() first"
        )
    scheme, authority, path = match.groups("")
    file_system, prefix = _connect(scheme, authority)
    return file_system, prefix + path


@lru_cache(maxsize=64)
def _connect(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    if scheme == "file":
        return fs.LocalFileSystem(), ""
    file_system, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return file_system, root.rstrip("/")
