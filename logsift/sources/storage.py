"""Files by path or URI, on any store that pyarrow reaches (local, HDFS, S3, GCS)."""

from __future__ import annotations

import fnmatch
import io
import re
from collections.abc import Callable

from pyarrow import fs


LOCAL = fs.LocalFileSystem()


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path within it."""
    if path.startswith("file:"):
        return LOCAL, "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (LOCAL, path)


def open_file(path: str) -> io.BufferedReader:
    files, name = resolve(path)
    return io.BufferedReader(files.open_input_file(name), 1 << 20)


def list_files(pattern: str, stem: Callable[[str], str] | None = None) -> list[tuple[str, int, int]]:
    """``(path, size, modification time)`` of the files that match a glob, hidden names included, sorted.

    ``*`` and ``?`` stay within a folder, ``**`` crosses folders. With ``stem``, files whose path
    matches after that function match too.
    """
    files, inner = resolve(pattern)
    prefix = pattern[: len(pattern) - len(inner)] if pattern.endswith(inner) else ""
    fixed = re.split(r"[*?\[]", inner, maxsplit=1)[0]
    within = re.compile("/".join(".*" if part == "**" else fnmatch.translate(part)[4:-3].replace(".*", "[^/]*") for part in inner.split("/")))
    selector = fs.FileSelector(fixed.rpartition("/")[0] or "/", allow_not_found=True, recursive=fixed != inner)
    found = (f for f in files.get_file_info(selector) if f.type == fs.FileType.File)
    return sorted((prefix + f.path, f.size, f.mtime_ns or 0) for f in found if within.fullmatch(f.path) or (stem and within.fullmatch(stem(f.path))))


def matching_files(pattern: str) -> list[tuple[str, int]]:
    """``(path, size)`` of the files that match a glob."""
    return [(path, size) for path, size, _ in list_files(pattern)]
