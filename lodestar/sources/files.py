"""Single files on shared storage, opened from inside tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` (a plain path or a URI) and the path on it, every character taken as it is."""
    scheme, host, rest = re.fullmatch(r"(?:([a-z][a-z0-9+.-]*):)?(?://([^/]*))?(.*)", path, re.S).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), rest
    files, root = fs.FileSystem.from_uri(f"{scheme}://{host or ''}/")
    return files, root.rstrip("/") + rest
