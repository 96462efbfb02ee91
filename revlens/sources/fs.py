"""Small file-system helpers that work on local paths, file: URIs and any
store pyarrow can open (HDFS, S3, GCS). Used for markers and for reading
archive bytes inside tasks; bulk data always goes through Spark."""

from __future__ import annotations

import uuid

from pyarrow import fs as pafs


def resolve(path: str):
    """(filesystem, path inside it) for a path or URI."""
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def exists(path: str) -> bool:
    fs, p = resolve(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def is_dir(path: str) -> bool:
    fs, p = resolve(path)
    return fs.get_file_info(p).type == pafs.FileType.Directory


def subdirs(path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty when absent)."""
    fs, p = resolve(path)
    if fs.get_file_info(p).type != pafs.FileType.Directory:
        return []
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=False))
    return sorted(i.base_name for i in infos if i.type == pafs.FileType.Directory)


def files_below(path: str) -> list[tuple[str, int]]:
    """(path relative to ``path``, bytes) of every file at any depth, hidden
    and empty ones included."""
    fs, p = resolve(path.rstrip("/"))
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=True))
    return sorted((i.path[len(p):].lstrip("/"), i.size) for i in infos if i.type == pafs.FileType.File)


def entries(path: str) -> tuple[list[tuple[str, int]], list[str]]:
    """((name, bytes) of the files, names of the folders) directly in ``path``."""
    fs, p = resolve(path.rstrip("/"))
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=False))
    return ([(i.base_name, i.size) for i in infos if i.type == pafs.FileType.File],
            [i.base_name for i in infos if i.type == pafs.FileType.Directory])


def is_empty(path: str) -> bool:
    """Whether ``path`` is absent or a folder without entries."""
    fs, p = resolve(path)
    kind = fs.get_file_info(p).type
    return kind == pafs.FileType.NotFound or (
        kind == pafs.FileType.Directory and not fs.get_file_info(pafs.FileSelector(p, recursive=False)))


def next_version(base: str, prefix: str) -> str:
    """A new folder name under ``base`` that sorts after all others with
    ``prefix``: a growing number, and a random part that keeps two runs at the
    same time apart."""
    taken = [d[len(prefix):].split("-")[0] for d in subdirs(base) if d.startswith(prefix)]
    number = max((int(t) for t in taken if t.isdigit()), default=0) + 1
    return f"{base.rstrip('/')}/{prefix}{number:014d}-{uuid.uuid4().hex[:8]}"


def write_text(path: str, text: str) -> None:
    fs, p = resolve(path)
    parent = p.rsplit("/", 1)[0]
    if parent:
        fs.create_dir(parent, recursive=True)
    with fs.open_output_stream(p) as out:
        out.write(text.encode("utf-8"))


def open_input(path: str):
    """A seekable binary file for ``path``."""
    fs, p = resolve(path)
    return fs.open_input_file(p)
