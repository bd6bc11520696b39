"""Files that tasks write and read themselves, on any store that Arrow can open by its address."""

from __future__ import annotations

from pyarrow import fs


def open_folder(address: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder, which is created if it is missing."""
    system, path = fs.FileSystem.from_uri(address)
    system.create_dir(path, recursive=True)
    return system, path


def read_part(file, start: int, length: int) -> bytes:
    file.seek(start)
    return file.read(length)
