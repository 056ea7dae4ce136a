"""Files that tasks write to and read from shared storage."""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlparse

from pyarrow import fs
from pyspark.sql import SparkSession

from tidemark.llm.common import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """The address of a new folder in the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def locate(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path there; ``file:`` and plain paths are mounted storage."""
    parts = urlparse(address)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path)
    return fs.FileSystem.from_uri(address)


def new_file(folder: str, name: str) -> str:
    """An address that no other attempt at the same task uses, its folder made."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    return f"{folder}/{name}-{uuid.uuid4().hex}"
