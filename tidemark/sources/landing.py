"""Landing source files: copy each planned file to storage and record one audit row.

Copies run on the executors with ``mapInPandas``: the plan of files to fetch is
spread over tasks, each task fetches its files one by one, writes each to a temporary
name beside the destination and renames it into place (so readers never see a half
written file and a retried task simply rewrites the same bytes), checks that the file
landed, and emits one SUCCESS or FAILED attempt row.  Content passes in chunks, so files
may be of any size.  One failure never stops the other files.  The fetch function is injected, so tests and mirrors can serve files
from ``file://`` folders.
"""

from __future__ import annotations

import os
import sys
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.audit import AUDIT_SCHEMA

#: Gives the content of a URL, or an open stream of it.
Fetch = Callable[[str], bytes | BinaryIO]
CHUNK_BYTES = 8 << 20

SUCCESS = "SUCCESS"
FAILED = "FAILED"


class FetchError(RuntimeError):
    """A fetch that failed with an HTTP status (or None after a connection error)."""

    def __init__(self, message: str, http_status: int | None):
        super().__init__(message)
        self.http_status = http_status


def http_fetch(url: str, timeout: float = 120.0) -> BinaryIO:
    """Open ``url`` over HTTP(S) or from a ``file://`` path."""
    try:
        return urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as err:
        raise FetchError(f"{err.code} Client Error: {err.reason}", err.code) from err
    except (urllib.error.URLError, OSError) as err:
        raise FetchError(f"Connection error: {err}", None) from err


def _chunks(content: bytes | BinaryIO) -> Iterator[bytes]:
    """The content piece by piece; raises ``FetchError`` if the connection breaks off."""
    if isinstance(content, bytes):
        yield content
        return
    with content:
        try:
            while chunk := content.read(CHUNK_BYTES):
                yield chunk
        except Exception as err:
            raise FetchError(f"Connection error: {err}", None) from err
        # HTTP responses count down the bytes that are still to come.
        if missing := getattr(content, "length", None):
            raise FetchError(f"Connection error: {missing} bytes missing", None)


def _land_one(url: str, dest: str, fetch: Fetch) -> tuple[int | None, str | None]:
    try:
        content = fetch(url)
    except FetchError as err:
        return err.http_status, str(err)
    except Exception as err:
        return None, f"Connection error: {err}"
    try:
        system, path = _locate(dest)
        system.create_dir(os.path.dirname(path), recursive=True)
        temporary = f"{path}.part-{uuid.uuid4().hex}"
        written = 0
        try:
            with system.open_output_stream(temporary) as out:
                for chunk in _chunks(content):
                    out.write(chunk)
                    written += len(chunk)
        except FetchError as err:
            system.delete_file(temporary)
            return err.http_status, str(err)
        system.move(temporary, path)
        landed = system.get_file_info(path)
    except (OSError, ValueError) as err:
        return 200, f"Cannot write {dest}: {err}"
    if landed.size != written:
        return 200, "File missing or incomplete after copy"
    return 200, None


def _locate(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path there; ``file:`` and plain paths are mounted storage."""
    parts = urllib.parse.urlparse(address)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), urllib.parse.unquote(parts.path)
    return fs.FileSystem.from_uri(address)


def _copier(dest_dir: str, run_id: str, fetch: Fetch) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for rec in batch.itertuples(index=False):
                status_code, error = _land_one(rec.source_url, f"{dest_dir.rstrip('/')}/{rec.file_name}", fetch)
                ok = error is None
                rows.append(
                    {
                        "file_name": rec.file_name,
                        "source_url": rec.source_url,
                        "source_modified_at": rec.source_modified_at,
                        "downloaded_at_utc": datetime.now(timezone.utc).replace(tzinfo=None),
                        "http_status": status_code,
                        "status": SUCCESS if ok else FAILED,
                        "change_type": rec.change_type,
                        "error_message": error,
                        "ingestion_run_id": run_id,
                    }
                )
            yield pd.DataFrame(rows, columns=[f.name for f in AUDIT_SCHEMA.fields])

    return copy


def land_files(plan: DataFrame, dest_dir: str, run_id: str, fetch: Fetch = http_fetch, tasks: int | None = None) -> DataFrame:
    """Copy every file of ``plan`` (file_name, source_url, source_modified_at,
    change_type) into ``dest_dir`` and return one audit row per attempt.

    The result is materialised once with a reliable checkpoint, so appending and
    summarising it never repeats the downloads.
    """
    spark = plan.sparkSession
    # The copy functions run in executor Python workers; ship them by value so the
    # executors need no installed copy of this library.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    n = tasks or spark.sparkContext.defaultParallelism
    work = plan.select("file_name", "source_url", "source_modified_at", "change_type").repartition(n, "file_name")
    attempts = work.mapInPandas(_copier(dest_dir, run_id, fetch), schema=AUDIT_SCHEMA)
    return attempts.withColumn("http_status", F.col("http_status").cast("int")).checkpoint(eager=True)
