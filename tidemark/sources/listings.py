"""Directory listing pages of the file host, parsed where they are stored.

A listing page is one row ``(listing_id, base_url, fetched_at, html)``.  Its entries
are extracted with regular expressions inside the row (no shuffle); only the
per-file deduplication groups rows.  An entry reads
``M/D/YYYY h:mm AM|PM  <size>  <A HREF="target">name</A>``; entries whose size is not
a number (sub-directories) do not match, and only names starting with the prefix
``pr.`` (case-sensitive) are productivity files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import strip_space
from tidemark.operators.common import keep_greatest

FILE_PREFIX = "pr."

# One listing entry: date, time with AM/PM, numeric size, quoted link target, link text.
ENTRY_PATTERN = (
    r"(?i)(\d{1,2}/\d{1,2}/\d{4})\s+(\d{1,2}:\d{2}\s+(?:AM|PM))\s+(\d+)\s+"
    r"<a\s+href=(\"[^\"]*\"|'[^']*')>([^<]*)</a>"
)
# Month/day/year with a 12-hour clock, read in UTC.
LISTING_TIME_FORMAT = "M/d/yyyy h:mm a"

ENTRY_COLUMNS = ["listing_id", "base_url", "fetched_at", "pos", "file_name", "source_url", "source_modified_at"]
DEDUPED_COLUMNS = ["listing_id", "base_url", "fetched_at", "file_name", "source_url", "source_modified_at"]


def _group(entry: Column, i: int) -> Column:
    return F.regexp_extract(entry, ENTRY_PATTERN, i)


def _modified_at(entry: Column) -> Column:
    stamp = F.regexp_replace(F.concat_ws(" ", _group(entry, 1), _group(entry, 2)), r"\s+", " ")
    return F.try_to_timestamp(stamp, F.lit(LISTING_TIME_FORMAT))


def listing_entries(listings: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """Each listing with the array of its productivity-file entries, in page order.

    ``pos`` numbers every matching entry of the page from 0, including entries later
    dropped by the prefix test.  Pages with no html give an empty array.
    """
    matches = F.regexp_extract_all(F.col("html"), F.lit(ENTRY_PATTERN), 0)
    parsed = F.transform(
        matches,
        lambda m, i: F.struct(
            i.alias("pos"),
            strip_space(_group(m, 5)).alias("file_name"),
            _modified_at(m).alias("source_modified_at"),
            _group(m, 3).try_cast("bigint").alias("size_bytes"),
        ),
    )
    kept = F.filter(parsed, lambda e: e["file_name"].startswith(prefix))
    return listings.select(
        "listing_id",
        "base_url",
        "fetched_at",
        F.when(F.col("html").isNull(), F.lit(None)).otherwise(F.length("html")).alias("html_length"),
        kept.alias("entries"),
    )


def last_entry_per_file(entries: str) -> Column:
    """Entries of one page keeping, per file name, only the last listed one (in-row).

    Used where grouping across rows is not available (streams); pages list a bounded
    number of files, so the pairwise look-ahead stays small.
    """
    arr = F.col(entries)
    return F.filter(
        arr,
        lambda e, i: ~F.exists(F.slice(arr, i + 2, F.greatest(F.size(arr), F.lit(1))), lambda o: o["file_name"] == e["file_name"]),
    )


def parse_listing(listings: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """One row per productivity-file entry of every listing page.

    ``source_url`` is the directory URL followed by the file name (not the link
    target); ``source_modified_at`` is NULL for an impossible date.
    """
    exploded = listing_entries(listings, prefix).select(
        "listing_id", "base_url", "fetched_at", F.explode("entries").alias("e")
    )
    return exploded.select(
        "listing_id",
        "base_url",
        "fetched_at",
        F.col("e.pos").alias("pos"),
        F.col("e.file_name").alias("file_name"),
        F.concat("base_url", F.col("e.file_name")).alias("source_url"),
        F.col("e.source_modified_at").alias("source_modified_at"),
    )


def listed_sizes(listings: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """The size that the latest page states for each version of a file.

    Columns: file_name, source_modified_at, size_bytes.  Versions without a readable date
    are left out.
    """
    entries = listing_entries(listings, prefix).select("listing_id", "fetched_at", F.explode("entries").alias("e")).select("listing_id", "fetched_at", "e.*")
    dated = entries.where(F.col("source_modified_at").isNotNull())
    latest = keep_greatest(dated, ["file_name", "source_modified_at"], ["fetched_at", "listing_id", "pos", "size_bytes"])
    return latest.select("file_name", "source_modified_at", "size_bytes")


def dedupe_listing(entries: DataFrame) -> DataFrame:
    """One row per (listing_id, file_name): the entry listed last on the page."""
    best = keep_greatest(
        entries, ["listing_id", "file_name"], ["pos", "base_url", "fetched_at", "source_url", "source_modified_at"]
    )
    return best.select(*DEDUPED_COLUMNS)


def listing_fetch_errors(listings: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """Listing fetches that yielded no file entry (NULL html included), decided in-row."""
    entries = listing_entries(listings, prefix)
    empty = F.col("entries").isNull() | (F.size("entries") == 0)
    return entries.where(empty).select(
        "listing_id", "base_url", "fetched_at", F.col("html_length").cast("int").alias("html_length")
    )


def latest_listings(listings: DataFrame) -> DataFrame:
    """``listing_id`` of the latest fetch of each directory (greatest fetched_at, then id).

    Only the small metadata columns are grouped; page bodies are never shuffled.
    """
    best = keep_greatest(listings.select("base_url", "fetched_at", "listing_id"), ["base_url"], ["fetched_at", "listing_id"])
    return best.select("listing_id")
