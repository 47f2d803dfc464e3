"""Landing folder layout (``utility/feed/file``) and metadata for delivered files.

File metadata consists of a name, an arrival time and an ID that breaks ties between files with
the same arrival time. By default, these are the file name, its modification time and a hash of
its path. Because copying resets modification times, the metadata can instead be encoded in the
file name as ``<arrival in epoch microseconds>~<URL-encoded name>~<id>``. Encoded names that are
too long for the file system are split across subfolders.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.dates import to_epoch_micros, timestamp_from_micros_sql
from feederlake.functions.text import literal
from feederlake.sources.feeds import Feed
from feederlake.storage.files import Folder

log = logging.getLogger(__name__)

FILE_METADATA_COLUMNS = ("source_file", "file_id", "arrived_at")

# URL-encoded names never contain "@", so the separator is unambiguous. Each path segment leaves
# room for the timestamp and ID within the usual 255-byte limit.
_CONTINUED, _PIECE_LENGTH = "@/@", 200
_STAMP_PATTERN = literal(r"^(-?\d{1,18})~([^~]*)~(-?\d{1,19})\z")


def file_metadata_sql(
    file_path: str = "_metadata.file_path",
    modified_at: str = "_metadata.file_modification_time",
) -> dict[str, str]:
    """Return SQL deriving each of :data:`FILE_METADATA_COLUMNS` from path and modification time."""
    joined_path = f"replace({file_path}, '{_CONTINUED}')"
    # File sources return the path as a URI, where "+" must not be decoded as a space.
    name = f"url_decode(replace(substring_index({joined_path}, '/', -1), '+', '%2B'))"
    micros, encoded_name, file_id = (
        f"IF({name} RLIKE {_STAMP_PATTERN}, regexp_extract({name}, {_STAMP_PATTERN}, {group}), NULL)"
        for group in (1, 2, 3)
    )
    arrival_micros = (
        f"coalesce(try_cast({micros} AS bigint), unix_micros({modified_at}))"
    )
    return {
        "source_file": f"coalesce(try_url_decode({encoded_name}), {name})",
        "file_id": f"coalesce(try_cast({file_id} AS bigint), xxhash64({file_path}))",
        "arrived_at": timestamp_from_micros_sql(arrival_micros),
    }


def stamped_name() -> Column:
    """Build a relative path that encodes ``file_name``, ``arrived_at`` and ``file_id``."""
    encoded = F.replace(F.url_encode("file_name"), F.lit("*"), F.lit("%2A"))
    segmented = F.regexp_replace(
        encoded, f".{{{_PIECE_LENGTH}}}(?=.)", f"$0{_CONTINUED}"
    )
    return F.concat_ws("~", to_epoch_micros("arrived_at"), segmented, "file_id")


def delivery_folder() -> Column:
    """Build the ``utility/feed`` path from the ``utility`` and ``feed`` columns."""
    return F.concat_ws("/", "utility", "feed")


def discover_feeds(
    spark: SparkSession, landing_dir: str, feeds: Sequence[Feed]
) -> list[Feed]:
    """Return the declared feeds that have a landing folder, and warn about undeclared folders."""
    landing = Folder(spark, landing_dir)
    if not landing.exists():
        raise FileNotFoundError(f"No landing folder at {landing.path}")
    existing_folders = {
        f"{utility}/{feed}"
        for utility in landing.subfolders()
        for feed in (landing / utility).subfolders()
    }
    for folder in sorted(existing_folders - {feed.folder for feed in feeds}):
        log.warning(
            "Skipping the files in %s: no schema is declared for this feed", folder
        )
    return [feed for feed in feeds if feed.folder in existing_folders]
