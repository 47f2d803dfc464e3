"""Read files that have a compression extension, regardless of their actual format.

Spark selects a codec by file extension, so one mismatched file fails the whole batch. This module
detects the codec from magic bytes instead, and reports files that cannot be decompressed rather
than loading them.
"""

import bz2
import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

# Extensions for which Spark's text source would apply a codec.
_SUFFIXES = ("bz2", "deflate", "gz", "gzip", "lz4", "snappy", "zst", "zstd")
# Spark cannot load larger files as a single value, so they fall back to its built-in codecs.
_MAX_BYTES = 2**30
_CHUNK_BYTES = 2**22
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()
_DECOMPRESSION_ERRORS = (OSError, EOFError, zlib.error)
_LINES_SCHEMA = (
    "file_path string, file_size long, modified timestamp, line binary, error string"
)


def is_compressed() -> Column:
    """Return the file metadata predicate used by :func:`list_compressed_files`."""
    has_codec_suffix = F.col("_metadata.file_name").rlike(
        rf"(?i)\.({'|'.join(_SUFFIXES)})\z"
    )
    return has_codec_suffix & (F.col("_metadata.file_size") <= _MAX_BYTES)


def list_compressed_files(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    file_filter: Column | None = None,
) -> DataFrame:
    """Return the files under a folder that have a compression extension, with their ``content``."""
    suffix_globs = (
        "".join(f"[{c}{c.upper()}]" for c in suffix) for suffix in _SUFFIXES
    )
    files_df = reader.load(
        path,
        format="binaryFile",
        schema="path string, modificationTime timestamp, length long, content binary",
        pathGlobFilter=f"*.{{{','.join(suffix_globs)}}}",
        recursiveFileLookup=True,
    )
    return files_df.filter(
        is_compressed() if file_filter is None else is_compressed() & file_filter
    ).selectExpr(
        "_metadata.file_path",
        "length AS file_size",
        "modificationTime AS modified",
        "content",
    )


def decompress_lines(files_df: DataFrame) -> DataFrame:
    """Decompress each file into lines, treating the file as a single input split.

    A corrupt file produces one blank line with an ``error``.
    """

    def decompress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, content in enumerate(batch["content"]):
                for lines, error in _read_line_chunks(content.as_py()):
                    rows = batch.drop_columns("content").take([index] * len(lines))
                    errors = pa.repeat(pa.scalar(error, pa.string()), len(lines))
                    yield rows.append_column("line", lines).append_column(
                        "error", errors
                    )

    split_columns = {
        "part_start": F.lit(0).cast("long"),
        "part_length": F.col("file_size"),
    }
    return files_df.mapInArrow(decompress, _LINES_SCHEMA).withColumns(
        {"line": F.expr("string(line)"), **split_columns}
    )


def decompress_contents(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its decompressed text, or null if it is corrupt."""

    @F.udf("binary", useArrow=True)
    def decompress(content: bytes) -> bytes | None:
        try:
            with _open_decompressed(content) as stream:
                return stream.read()
        except _DECOMPRESSION_ERRORS:
            return None

    return files_df.withColumn("content", decompress("content").cast("string"))


def _open_decompressed(content: bytes) -> BinaryIO:
    if content.startswith(b"\x1f\x8b"):
        return gzip.open(io.BytesIO(content))
    if content.startswith(b"BZh") and content[4:10] == b"1AY&SY":
        return bz2.open(io.BytesIO(content))
    if content.startswith(b"\x28\xb5\x2f\xfd"):
        return io.BufferedReader(
            pa.input_stream(pa.py_buffer(content), compression="zstd")
        )
    if content.startswith((b"\x78\x01", b"\x78\x9c", b"\x78\xda")):
        return io.BytesIO(zlib.decompress(content))
    if b"\0" in content[:_CHUNK_BYTES]:
        raise OSError("it is neither text nor compressed in a known way")
    return io.BytesIO(content)


def _read_line_chunks(content: bytes) -> Iterator[tuple[list[bytes], str | None]]:
    """Yield ``(lines, error)`` chunks, validating the whole file first to prevent partial loads."""
    try:
        with _open_decompressed(content) as validation_stream:
            while validation_stream.read(_CHUNK_BYTES):
                pass
    except _DECOMPRESSION_ERRORS as error:
        yield [b""], str(error)
        return
    with _open_decompressed(content) as stream:
        chunk = [stream.readline().removeprefix(_BYTE_ORDER_MARK)]
        while chunk:
            yield [line.removesuffix(b"\n").removesuffix(b"\r") for line in chunk], None
            chunk = stream.readlines(_CHUNK_BYTES)
