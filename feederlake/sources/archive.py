"""Read and restore the delivery archive, ``landing_files``, which stores one row per file.

The readers also accept a landing folder instead of an archive. In that case, Spark skips empty
files.
"""

import re
import uuid
from collections.abc import Collection, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.operators.conform import conform_to_schema
from feederlake.sources.datasets import DATASETS, dataset_path, read_dataset
from feederlake.sources.delimited import read_csv_folder, split_contents
from feederlake.sources.landing import delivery_folder, file_metadata_sql, stamped_name
from feederlake.sources.packed import (
    is_compressed,
    list_compressed_files,
    decompress_contents,
)
from feederlake.storage.files import Folder

ARCHIVE = "landing_files"


def _has_archive(spark: SparkSession, path: str) -> bool:
    return Folder(spark, dataset_path(path, ARCHIVE)).exists()


def _folders_sql(landing: Folder, file_path: str) -> dict[str, str]:
    """Build SQL to extract the ``utility`` and ``feed`` folders from a path, or null if absent."""
    depth = len([part for part in landing.qualified().split("/") if part])
    folders = f"split(regexp_replace({file_path}, '/[^/]*$', ''), '/+')"
    return {
        "utility": f"get({folders}, {depth})",
        "feed": f"get({folders}, {depth + 1})",
    }


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per delivered file, including its full ``content``."""
    if _has_archive(spark, path):
        return read_dataset(spark, path, ARCHIVE)
    text_files = spark.read.text(path, wholetext=True, recursiveFileLookup=True).filter(
        ~is_compressed()
    )
    files = text_files.selectExpr(
        "_metadata.file_path",
        "_metadata.file_modification_time AS modified",
        "value AS content",
    ).unionByName(
        decompress_contents(list_compressed_files(spark.read, path)).drop("file_size")
    )
    metadata_exprs = file_metadata_sql("file_path", "modified")
    column_exprs = {
        **metadata_exprs,
        **_folders_sql(Folder(spark, path), "file_path"),
        "file_name": metadata_exprs["source_file"],
        "content": "content",
    }
    return conform_to_schema(files, DATASETS[ARCHIVE], column_exprs).filter(
        F.isnotnull("feed")
    )


def read_csv_chunks(
    spark: SparkSession, path: str, folders: Collection[str]
) -> DataFrame:
    """Read CSV files in the given ``utility/feed`` folders as ``header`` and ``lines`` chunks."""
    if _has_archive(spark, path):
        files = read_dataset(spark, path, ARCHIVE)
        return split_contents(files.filter(delivery_folder().isin(*folders)))

    def get_folder_columns(file_path: str) -> dict[str, Column]:
        folders_sql = _folders_sql(Folder(spark, path), file_path)
        return {name: F.expr(sql) for name, sql in folders_sql.items()}

    folder_filter = F.concat_ws(
        "/", *get_folder_columns("_metadata.file_path").values()
    ).isin(*folders)
    chunks = read_csv_folder(spark, path, only=folder_filter).pieces()
    return chunks.withColumns(
        {**get_folder_columns("file_path"), "file_name": F.col("source_file")}
    )


def restore_deliveries(archive: DataFrame, landing_dir: str) -> None:
    """Restore each archive row to a landing folder as a file with a timestamped name.

    Files are written on the executors. Each is committed by renaming a temporary file to a
    deterministic name, so task retries leave no partial or duplicate files. Existing files are
    not overwritten.
    """
    landing = Folder(archive.sparkSession, landing_dir)
    landing.create()
    # PyArrow expects local paths without a scheme and supports only the s3 scheme for S3.
    landing_uri = re.sub("^s3[an]:", "s3:", landing.qualified().removeprefix("file:"))

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(landing_uri)
        ensure_dir = cache(fs.create_dir)
        for batch in batches:
            paths = [f"{root}/{path}" for path in batch["path"].to_pylist()]
            for file_info, content in zip(
                fs.get_file_info(paths), batch["content"], strict=True
            ):
                if not file_info.is_file:
                    folder = file_info.path.rpartition("/")[0]
                    ensure_dir(folder)
                    temp_path = f"{folder}/.{uuid.uuid4().hex}"
                    with fs.open_output_stream(temp_path, compression=None) as stream:
                        stream.write(content.as_buffer())
                    fs.move(temp_path, file_info.path)
            yield batch.select(["path"])

    def encode_path_segment(column: str) -> Column:
        # Encode slashes and dots to prevent path traversal out of the landing folder.
        encoded = F.replace(F.url_encode(column), F.lit("."), F.lit("%2E"))
        return F.when(F.length(encoded).between(1, 255), encoded).otherwise(
            F.sha2(column, 256)
        )

    # Text compresses well, so the archive's input splits alone would yield too few write tasks.
    num_partitions = archive.sparkSession.sparkContext.defaultParallelism
    path = F.concat_ws(
        "/", encode_path_segment("utility"), encode_path_segment("feed"), stamped_name()
    )
    files = archive.repartition(num_partitions, "file_id").select(
        path.alias("path"), "content"
    )
    files.mapInArrow(write_files, "path string").write.format("noop").mode(
        "append"
    ).save()
