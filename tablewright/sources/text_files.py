"""Read folders of text files into a DataFrame.

Spark's file sources skip empty files and names that start with '_' or '.', which would drop
documents, so tasks open the files through Arrow's file systems instead.
"""

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime.frames import local_frame, union_all
from tablewright.runtime.sizing import shuffle_partitions
from tablewright.runtime.storage import materialise, get_qualified_uri

MOUNTED_SCHEME = "file:"
# Hadoop URI schemes mapped to their Arrow equivalents, where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# `name` is relative to the input folder. Subfolder names end in a slash.
LISTING = "folder string, name string"
IS_FOLDER = "endswith(name, '/')"
PAGE_NAMES = 200_000
# Remote reads are latency-bound, so each task reads several files concurrently.
READS_AT_ONCE = 16
BATCH_BYTES = 8 * 1024 * 1024


def read_text_files(
    spark: SparkSession, *folders: str, recursive: bool = False
) -> DataFrame:
    """Return one row (`name`, `content`) per top-level file in `folders`, decoded as UTF-8.

    With `recursive`, files in subfolders are included under names such as 'album/song.txt';
    symlinks to folders are not followed. The tree is listed eagerly, with one Spark job per level.

    Each folder is listed by one task, then the names are shuffled so that even a single folder is
    read by the whole cluster. Listings of mounted folders are streamed. Remote stores return a
    folder's entire listing at once, so split tens of millions of files across subfolders.
    """
    uris = list(
        enumerate(to_arrow_uri(get_qualified_uri(spark, folder)) for folder in folders)
    )
    entries_df = (
        local_frame(spark, uris, "number int, folder string")
        .repartitionById(max(len(uris), 1), "number")
        .selectExpr("folder", "'' AS name")
        .mapInArrow(_list_entries, LISTING)
    )
    files_df = (_expand_subfolders(entries_df) if recursive else entries_df).filter(
        f"NOT {IS_FOLDER}"
    )
    return _repartition_entries(files_df).mapInArrow(
        _read_files, "name string, content string"
    )


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to an Arrow URI. Arrow reads its credentials from the environment."""
    scheme, _, rest = uri.partition(":")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def _repartition_entries(entries_df: DataFrame) -> DataFrame:
    return entries_df.repartition(
        shuffle_partitions(entries_df.sparkSession), "folder", "name"
    )


def _expand_subfolders(entries_df: DataFrame) -> DataFrame:
    levels = [materialise(entries_df)]
    while not (subfolders_df := levels[-1].filter(IS_FOLDER)).isEmpty():
        levels.append(
            materialise(
                _repartition_entries(subfolders_df).mapInArrow(_list_entries, LISTING)
            )
        )
    return union_all(levels)


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder, subfolder in zip(*batch.to_pydict().values()):
            for page in batched(_iter_entry_names(folder, subfolder), PAGE_NAMES):
                names = [subfolder + name for name in page]
                yield pa.record_batch({"folder": [folder] * len(names), "name": names})


def _iter_entry_names(folder: str, subfolder: str) -> Iterator[str]:
    filesystem, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/{subfolder}".removesuffix("/")
    if folder.startswith(MOUNTED_SCHEME):
        with os.scandir(path) as entries:
            for entry in entries:
                if entry.is_file() or entry.is_dir(follow_symlinks=False):
                    yield entry.name if entry.is_file() else f"{entry.name}/"
    else:
        for entry in filesystem.get_file_info(fs.FileSelector(path)):
            if entry.is_file or entry.type == fs.FileType.Directory:
                yield entry.base_name if entry.is_file else f"{entry.base_name}/"


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read files, buffering at most `BATCH_BYTES` of text plus `READS_AT_ONCE` files of any size."""
    resolve_uri = cache(fs.FileSystem.from_uri)

    def read_file(entry: dict[str, str]) -> bytes:
        filesystem, root = resolve_uri(entry["folder"])
        with filesystem.open_input_stream(
            f"{root}/{entry['name']}", compression=None
        ) as stream:
            return stream.read()

    with ThreadPoolExecutor(READS_AT_ONCE) as pool:
        for batch in batches:
            groups = batched(batch.to_pylist(), READS_AT_ONCE)
            contents, texts, buffered_bytes = (
                (data for g in groups for data in pool.map(read_file, g)),
                [],
                0,
            )
            for num_read, data in enumerate(contents, 1):
                texts.append(data.decode("utf-8", errors="replace"))
                buffered_bytes += len(data)
                if buffered_bytes >= BATCH_BYTES or num_read == len(batch):
                    names = batch["name"][num_read - len(texts) : num_read]
                    yield pa.record_batch({"name": names, "content": texts})
                    texts, buffered_bytes = [], 0
