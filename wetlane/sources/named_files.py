"""List, read and write files by exact file name.

Spark writers generate their own file names. Spark readers skip empty files and names that start with
`.` or `_`, and fail on names that contain a colon. Source files can have any name, so tasks access them
through PyArrow file systems. Each write goes to a temporary file that is then renamed, so readers never
see a partial file and task retries are idempotent.
"""

import re
import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wetlane.operators.columns import create_literal_df
from wetlane.sources.filesystem import make_directory, qualify_path
from wetlane.sources.workspace import new_scratch_path

FILE_SCHEMA = "file_name string, path string, size bigint"

# Non-data files: Hadoop checksums, the `_SUCCESS` marker and our own in-progress temporary files.
_METADATA_FILE_PATTERN = re.compile(r"\..*\.(crc|writing)|_SUCCESS")


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified path to its PyArrow file system and the path within that file system."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def list_directory(folder: str) -> list[str]:
    """List the file and subdirectory names in a fully qualified directory. A missing directory is treated as empty."""
    filesystem, fs_path = resolve_filesystem(folder)
    return sorted(
        entry.base_name
        for entry in filesystem.get_file_info(
            FileSelector(fs_path, allow_not_found=True)
        )
    )


def list_files(
    spark: SparkSession,
    path: str,
    name_filter: Callable[[str], bool] = bool,
    required: bool = True,
) -> DataFrame:
    """Return the `file_name`, `path` and `size` of each file whose name passes `name_filter`.

    `path` may be a directory or a single file. Raises `FileNotFoundError` if `required` is set and
    no file matches.
    """
    path = qualify_path(spark, path)
    filesystem, fs_path = resolve_filesystem(path)
    if (path_info := filesystem.get_file_info(fs_path)).is_file:
        folder, entries = path.rpartition("/")[0], [path_info]
    else:
        folder, entries = path, filesystem.get_file_info(
            FileSelector(fs_path, allow_not_found=True)
        )
    files = [
        (entry.base_name, f"{folder}/{entry.base_name}", entry.size)
        for entry in entries
        if entry.is_file
        and name_filter(entry.base_name)
        and not _METADATA_FILE_PATTERN.fullmatch(entry.base_name)
    ]
    if required and not files:
        raise FileNotFoundError(f"no file to read in {path}")
    return create_literal_df(spark, sorted(files), FILE_SCHEMA)


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def publishing(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to `name` on success, overwriting any existing file."""
    if "/" in name:
        raise ValueError(f"{name!r} is not a plain file name")
    filesystem, path = resolve_filesystem(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.writing"
    with filesystem.open_output_stream(temp_path, buffer_size=2**20) as target:
        yield target
    filesystem.move(temp_path, f"{path}/{name}")


def write_binary_files(files: DataFrame, folder: str) -> None:
    """Write each row's binary `content` to `file_name` in `folder`, overwriting any existing file."""
    folder = _prepare_output_dir(files, folder)

    def write_partition(rows: Iterator) -> None:
        for name, content in rows:
            with publishing(folder, name) as target:
                target.write(content)

    files.select("file_name", "content").foreachPartition(write_partition)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write one UTF-8 file per `file_name`, containing its `line` values ordered by `line_no`.

    A null line produces no output, so it can be used to create an empty file.

    Lines are sorted and written in parallel as evenly sized part files, even if file sizes are skewed.
    Only the final concatenation of a file's parts runs in a single task.
    """
    folder = _prepare_output_dir(lines, folder)
    parts_dir = _prepare_output_dir(
        lines, new_scratch_path(lines.sparkSession, "pieces")
    )

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, chunks in groupby(
            chain.from_iterable(map(_iter_file_chunks, batches)), itemgetter(0)
        ):
            part_name = uuid.uuid4().hex
            _, first_line_no, first_data = next(chunks)
            with publishing(parts_dir, part_name) as target:
                target.writelines(chain([first_data], map(itemgetter(2), chunks)))
            yield pa.record_batch(
                {"file_name": [name], "line_no": [first_line_no], "piece": [part_name]}
            )

    def concatenate_parts(files: Iterator) -> None:
        for name, part_names in files:
            with publishing(folder, name) as target:
                for part_name in part_names:
                    with open_file(f"{parts_dir}/{part_name}") as source:
                        shutil.copyfileobj(source, target)

    encoded = lines.selectExpr(
        "file_name",
        "coalesce(line_no, 0L) AS line_no",
        r"binary(coalesce(line || '\n', '')) AS data",
    )
    sorted_lines = encoded.orderBy("file_name", "line_no")
    parts = sorted_lines.mapInArrow(
        write_parts, "file_name string, line_no bigint, piece string"
    )
    sorted_part_names = F.expr("sort_array(collect_list(struct(line_no, piece))).piece")
    # Each row is tiny but triggers heavy I/O, so repartition explicitly to stop Spark coalescing them into few tasks.
    repartitioned = parts.repartition(
        lines.sparkSession.sparkContext.defaultParallelism, "file_name"
    )
    repartitioned.groupBy("file_name").agg(sorted_part_names).foreachPartition(
        concatenate_parts
    )

    filesystem, path = resolve_filesystem(parts_dir)
    filesystem.delete_dir(path)


def _iter_file_chunks(lines: pa.RecordBatch) -> Iterator[tuple[str, int, pa.Buffer]]:
    """Yield (file name, first line number, concatenated bytes) for each run of consecutive lines from one file."""
    offsets = [0, *pc.run_end_encode(lines["file_name"]).run_ends.to_pylist()]
    chunks = pc.binary_join(
        pa.ListArray.from_arrays(offsets, lines["data"]),
        pa.scalar(b"", lines["data"].type),
    )
    for (start, _), data in zip(pairwise(offsets), chunks, strict=True):
        yield lines["file_name"][start].as_py(), lines["line_no"][
            start
        ].as_py(), data.as_buffer()


def _prepare_output_dir(df: DataFrame, folder: str) -> str:
    make_directory(df.sparkSession, folder)
    return qualify_path(df.sparkSession, folder)
