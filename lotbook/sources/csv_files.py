"""A sink that writes one sorted CSV file per group, each in its own folder.

Spark sorts, formats and writes the rows in evenly sized range partitions, so a large group is
spread over many tasks. Executors then concatenate each group's part files with a streaming copy.
"""

import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow import csv, fs
from pyspark.sql import Column, DataFrame

from lotbook.functions.parsing import is_full_match
from lotbook.functions.sql import string_literal
from lotbook.operators.groups import aggregate_by
from lotbook.sources.files import Folder, to_arrow_uri
from lotbook.sources.scratch import ZSTD_OPTIONS, materialize, create_scratch_folder

NULL_TEXT = "NULL"

_NEEDS_QUOTES = rf'[",\r\n]|\A\s|\s\z|\A(?:{NULL_TEXT})?\z'
_SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_-]{0,127}"
_READ_CHUNK_BYTES = 1 << 20


def _format_csv_field(column: str) -> str:
    """Build SQL for an RFC 4180 field, quoting "" and "NULL" to distinguish them from null."""
    text = f"string({column})"
    quoted = f"""concat('"', replace({text}, '"', '""'), '"')"""
    return f"coalesce(IF({text} RLIKE {string_literal(_NEEDS_QUOTES)}, {quoted}, {text}), '{NULL_TEXT}')"


def _folder_name(group_col: str) -> str:
    """Build SQL for a group's folder name, hashing unsafe values such as those with a slash."""
    return f"IF({is_full_match(group_col, _SAFE_NAME_PATTERN)}, {group_col}, concat('id~', sha2({group_col}, 256)))"


def _make_merge_task(
    parts_uri: str, target_uri: str, file_name: str, header: Sequence[str]
) -> Callable:
    """Build the task that merges part files, as a closure so it serializes without the package."""
    first_column = header[0]

    def count_records(stream, max_record_bytes: int) -> int:
        reader = csv.open_csv(
            stream,
            csv.ReadOptions(
                use_threads=False, block_size=_READ_CHUNK_BYTES + max_record_bytes
            ),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(
                include_columns=[first_column], column_types={first_column: "utf8"}
            ),
        )
        return sum(batch.num_rows for batch in reader)

    def sort_part_files(files: list[fs.FileInfo]) -> list[fs.FileInfo]:
        parts = (file for file in files if file.base_name.startswith("part-"))
        return sorted(
            parts, key=lambda part: (int(part.base_name.split("-")[1]), part.base_name)
        )

    def merge_part_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_fs, parts_root = fs.FileSystem.from_uri(parts_uri)
        target_fs, target_root = fs.FileSystem.from_uri(target_uri)

        def write_file(folder: str, expected_count: int, max_record_bytes: int) -> None:
            parts = source_fs.get_file_info(
                fs.FileSelector(f"{parts_root}/_folder={folder}")
            )
            temp_path = f"{target_root}/{folder}/.{file_name}.{uuid.uuid4().hex}"
            target_fs.create_dir(f"{target_root}/{folder}")
            with target_fs.open_output_stream(temp_path) as output:
                output.write(f"{','.join(header)}\n".encode())
                for part in sort_part_files(parts):
                    with source_fs.open_input_stream(part.path) as part_stream:
                        shutil.copyfileobj(part_stream, output)
            with target_fs.open_input_stream(temp_path) as merged_stream:
                actual_count = count_records(merged_stream, max_record_bytes)
            if actual_count != expected_count:
                target_fs.delete_file(temp_path)
                raise OSError(
                    f"{folder}/{file_name}: read back {actual_count} of {expected_count} records"
                )
            target_fs.move(temp_path, f"{target_root}/{folder}/{file_name}")

        for batch in batches:
            for group in batch.to_pylist():
                write_file(group["_folder"], group["row_count"], group["_longest"])
            yield batch

    return merge_part_files


def write_csv_per_group(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    order_by: Sequence[Column],
    target_dir: str,
    file_name: str,
) -> DataFrame:
    """Write ``target_dir/GROUP/file_name`` for every non-empty group.

    An existing file is replaced only after the new one has been read back and its row count
    verified. Returns each group with its verified ``row_count``.
    """
    spark = df.sparkSession
    line_expr = f"concat_ws(',', {', '.join(map(_format_csv_field, columns))})"
    with_folder_df = df.selectExpr("*", f"{_folder_name(group_col)} AS _folder")
    records = materialize(with_folder_df, "records", **ZSTD_OPTIONS)
    parts_dir = f"{create_scratch_folder(spark, 'csv')}/parts"
    (
        records.repartitionByRange("_folder", *order_by)
        .sortWithinPartitions("_folder", *order_by)
        .selectExpr("_folder", f"{line_expr} AS line")
        .write.partitionBy("_folder")
        .text(parts_dir, compression="none")
    )
    uris = (
        to_arrow_uri(Folder(spark, folder).resolved_uri())
        for folder in (parts_dir, target_dir)
    )
    merge_part_files = _make_merge_task(*uris, file_name, list(columns))
    manifest = aggregate_by(
        records,
        [group_col, "_folder"],
        row_count="count(*)",
        _longest=f"max(octet_length({line_expr}))",
    )
    # The manifest is tiny but each row triggers a file merge, so repartition for parallelism.
    partitioned_manifest = manifest.repartition(
        spark.sparkContext.defaultParallelism, "_folder"
    )
    exported_files = partitioned_manifest.mapInArrow(merge_part_files, manifest.schema)
    return materialize(exported_files.drop("_folder", "_longest"), "exported")
