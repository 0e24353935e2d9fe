"""Read all files matching a glob pattern as raw lines.

Spark's text reader generally preserves file contents, but it silently skips names that start with
`_` or `.`, fails on names containing a colon, and strips a byte order mark (BOM) from the first line.
Files with unsupported names are copied to the shared scratch folder under safe names and read from
there. Files with a BOM, and unsupported files that are too numerous or too large to copy, are read
through `named_files`. The lines returned for a file never depend on which other files match.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    lit,
    replace,
    substr,
    substring_index,
)

from lakeferry import storage
from lakeferry.errors import LoadRefused
from lakeferry.frames import create_empty_df, create_local_df
from lakeferry.functions.paths import decode_uri
from lakeferry.session import run_concurrently, configure_session, new_scratch_path
from lakeferry.sources import named_files

# Success markers and checksum files that writers create alongside their output; never data.
_MARKER_FILE = re.compile(r"(^|/)(_SUCCESS|\.[^/]*\.crc)\Z")
_UNSCANNABLE_NAME = re.compile(r"(^|/)[_.][^/]*\Z|:")
_FILE_SYSTEM_ROOT = r"[^/]*(?://[^/]*)?/"
_EXTENSION = re.compile(r"(\.[A-Za-z]\w*)?\Z", re.ASCII)
_HADOOP_ONLY_EXTENSIONS = (".deflate", ".gzip", ".lz4", ".snappy", ".zstd")

# All copies pass through one process. Above these limits, executors read the files in place where possible.
_FEW_COPIES, _FEW_COPIED_BYTES = 500, 256 << 20


def read_pattern(
    spark: SparkSession,
    pattern: str,
    relative_to: str | None = None,
    *,
    allow_no_match: bool = False,
) -> DataFrame:
    """Return `object_name` and `line_text` for every line of the matching files, including empty lines.

    `*` matches within one path segment. Lines are split on line feeds only, and files with a compression
    extension such as `.gz` are decompressed. Names are absolute, or relative to the folder `relative_to`
    if given. Raises `LoadRefused` if nothing matches, unless `allow_no_match` is set.
    """
    pattern = storage.qualify_path(configure_session(spark), pattern)
    root = re.match(_FILE_SYSTEM_ROOT, pattern)[0]
    scan_df, scanned_files, unscannable_files = _resolve_pattern(
        spark, root, pattern.removeprefix(root)
    )
    if not (scanned_files or unscannable_files):
        if allow_no_match:
            return create_empty_df(spark, "object_name string, line_text string")
        raise LoadRefused(f"no file matches {pattern}")

    bom_files = named_files.find_files_with_bom(
        spark, root, scanned_files + unscannable_files
    )
    files_to_copy = _select_files_to_copy(
        spark, root, sorted({*unscannable_files} - {*bom_files})
    )
    dfs = (
        [
            _select_scanned_lines(
                scan_df, pattern.count("/"), [root + name for name in bom_files]
            )
        ]
        if scanned_files
        else []
    )
    if files_to_copy:
        dfs.append(_read_copies(spark, root, files_to_copy))
    if remaining_files := sorted({*unscannable_files, *bom_files} - {*files_to_copy}):
        dfs.append(_read_by_name(spark, root, remaining_files))
    lines_df = reduce(DataFrame.union, dfs)
    if relative_to is None:
        return lines_df
    prefix = storage.qualify_path(spark, relative_to).removesuffix("/") + "/"
    return lines_df.withColumn(
        "object_name", substr("object_name", lit(len(prefix) + 1))
    )


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file with `read_pattern`, treating glob characters in `path` as literals."""
    return read_pattern(spark, storage.escape_glob(path))


def read_partitioned(
    spark: SparkSession, folder: str, partition_col: str, data_type: str
) -> DataFrame:
    """Read `line_text` and `partition_col` from Hive-style partitions. The result is empty if there are none."""
    schema = f"line_text string, {partition_col} {data_type}"
    if not any(
        name.startswith(f"{partition_col}=") for name in storage.children(spark, folder)
    ):
        return create_empty_df(spark, schema)
    return (
        configure_session(spark)
        .read.schema(schema)
        .text(storage.escape_glob(folder), lineSep="\n")
    )


def _resolve_pattern(
    spark: SparkSession, root: str, pattern: str
) -> tuple[DataFrame | None, list[str], list[str]]:
    """Return Spark's scan of `pattern` under `root`, the matching files it covers, and those it cannot read."""
    try:
        scan_df, candidates = _scan(spark, [root + pattern]), _list_hidden_candidates(
            spark, root, pattern
        )
    except IllegalArgumentException as error:
        if "URISyntaxException" not in str(error):
            raise
        candidates = storage.glob_files_by_listing(spark, root, pattern)
        scan_df = _scan(
            spark,
            [
                storage.escape_glob(root + name)
                for name in candidates
                if not _UNSCANNABLE_NAME.search(name)
            ],
        )
    input_files = {
        unquote(uri.replace(":///", ":/", 1)).removeprefix(root)
        for uri in (scan_df.inputFiles() if scan_df else ())
    }
    # Spark also lists the contents of matching folders. Exclude those files, which are deeper than the pattern.
    scanned_files = sorted(
        name for name in input_files if name.count("/") == pattern.count("/")
    )
    return (
        scan_df,
        scanned_files,
        sorted(
            name
            for name in {*candidates} - input_files
            if not _MARKER_FILE.search(name)
        ),
    )


def _scan(spark: SparkSession, patterns: list[str]) -> DataFrame | None:
    try:
        return (
            spark.read.text(patterns, lineSep="\n", recursiveFileLookup=True)
            if patterns
            else None
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _select_scanned_lines(
    scan_df: DataFrame, slash_count: int, excluded_paths: list[str]
) -> DataFrame:
    uri = replace("_metadata.file_path", lit(":///"), lit(":/"))
    matched_df = scan_df.filter(
        (substring_index(uri, "/", slash_count + 1) == uri)
        & ~decode_uri(uri).isin(excluded_paths)
    )
    return matched_df.select(
        decode_uri(uri).alias("object_name"), col("value").alias("line_text")
    )


def _select_files_to_copy(
    spark: SparkSession, root: str, names: list[str]
) -> list[str]:
    """Return all files if within the copy limits, else those whose file system or codec `named_files` cannot read."""
    sizes = (storage.get_usage(spark, root + name).bytes for name in names)
    if (
        len(names) <= _FEW_COPIES and sum(sizes) <= _FEW_COPIED_BYTES
    ) or not named_files.is_arrow_supported(spark, root):
        return names
    return [name for name in names if name.endswith(_HADOOP_ONLY_EXTENSIONS)]


def _read_copies(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Read files through numbered scratch copies, preserving extensions for compression codec detection."""
    folder = new_scratch_path(spark, "copies")
    source_paths = {
        f"{index}{_EXTENSION.search(name)[0]}": root + name
        for index, name in enumerate(names)
    }
    run_concurrently(
        spark,
        lambda copy_name: storage.copy_file(
            spark, source_paths[copy_name], f"{folder}/{copy_name}"
        ),
        source_paths,
    )
    scan_df = spark.read.text(storage.escape_glob(folder), lineSep="\n")
    lines_df = scan_df.select("_metadata.file_name", col("value").alias("line_text"))
    name_lookup_df = create_local_df(
        spark, list(source_paths.items()), "file_name string, object_name string"
    )
    return lines_df.join(broadcast(name_lookup_df), "file_name").select(
        "object_name", "line_text"
    )


def _read_by_name(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    files_df = named_files.add_file_metadata(
        create_local_df(spark, list(zip(names)), "object_name string"), root
    )
    lines_df = named_files.require_unchanged_files(
        named_files.read_lines(
            files_df, root, named_files.task_count_for_files(files_df), keep_empty=True
        )
    )
    return lines_df.select(
        concat(lit(root), "object_name").alias("object_name"), "line_text"
    )


def _list_hidden_candidates(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """List only the matches that may be hidden files, since the full pattern could match millions."""
    folder, slash, basename = pattern.rpartition("/")
    candidates = [basename] if basename.startswith(("_", ".", "[", "{")) else []
    if basename.startswith(("*", "?")):
        candidates = ["[_.]" + basename.removeprefix("?")]
        candidates += (
            [basename.lstrip("*")] if basename.lstrip("*") not in ("", basename) else []
        )
    globs = (root + folder + slash + candidate for candidate in candidates)
    return [
        path.removeprefix(root)
        for glob in globs
        for path in storage.glob_files(spark, glob)
    ]
