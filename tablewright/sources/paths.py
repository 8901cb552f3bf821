"""Path-based file filtering and columns derived from file paths.

These expressions depend only on ``_metadata.file_path``. Spark applies filters on them during
file listing, so pruned files are never opened.
"""

import os.path
import re

from pyspark.sql import SparkSession

from tablewright.errors import UnreadableFileError
from tablewright.functions.casts import parse_sql
from tablewright.schemas import resolve_type
from tablewright.sources.definitions import FileSource
from tablewright.sqltext import literal, quoted
from tablewright.storage import FileSystem, escape_glob, is_hidden

FILE = "_file"
WANTED = "_wanted"

_LIKE_ESCAPES = str.maketrans({"%": r"\%", "_": r"\_", "\\": r"\\"})
_GLOB_TO_LIKE = _LIKE_ESCAPES | str.maketrans({"*": "%", "?": "_"})


def listing_options(source: FileSource) -> dict[str, str]:
    """Return reader options that list files recursively and filter by the patterns' suffixes."""
    suffixes = sorted(
        {re.search(r"[\w.-]*\Z", pattern)[0] for pattern in source.patterns}
    )
    globs = ",".join(f"*{suffix}" for suffix in suffixes)
    return {"recursiveFileLookup": "true", "pathGlobFilter": f"{{{globs}}}"}


def hidden_file_search(source: FileSource) -> tuple[str, str, str]:
    """Return the source folder, the patterns' common subfolder, and a regex for included paths."""

    def globs_to_regex(patterns: tuple[str, ...]) -> str:
        escaped = (re.escape(pattern) for pattern in patterns)
        return "|".join(
            text.replace(r"\*", ".*").replace(r"\?", ".") for text in escaped
        )

    subfolder = _common_prefix(source).rpartition("/")[0]
    path_regex = rf"(?s)(?!(?:{globs_to_regex(source.exclude)})\Z)(?:{globs_to_regex(source.patterns)})"
    return source.location, subfolder and f"{subfolder}/", path_regex


def _common_prefix(source: FileSource) -> str:
    return os.path.commonprefix(
        [re.match(r"[^*?]*", pattern)[0] for pattern in source.patterns]
    )


def batch_roots(spark: SparkSession, source: FileSource) -> list[str]:
    """Return the root paths that Spark must list to find all of a source's current files.

    Listing starts at the patterns' common prefix. Paths in hidden folders, which Spark would skip,
    are passed explicitly. Spark cannot read a file whose own name is hidden, so that is an error.
    """
    fs, (folder, subfolder, path_regex) = FileSystem(spark), hidden_file_search(source)
    prefix = _common_prefix(source)
    roots = (
        [subfolder]
        if prefix == subfolder
        else fs.find(folder, f"{escape_glob(prefix)}*")
    )
    folders = [root for root in roots if fs.is_folder(f"{folder}/{root}")]
    file_paths = [root for root in roots if root not in (*folders, subfolder)]
    for root in folders:
        file_paths += fs.hidden_files(folder, root and f"{root.rstrip('/')}/")
    file_paths = [path for path in file_paths if re.fullmatch(path_regex, path)]
    if unreadable := [
        path for path in file_paths if is_hidden(path.rpartition("/")[2])
    ]:
        raise UnreadableFileError(folder, unreadable)
    return [escape_glob(f"{folder}/{path}") for path in folders + file_paths or [""]]


def watched_root(spark: SparkSession, source: FileSource) -> str:
    """Return the single root folder that a stream or a staged table lists repeatedly.

    Raises an error if the listing would skip matching files because they are hidden.
    """
    fs, (folder, subfolder, path_regex) = FileSystem(spark), hidden_file_search(source)
    fs.refuse_hidden(folder, subfolder, path_regex)
    return f"{folder}/{subfolder}" if fs.is_folder(f"{folder}/{subfolder}") else folder


def file_columns_sql(spark: SparkSession, source: FileSource) -> list[str]:
    """Return SQL for the source-relative path ``_file`` and the inclusion flag ``_wanted``."""
    path = "_metadata.file_path"
    root = FileSystem(spark).uri(source.location).rstrip("/") + "/"
    relative_path = f"substr({path}, {len(root) + 1})"
    decoded = f"url_decode(replace({relative_path}, '+', '%2B'))"

    def path_filter_sql(expr: str, prefix: str = "") -> str:
        def like_any_sql(patterns: tuple[str, ...]) -> str:
            like_patterns = (
                prefix.translate(_LIKE_ESCAPES) + p.translate(_GLOB_TO_LIKE)
                for p in patterns
            )
            return (
                " OR ".join(f"{expr} LIKE {literal(p)}" for p in like_patterns)
                or "false"
            )

        return f"({like_any_sql(source.patterns)}) AND NOT ({like_any_sql(source.exclude)})"

    # Spark also evaluates these for every row, so skip decoding for paths without URI escapes.
    is_encoded = f"contains({path}, '%')"
    return [
        f"if({is_encoded}, {decoded}, {relative_path}) AS {FILE}",
        f"if({is_encoded}, {path_filter_sql(decoded)}, {path_filter_sql(path, root)}) AS {WANTED}",
    ]


def path_columns_sql(source: FileSource) -> list[str]:
    """Return SQL for the columns extracted from ``_file``."""
    columns = []
    for column in source.path_columns:
        extracted = f"nullif(regexp_extract({FILE}, {literal(column.regex)}, 1), '')"
        columns.append(
            f"{parse_sql(extracted, resolve_type(column.type))} AS {quoted(column.name)}"
        )
    return columns
