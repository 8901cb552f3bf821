"""File source definitions: location, format and columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql.types import DataType

from tablewright.errors import ConfigError
from tablewright.schemas import resolve_type
from tablewright.sqltext import Names, name_list

TEXT_FORMATS = ("csv", "json")
COLUMNAR_FORMATS = ("parquet", "orc")

# The file extensions that Spark uses to detect the compression codec of text files.
_COMPRESSION_EXTENSIONS = {"gzip": ".gz", "bzip2": ".bz2", "deflate": ".deflate"}


@dataclass(frozen=True)
class SourceColumn:
    """A typed column read from file content.

    Attributes:
        type: a warehouse type name or a Spark type.
        pattern: a regular expression that the text must match in full, for stricter validation
            than the type provides, such as requiring exactly two decimal places.
        source: the name or 1-based position of the column in the files, if it differs.
        default: the value for a missing column or a null field.
    """

    name: str
    type: str | DataType | None = None
    pattern: str | None = None
    source: str | int | None = None
    default: object = None

    def __post_init__(self) -> None:
        if not self.type:
            raise ConfigError(f"column {self.name} needs a type")
        if isinstance(self.source, int) and self.source < 1:
            raise ConfigError(f"the source position of {self.name} counts from 1")

    @property
    def data_type(self) -> DataType:
        return resolve_type(self.type) if isinstance(self.type, str) else self.type


@dataclass(frozen=True)
class PathColumn:
    """A typed column extracted from each file's relative path by the first group of ``regex``.

    The value is null if the regex does not match or the text cannot be cast to the type.
    """

    name: str
    type: str | None = None
    regex: str | None = None

    def __post_init__(self) -> None:
        if not (self.type and self.regex):
            raise ConfigError(
                f"path column {self.name} needs a type and a regular expression"
            )


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options. The default is RFC 4180 with a header and one record per line.

    Attributes:
        newline: the line separator; by default any of LF, CRLF and CR.
        quote: the quote character, or None if fields are never quoted.
        escape: the character that escapes a quote or itself in a quoted field. By default quotes
            are doubled instead.
        null_string: the string that represents null.
        empty_field_as_null: whether an empty string field is null. For other types it always is.
        skip_blank_lines: whether to skip an empty line instead of reading it as a row of nulls.
        date_format, timestamp_format: Spark datetime patterns; by default ISO 8601.
        multiline: whether quoted fields may contain line breaks. Each file is then read by a single
            task, and an unclosed quote also corrupts subsequent lines.
    """

    header: bool = True
    delimiter: str = ","
    newline: str | None = None
    quote: str | None = '"'
    escape: str | None = None
    null_string: str | None = None
    empty_field_as_null: bool = True
    skip_blank_lines: bool = True
    date_format: str | None = None
    timestamp_format: str | None = None
    multiline: bool = False

    def __post_init__(self) -> None:
        if not self.delimiter or self.newline == "":
            raise ConfigError("the delimiter and the newline cannot be empty")
        for character in (self.quote, self.escape):
            if character is not None and (
                len(character) != 1 or character in self.delimiter
            ):
                raise ConfigError(
                    "quote and escape are single characters outside the delimiter"
                )
        if self.multiline and not self.skip_blank_lines:
            raise ConfigError("blank lines cannot be kept when records may span lines")


@dataclass
class FileSource:
    """The files under a directory that match a set of glob patterns.

    Patterns are case-sensitive and match the whole relative path. ``*`` matches any text, including
    slashes, and ``?`` matches one character. Every matching file is included, except writer
    metadata such as ``_SUCCESS``. Spark cannot read a file whose name starts with a dot or an
    underscore, so matching one is an error. Scans and loads do read directories with such names;
    for streams and staged tables, files in those directories are also an error.

    Text files are decompressed based on their extension, so compressed and uncompressed files may
    be mixed. Setting ``compression`` validates that the patterns allow no other extension.

    ``columns`` may be given as a mapping from names to types.
    """

    location: str
    format: str = "csv"
    columns: Sequence[SourceColumn] | Mapping[str, str] = ()
    patterns: Names = "*"
    exclude: Names = ()
    dialect: CsvDialect = CsvDialect()
    path_columns: Sequence[PathColumn] = ()
    compression: str | None = None

    def __post_init__(self) -> None:
        self.format = self.format.lower()
        self.patterns = name_list(self.patterns) or ("*",)
        self.exclude = name_list(self.exclude)
        if isinstance(self.columns, Mapping):
            self.columns = [
                SourceColumn(name, dtype) for name, dtype in self.columns.items()
            ]
        if self.format not in TEXT_FORMATS + COLUMNAR_FORMATS:
            raise ConfigError(
                f"the format must be one of {TEXT_FORMATS + COLUMNAR_FORMATS}"
            )
        if self.format != "csv" and any(
            isinstance(c.source, int) for c in self.columns
        ):
            raise ConfigError("only CSV columns can be mapped by position")
        if self.compression and self.format in TEXT_FORMATS:
            extension = _COMPRESSION_EXTENSIONS.get(self.compression.lower())
            if not (
                extension
                and all(pattern.endswith(extension) for pattern in self.patterns)
            ):
                raise ConfigError(
                    f"compressed files must be named for it: {_COMPRESSION_EXTENSIONS}"
                )
        names = [column.name.lower() for column in (*self.columns, *self.path_columns)]
        if len(set(names)) < len(names):
            raise ConfigError(f"column names repeat: {names}")

    @property
    def has_header(self) -> bool:
        return self.format == "csv" and self.dialect.header

    @property
    def line_options(self) -> dict[str, str]:
        """Reader options for the line separator. JSON uses LF; a preceding CR is whitespace."""
        newline = "\n" if self.format == "json" else self.dialect.newline
        return {"lineSep": newline} if newline else {}

    @property
    def is_multiline(self) -> bool:
        return self.format == "csv" and self.dialect.multiline
