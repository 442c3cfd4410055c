"""The landing zone for raw CSV deliveries from source systems.

A *delivery* is a CSV file, or a directory of part files that each begin with the header.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from zlib import crc32

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillwater.functions.literals import quoted
from tillwater.functions.parsing import field_at, header_matches, parse, split_fields
from tillwater.model import Columns, to_ddl
from tillwater.runtime import union_all
from tillwater.sources.files import Location
from tillwater.sources.streams import file_stream

INITIAL, INCREMENTAL = "initial", "incremental"

# Deliveries are split into part files of this many records, so no task has to process a whole one.
RECORDS_PER_PART = 500_000

_CSV_FORMAT = {
    "quote": '"',
    "escape": "\\",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FILE_PATH_COLUMN = "_metadata.file_path"
_PADDED_SUFFIX = "-padded"
_QUOTED_FOLDER_PREFIX = "quoted-records-"


@dataclass(frozen=True)
class LandingFolder:
    """The landing directory for one source's deliveries, at ``path`` under ``root``.

    The parser is chosen per delivery. External files are parsed as one record per line, so large
    files are splittable and an unbalanced quote corrupts only its own line. ``write`` preserves
    newlines in quoted values and marks this format with a subdirectory named after the header hash.
    """

    root: Location
    path: str

    @property
    def location(self) -> Location:
        return self.root / self.path

    def write(self, df: DataFrame, name: str, compression: str | None = None) -> None:
        """Write ``df`` as CSV and atomically publish it as the delivery ``name``.

        Each part file is read by a single task, so ``compression`` does not reduce parallelism.
        """
        staging_dir = (self.root / "drafts").new_child()
        string_df = df.selectExpr(
            *(f"CAST({column} AS string)" for column in df.columns)
        )
        writer = string_df.write.options(
            **_CSV_FORMAT, maxRecordsPerFile=RECORDS_PER_PART
        )
        parts_dir = staging_dir / _quoted_folder_name(df.columns)
        writer.csv(str(parts_dir), header=True, quoteAll=True, compression=compression)
        staging_dir.publish_as(self.location / name)

    def read(self, columns: Columns, delivery: str | None = None) -> DataFrame:
        """Read one or all deliveries into string ``columns`` by position, not by header name."""
        lines_df = parse_by_position(self.lines(columns, delivery), columns)
        return lines_df.where("_kind = 'record'").select(*columns)

    def lines(self, columns: Columns, delivery: str | None = None) -> DataFrame:
        """Read each line as ``line_text`` and ``fields``, with its ``_file`` and ``_block`` offset.

        Records produced by ``write`` with these ``columns`` have fields but a null ``line_text``.
        """
        location = self.location / delivery if delivery else self.location.make_folder()
        return _read_lines(
            lambda schema: self._reader().schema(schema), location, columns
        )

    def line_stream(self, columns: Columns) -> DataFrame:
        """Like ``lines``, but as a stream that reads each file once."""
        return _read_lines(
            partial(file_stream, self.root.spark), self.location.make_folder(), columns
        )

    def files(self) -> DataFrame:
        """List each ``_file`` and its ``delivery`` without opening any files."""
        files_df = (
            self._reader().format("binaryFile").load(str(self.location.make_folder()))
        )
        return files_df.selectExpr(
            f"{_FILE_PATH_COLUMN} AS _file",
            f"{self.delivery_name(_FILE_PATH_COLUMN)} AS delivery",
        )

    def text(self) -> DataFrame:
        """Read each physical line as ``line_text``, with its ``_file`` and ``_block``."""
        return _with_file_metadata(
            self._reader().text(str(self.location.make_folder()))
        )

    def delivery_name(self, file_uri: str) -> str:
        """Return SQL that maps a file URI to its delivery's path relative to the root."""
        archived_path_sql = (
            f"substring_index(substring_index({file_uri}, '/file_path=', -1), '/', 1)"
        )
        delivery_uri_sql = rf"regexp_replace({file_uri}, r'(?<=\.csv)/({_QUOTED_FOLDER_PREFIX}\w+/)?part-[^/]*$', '')"
        return f"""if(contains({file_uri}, '/file_path='),
                      {_percent_decode_sql(_percent_decode_sql(archived_path_sql))}, {self.below_root(delivery_uri_sql)})"""

    def below_root(self, file_uri: str) -> str:
        """Return SQL that converts a file URI to a path relative to the root."""
        return (
            f"substr({_percent_decode_sql(file_uri)}, {len(self.root.absolute()) + 2})"
        )

    def holds(self, path: str) -> str:
        """Return a SQL predicate that checks whether a root-relative path is in this directory."""
        return f"startswith({path}, {quoted(f'{self.path}/')})"

    def restore(self, lines_df: DataFrame) -> None:
        """Restore the files whose paths are in this directory, using ``land_lines``."""
        self.land_lines(lines_df.where(self.holds("file_path")))

    def land_lines(self, lines_df: DataFrame) -> None:
        """Rebuild deliveries from numbered lines (file_path, line_no, line_text).

        Large files are split into parts. Any part without line 1 is *padded* with a copy of it, or
        with an empty line if it is missing, so that no other line is mistaken for the header.
        """
        valid_lines_df = lines_df.where("line_no >= 1").selectExpr(
            "*", f"line_no DIV {RECORDS_PER_PART} _part"
        )
        files_df = valid_lines_df.groupBy("file_path").agg(
            F.expr("max(line_text) FILTER (WHERE line_no = 1) AS header"),
            F.expr("collect_set(_part) AS _parts"),
        )
        headers_df = files_df.selectExpr(
            "file_path",
            "1L AS line_no",
            "header AS line_text",
            "explode(_parts) AS _part",
        )
        header_sql = (
            "first(line_text) OVER (PARTITION BY file_path, _part ORDER BY line_no)"
        )
        parts_df = union_all(
            [headers_df, valid_lines_df.where("line_no > 1")]
        ).selectExpr(
            "file_path",
            f"concat(_part, if(_part > 0 OR {header_sql} IS NULL, '{_PADDED_SUFFIX}', '')) AS _part",
            "line_no",
            "coalesce(line_text, '') AS line_text",
        )
        sorted_df = parts_df.sortWithinPartitions("file_path", "_part", "line_no").drop(
            "line_no"
        )
        staging_dir = (self.root / "drafts").new_child()
        sorted_df.write.partitionBy("file_path", "_part").text(str(staging_dir))
        staging_dir.publish_as(self.location.new_child("restored-"))

    def padding(self) -> DataFrame:
        """Return the lines in ``text`` that ``land_lines`` added as padding."""
        text_df = self._reader().text(str(self.location.make_folder()))
        lines_df = with_line_order(
            _with_file_metadata(
                text_df.where(f"contains({_FILE_PATH_COLUMN}, '{_PADDED_SUFFIX}/')")
            )
        )
        first_line = F.expr("min_by(line_text, struct(_block, _line)) AS line_text")
        return lines_df.groupBy("_file").agg(first_line)

    def _reader(self) -> DataFrameReader:
        return self.root.spark.read.option("recursiveFileLookup", True)


def parse_by_position(lines_df: DataFrame, columns: Columns) -> DataFrame:
    """Add each line's fields as string ``columns``, and its ``_kind``: header, blank or record.

    A line is blank only if it is empty or all spaces. Any line that lists the columns is a header.
    """
    header_pattern = ",".join(f'"?{name}"?' for name in columns)
    kind_sql = rf"""CASE WHEN line_text RLIKE r'\A(?i){header_pattern}\z' THEN 'header'
                     WHEN trim(line_text) = '' THEN 'blank' ELSE 'record' END AS _kind"""
    field_exprs = (
        f"{field_at('fields', position)} AS {name}"
        for position, name in enumerate(columns, start=1)
    )
    return lines_df.selectExpr("*", kind_sql, *field_exprs)


def cast_columns(
    records_df: DataFrame, columns: Columns, *extra_exprs: str
) -> DataFrame:
    """Select string ``columns`` cast to their declared types, followed by ``extra_exprs``."""
    cast_exprs = (
        f"{parse(name, sql_type)} AS {name}" for name, sql_type in columns.items()
    )
    return records_df.selectExpr(*cast_exprs, *extra_exprs)


def with_line_order(lines_df: DataFrame) -> DataFrame:
    """Add ``_line``, an ID that increases monotonically within each file block."""
    return lines_df.selectExpr("*", "monotonically_increasing_id() AS _line")


def delivery_time_sql(path: str) -> str:
    """Return SQL that parses the timestamp from a ``_<yyyyMMddHHmmss>[_<chunk>].csv`` suffix."""
    digits_sql = rf"regexp_extract({path}, r'(?s).*_(\d{{14}})(?:_\d+)?\.csv\z')"
    formatted_sql = rf"regexp_replace({digits_sql}, '(....)(..)(..)(..)(..)(..)', '$1-$2-$3 $4:$5:$6')"
    return parse(formatted_sql, "timestamp_ntz")


def _read_lines(
    reader_factory: Callable[[str], DataFrameReader | DataStreamReader],
    location: Location,
    columns: Columns,
) -> DataFrame:
    is_quoted_sql = f"contains({_FILE_PATH_COLUMN}, '/{_quoted_folder_name(columns)}/')"
    text_df = (
        reader_factory("value string").text(str(location)).where(f"NOT {is_quoted_sql}")
    )
    plain_lines_df = _with_file_metadata(text_df).selectExpr(
        "*", f"{split_fields('line_text')} AS fields"
    )

    csv_reader = reader_factory(to_ddl(dict.fromkeys(columns, "string"))).options(
        **_CSV_FORMAT, multiLine=True
    )
    quoted_records_df = csv_reader.csv(
        str(location), pathGlobFilter="part-*.csv*"
    ).where(is_quoted_sql)
    fields_sql = f"array({', '.join(columns)})"
    header_sql = (
        f"if({header_matches(fields_sql, columns)}, {quoted(','.join(columns))}, NULL)"
    )
    return plain_lines_df.union(
        quoted_records_df.selectExpr(_FILE_PATH_COLUMN, "0L", header_sql, fields_sql)
    )


def _quoted_folder_name(columns: Iterable[str]) -> str:
    return f"{_QUOTED_FOLDER_PREFIX}{crc32(','.join(columns).encode()):08x}"


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        f"{_FILE_PATH_COLUMN} AS _file",
        "_metadata.file_block_start AS _block",
        "value AS line_text",
    )


def _percent_decode_sql(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"
