"""Read WARC files (ISO 28500) into a DataFrame of records and their HTTP messages."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.llm.columns import with_fields
from tillwater.llm.tasks import BATCH_BYTES, resolve_file_system, ship_package

_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files under ``path``, one binary ``record`` per row.

    Each file is streamed in its own task. The file system must be supported by PyArrow.
    """
    ship_package(spark)
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.format("binaryFile").load(path).select("path")
    return files.repartition(max(files.count(), 1)).mapInArrow(
        _read_files, "record binary"
    )


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield each record's header and block using Content-Length, skipping bytes between records."""
    for line in stream:
        if line.startswith(b"WARC/"):
            header_lines = [line]
            while header_lines[-1].strip():
                header_lines.append(stream.readline())
            length_match = _CONTENT_LENGTH_PATTERN.search(
                header := b"".join(header_lines)
            )
            yield header + stream.read(int(length_match[1]) if length_match else 0)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into columns. Missing or malformed fields are null.

    The columns are ``record_id``, ``warc_type``, ``target_uri``, ``warc_date`` (UTC), ``profile``,
    ``truncated``, ``http_status``, ``http_headers`` (a list of name-value pairs) and ``payload``
    (the HTTP body, or the entire content block if it is not an HTTP response).
    """
    text = F.col("record").cast("string")
    warc_header = F.substring_index(text, _BLANK_LINE, 1)
    split_df = records.select(
        F.make_valid_utf8(warc_header).alias("header"),
        F.substr("record", F.octet_length(warc_header) + len(_BLANK_LINE) + 1).alias(
            "rest"
        ),
    )
    content_length = F.coalesce(
        _extract_header_field("Content-Length").try_cast("int"), F.octet_length("rest")
    )
    blocks = split_df.select(
        "header", F.substr("rest", F.lit(1), content_length).alias("block")
    )

    block = F.col("block").cast("string")
    http_header = F.when(
        block.startswith("HTTP/"), F.substring_index(block, _BLANK_LINE, 1)
    )
    messages = blocks.withColumn("head", http_header)
    http_header = F.make_valid_utf8("head")
    payload_start = F.coalesce(F.octet_length("head") + len(_BLANK_LINE), F.lit(0)) + 1
    # Fields used to filter records are evaluated once; the others are evaluated only if referenced.
    filter_fields = F.struct(
        F.lower(_extract_header_field("WARC-Type")).alias("warc_type"),
        _extract_header_field("WARC-Profile").alias("profile"),
        _extract_header_field("WARC-Truncated").isNotNull().alias("truncated"),
        F.regexp_extract(http_header, r"^\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("http_status"),
        F.substr("block", payload_start).alias("payload"),
    )
    metadata_columns = {
        "record_id": _extract_header_field("WARC-Record-ID"),
        "target_uri": _extract_header_field("WARC-Target-URI"),
        "warc_date": _extract_header_field("WARC-Date").try_cast("timestamp_ntz"),
        "http_headers": _parse_headers(http_header),
    }
    return (
        with_fields(messages, filter_fields)
        .withColumns(metadata_columns)
        .drop(*messages.columns)
    )


def _extract_header_field(name: str) -> Column:
    value = F.regexp_extract("header", rf"\n(?i){name}:[ \t]*([^\r\n]*\S)", 1)
    return F.nullif(value, F.lit(""))


def _parse_headers(http_header: Column) -> Column:
    def parse_line(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(
            F.substring_index(line, ":", 1).alias("name"), value.alias("value")
        )

    unfolded = F.regexp_replace(http_header, r"\r?\n[ \t]+", " ")
    return F.transform(
        F.regexp_extract_all(unfolded, F.lit(r"\n([^:\s]+:[^\r\n]*)"), 1), parse_line
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        file_system, path = resolve_file_system(uri)
        with io.BufferedReader(
            file_system.open_input_stream(path, compression="detect")
        ) as stream:
            buffer, buffered_bytes = [], 0
            for record in split_records(stream):
                buffer.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.record_batch({"record": buffer})
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.record_batch({"record": buffer})
