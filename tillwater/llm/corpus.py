"""Readers for a text corpus's Parquet tables and for tokenizer vocabulary files."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.sources.files import Location


@dataclass(frozen=True)
class Corpus:
    """Reads tables from ``<folder>/<name>.parquet``, which may be a file or a directory."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    def labels(self, name: str) -> DataFrame:
        """Read ``doc_id`` and the named 0/1 column (``toxic`` or ``quality``) as ``label``."""
        return self._read("labels").select("doc_id", F.col(name).alias("label"))

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    def pages(self) -> DataFrame:
        """Read the pages table: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def conversations(self) -> DataFrame:
        """Read the conversations table: ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._read("conversations")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def read_vocabulary_file(
    spark: SparkSession, name: str, folder: str | None = None
) -> str:
    """Read a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return (Location(spark, folder or os.environ["TOKENIZER_DIR"]) / name).read_text()
