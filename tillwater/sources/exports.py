"""The directory where Parquet exports are published for a downstream system."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader

from tillwater.model import Columns, to_ddl
from tillwater.runtime import SPLIT_BYTES
from tillwater.sources.files import Location
from tillwater.sources.streams import read_parquet_stream

# A corrected export is named after the original, followed by this marker and a revision number.
_CORRECTION_MARKER = ".corrected-"


@dataclass(frozen=True)
class ExportFolder:
    """The append-only directory ``path`` under ``root``; each export is a named subdirectory."""

    root: Location
    path: str
    columns: Columns

    @property
    def location(self) -> Location:
        return self.root / self.path

    def add(self, name: str, df: DataFrame) -> None:
        """Write and atomically publish an export, unless one with that name already exists."""
        if not (self.location / name).exists():
            self.publish(name, self.draft(df))

    def draft(self, df: DataFrame) -> Location:
        """Write an export to a staging directory that is not visible to consumers."""
        staging_dir = (self.root / "drafts").new_child()
        # Parquet files can only be split at row group boundaries.
        df.write.option("parquet.block.size", SPLIT_BYTES).parquet(
            str(staging_dir), compression="zstd"
        )
        return staging_dir

    def publish(self, name: str, staging_dir: Location) -> None:
        """Publish a staging directory as the export ``name``."""
        staging_dir.publish_as(self.location / name)

    def correct(self, name: str, df: DataFrame) -> None:
        """Supersede an export that all consumers have read. The stream skips the new revision."""
        revisions = [
            dir_name
            for dir_name in self.location.names()
            if _parse_export_name(dir_name) == name
        ]
        next_revision = int(revisions[-1].partition(_CORRECTION_MARKER)[2] or 0) + 1
        self.add(f"{name}{_CORRECTION_MARKER}{next_revision:06d}", df)

    def folders(self) -> dict[str, Location]:
        """Map each export name to the directory of its latest revision."""
        return {
            _parse_export_name(dir_name): self.location / dir_name
            for dir_name in self.location.names()
        }

    def superseded_folders(self) -> list[Location]:
        """Return the directories of revisions superseded by a correction."""
        current_paths = set(map(str, self.folders().values()))
        revision_dirs = (self.location / name for name in self.location.names())
        return [
            directory
            for directory in revision_dirs
            if str(directory) not in current_paths
        ]

    def read(self, name: str | None = None) -> DataFrame:
        """Read the latest revision of the named export, or of all exports by default."""
        export_dirs = [self.folders()[name]] if name else self.folders().values()
        return (
            self._reader().schema(to_ddl(self.columns)).parquet(*map(str, export_dirs))
        )

    def read_with_names(self) -> DataFrame:
        """Read all exports, adding each row's export name as ``_export``."""
        dir_name_sql = "url_decode(element_at(split(_metadata.file_path, '/'), -2))"
        return self.read().selectExpr(
            "*", f"substring_index({dir_name_sql}, '{_CORRECTION_MARKER}', 1) _export"
        )

    def files(self) -> DataFrame:
        """Return one row per exported file, with its size and modification time."""
        files_df = (
            self._reader().format("binaryFile").load(str(self.location.make_folder()))
        )
        return files_df.selectExpr(
            "path", "length AS bytes", "modificationTime AS written_at"
        )

    def stream(self) -> DataFrame:
        """Stream the exported rows, reading each file once and skipping corrections."""
        stream_df = read_parquet_stream(
            self.root.spark, str(self.location.make_folder()), self.columns
        )
        originals_df = stream_df.where(
            f"NOT contains(_metadata.file_path, '{_CORRECTION_MARKER}')"
        )
        return originals_df.select(*self.columns)

    def _reader(self) -> DataFrameReader:
        return self.root.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )


def _parse_export_name(dir_name: str) -> str:
    return dir_name.partition(_CORRECTION_MARKER)[0]
