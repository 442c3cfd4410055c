"""A Parquet file source for streaming tests."""

from tests.datasets import write_table
from tillwater.sources.streams import read_parquet_stream


class FileStreamSource:
    def __init__(self, spark, folder, columns):
        self.spark = spark
        self.folder = folder
        self.columns = columns
        self.files = 0
        folder.mkdir(parents=True)

    def add(self, rows):
        self.files += 1
        write_table(self.folder / f"{self.files}.parquet", self.columns, rows)

    def stream(self):
        return read_parquet_stream(self.spark, str(self.folder), self.columns)
