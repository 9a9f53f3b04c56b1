"""A stream source that reads files while they grow.

Spark's own file streams take a file once, as it is when they first see it.  This source
remembers how far each file was read and gives out the lines completed since, each once and with
its byte position.  New bytes are cut into blocks that tasks read by themselves: a line
belongs to the block that holds its line break, and its reader looks back for the start.  A line
whose break has not been written yet waits for a later batch.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from eventide.session import ship_package, use_utc

SCHEMA = "file_name string, byte_pos bigint, value string"
BLOCK = 64 << 20
LOOK_BACK = 64 << 10


class Block(InputPartition):
    """The bytes ``start`` to ``end`` of one file."""

    def __init__(self, path: str, start: int, end: int):
        self.path, self.start, self.end = path, start, end


def line_start(file, position: int) -> int:
    """Where the line that holds ``position`` begins."""
    while position:
        begin = max(0, position - LOOK_BACK)
        file.seek(begin)
        found = file.read(position - begin).rfind(b"\n")
        if found >= 0:
            return begin + found + 1
        position = begin
    return 0


class GrowingFilesReader(DataSourceStreamReader):
    """Offsets map each file to the number of its bytes read; they grow with files, not lines."""

    def __init__(self, folder: str, suffix: str, block: int):
        self.folder, self.suffix, self.block = folder, suffix, block

    def _storage(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder)

    def initialOffset(self) -> dict:
        return {"files": "{}"}

    def latestOffset(self) -> dict:
        storage, folder = self._storage()
        found = storage.get_file_info(fs.FileSelector(folder, allow_not_found=True, recursive=True))
        return {"files": json.dumps({f.path: f.size for f in found if f.is_file and f.path.endswith(self.suffix)},
                                    sort_keys=True)}

    def partitions(self, start: dict, end: dict) -> list[Block]:
        read, blocks = json.loads(start["files"]), []
        for path, size in json.loads(end["files"]).items():
            # A file shorter than before was written anew.
            done = read.get(path, 0) if read.get(path, 0) <= size else 0
            blocks += [Block(path, at, min(at + self.block, size)) for at in range(done, size, self.block)]
        return blocks

    def read(self, partition: Block) -> Iterator[tuple]:
        storage, _ = self._storage()
        with io.BufferedReader(storage.open_input_file(partition.path), 1 << 20) as file:
            position = line_start(file, partition.start)
            file.seek(position)
            while position < partition.end:
                line = file.readline()
                after = position + len(line)
                if after > partition.end or not line.endswith(b"\n"):
                    break
                yield partition.path, position, line[:-1].decode("utf-8", "replace")
                position = after


class GrowingFiles(DataSource):
    """Options: ``path``, a folder that all executors reach; ``suffix`` of the file names; ``block`` in bytes."""

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> GrowingFilesReader:
        return GrowingFilesReader(self.options["path"], self.options.get("suffix", ""),
                                  int(self.options.get("block", BLOCK)))


def stream_growing_files(spark: SparkSession, folder: str, suffix: str = "", block: int = BLOCK) -> DataFrame:
    """Lines of the files in and below ``folder`` as they are completed: ``file_name, byte_pos, value``.

    ``folder`` is an absolute path or a URI.  Bytes that are no valid UTF-8 are replaced; a carriage return
    before the line break stays.  Files are told apart by path, and one that got shorter is read from its start.
    """
    use_utc(spark)
    ship_package(spark)
    spark.dataSource.register(GrowingFiles)
    return (spark.readStream.format("growing_files").option("suffix", suffix).option("block", str(block))
            .load(folder))
