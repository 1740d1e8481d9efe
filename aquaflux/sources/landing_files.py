"""Bronze files written at given paths: a Spark data source whose rows name their own file.

Broker exports and replays put each line in a file of a given name, such as
``2025/03/27/batch-7.json``. Tasks write whole files under hidden names on the
shared file system; only when all tasks have succeeded do the files move to
their places, so that a failed or repeated task leaves nothing half-written.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage


def _open_root(root: str) -> tuple[FileSystem, str]:
    if root.startswith("file:/") and not root.startswith("file://"):
        root = "file://" + root[len("file:"):]
    return FileSystem.from_uri(root)


@dataclass
class _Written(WriterCommitMessage):
    """The files of one task: where each lies and where it belongs."""

    files: list[tuple[str, str]]


class _LandingWriter(DataSourceArrowWriter):
    def __init__(self, root: str):
        self.root = root
        self.hidden = f".landing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        files, base = _open_root(self.root)
        written, out, current = [], None, None
        try:
            for batch in iterator:
                paths, values = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()
                turns = [i for i in range(1, len(paths)) if paths[i] != paths[i - 1]]
                for start, stop in zip([0, *turns], [*turns, len(paths)]):
                    if start == stop:
                        continue
                    path = paths[start]
                    if out is None or path != current:
                        place = posixpath.normpath(posixpath.join(base, path or ""))
                        if not path or not place.startswith(posixpath.normpath(base) + "/"):
                            raise ValueError(f"not a file under the landing folder: {path!r}")
                        if out:
                            out.close()
                        files.create_dir(posixpath.join(base, self.hidden))
                        hidden = posixpath.join(base, self.hidden, uuid.uuid4().hex)
                        out, current = files.open_output_stream(hidden), path
                        written.append((hidden, place))
                    out.write(b"".join((v or b"") + b"\n" for v in values[start:stop]))
        finally:
            if out:
                out.close()
        return _Written(written)

    def commit(self, messages: list[_Written | None]) -> None:
        files, base = _open_root(self.root)
        moves = [m for message in messages if message for m in message.files]
        for folder in sorted({posixpath.dirname(place) for _, place in moves}):
            files.create_dir(folder)
        for hidden, place in moves:
            files.move(hidden, place)
        self._clear(files, base)

    def abort(self, messages: list[_Written | None]) -> None:
        self._clear(*_open_root(self.root))

    def _clear(self, files: FileSystem, base: str) -> None:
        """Remove this run's hidden folder, with what failed tasks left in it."""
        hidden = posixpath.join(base, self.hidden)
        if files.get_file_info(hidden).type.name == "Directory":
            files.delete_dir(hidden)


class LandingFiles(DataSource):
    """``df.write.format("landing_files")``: the first column names the file, the second is its next line."""

    @classmethod
    def name(cls) -> str:
        return "landing_files"

    def writer(self, schema, overwrite: bool) -> _LandingWriter:
        if overwrite:
            raise ValueError("landing files can only be appended")
        return _LandingWriter(self.options["path"])


def land_files(messages: DataFrame, root: str, path: str = "landing_path", value: str = "value", order: str | None = None) -> None:
    """Write every message body as one line of the file under ``root`` that its ``path`` names.

    Lines follow ``order`` within a file, or the rows' own order. A file is written by
    one task, line after line. Landing the same messages again replaces the same
    files by equal ones; other files stay. A null body gives a blank line; a null
    path, or one that leads out of ``root``, is an error and lands nothing.
    """
    messages.sparkSession.dataSource.register(LandingFiles)
    place = F.col(order) if order else F.monotonically_increasing_id()
    rows = messages.select(F.col(path).alias("path"), F.col(value).cast("string").alias("value"), place.alias("_place"))
    rows = rows.repartition("path").sortWithinPartitions("path", "_place").select("path", "value")
    rows.write.format("landing_files").mode("append").save(root)
