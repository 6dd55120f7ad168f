"""Writers for JSON-lines outputs."""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = pa.schema([("file_name", pa.string()), ("part", pa.int32()), ("number", pa.int32()), ("lines", pa.int64()), ("piece", pa.binary())])
#: Text in one piece of a file, give or take a batch.
PIECE_BYTES = 4_000_000


def write_json_by_batch(df: DataFrame, path: str, by: str, files: int = 8) -> None:
    """Gzip JSON lines, one folder per value of ``by`` with up to ``files`` files, replacing earlier output.

    A batch's rows are spread by hash, so that several tasks write a large batch.
    """
    spread = F.pmod(F.xxhash64(*df.columns), F.lit(files))
    df.repartition(F.col(by), spread).write.mode("overwrite").partitionBy(by).option("compression", "gzip").json(path)


def filesystem_of(path: str) -> tuple[fs.FileSystem, str]:
    """PyArrow's filesystem for a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def new_run_folder(path: str) -> str:
    """Make a new folder for one run's files under ``path``, so that files of earlier runs stay apart."""
    folder = f"{path.rstrip('/')}/run-{uuid.uuid4().hex}"
    filesystem, base = filesystem_of(folder)
    filesystem.create_dir(base, recursive=True)
    return folder


class _PieceFile:
    """One output file while it is put together; it gets its name once it is complete."""

    def __init__(self, folder: str, name: str):
        self.name, self.lines = name, 0
        self.filesystem, base = filesystem_of(folder)
        self.filesystem.create_dir(base, recursive=True)
        self.unfinished, self.path = f"{base}/.{name}.{uuid.uuid4().hex}", f"{base}/{name}"
        self.stream = self.filesystem.open_output_stream(self.unfinished, compression=None)

    def write(self, piece: bytes, lines: int) -> None:
        self.stream.write(piece)
        self.lines += lines

    def finish(self) -> tuple[str, int]:
        if not self.lines:
            self.stream.write(_packed(self.name, b""))
        self.stream.close()
        self.filesystem.move(self.unfinished, self.path)
        return self.name, self.lines

    def give_up(self) -> None:
        self.stream.close()
        self.filesystem.delete_file(self.unfinished)


def _packed(name: str, text: bytes) -> bytes:
    # Landed files are read once or twice, so quick compression counts for more than the last tenth of their size.
    return gzip.compress(text, compresslevel=1, mtime=0) if name.endswith(".gz") else text


def _text(lines: pa.Array) -> memoryview:
    """The bytes of all lines, each with its end; they lie side by side in Arrow's memory."""
    end, nothing = (pa.scalar(value, pa.large_binary()) for value in (b"\n", b""))
    ended = pc.binary_join_element_wise(lines.cast(pa.large_binary()), nothing, end)
    _, offsets, data = ended.buffers()
    first, last = (np.frombuffer(offsets, np.int64)[ended.offset + at] for at in (0, len(ended)))
    return memoryview(data)[first:last]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows ``file_name, line`` as numbered pieces of files, compressed each for itself."""
    part, number, name, texts, lines, held = TaskContext.get().partitionId(), 0, None, [], 0, 0

    def piece() -> pa.RecordBatch:
        row = {"file_name": name, "part": part, "number": number, "lines": lines, "piece": _packed(name, b"".join(texts)) if lines else b""}
        return pa.RecordBatch.from_pylist([row], PIECE)

    for batch in batches:
        runs = pc.run_end_encode(batch["file_name"])
        start = 0
        for next_name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
            if number and (next_name != name or held > PIECE_BYTES):
                yield piece()
                texts, lines, held, number = [], 0, 0, number + 1
            name, number = next_name, number or 1
            found = batch["line"][start:end].drop_null()
            if len(found):
                texts.append(_text(found))
                lines += len(found)
                held += len(texts[-1])
            start = end
    if number:
        yield piece()


def _write_files(rows: DataFrame, line: Column, path: str, keys: list[str]) -> DataFrame:
    """Write ``line`` of ``rows`` (``_file`` and other columns) to the files named by ``_file``, in the order of ``keys``."""
    order = ["_file", *[F.asc_nulls_last(key) for key in keys]]
    ranged = rows.repartitionByRange(*order).withColumn("_line", line)
    texts = ranged.sortWithinPartitions(*order, "_line").select(F.col("_file").alias("file_name"), F.col("_line").alias("line"))
    pieces = texts.mapInArrow(_pieces, "file_name string, part int, number int, lines bigint, piece binary")
    by_name = pieces.repartition("file_name").sortWithinPartitions("file_name", "part", "number")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, file = [], None
        try:
            for batch in batches:
                for name, lines, piece in zip(batch["file_name"].to_pylist(), batch["lines"].to_pylist(), batch["piece"], strict=True):
                    if file is None or file.name != name:
                        done += [file.finish()] if file else []
                        file = _PieceFile(path.rstrip("/"), name)
                    file.write(piece.as_py(), lines)
            done += [file.finish()] if file else []
        except BaseException:
            if file:
                file.give_up()
            raise
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done, strict=True)], ["file_name", "lines"])

    return by_name.select("file_name", "lines", "piece").mapInArrow(write, "file_name string, lines bigint")


def write_line_files(lines: DataFrame, path: str, order: list[str | Column], names: DataFrame | None = None) -> DataFrame:
    """Write rows ``file_name, line`` as one text file per name, lines in ``order``, gzip-compressed if the name ends in ``.gz``.

    All tasks sort and compress stretches of the files; gzip allows a file to
    consist of such pieces.  One task per file then only strings them together,
    so a file may be larger than a worker's memory and takes no longer than its
    copying.  The rows are read twice, first to find the borders of stretches.
    Executors write through PyArrow's filesystem layer, which reaches local,
    HDFS and object stores alike.  A file gets its name once it is complete, so
    a lost task leaves no broken file.  ``names`` (column ``file_name``) lists
    files to write even without lines.  Returns ``file_name, lines`` per file;
    the files are written when it is collected.
    """
    keys = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    rows = lines.select(F.col("file_name").alias("_file"), "line", *keys)
    if names is not None:
        rows = rows.unionByName(names.select(F.col("file_name").alias("_file"), F.lit(None).cast("string").alias("line")).distinct(), allowMissingColumns=True)
    return _write_files(rows, F.col("line"), path, [f"_o{i}" for i in range(len(keys))])


def write_json_files(df: DataFrame, path: str, file_col: str, order: list[str] | None = None) -> DataFrame:
    """Write each ``file_col`` group as one JSON-lines file named by its value; see :func:`write_line_files`."""
    payload = [c for c in df.columns if c != file_col]
    return _write_files(df.withColumnRenamed(file_col, "_file"), F.to_json(F.struct(*payload)), path, order or payload)
