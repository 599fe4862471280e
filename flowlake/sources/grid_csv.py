"""Sheets as fully quoted, comma-separated matrix files, and back.

Export writes one ``.csv`` file per sheet at the sheet's folders and stem:
every cell in double quotes (inner quotes doubled), records in ``row_no``
order, each ended by CR LF. The scan reads such files (of any width) back
into sheet records, keeping record order.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.functions import paths
from flowlake.session import materialize, run_id
from flowlake.sources import files

CRLF = "\r\n"


def quoted_line(cells) -> F.Column:
    """A record as one line of text: every cell quoted, inner quotes doubled, joined by ','."""
    quoted = F.transform(cells, lambda c: F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')))
    return F.array_join(quoted, ",")


def grid_lines(grid: DataFrame) -> DataFrame:
    """``file`` (folders and stem + .csv), ``row_no``, ``line`` for every record."""
    return grid.select(
        F.concat(paths.without_extension("source"), F.lit(".csv")).alias("file"),
        "row_no",
        quoted_line(F.col("cells")).alias("line"),
    )


def _write_sheets(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write the lines of each file, which arrive together and in order, under the file's own name."""
    client, base = files.task_client(folder)
    name, out, draft = None, None, None

    def finish() -> pa.RecordBatch:
        out.close()
        client.move(draft, f"{base}/{name}")
        return pa.record_batch([pa.array([name])], names=["file"])

    try:
        for batch in batches:
            for file, lines in groupby(zip(*(batch.column(c).to_pylist() for c in ("file", "line"))), key=itemgetter(0)):
                if file != name:
                    if out:
                        yield finish()
                    parent, _, last = f"{base}/{file}".rpartition("/")
                    client.create_dir(parent, recursive=True)
                    name, draft = file, f"{parent}/.{last}.{run_id()}"
                    out = client.open_output_stream(draft)
                out.write("".join(line + CRLF for _, line in lines).encode())
        if out:
            yield finish()
            draft = None
    except Exception:
        if draft and client.get_file_info(draft).type != fs.FileType.NotFound:
            out.close()
            client.delete_file(draft)
        raise


def export_grid_csv(spark: SparkSession, grid: DataFrame, out_dir: str) -> DataFrame:
    """Write one CSV file per sheet under ``out_dir``, replacing files of the same name.

    Records are shuffled by file and sorted by row number. The task that holds
    a sheet writes it beside its place and then moves it there, so nobody reads
    half a sheet and a repeated task writes the same file again. Two sheets
    that differ only in their extension would share a file, so they fail the
    export before anything is written.
    Returns the written lines (``file, row_no, line``).
    """
    lines = grid_lines(grid)
    sheets = grid.select("source", F.concat(paths.without_extension("source"), F.lit(".csv")).alias("file"))
    clash = sheets.groupBy("file").agg(F.min("source").alias("a"), F.max("source").alias("b")).where("a <> b").head()
    if clash:
        raise ValueError(f"{clash.a} and {clash.b} would both be written to {clash.file}")
    folder = files.qualified(spark, out_dir)
    in_order = lines.repartition("file").sortWithinPartitions("file", "row_no").select("file", "line")
    in_order.mapInArrow(lambda batches: _write_sheets(batches, folder), "file string").count()
    return lines


def _strip_scheme(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"\A[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")


LINES = "line string, block long, at long, inside int, quotes int, ends0 int, ends1 int, before0 long, before1 long"


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each block of a file, and count its quotes and records up to each line.

    Whether a line ends a record depends on whether the block begins inside a quoted cell. Only earlier blocks tell,
    so records are counted for both cases (``0``: outside, ``1``: inside). Blank lines between records are none.
    """
    block, at, inside, ended = None, 0, 0, [0, 0]
    for batch in batches:
        place = pc.binary_join_element_wise(batch.column("file"), batch.column("block").cast(pa.string()), "\n").to_pylist()
        quotes = pc.count_substring(batch.column("line"), '"').to_numpy()
        blank = pc.equal(pc.binary_length(pc.utf8_rtrim(batch.column("line"), "\r")), 0).to_numpy(zero_copy_only=False)
        cuts = [0, *(k for k in range(1, len(place)) if place[k] != place[k - 1]), len(place)]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if start == stop:
                continue
            if place[start] != block:
                block, at, inside, ended = place[start], 0, 0, [0, 0]
            own = quotes[start:stop]
            after = (inside + np.cumsum(own)) % 2
            opened = (after - own) % 2
            ends = [((after + case) % 2 == 0) & ~(blank[start:stop] & ((opened + case) % 2 == 0)) for case in (0, 1)]
            before = [ended[case] + np.cumsum(ends[case]) - ends[case] for case in (0, 1)]
            numbers = [np.arange(at, at + stop - start), opened, own, *ends, *before]
            types = [pa.int64(), *[pa.int32()] * 4, pa.int64(), pa.int64()]
            part = batch.slice(start, stop - start)
            columns = [part.column("file"), part.column("line"), part.column("block"), *(pa.array(n.astype(np.int64)).cast(t) for n, t in zip(numbers, types))]
            yield pa.record_batch(columns, names=["file", *(field.split()[0] for field in LINES.split(", "))])
            at, inside, ended = at + stop - start, int(after[-1]), [int(before[case][-1] + ends[case][-1]) for case in (0, 1)]


def _split_records(batches: Iterator[pa.RecordBatch], max_cols: int) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        cells = []
        for file, record in zip(batch.column("file").to_pylist(), batch.column("record").to_pylist()):
            cells.append(next(csv.reader([record.removesuffix("\r")])))
            if len(cells[-1]) > max_cols:
                raise ValueError(f"record wider than {max_cols} cells in {file}")
        columns = [batch.column("file"), batch.column("row_no"), pa.array(cells, pa.list_(pa.string()))]
        yield pa.record_batch(columns, names=["file", "row_no", "cells"])


def scan_matrix_csv(spark: SparkSession, folder: str, max_cols: int = 1024) -> DataFrame:
    """Read every ``*.csv`` under ``folder`` into ``source, row_no, cells``.

    ``source`` is the file's path relative to ``folder`` without ``.csv``. Records have the width they have in the
    file; one wider than ``max_cols`` fails the job. A quoted empty field is ``""``.

    A large file is read by many tasks, although quoted cells may hold line ends: each block counts its quotes, and the
    sum over the blocks before it tells whether it begins inside a cell. Only records that span several lines are
    brought together. Lines end with LF or CR LF.
    """
    metadata = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(folder)
    lines = materialize(text.select(*metadata, F.col("value").alias("line")).mapInArrow(_read_lines, f"file string, {LINES}"))
    blocks = lines.groupBy("file", "block").agg(*(F.sum(c).alias(c) for c in ("quotes", "ends0", "ends1")))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opened = blocks.withColumn("case", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    ended = F.coalesce(F.sum(F.when(F.col("case") == 0, F.col("ends0")).otherwise(F.col("ends1"))).over(earlier), F.lit(0))
    placed = lines.join(opened.select("file", "block", "case", ended.alias("first")), ["file", "block"])

    def of_case(name: str) -> F.Column:
        return F.when(F.col("case") == 0, F.col(f"{name}0")).otherwise(F.col(f"{name}1"))

    numbered = placed.select(
        "file", "block", "at", "line", (F.col("first") + of_case("before")).cast("int").alias("row_no"),
        (of_case("ends") == 1).alias("ends"), ((F.col("inside") + F.col("case")) % 2 == 1).alias("goes_on"),
    )
    whole = numbered.where("ends AND NOT goes_on").select("file", "row_no", F.col("line").alias("record"))
    pieces = numbered.where("goes_on OR (NOT ends AND length(rtrim('\r', line)) > 0)").groupBy("file", "row_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "at", "line"))), lambda p: p["line"]), "\n").alias("record")
    )
    records = whole.unionByName(pieces).mapInArrow(lambda batches: _split_records(batches, max_cols), "file string, row_no int, cells array<string>")
    base = _strip_scheme(F.lit(files.qualified(spark, folder).rstrip("/") + "/"))
    path = _strip_scheme(F.url_decode(F.replace(F.col("file"), F.lit("+"), F.lit("%2B"))))
    relative = F.when(F.startswith(path, base), F.substr(path, F.length(base) + 1)).otherwise(F.substring_index(path, "/", -1))
    return records.select(F.regexp_replace(relative, r"\.csv\z", "").alias("source"), "row_no", "cells")
