"""CSV records whose quoted fields hold line breaks, read in parallel.

A line break inside quotes belongs to the field, so whether a line begins a record
depends on all lines before it. A file is still read in blocks by different tasks:

1. Each task goes through its block for both cases: that the block begins between
   records, and that it begins inside a quoted field. It reports how many records begin
   in the block and whether the block ends inside quotes.
2. These reports, one narrow row for each block and case, are put in order for each
   file. That gives the state in which each block really begins, and how many records
   come before it.
3. Each task joins the lines of its block to records. Records that run over the end of
   a block are put together from the lines around it, the only ones that move between tasks.

A quote inside an unquoted field is text and doesn't open anything, as CSV readers have it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.plans import shared
from pluvio.sources.text_lines import FILE_NAME, located_lines

# Functions that run on executors are shipped with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The rest of a quoted field without an end; and whole fields, each with the comma behind
# it. What follows a closing quote can't begin with a quote, so there is one way to match.
_OPEN = r'(?:[^"]|"")*'
_FIELDS = rf'(?:(?:"{_OPEN}"(?:[^",][^,]*)?|(?:[^",][^,]*)?),)*'
# Lines that end within a quoted field, if they start outside one and if they start within one.
_FROM_OUTSIDE = rf'\A{_FIELDS}"{_OPEN}\z'
_FROM_INSIDE = rf'\A{_OPEN}(?:"(?:[^",][^,]*)?,{_FIELDS}"{_OPEN})?\z'

# first: position in the block of the first line that begins a record, last: of the last one.
_REPORT = (
    f"{FILE_NAME} string, _path string, _block bigint, _first_seq bigint, "
    "inside boolean, ends_inside boolean, records bigint, first bigint, last bigint"
)


def line_ends(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Whether each line ends within a quoted field, if it starts outside one and if it starts within one."""
    found = (pc.match_substring_regex(lines, pattern) for pattern in (_FROM_OUTSIDE, _FROM_INSIDE))
    return tuple(ends.to_numpy(zero_copy_only=False) for ends in found)


def record_starts(ends: tuple[np.ndarray, np.ndarray], inside: bool) -> tuple[np.ndarray, bool]:
    """Which lines begin a record, given their :func:`line_ends`, and whether the last one ends inside quotes.

    A line that ends the same way from either start settles the state; from there on, it
    changes with each line that turns it round.
    """
    from_outside, from_inside = ends
    turns = np.concatenate([[0], np.cumsum(from_outside & ~from_inside)])
    settled = np.concatenate([[0], np.where(from_outside == from_inside, np.arange(1, len(turns)), 0)])
    settled = np.maximum.accumulate(settled)
    states = np.concatenate([[inside], from_outside])[settled] ^ ((turns - turns[settled]) % 2 == 1)
    return ~states[:-1], bool(states[-1])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Arrow batches of lines again, none with lines of two blocks, and whether each begins a new block."""
    before = None
    for batch in batches:
        path = batch.column("_path").dictionary_encode().indices.to_numpy()
        block = batch.column("_block").to_numpy()
        new = (path[1:] != path[:-1]) | (block[1:] != block[:-1])
        cuts = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                place = batch.column("_path")[start].as_py(), int(block[start])
                yield place != before, batch.slice(start, stop - start)
                before = place


def _block_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two rows for each block: what it holds if it begins outside and if it begins inside quotes."""
    rows: list[dict] = []
    n_lines = 0
    for new, part in _blocks(batches):
        if new:
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _report_schema())
            place = {c: part.column(c)[0].as_py() for c in (FILE_NAME, "_path", "_block")}
            place["_first_seq"] = part.column("_seq")[0].as_py()
            rows = [place | {"inside": case, "ends_inside": case, "records": 0} for case in (False, True)]
            n_lines = 0
        ends = line_ends(part.column("line"))
        for row in rows:
            starts, row["ends_inside"] = record_starts(ends, row["ends_inside"])
            found = np.flatnonzero(starts)
            if len(found):
                row["records"] += len(found)
                row.setdefault("first", n_lines + int(found[0]))
                row["last"] = n_lines + int(found[-1])
        n_lines += part.num_rows
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _report_schema())


def _report_schema() -> pa.Schema:
    types = {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_()}
    return pa.schema([(name, types[kind]) for name, kind in (c.split() for c in _REPORT.split(", "))])


def _whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records that begin and end in the same block, numbered within their file."""
    number, inside, begun = 0, False, []
    for new, part in _blocks(batches):
        if new:
            number, inside, begun = part.column("records_before")[0].as_py(), part.column("inside")[0].as_py(), []
        lines = part.column("line")
        starts, inside = record_starts(line_ends(lines), inside)
        cuts = np.flatnonzero(starts)
        if begun and (len(cuts) or not inside):
            cuts = np.concatenate([[0], cuts + sum(map(len, begun))])
            lines, begun = pa.concat_arrays([*begun, lines]), []
        if not len(cuts):
            begun += [lines] if begun else []
            continue
        if inside:
            begun = [lines[int(cuts[-1]) :]]
        else:
            cuts = np.append(cuts, len(lines))
        done = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), lines), "\n")
        names = pa.repeat(part.column(FILE_NAME)[0], len(done))
        numbers = pa.array(np.arange(number, number + len(done)))
        number += len(done)
        yield pa.RecordBatch.from_arrays([names, numbers, done], [FILE_NAME, "line_no", "line"])


def _block_states(reports: DataFrame) -> DataFrame:
    """The report that holds for each block, with ``records_before``: records that begin in earlier blocks.

    A block can keep the state it begins in, turn it round, or end in the same state
    either way. So the state before a block follows from the last block of the third
    kind and the number of turns since.
    """
    both = reports.groupBy("_path", "_block").agg(
        F.bool_or(F.col("ends_inside") & ~F.col("inside")).alias("from_outside"),
        F.bool_or(F.col("ends_inside") & F.col("inside")).alias("from_inside"),
    )
    in_file = Window.partitionBy("_path").orderBy("_block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    both = both.withColumn("turns", F.sum((F.col("from_outside") & ~F.col("from_inside")).cast("int")).over(in_file))
    fixed = F.when(F.col("from_outside") == F.col("from_inside"), F.struct("from_outside", "turns"))
    both = both.withColumns({
        "fixed": F.last(fixed, ignorenulls=True).over(before),
        "turns_before": F.coalesce(F.lag("turns").over(in_file), F.lit(0)),
    })
    turned = F.col("turns_before") - F.coalesce("fixed.turns", F.lit(0))
    inside = (F.coalesce(F.col("fixed.from_outside").cast("int"), F.lit(0)) + turned) % 2 == 1
    held = reports.join(both.select("_path", "_block", inside.alias("inside")), ["_path", "_block", "inside"])
    return held.withColumn("records_before", F.coalesce(F.sum("records").over(before), F.lit(0)))


def _with_states(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Lines with the state of their block; each block stays whole and in order."""
    rows, size = shared.measure(states)
    if rows <= shared.BROADCAST_ROW_LIMIT and size <= shared.BROADCAST_BYTE_LIMIT:
        return lines.join(F.broadcast(states), ["_path", "_block"])
    joined = lines.join(states, ["_path", "_block"]).repartition("_path", "_block")
    return joined.sortWithinPartitions("_path", "_block", "_seq")


def read_csv_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Records of every CSV file under ``path``, and the files that can't be read.

    Records have ``file_name``, ``line_no`` and ``line``, as lines have in
    :func:`pluvio.sources.text_lines.read_text_lines`; ``line_no`` counts records and
    ``line`` holds the line breaks of quoted fields. The second table has the
    ``file_name`` of files that end inside a quoted field: where that field should have
    ended can't be known, so none of their records are returned.
    """
    lines = located_lines(spark, path)
    reports = lines.mapInArrow(_block_reports, _REPORT)
    blocks = _block_states(reports.checkpoint()).checkpoint()
    unclosed = blocks.groupBy(FILE_NAME, "_path").agg(F.max_by("ends_inside", "_block").alias("last_ends_inside"))
    unclosed = unclosed.where("last_ends_inside")
    blocks = blocks.join(unclosed, "_path", "left_anti")
    whole = _with_states(lines, blocks.select("_path", "_block", "inside", "records_before"))
    whole = whole.select(FILE_NAME, "_path", "_block", "inside", "records_before", "line")
    whole = whole.mapInArrow(_whole_records, f"{FILE_NAME} string, line_no bigint, line string")

    # A record that runs on is the last to begin before each of the blocks that it reaches.
    around = shared.join_small(lines, blocks.where("inside or ends_inside").drop(FILE_NAME), ["_path", "_block"])
    at = F.col("_seq") - F.col("_first_seq")
    number = F.when(F.col("inside") & ((at < F.col("first")) | F.col("first").isNull()), F.col("records_before") - 1)
    number = number.when(F.col("ends_inside") & (at >= F.col("last")), F.col("records_before") + F.col("records") - 1)
    around = around.select(FILE_NAME, "_path", number.alias("line_no"), "_block", "_seq", "line").where("line_no is not null")
    in_order = F.array_sort(F.collect_list(F.struct("_block", "_seq", "line")))
    running_on = around.groupBy(FILE_NAME, "_path", "line_no").agg(F.array_join(in_order["line"], "\n").alias("line"))
    return whole.unionByName(running_on.drop("_path")), unclosed.select(FILE_NAME)
