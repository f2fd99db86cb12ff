"""Read and write files that each contain one JSON array, preserving element order.

Files of any size are read in parallel, without loading a whole file into one row. Each file is split into chunks at
commas. A chunk may start inside a string, so its nesting statistics are computed for both cases, and running totals
over those statistics resolve each chunk's start state. The chunks are then split at the array's top-level commas, and
the few elements that span chunks are reassembled.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.functions.payload import PAYLOAD, WHITESPACE, with_parsed_payload
from marketloom.functions.scalars import zero_if_null
from marketloom.operators.ordering import Sliced, sum_of
from marketloom.schemas import LONG, STRING, build_struct
from marketloom.sources.folders import Folder
from marketloom.workspace import (
    materialize,
    materialize_with_metrics,
    distribute_package,
)

# A chunk's net change in nesting depth, its minimum comma depth (ignoring the trailing comma), and the comma count there.
NESTING_STATS_SCHEMA = build_struct(change=LONG, comma_depth=LONG, commas=LONG)
CHUNK_SCHEMA = build_struct(
    file=STRING,
    size=LONG,
    start=LONG,
    text=STRING,
    visible=LONG,
    quotes=LONG,
    outside=NESTING_STATS_SCHEMA,
    inside=NESTING_STATS_SCHEMA,
)
BYTE_ORDER_MARK_BYTES = 3
BLANKS, NOT_JSON = WHITESPACE.encode(), b"\0"
DEPTH_DELTAS = np.zeros(256, np.int8)
DEPTH_DELTAS[[*b"[{"]], DEPTH_DELTAS[[*b"]}"]] = 1, -1


def read_raw_elements(
    reader: DataFrameReader, paths: str | list[str], objects_only: bool = False
) -> tuple[DataFrame, int]:
    """Return each element's JSON ``text`` and ``place`` (1-based, by file name and position), and the element count.

    Raise eagerly if a file is missing, empty, or not exactly one valid JSON array.
    """
    fragments = reader.text(paths, lineSep=",")
    distribute_package(fragments.sparkSession)
    with_metadata = fragments.select(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        "value",
    )
    chunks = materialize(with_metadata.mapInArrow(_assemble_chunks, CHUNK_SCHEMA))
    start_states, file_metrics = materialize_with_metrics(
        _compute_chunk_start_states(chunks),
        filled=F.count_if("is_last"),
        corrupt=F.min(F.when(F.col("corrupt"), F.col("file"))),
    )
    if file_metrics["filled"] < len(fragments.inputFiles()):
        raise ValueError(f"{paths} has an empty file where a JSON array is expected")
    _raise_if_invalid_file(
        file_metrics["corrupt"], "does not hold exactly one JSON array"
    )

    with_offsets = (
        Sliced.of(start_states, [], ["file", "start"])
        .with_preceding(earlier=sum_of("elements"))
        .result()
    )
    segments = materialize(
        chunks.select("file", "start", "text")
        .join(with_offsets, ["file", "start"])
        .mapInArrow(
            _split_chunks,
            "file string, start long, place long, text string, whole boolean",
        )
    )
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("start", "text")))["text"], ""
    )
    reassembled = (
        segments.where("NOT whole")
        .groupBy("file", "place")
        .agg(merged_text.alias("text"))
    )
    elements = (
        segments.where("whole").select(*reassembled.columns).unionByName(reassembled)
    )

    is_valid = PAYLOAD.is_object() if objects_only else F.col("payload").isNotNull()
    count, corrupt_file = (
        with_parsed_payload(elements, "text")
        .agg(F.count("*"), F.min(F.when(~is_valid, F.col("file"))))
        .first()
    )
    _raise_if_invalid_file(
        corrupt_file,
        f"does not hold exactly one JSON array{' of objects' if objects_only else ''}",
    )
    return elements.select("place", "text"), count


def read_elements(
    reader: DataFrameReader, path: str, schema: StructType, position_col: str
) -> DataFrame:
    """Parse the elements from :func:`read_raw_elements`, which must be objects. Mistyped fields become null."""
    raw_elements, _ = read_raw_elements(reader, path, objects_only=True)
    return with_parsed_payload(raw_elements, "text").select(
        F.col("place").alias(position_col), *PAYLOAD.fields(schema)
    )


def write_elements(
    df: DataFrame, position_col: str, fields: Sequence[str], path: str
) -> None:
    """Overwrite ``path`` with an indented JSON array of the rows, omitting null fields. ``position_col`` is 1-based."""

    def format_member(name: str) -> Column:
        value = F.regexp_extract(F.to_json(F.array(name)), r"(?s)\[(.*)\]", 1)
        return F.when(
            F.col(name).isNotNull(), F.concat(F.lit(f'    "{name}": '), value)
        )

    members = F.nullif(F.concat_ws(",\n", *map(format_member, fields)), F.lit(""))
    element = F.coalesce(
        F.concat(F.lit("  {\n"), members, F.lit("\n  }")), F.lit("  {}")
    )
    count = df.count()
    lines = df.orderBy(position_col).select(
        F.concat(element, F.when(F.col(position_col) < count, ",").otherwise(""))
    )
    Folder(df.sparkSession, path).replace_file("[\n" if count else "[", lines, "]\n")


def _raise_if_invalid_file(file: str | None, reason: str) -> None:
    if file is not None:
        raise ValueError(f"{file} {reason}")


def _assemble_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's fragments by file split, restoring their commas. ``start`` orders a file's chunks."""
    current_split, start = None, 0
    for batch in batches:
        files, sizes, split_starts, fragments = batch.columns
        is_boundary = pc.or_(
            pc.not_equal(files[1:], files[:-1]),
            pc.not_equal(split_starts[1:], split_starts[:-1]),
        )
        bounds = [
            0,
            *(pc.indices_nonzero(is_boundary).to_numpy() + 1).tolist(),
            len(batch),
        ]
        rows = []
        for first_row, merged_text in zip(
            bounds, pc.binary_join(pa.ListArray.from_arrays(bounds, fragments), ",")
        ):
            if current_split != (
                split_key := (files[first_row].as_py(), split_starts[first_row].as_py())
            ):
                # A fragment that starts exactly on a split boundary belongs to the previous split.
                current_split = split_key
                start = split_key[1] and split_key[1] + 1
            text = merged_text.as_buffer().to_pybytes() + b","
            chunk_bytes, quoted = _scan_quotes(text)
            text_stats = {
                "visible": len(text.translate(None, BLANKS)),
                "quotes": int(quoted[-1]),
            }
            nesting_stats = {
                "outside": _compute_nesting_stats(chunk_bytes, ~quoted),
                "inside": _compute_nesting_stats(chunk_bytes, quoted),
            }
            metadata = {
                "file": split_key[0],
                "size": sizes[first_row].as_py(),
                "start": start,
            }
            rows.append({**metadata, "text": text, **text_stats, **nesting_stats})
            start += len(text)
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(CHUNK_SCHEMA))


def _scan_quotes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's bytes with escape sequences masked, and the running quote parity at each byte (true if odd)."""
    chunk_bytes = np.frombuffer(re.sub(rb"\\[^,]", b"__", text), np.uint8)
    return chunk_bytes, np.logical_xor.accumulate(chunk_bytes == ord('"'))


def _find_unquoted_commas(
    chunk_bytes: np.ndarray, unquoted: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the positions and depths of commas outside strings, and the final depth, relative to the chunk start."""
    depths = np.cumsum(DEPTH_DELTAS[chunk_bytes] * unquoted, dtype=np.int32)
    commas = np.flatnonzero((chunk_bytes == ord(",")) & unquoted)
    return commas, depths[commas], int(depths[-1])


def _compute_nesting_stats(
    chunk_bytes: np.ndarray, unquoted: np.ndarray
) -> dict[str, int]:
    commas, depths, depth_change = _find_unquoted_commas(chunk_bytes, unquoted)
    depths = depths[commas < len(chunk_bytes) - 1]
    min_depth = int(depths.min()) if len(depths) else 0
    return {
        "change": depth_change,
        "comma_depth": min_depth,
        "commas": int((depths == min_depth).sum()),
    }


def _compute_chunk_start_states(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's parser start state, how many ``elements`` end in it, and whether its file is ``corrupt``."""
    file_window = Window.partitionBy("file")
    ordered_window = Window.partitionBy("file").orderBy("start")

    def sum_preceding(column: str) -> Column:
        return zero_if_null(
            F.sum(column).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        )

    with_state = (
        chunks.withColumn("bytes", F.octet_length("text"))
        .withColumn("in_string", sum_preceding("quotes") % 2 == 1)
        .withColumn(
            "shape",
            F.when(F.col("in_string"), F.col("inside")).otherwise(F.col("outside")),
        )
        .withColumn("depth", sum_preceding("shape.change"))
    )
    is_last = F.lead("start").over(ordered_window).isNull()
    is_empty = F.sum("visible").over(file_window) == len("[],")
    separator_count = F.when(
        F.col("depth") + F.col("shape.comma_depth") == 1, F.col("shape.commas")
    ).otherwise(0)
    ends_with_separator = F.expr("depth + shape.change = 1 AND int(in_string) = quotes")
    completes_element = F.when(is_last, ~is_empty).otherwise(ends_with_separator)
    # The text reader drops a trailing comma at the end of a file, so it can only be detected from the byte count.
    unread_bytes = F.col("size") - F.sum("bytes").over(file_window) + 1
    return with_state.select(
        "file",
        "start",
        "in_string",
        "depth",
        F.lag("start").over(ordered_window).isNull().alias("is_first"),
        is_last.alias("is_last"),
        is_empty.alias("is_empty"),
        (separator_count + completes_element.cast("long")).alias("elements"),
        (~unread_bytes.isin(0, BYTE_ORDER_MARK_BYTES)).alias("corrupt"),
    )


def _split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each chunk at the array's top-level commas. Its first and last segments may be partial elements.

    If a file lacks its opening or closing bracket, emit an invalid JSON segment so that validation fails.
    """
    for chunk in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        text, (state,) = (
            chunk["text"][0].as_buffer().to_pybytes(),
            chunk.drop_columns("text").to_pylist(),
        )
        chunk_bytes, quoted = _scan_quotes(text)
        commas, depths, _ = _find_unquoted_commas(
            chunk_bytes, quoted == state["in_string"]
        )
        separators = commas[depths + state["depth"] == 1].tolist()
        segments = [
            text[left + 1 : right]
            for left, right in zip([-1, *separators], [*separators, len(text)])
        ]
        if state["is_first"]:
            first_segment = segments[0].lstrip(BLANKS)
            segments[0] = (
                first_segment[1:] if first_segment.startswith(b"[") else NOT_JSON
            )
        if state["is_last"]:
            last_segment = segments[-1][:-1].rstrip(BLANKS)
            segments[-1] = (
                last_segment[:-1] if last_segment.endswith(b"]") else NOT_JSON
            )
        if state["is_empty"] and NOT_JSON not in segments:
            continue
        indices = np.arange(len(segments))
        yield pa.record_batch(
            {
                "file": pa.repeat(state["file"], len(segments)),
                "start": pa.repeat(state["start"], len(segments)),
                "place": state["earlier"] + 1 + indices,
                "text": pa.array(segments, pa.string()),
                "whole": (indices > 0) & (indices < len(separators)),
            }
        )
