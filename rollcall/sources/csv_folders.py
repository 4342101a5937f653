"""Read folders of CSV files of any size.

A small file is loaded as a single row and parsed whole. A large file is split into chunks of lines
that are parsed in parallel. Because a quoted value can span any chunk boundary, each chunk records
its ending quote state for both possible starting states (inside or outside quotes). This metadata
alone determines the actual starting state of every chunk. The chunks are materialized once and
the small metadata is joined back to them, which avoids shuffling their content.
"""

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rollcall.functions import csv
from rollcall.operators.relational import join_lookup, union_all, without_match
from rollcall.schemas import SHEETS, InputError, Sheet
from rollcall.sources.deliveries import (
    FILE_COLUMNS,
    project_sheet_columns,
    parse_deliveries,
    parse_records,
    strip_preamble,
)
from rollcall.sources.scratch import materialize
from rollcall.sources.storage import Location, list_input_files

LARGE_FILE_BYTES = 32 << 20
CHUNK_LINES = 10_000

_CSV_LISTING_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.[cC][sS][vV]"}
# A copied file keeps its original modification time and must not be skipped as too old.
_MAX_FILE_AGE = "36500d"
_CHUNK_KEY_COLUMNS = ("file_path", "block", "chunk")
_ENCODING_COLUMNS = ("is_utf8", "is_opening")
_QUOTE_STATE_COLUMNS = ("starts_inside", "ends_inside")


def parse_folder(
    spark: SparkSession,
    location: str,
    sheets: Sequence[Sheet] = SHEETS,
    *,
    only: Sequence[str] | None = None,
    large_file_bytes: int = LARGE_FILE_BYTES,
    chunk_lines: int = CHUNK_LINES,
) -> DataFrame:
    """Parse the CSV files at or below a location into the ``parse_deliveries`` output schema.

    With a single sheet, all files are treated as its kind; with several, a file's kind is the name
    of its parent folder. ``only`` restricts which non-empty files are read.
    """
    sheet = sheets[0] if len(sheets) == 1 else None
    all_files = spark.read.load(location, "binaryFile", **_CSV_LISTING_OPTIONS)
    is_selected = (
        F.lit(True) if only is None else F.col("_metadata.file_path").isin(only)
    )
    is_large = F.col("_metadata.file_size") > large_file_bytes
    files = all_files.filter(is_selected)
    small_deliveries = [
        _to_deliveries(files.filter(~is_large), sheet),
        *_find_empty_files(all_files, sheet),
    ]
    if files.filter(is_large).isEmpty():
        return parse_deliveries(union_all(small_deliveries), sheets)

    lines = spark.read.text(location, lineSep="\n", **_CSV_LISTING_OPTIONS).filter(
        is_selected & is_large
    )
    chunks = materialize(_chunks(lines, sheet, chunk_lines))
    chunk_metadata = materialize(_detect_encodings(chunks))
    chunk_metadata = materialize(
        _compute_quote_states(_decode_chunks(chunks, chunk_metadata))
    )
    chunk_metadata = materialize(
        _compute_record_offsets(_decode_chunks(chunks, chunk_metadata))
    )
    header_chunks = _decode_chunks(chunks, chunk_metadata.filter("first_number = 0"))
    headers = materialize(_assemble_records(header_chunks).filter("record_number = 0"))
    parsed_large = parse_records(
        _assemble_records(_decode_chunks(chunks, chunk_metadata)), sheets, headers
    )
    large_placeholders = _to_deliveries(files.filter(is_large), sheet).withColumn(
        "file_bytes", F.lit(b"")
    )
    blank_deliveries = without_match(large_placeholders, headers, "file_path")
    return parsed_large.unionByName(
        parse_deliveries(union_all([*small_deliveries, blank_deliveries]), sheets)
    )


def read_sheet(spark: SparkSession, location: str, sheet: Sheet) -> DataFrame:
    """Read one raw sheet from CSV files, raising ``InputError`` on any invalid file or record.

    Column names are also accepted as headers, so a report can be edited and read back in.
    """
    aliased_sheet = sheet.with_aliases(dict(zip(sheet.columns, sheet.headers)))
    parsed = parse_folder(spark, location, [aliased_sheet])
    error_columns = ("file_path", "record_number", "reason", "missing_headers")
    records = materialize(project_sheet_columns(parsed, sheet, *error_columns))
    first_error = records.filter("reason IS NOT NULL").select(*error_columns).first()
    if first_error:
        detail = first_error.missing_headers or f"record {first_error.record_number}"
        raise InputError(f"{first_error.file_path}: {first_error.reason}: {detail}")
    return records.filter("record_number > 0").select(sheet.columns)


def contains_csv(spark: SparkSession, location: str) -> bool:
    """Return whether a location is a CSV file or a folder that contains one."""
    if location.endswith(".parquet"):
        return False
    return any(
        name.lower().endswith(".csv") for name in Location(spark, location).names()
    )


def stream_new_files(spark: SparkSession, location: str, batch_files: int) -> DataFrame:
    """Stream the ``uri`` of each new CSV file, in the format that ``parse_folder`` accepts.

    File content is not read. A zero-byte file still triggers a micro-batch but produces no row.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.options(
        maxFilesPerTrigger=batch_files, maxFileAge=_MAX_FILE_AGE
    )
    files = reader.load(location, "binaryFile", schema, **_CSV_LISTING_OPTIONS)
    return files.selectExpr("_metadata.file_path AS uri")


def _to_deliveries(files: DataFrame, sheet: Sheet | None) -> DataFrame:
    return files.select(
        *_file_metadata_columns(sheet), F.col("content").alias("file_bytes")
    )


def _find_empty_files(files: DataFrame, sheet: Sheet | None) -> list[DataFrame]:
    """Return any zero-byte files as deliveries. Spark lists them, but a scan yields no rows."""
    spark = files.sparkSession
    listed = list_input_files(files).select(
        F.regexp_replace("uri", r"^(\w+:)///", "$1/").alias("uri")
    )
    unscanned = listed.join(
        files.selectExpr("_metadata.file_path AS uri"), "uri", "left_anti"
    )
    uris = [row.uri for row in unscanned.collect()]
    empty_files = [
        ((uri, Location(spark, unquote(uri)).modified()), b"") for uri in uris
    ]
    schema = "_metadata struct<file_path string, file_modification_time timestamp>, content binary"
    return (
        [_to_deliveries(spark.createDataFrame(empty_files, schema), sheet)]
        if empty_files
        else []
    )


def _file_metadata_columns(sheet: Sheet | None) -> list[Column]:
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    kind = F.lit(sheet.kind) if sheet else F.element_at(F.split(path, "/"), -2)
    return [
        F.xxhash64(path).alias("file_id"),
        path.alias("file_path"),
        kind.alias("file_kind"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("delivered_at"),
    ]


def _chunks(lines: DataFrame, sheet: Sheet | None, chunk_lines: int) -> DataFrame:
    """Concatenate consecutive lines into binary chunks within the task that reads them."""

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            file_ids, blocks, line_ids = (
                batch[name].to_numpy() for name in ("file_id", "block", "chunk")
            )
            is_boundary = np.diff([file_ids, blocks, line_ids // chunk_lines]).any(
                axis=0
            )
            offsets = np.flatnonzero(np.r_[True, is_boundary, True])
            line_groups = pa.ListArray.from_arrays(offsets, batch["content"])
            content = pc.binary_join(line_groups, pa.scalar(b"", batch["content"].type))
            yield batch.drop_columns("content").take(offsets[:-1]).append_column(
                "content", content
            )

    numbered_lines = lines.select(
        *_file_metadata_columns(sheet),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("chunk"),
        F.concat("value", F.lit("\n")).cast("binary").alias("content"),
    )
    return numbered_lines.mapInArrow(concat_lines, numbered_lines.schema)


def _detect_encodings(chunks: DataFrame) -> DataFrame:
    """Flag, for each chunk, whether its whole file is UTF-8 and whether no text precedes it."""
    content = F.col("content")
    chunk_metadata = chunks.select(
        *_CHUNK_KEY_COLUMNS,
        csv.is_utf8(content).alias("is_valid"),
        content.cast("string").rlike(r"[^\r\n]").alias("is_filled"),
    )
    return chunk_metadata.select(
        *_CHUNK_KEY_COLUMNS,
        F.bool_and("is_valid").over(Window.partitionBy("file_path")).alias("is_utf8"),
        (F.count_if("is_filled").over(_cumulative_chunk_window(last=-1)) == 0).alias(
            "is_opening"
        ),
    )


def _decode_chunks(chunks: DataFrame, chunk_metadata: DataFrame) -> DataFrame:
    """Join chunks to their metadata and decode them into ``text``, stripping any preamble."""
    text = csv.decoded(F.col("content"), F.col("is_utf8"))
    body = F.when(F.col("is_opening"), strip_preamble(text)).otherwise(text)
    return (
        join_lookup(chunks, chunk_metadata, *_CHUNK_KEY_COLUMNS, how="inner")
        .withColumn("text", body)
        .drop("content")
    )


def _compute_quote_states(chunks: DataFrame) -> DataFrame:
    """Compute ``starts_inside`` and ``ends_inside``: whether a quoted value spans each boundary.

    A chunk either preserves the quote state, flips it, or resets it to a fixed value regardless of
    its starting state. The current state is therefore that of the last resetting chunk, flipped
    once per flipping chunk since. A quote that no later chunk closes is a literal character.
    """
    chunk_metadata = chunks.select(
        *_CHUNK_KEY_COLUMNS,
        *_ENCODING_COLUMNS,
        csv.has_unclosed_quote(F.col("text")).alias("from_outside"),
        csv.has_unclosed_quote(F.concat(F.lit('"'), "text")).alias("from_inside"),
        csv.has_closing_quote(F.col("text")).alias("closes"),
    )
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    flipped = F.col("flipped")
    base_state = F.last(
        F.when(from_outside == from_inside, from_outside != flipped), True
    ).over(_cumulative_chunk_window())
    is_closed_later = (
        F.count_if("closes").over(_cumulative_chunk_window(last=-1, descending=True))
        > 0
    )
    states = (
        chunk_metadata.withColumn(
            "flipped",
            F.count_if(from_outside & ~from_inside).over(_cumulative_chunk_window()) % 2
            == 1,
        )
        .withColumn("is_open", F.coalesce(base_state, F.lit(False)) != flipped)
        .withColumn("ends_inside", F.col("is_open") & is_closed_later)
        .withColumn(
            "starts_inside", F.lag("ends_inside", 1, False).over(_chunk_window())
        )
    )
    return states.select(*_CHUNK_KEY_COLUMNS, *_ENCODING_COLUMNS, *_QUOTE_STATE_COLUMNS)


def _compute_record_offsets(chunks: DataFrame) -> DataFrame:
    """Compute ``first_number``: the number of the first record each chunk starts or continues."""
    continued_count = F.col("starts_inside").cast("int")
    started_count = (F.size(_split_record_fragments()) - continued_count).alias("begun")
    preceding_count = F.coalesce(
        F.sum("begun").over(_cumulative_chunk_window(last=-1)), F.lit(0)
    )
    chunk_metadata = chunks.select(
        *_CHUNK_KEY_COLUMNS, *_ENCODING_COLUMNS, *_QUOTE_STATE_COLUMNS, started_count
    )
    return chunk_metadata.withColumn(
        "first_number", preceding_count - continued_count
    ).drop("begun")


def _split_record_fragments() -> Column:
    """Split a chunk into full or partial records, balancing quotes at its boundaries to parse."""
    opening_quote, closing_quote = (
        F.when(F.col(column), '"') for column in _QUOTE_STATE_COLUMNS
    )
    return csv.records(F.concat_ws("", opening_quote, "text", closing_quote))


def _assemble_records(chunks: DataFrame) -> DataFrame:
    """Assemble records from chunks, shuffling only the records that span a chunk boundary."""
    starts_inside = F.col("starts_inside")
    ends_inside = F.col("ends_inside")
    fragment = F.col("piece")
    fragment_index = F.col("number")
    prefix_length = (starts_inside & (fragment_index == 0)).cast("int")
    suffix_length = (ends_inside & (fragment_index == F.col("last"))).cast("int")
    record_columns = {
        "record_number": F.col("first_number") + fragment_index,
        "record": fragment.substr(
            prefix_length + 1, F.length(fragment) - prefix_length - suffix_length
        ),
        "is_cut": prefix_length + suffix_length > 0,
    }

    def explode_fragments(df: DataFrame) -> DataFrame:
        # A non-outer explode would add an empty-array check, which splits the text a second time.
        return (
            df.withColumn("pieces", _split_record_fragments())
            .withColumn("last", F.size("pieces") - 1)
            .select("*", F.posexplode_outer("pieces").alias("number", "piece"))
            .filter(F.isnotnull(fragment_index))
            .withColumns(record_columns)
        )

    key_columns = [*FILE_COLUMNS, "is_utf8", "record_number"]
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("block", "chunk", "record"))
    )["record"]
    partial_records = explode_fragments(
        chunks.filter(starts_inside | ends_inside)
    ).filter("is_cut")
    merged_records = partial_records.groupBy(key_columns).agg(
        F.array_join(sorted_fragments, "")
    )
    return (
        explode_fragments(chunks)
        .filter("NOT is_cut")
        .select(*key_columns, "record")
        .union(merged_records)
    )


def _chunk_window(descending: bool = False) -> WindowSpec:
    direction = F.desc if descending else F.asc
    return Window.partitionBy("file_path").orderBy(
        direction("block"), direction("chunk")
    )


def _cumulative_chunk_window(last: int = 0, descending: bool = False) -> WindowSpec:
    return _chunk_window(descending).rowsBetween(Window.unboundedPreceding, last)
