"""Find record boundaries in CSV files that are too large for one task.

A line break ends a record only outside quotes, and a task that starts mid-file does not know its initial quote
state. Each task therefore profiles its byte range for both states. A cumulative quote count then selects the
correct state for each range, which determines every record's block and index. Encoding and quoting are validated
in the same pass, so a stray quote rejects the file instead of turning the rest of it into one huge record.
"""

import hashlib
from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    sequence,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fixledger.functions.expressions import first_matching_label
from fixledger.session import materialize
from fixledger.sources.files import repartition_reads
from fixledger.sources.storage import UNAVAILABLE_FILE_ERRORS, Storage

RANGE_BYTES = 4 << 20

# Extra bytes read on each side of a range: enough for a byte-order mark, a CRLF or the rest of a UTF-8 character.
_MARGIN_BYTES = 4
_QUOTE, _COMMA, _CR, _LF = b'",\r\n'
_QUOTE_STATE_STATS_TYPE = pa.struct(
    {"is_misquoted": pa.bool_(), "records": pa.int64(), "first_start": pa.int64()}
)
_RANGE_PROFILE_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "file_size": pa.int64(),
        "start": pa.int64(),
        "quotes": pa.int64(),
        "is_utf8": pa.bool_(),
        "digest": pa.list_(pa.int64()),
        "readings": pa.list_(_QUOTE_STATE_STATS_TYPE),
    }
)


class CsvBlocks(NamedTuple):
    """Profiling results and block boundaries for each ``file_path``.

    ``files`` has each file's ``fault``, ``all_records`` (including the header), a ``sha256`` of its range digests,
    and the ``end`` offset of its first block (0 if the file is invalid). ``later`` has one row per remaining block,
    with its byte range [``start``, ``end``) and its ``first_record`` index.
    """

    files: DataFrame
    later: DataFrame


def split_into_blocks(files_df: DataFrame, range_bytes: int) -> CsvBlocks:
    """Split each file (``file_path``, ``file_size``) into blocks of records that start in the same byte range."""
    start = explode(sequence(lit(0), col("file_size") - 1, lit(range_bytes))).alias(
        "start"
    )
    ranges_df = files_df.select("file_path", "file_size", start)
    ranges_df = ranges_df.withColumn(
        "end", least(col("start") + range_bytes, "file_size")
    )
    profiles_df = repartition_reads(ranges_df).mapInArrow(
        _profile_ranges, from_arrow_schema(_RANGE_PROFILE_SCHEMA)
    )

    file_window = Window.partitionBy("file_path").orderBy("start")
    starts_quoted = (F.sum("quotes").over(file_window) - col("quotes")) % 2
    profiles_df = profiles_df.withColumn(
        "reading", col("readings")[starts_quoted.cast("int")]
    ).select("*", "reading.*")
    following_window = file_window.orderBy(desc("start")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bounds = {
        "first_record": F.sum("records").over(file_window) - col("records"),
        "end": coalesce(F.min("first_start").over(following_window), "file_size"),
    }
    ranges_df = materialize(
        profiles_df.withColumns(bounds).drop("readings", "reading"), "csv-ranges"
    )

    error_conditions = {
        "unreadable": count("quotes") < count("*"),
        "broken_encoding": ~bool_and("is_utf8"),
        "broken_quoting": bool_or("is_misquoted") | (F.sum("quotes") % 2 == 1),
    }
    has_records = col("records") > 0
    is_first = col("first_record") == 0
    digest_sums = (
        F.sum(col("digest")[index].cast("decimal(19)")) for index in range(4)
    )
    stats_df = ranges_df.groupBy("file_path").agg(
        first_matching_label(error_conditions).alias("fault"),
        F.sum("records").alias("all_records"),
        sha2(concat_ws(",", *digest_sums), 256).alias("sha256"),
        F.max(when(has_records & is_first, col("end")).otherwise(0)).alias("end"),
    )
    return CsvBlocks(
        stats_df.withColumn("end", when(isnull("fault"), col("end")).otherwise(0)),
        ranges_df.where(has_records & ~is_first).selectExpr(
            "file_path", "first_start AS start", "end", "first_record"
        ),
    )


def profile_range(data: bytes, offset: int, start: int, end: int) -> dict:
    """Profile the byte range [``start``, ``end``). ``data`` holds the range and its margins, read from ``offset``.

    The two ``readings`` assume that the range starts outside and inside quotes, respectively.
    """
    digest = hashlib.sha256(
        start.to_bytes(8) + data[start - offset : end - offset]
    ).digest()
    if offset == 0 and data.startswith(BOM_UTF8):
        data = data.replace(BOM_UTF8, b"\n\n\n", 1)
    # Add sentinels so that the start of the file acts as a line start and the end as a field delimiter.
    data, offset = b"\n" + data + b"," * _MARGIN_BYTES, offset - 1
    low = start - offset
    high = end - offset
    values = np.frombuffer(data, np.uint8)

    def is_line_ending(positions: np.ndarray) -> np.ndarray:
        return (values[positions] == _LF) | (values[positions] == _CR) & (
            values[positions + 1] == _LF
        )

    quote_positions = low + np.flatnonzero(values[low:high] == _QUOTE)
    is_valid_opening = np.isin(values[quote_positions - 1], (_QUOTE, _COMMA, _LF))
    is_valid_closing = np.isin(
        values[quote_positions + 1], (_QUOTE, _COMMA)
    ) | is_line_ending(quote_positions + 1)
    line_starts = low + np.flatnonzero(values[low - 1 : high - 1] == _LF)
    line_starts = line_starts[~is_line_ending(line_starts)]
    quote_parities = np.searchsorted(quote_positions, line_starts) % 2

    def profile_quote_state(starts_quoted: int) -> dict:
        record_starts = line_starts[quote_parities == starts_quoted]
        return {
            "is_misquoted": not (
                is_valid_opening[starts_quoted::2].all()
                and is_valid_closing[1 - starts_quoted :: 2].all()
            ),
            "records": len(record_starts),
            "first_start": (
                int(record_starts[0]) + offset if len(record_starts) else None
            ),
        }

    aligned_bytes = data[
        _align_to_char_boundary(data, low) if start else low : _align_to_char_boundary(
            data, high
        )
    ]
    return {
        "quotes": len(quote_positions),
        "is_utf8": _is_utf8(aligned_bytes),
        "digest": np.frombuffer(digest, "<i8"),
        "readings": [profile_quote_state(0), profile_quote_state(1)],
    }


def _profile_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    storage = Storage()

    def read_and_profile(file_path: str, file_size: int, start: int, end: int) -> dict:
        offset = max(start - _MARGIN_BYTES, 0)
        try:
            return profile_range(
                storage.read(file_path, offset, min(end + _MARGIN_BYTES, file_size)),
                offset,
                start,
                end,
            )
        except UNAVAILABLE_FILE_ERRORS:
            return {}

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [row | read_and_profile(**row) for row in batch.to_pylist()],
            _RANGE_PROFILE_SCHEMA,
        )


def _align_to_char_boundary(data: bytes, place: int) -> int:
    """Return the first UTF-8 character boundary at or after the offset ``place``."""
    return next(
        (index for index in range(place, place + 3) if data[index] & 0xC0 != 0x80),
        place + 3,
    )


def _is_utf8(data: bytes) -> bool:
    try:
        data.decode()
    except UnicodeDecodeError:
        return False
    return True
