"""Batch and streaming readers for trade CSV files."""

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    from_csv,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tapewright.operators.joins import broadcast_if_small
from tapewright.operators.running import with_running_aggregate
from tapewright.scratch import materialise

# Columns required in a trade file's header.
HEADER_COLUMNS = ("TradeID", "PortfolioId", "businessDate", "PnL")

_QUOTED_FIELD = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"'


class MissingColumnError(ValueError):
    """Raised when a trade file is missing a required column."""


def read_trade_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the four trade columns from all files in `folder`, as strings matching `trade_rows`.

    Files may have a byte-order mark and extra columns, but must all share the same header. Records
    end at an LF or CRLF outside quotes, and blank lines are skipped.

    Files of any size are read in splits. A first pass counts quotes to determine whether each split
    starts inside a quoted field; only splits containing multiline records are then shuffled.
    """
    lines = spark.read.text(folder, lineSep="\n").select(
        "value",
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
    )
    first_line = lines.where("split = 0").first()
    header = first_line.value.removesuffix("\r") if first_line else ""
    columns = next(csv.reader([header]))
    if missing := [column for column in HEADER_COLUMNS if column not in columns]:
        raise MissingColumnError(
            f"Trade files in {folder} lack the headings {missing}."
        )

    splits = _describe_splits(lines, header)
    has_header_mismatch, has_unclosed_quote, has_multiline_records = splits.selectExpr(
        "any(split = 0 AND NOT has_header)", "any(unclosed)", "any(continued)"
    ).first()
    if has_header_mismatch:
        raise MissingColumnError(
            f"Not all trade files in {folder} have the header {header}."
        )
    if has_unclosed_quote:
        raise ValueError(f"A trade file in {folder} ends inside a quoted field.")

    split_metadata = broadcast_if_small(
        splits.select("file", "split", "first_serial", "continued")
    )
    body = lines.join(split_metadata, ["file", "split"]).where(
        "split > 0 OR serial > first_serial"
    )
    records = body.where("NOT continued").select("value")
    if has_multiline_records:
        records = records.union(
            _merge_multiline_records(materialise(body.where("continued")))
        )

    schema = ", ".join(f"field{index} string" for index in range(len(columns)))
    parsed = from_csv(_strip_trailing_cr(col("value")), schema, {"escape": '"'})
    fields = (
        col(f"field{columns.index(name)}").alias(name.lower())
        for name in HEADER_COLUMNS
    )
    non_blank_records = records.where(~col("value").isin("", "\r"))
    return non_blank_records.select(inline(array(parsed))).select(*fields)


def stream_trade_files(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    line_ending: str = "\r\n",
) -> DataFrame:
    """Stream trade files from `folder`, reading each file once and in a single task.

    Headers must match `HEADER_COLUMNS` exactly. As in `read_trade_files`, blank lines are skipped.
    """
    columns = (",".join(HEADER_COLUMNS) + line_ending.removesuffix("\n")).split(",")
    reader = spark.readStream.schema(", ".join(f"`{name}` string" for name in columns))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # With an auto-detected line ending, the parser would rewrite line breaks inside quoted fields.
    df = reader.csv(
        folder,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        lineSep="\n",
    ).toDF(*(column.lower() for column in HEADER_COLUMNS))
    is_blank = col("tradeid").eqNullSafe("\r") & coalesce(*df.columns[1:]).isNull()
    return df.where(~is_blank).withColumn("pnl", _strip_trailing_cr(col("pnl")))


def _describe_splits(lines: DataFrame, header: str) -> DataFrame:
    """Return a row per split, flagging headers, multiline records and unclosed quotes."""
    file_window = Window.partitionBy("file")
    prior_parity_sum = F.sum("flips").over(file_window.orderBy("split")) - col("flips")
    header_line_id = F.min(
        when(col("value").isin(header, f"{header}\r"), col("serial"))
    )
    return materialise(
        lines.groupBy("file", "split")
        .agg(
            F.sum(_quote_parity()).alias("flips"),
            F.min("serial").alias("first_serial"),
            header_line_id.eqNullSafe(F.min("serial")).alias("has_header"),
        )
        .withColumn("continued", (col("flips") > 0) | (prior_parity_sum % 2 == 1))
        .withColumn("unclosed", F.sum("flips").over(file_window) % 2 == 1)
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records, even across splits. A line starting outside quotes begins one."""
    split = col("split")
    position = struct("split", "serial")
    parity_df = with_running_aggregate(
        lines, ["file"], ["serial"], split, F.sum, {"flips": _quote_parity()}, False
    )
    start_pos = when(coalesce("flips", lit(0)) % 2 == 0, position)
    sorted_lines = sort_array(collect_list(struct(position, "value")))["value"]
    records = (
        with_running_aggregate(
            parity_df, ["file"], ["serial"], split, F.max, {"record": start_pos}
        )
        .groupBy("file", "record")
        .agg(array_join(sorted_lines, "\n").alias("value"))
    )
    is_malformed = regexp_replace("value", _QUOTED_FIELD, "").contains("\n")
    quote_error = raise_error("A trade file has a quote inside an unquoted field.")
    return records.select(when(is_malformed, quote_error).otherwise(col("value")))


def _quote_parity() -> Column:
    """Return 1 for a line with an odd number of quotes, otherwise 0."""
    return (octet_length("value") - octet_length(replace("value", lit('"')))) % 2


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
