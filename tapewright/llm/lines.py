"""Incremental line-level deduplication for a corpus ingested in batches.

Hashes of previously seen lines are stored in sorted runs, as in an LSM tree. Each batch is
sort-merge anti-joined against them and adds a new run. Whenever `fan_in` runs share a level, they
are compacted into one run at the next level, so both the run count and write amplification grow
logarithmically with the number of batches.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    length,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tapewright.functions.payloads import evaluate_once
from tapewright.llm.tables import text_or_empty
from tapewright.scratch import create_run_folder
from tapewright.sources.files import FileSystem

MIN_KEY_CHARS = 10

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASH_COLUMNS = ["hash_high", "hash_low"]
_RUN_FOLDER = re.compile(r"level(\d+)_batches(\d+)-(\d+)_buckets(\d+)_\w+/_SUCCESS$")


class Run(NamedTuple):
    """A bucketed, sorted run of the hashes added by batches `first` through `last`."""

    level: int
    first: int
    last: int
    buckets: int

    def name(self) -> str:
        return (
            f"level{self.level}_batches{self.first}-{self.last}_buckets{self.buckets}"
        )


class LineHashStore:
    """Persistent store of line hash runs in a shared `folder`, reusable across sessions.

    Runs are bucketed Parquet, so joins shuffle only the new batch, never the history. The bucket
    count is fixed by `spark.sql.shuffle.partitions` when the first run is written. Each write
    attempt uses a new subfolder, so existing data is never overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fan_in: int = 4,
        min_chars: int = MIN_KEY_CHARS,
    ):
        if fan_in < 2:
            raise ValueError("Compaction needs a fan-in of at least 2.")
        self._spark, self._folder = spark, folder
        self._fan_in, self._min_chars = fan_in, min_chars

    def add_batch(self, documents: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate as in `drop_repeated_lines`, also dropping lines seen in earlier batches.

        Batch ids must be consecutive from 0. Replaying a batch, e.g. after a crash, is idempotent:
        it returns the same result and leaves the store unchanged.
        """
        return _rebuild_documents(
            documents, self._claim(documents, batch_id), self._min_chars
        )

    def live_runs(self, before: float = float("inf")) -> list[Run]:
        """Return the minimal set of runs covering batch ids below `before`, oldest first.

        Other runs are only read to replay old batches, and may be deleted by the folder's owner.
        """
        live: list[Run] = []
        for run in sorted(
            self._finished_runs(), key=lambda run: (run.first, -run.level)
        ):
            if run.last < before and (not live or run.first > live[-1].last):
                live.append(run)
        return live

    def _claim(self, documents: DataFrame, batch_id: int) -> DataFrame:
        """Persist and return new hashes with their document (`owner`) and positions (`places`)."""
        prior_runs = self.live_runs(before=batch_id)
        if batch_id != (prior_runs[-1].last + 1 if prior_runs else 0):
            raise ValueError(
                f"The batches before batch {batch_id} have not all been added."
            )
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        batch_run = Run(
            0,
            batch_id,
            batch_id,
            prior_runs[0].buckets if prior_runs else num_partitions,
        )
        unseen_df = _find_first_occurrences(documents, self._min_chars)
        for run in prior_runs:
            unseen_df = unseen_df.join(
                self._read(run, unseen_df.select(_HASH_COLUMNS)).hint("merge"),
                _HASH_COLUMNS,
                "left_anti",
            )
        self._write(batch_run, unseen_df)
        self._compact([*prior_runs, batch_run], unseen_df.select(_HASH_COLUMNS))
        return self._read(batch_run, unseen_df)

    def _compact(self, runs: Sequence[Run], schema_df: DataFrame) -> None:
        latest_runs = runs[-self._fan_in :]
        if (
            len(latest_runs) == self._fan_in
            and len({run.level for run in latest_runs}) == 1
        ):
            merged_run = latest_runs[0]._replace(
                level=latest_runs[0].level + 1, last=latest_runs[-1].last
            )
            self._write(
                merged_run,
                reduce(
                    DataFrame.union, (self._read(run, schema_df) for run in latest_runs)
                ),
            )
            self._compact([*runs[: -self._fan_in], merged_run], schema_df)

    def _finished_runs(self) -> dict[Run, str]:
        """Map each committed run to the folder of its successful write attempt."""
        markers = FileSystem(self._spark, self._folder).find(
            self._folder, "level*/_SUCCESS"
        )
        return {
            Run(
                *map(int, match.groups())
            ): f"{self._folder}/{match[0].removesuffix('/_SUCCESS')}"
            for match in map(_RUN_FOLDER.search, markers)
        }

    def _write(self, run: Run, hashes_df: DataFrame) -> None:
        if run in self._finished_runs():
            return
        writer = hashes_df.repartition(run.buckets, *_HASH_COLUMNS).write.format(
            "parquet"
        )
        with self._table_name() as table:
            writer.bucketBy(run.buckets, *_HASH_COLUMNS).sortBy(
                *_HASH_COLUMNS
            ).saveAsTable(table, path=f"{self._folder}/{run.name()}_{uuid.uuid4().hex}")

    def _read(self, run: Run, schema_df: DataFrame) -> DataFrame:
        location = self._finished_runs()[run].replace("\\", "\\\\").replace("'", "\\'")
        bucket_key = ", ".join(_HASH_COLUMNS)
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({schema_df.schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {run.buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, keeping its data files.

        A table is needed because Spark reads bucketing metadata only from the catalog.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def drop_repeated_lines(
    documents: DataFrame,
    num_batches: int = 3,
    fan_in: int = 2,
    min_chars: int = MIN_KEY_CHARS,
) -> DataFrame:
    """Keep each line only in the first document containing it, processing `num_batches` id ranges.

    Lines are split on `\\n` and compared by a 128-bit hash of a normalised key: the line trimmed of
    ASCII whitespace, with A-Z lowercased. Lines with keys shorter than `min_chars` are always kept,
    as are duplicates within the first document containing a key.

    Returns every row with all its columns, the deduplicated `text`, the original line count
    `n_lines` and the removed line count `n_dropped`; both counts overwrite existing columns of the
    same name. Null text is treated as one empty line. Rows with the same id and text count as one
    document and get the same result. Different texts with the same id are ordered by hash, and
    null ids sort last. Empty input produces no rows.
    """
    spark = documents.sparkSession
    doc_id = col("doc_id")
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = documents.select(percentile_approx(doc_id, fractions)).first()[0] or []
    boundaries = sorted(set(quantiles[:-1]))
    batch_filters = [lit(True)]
    if boundaries:
        inner_filters = [
            (doc_id > low) & (doc_id <= high)
            for low, high in zip(boundaries, boundaries[1:])
        ]
        batch_filters = [
            doc_id <= boundaries[0],
            *inner_filters,
            doc_id.isNull() | (doc_id > boundaries[-1]),
        ]
    store = LineHashStore(
        spark, create_run_folder(spark, "seen_lines"), fan_in, min_chars
    )
    deduped_dfs = [
        store.add_batch(documents.where(predicate), batch_id)
        for batch_id, predicate in enumerate(batch_filters)
    ]
    return reduce(DataFrame.union, deduped_dfs)


def _document_key() -> Column:
    """Return the composite key used to identify and sort documents."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("owner")


def _find_first_occurrences(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return each line hash with its first document (`owner`) and positions there (`places`).

    Map-side partial aggregation avoids skew from hot keys.
    """
    lines_df = documents.select(
        _document_key(), posexplode(split(text_or_empty(), "\n"))
    )
    trimmed = btrim("col", lit(_WHITE_SPACE))
    keys_df = lines_df.where(length(trimmed) >= min_chars).select(
        "owner", "pos", translate(trimmed, _CAPITALS, _CAPITALS.lower()).alias("key")
    )
    hash_exprs = (xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS)
    return (
        keys_df.groupBy(*hash_exprs, "owner")
        .agg(collect_set("pos").alias("places"))
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min(struct("owner", "places")).alias("first"))
        .select(*_HASH_COLUMNS, "first.*")
    )


def _rebuild_documents(
    documents: DataFrame, first_occurrences_df: DataFrame, min_chars: int
) -> DataFrame:
    """Rebuild each document from its first-occurrence lines and short lines.

    Joining on retained lines rather than dropped ones means a hot key is joined only once.
    """
    positions_df = first_occurrences_df.groupBy("owner").agg(
        flatten(collect_list("places")).alias("places")
    )
    joined_df = documents.select(_document_key(), struct("*").alias("row")).join(
        positions_df, "owner", "left"
    )
    joined_df = joined_df.withColumn("lines", split(text_or_empty("row.text"), "\n"))
    short_positions = transform(
        "lines",
        lambda line, pos: when(length(btrim(line, lit(_WHITE_SPACE))) < min_chars, pos),
    )
    retained_positions = sort_array(
        concat(array_compact(short_positions), coalesce("places", array()))
    )
    output_fields = {
        "text": array_join(transform("kept", lambda pos: col("lines")[pos]), "\n"),
        "n_lines": size("lines").cast("long"),
        "n_dropped": (size("lines") - size("kept")).cast("long"),
    }
    updated_row = reduce(
        lambda row, name: row.withField(name, output_fields[name]),
        output_fields,
        col("row"),
    )
    return (
        joined_df.withColumn("kept", retained_positions)
        .select(evaluate_once(updated_row).alias("new"))
        .select("new.*")
    )
