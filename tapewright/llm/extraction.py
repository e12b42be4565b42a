"""Extract the main text of web pages from the article slots of each site's inferred template."""

from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from tapewright.llm.articles import SiteProfile
from tapewright.llm.html_blocks import parse_page
from tapewright.llm.tables import text_or_empty
from tapewright.llm.templates import infer_template
from tapewright.operators.joins import broadcast_if_small
from tapewright.scratch import materialise_as_parquet

COHORT_PAGES = 128
COHORT_BYTES = 8 << 20

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:/)?/*(?:[^/?#@]*@)?([^/?#:]*)"
_TEXTS_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())]
)


def extract_main_text(
    pages: DataFrame, cohort_pages: int = COHORT_PAGES, cohort_bytes: int = COHORT_BYTES
) -> DataFrame:
    """Extract the article text from each page's full `html`.

    Each host's pages are hash-partitioned into cohorts of roughly at most `cohort_pages` pages and
    `cohort_bytes` bytes. Each cohort infers its own template, so a large host is spread over many
    tasks. If a host has too few pages to tell boilerplate from content, only structure is used.

    Returns `page_id`, `url`, `text` (one line per block) and `n_chars` for every input row,
    including duplicates. Null or empty HTML produces empty text, and pages without a parseable host
    are treated as one host. Other columns are ignored, and empty input returns no rows.
    """
    normalised_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        text_or_empty("html").alias("html"),
        regexp_extract(lower(text_or_empty("url")), _HOST, 1).alias("host"),
    )

    cohorts_needed = greatest(
        count("*") / cohort_pages, F.sum(octet_length("html")) / cohort_bytes
    )
    large_hosts = (
        normalised_pages.groupBy("host")
        .agg(ceil(cohorts_needed).alias("cohorts"))
        .where("cohorts > 1")
    )
    row_hash = xxhash64("page_id", "url", "html")
    cohort_key = xxhash64("host", pmod(row_hash, coalesce("cohorts", lit(1))))

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_slices = (
            batch.slice(offset, 16)
            for batch in batches
            for offset in range(0, len(batch), 16)
        )
        rows = (row for batch_slice in batch_slices for row in batch_slice.to_pylist())
        for _, cohort_rows in groupby(rows, key=lambda row: row["cohort"]):
            # This only splits cohorts skewed by identical rows, which hashing cannot separate.
            for chunk in batched(cohort_rows, 2 * cohort_pages):
                for row, text in zip(
                    chunk, extract_cohort_texts([row["html"] for row in chunk])
                ):
                    row["text"] = text
                yield pa.RecordBatch.from_pylist(chunk, _TEXTS_SCHEMA)

    return (
        normalised_pages.join(
            broadcast_if_small(materialise_as_parquet(large_hosts, "large_hosts")),
            "host",
            "left",
        )
        .select(
            "page_id", "url", "html", cohort_key.alias("cohort"), row_hash.alias("draw")
        )
        .repartition("cohort")
        .sortWithinPartitions("cohort", "draw")
        .mapInArrow(extract_partition, "page_id long, url string, text string")
        .withColumn("n_chars", length("text").cast("long"))
    )


def extract_cohort_texts(sources: Sequence[str | None]) -> list[str]:
    """Return the article text of each page in a cohort.

    Pages are deduplicated first, since identical copies are not evidence of a template.
    """
    unique_sources = list(dict.fromkeys(sources))
    pages = [parse_page(source) for source in unique_sources]
    site = SiteProfile(pages, infer_template(pages))
    text_by_source = {
        source: "\n".join(site.article(page))
        for source, page in zip(unique_sources, pages)
    }
    return [text_by_source[source] for source in sources]
