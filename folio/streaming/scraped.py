"""The raw scraped-cards table kept current while fetched pages stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.latest import latest_by_key
from folio.plans.scraping import SET_PAGE_SUFFIX, scraped_rows
from folio.session import path_exists, write_marker
from folio.streaming.common import file_stream, read_value, run_available

URL_VERSION_DDL = "url string, fetched_at timestamp, page_id bigint"
ROWS_DDL = ("url string, table_no int, row_no int, CARDNAME string, DATE string, INFO string, "
            "NUM string, SET string, ARTIST string, SOURCE string, set_name string, "
            "set_category string, release_date string, fetched_at timestamp, page_id bigint")
OUTPUT_COLUMNS = ["url", "table_no", "row_no", "CARDNAME", "DATE", "INFO", "NUM", "SET",
                  "ARTIST", "SOURCE", "set_name", "set_category", "release_date"]


def _version(target: str, kind: str, batch_id: int) -> str:
    return f"{target}/{kind}/v={batch_id:010d}"


def stream_scraped_rows(spark: SparkSession, source_folder: str, schema: str, target: str,
                        pattern: str | None = None, suffix: str = SET_PAGE_SUFFIX,
                        files_per_batch: int | None = None) -> DataFrame:
    """Upsert scraped rows by url: each url keeps the rows of its newest fetch.

    A fetch wins when its ``(fetched_at, page_id)`` is greater than the
    stored one; an older fetch arriving later changes nothing.  Only the
    batch's winning pages are parsed.
    """
    stream = file_stream(spark, source_folder, schema, pattern, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = batch.where((F.col("http_status") == 200) & F.col("url").endswith(suffix)) \
            .select("page_id", "url", "fetched_at", "html")
        newest = latest_by_key(pages.withColumn("__v", F.struct("fetched_at", "page_id")),
                               "url", "__v", ["url", "fetched_at", "page_id", "html"])
        fresh_rows = scraped_rows(newest).join(
            newest.select("url", "fetched_at", "page_id"), "url")
        urls = newest.select("url", "fetched_at", "page_id")
        rows = fresh_rows
        prev_urls = _version(target, "urls", batch_id - 1)
        if batch_id > 0 and path_exists(spark, f"{prev_urls}/_SUCCESS"):
            urls = spark.read.schema(URL_VERSION_DDL).parquet(prev_urls).unionByName(urls)
            rows = spark.read.schema(ROWS_DDL).parquet(
                _version(target, "rows", batch_id - 1)).unionByName(rows)
        urls = latest_by_key(urls.withColumn("__v", F.struct("fetched_at", "page_id")),
                             "url", "__v", ["url", "fetched_at", "page_id"])
        urls.write.mode("overwrite").parquet(_version(target, "urls", batch_id))
        kept = rows.join(spark.read.parquet(_version(target, "urls", batch_id)),
                         ["url", "fetched_at", "page_id"], "left_semi")
        kept.select(*[c.split()[0] for c in ROWS_DDL.split(", ")]).write.mode(
            "overwrite").parquet(_version(target, "rows", batch_id))
        write_marker(spark, f"{target}/_current", str(batch_id))

    run_available(stream, handle, f"{target}/checkpoint")
    current = read_value(spark, f"{target}/_current")
    if current is None:
        return spark.createDataFrame([], ROWS_DDL).select(*OUTPUT_COLUMNS)
    return spark.read.schema(ROWS_DDL).parquet(
        _version(target, "rows", int(current))).select(*OUTPUT_COLUMNS)
