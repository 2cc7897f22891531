"""Captured broker pages to corporate-action notices, envelopes and page profiles.

Each capture is parsed once, in Python on the executors (``mapInArrow``),
into a nested row: its headings and list items with positions, plus page
facts.  Everything after that is JVM-side: items are exploded and the notice
fields are regular expressions in generated code.  Per-page results (counts,
notice arrays for envelopes) regroup the small notice rows by page id, and the
capture kept per run and URL is a partial ``min`` aggregate; the HTML is
dropped right after parsing, so no shuffle ever moves it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.html_lists import extract_page
from tidemark.functions.text import (action_type, collapse_whitespace, has_date, heading_date,
                                     heading_date_found, issuer_company, issuer_ticker, ratio)
from tidemark.schemas import NOTICE_FIELDS, NOTICE_STRUCT
from tidemark.session import run_folder
from tidemark.sources.tables import read_table
from tidemark.sources.versioned import version_path, write_next

# A list item must be longer than this (after stripping) to be read as a notice.
MIN_ITEM_CHARS = 30
# An accepted notice names a company of at least this many characters.
MIN_COMPANY_CHARS = 2
# Sibling nodes searched for a nested list when a heading has no sibling list.
LIST_LOOKAHEAD = 10
# The main listing page of the broker site.
MAIN_LISTING_URL = "https://broker.example/en/corporate-actions"

_ITEM = T.StructType([
    T.StructField("heading_pos", T.IntegerType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("heading", T.StringType()),
    T.StructField("item_text", T.StringType()),
])
_PARSED_FIELDS = [
    T.StructField("html_empty", T.BooleanType()),
    T.StructField("parse_error", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("h3_count", T.IntegerType()),
    T.StructField("list_count", T.IntegerType()),
    T.StructField("preview", T.StringType()),
    T.StructField("headings", T.ArrayType(T.StringType())),
    T.StructField("items", T.ArrayType(_ITEM)),
]
_ARROW_ITEM = pa.struct([("heading_pos", pa.int32()), ("item_pos", pa.int32()),
                         ("heading", pa.string()), ("item_text", pa.string())])


# Pages are handed on once the texts read from them reach this many characters.
PARSED_CHARS = 4 << 20
# Readers decode a row group's pages, up to thousands, at once; so parsed pages are stored in small ones.
PAGE_ROW_GROUPS = {"parquet.block.row.count.limit": "64"}


def _nested(rows: list[list], build) -> pa.ListArray:
    """One list a page, from the lists of all pages in one array."""
    ends = list(accumulate((len(r) for r in rows), initial=0))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), build([x for r in rows for x in r]))


def _item_array(items: list[tuple]) -> pa.StructArray:
    columns = zip(*items) if items else [()] * len(_ARROW_ITEM)
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_ITEM)], fields=list(_ARROW_ITEM))


def _parsed_batch(captures: pa.RecordBatch, pages: list[dict], html_col: str) -> pa.RecordBatch:
    keep_names = [n for n in captures.schema.names if n != html_col]
    cols = [captures.column(n) for n in keep_names] + [
        pc.equal(pc.fill_null(pc.binary_length(captures.column(html_col)), 0), 0),
        pa.array([p["error"] for p in pages], pa.string()),
        pa.array([p["title"] for p in pages], pa.string()),
        pa.array([p["h3_count"] for p in pages], pa.int32()),
        pa.array([p["list_count"] for p in pages], pa.int32()),
        pa.array([p["preview"] for p in pages], pa.string()),
        _nested([p["headings"] for p in pages], lambda texts: pa.array(texts, pa.string())),
        _nested([p["items"] for p in pages], _item_array),
    ]
    return pa.RecordBatch.from_arrays(cols, names=keep_names + [f.name for f in _PARSED_FIELDS])


def parse_batches(batches: Iterator[pa.RecordBatch], html_col: str = "html",
                  lookahead: int = LIST_LOOKAHEAD) -> Iterator[pa.RecordBatch]:
    """Parsed pages of each batch, a few at a time.

    A page's items can be many times as long as its HTML, since nested lists and
    headings that share a list repeat their text.  So a task holds the items of
    one page beyond ``PARSED_CHARS``, however many pages a batch has.
    """
    for batch in batches:
        start, pages, chars = 0, [], 0
        for html in batch.column(html_col):
            page = extract_page(html.as_py(), lookahead=lookahead)
            pages.append(page)
            chars += sum(map(len, page["headings"])) + sum(len(i[2]) + len(i[3]) for i in page["items"])
            if chars >= PARSED_CHARS:
                yield _parsed_batch(batch.slice(start, len(pages)), pages, html_col)
                start, pages, chars = start + len(pages), [], 0
        if pages:
            yield _parsed_batch(batch.slice(start), pages, html_col)


def parse_captures(captures: DataFrame, html_col: str = "html",
                   lookahead: int = LIST_LOOKAHEAD) -> DataFrame:
    """Replace the HTML column by the parsed page (one output row per input row)."""
    keep = [f for f in captures.schema.fields if f.name != html_col]
    return captures.mapInArrow(lambda batches: parse_batches(batches, html_col, lookahead),
                               T.StructType(keep + _PARSED_FIELDS))


# ---------------------------------------------------------------------------
# Notice fields of one item


def notice_candidates(parsed: DataFrame) -> DataFrame:
    """Every substantial list item under a dated heading, with its notice fields.

    Items are exploded once and the fields are plain column expressions, so the
    regular expressions run inside generated code.  They stand in one projection,
    which evaluates what they have in common once.  ``has_company`` separates
    accepted notices from rejects; a filter on it searches the sentences again, so
    jobs that need both sides write the candidates first.
    """
    items = parsed.select("page_id", F.explode("items").alias("i")).select("page_id", "i.*")
    cands = (items.where((F.length("item_text") > MIN_ITEM_CHARS) & has_date(F.col("heading")))
             .withColumn("action_details", collapse_whitespace(F.col("item_text"))))
    t = F.col("action_details")
    company = issuer_company(t)
    return cands.select("page_id", "heading_pos", "item_pos", heading_date(F.col("heading")).alias("date"),
                        company.alias("company"), issuer_ticker(t).alias("ticker"), action_type(t).alias("action_type"),
                        ratio(t).alias("ratio"), "action_details",
                        (F.length(company) >= MIN_COMPANY_CHARS).alias("has_company"))


_NOTICE_COLS = ["page_id", "heading_pos", "item_pos", *NOTICE_FIELDS]


def page_notices(parsed: DataFrame) -> DataFrame:
    """Per page with notices: their count and the notices in document order.

    The grouping gathers one page's notices, which came from that page's own
    row, so no group is larger than a single captured page.
    """
    accepted = notice_candidates(parsed).where(F.col("has_company"))
    entry = F.struct("heading_pos", "item_pos", *NOTICE_FIELDS)
    return (accepted.groupBy("page_id")
            .agg(F.count(F.lit(1)).alias("notice_count"),
                 F.sort_array(F.collect_list(entry)).alias("notices")))


def page_notice_counts(parsed: DataFrame) -> DataFrame:
    accepted = notice_candidates(parsed).where(F.col("has_company"))
    return accepted.groupBy("page_id").agg(F.count(F.lit(1)).alias("notice_count"))


# ---------------------------------------------------------------------------
# Queries over parsed pages


def list_items(parsed: DataFrame) -> DataFrame:
    return (parsed.select("page_id", F.explode("items").alias("i"))
            .select("page_id", "i.heading_pos", "i.item_pos", "i.heading", "i.item_text"))


def heading_dates(parsed: DataFrame) -> DataFrame:
    return (parsed.select("page_id", F.posexplode("headings").alias("heading_pos", "heading"))
            .withColumn("date", heading_date(F.col("heading")))
            .where(F.col("date").isNotNull())
            .select("page_id", F.col("heading_pos").cast("int"), "heading", "date"))


def notice_extraction(parsed: DataFrame) -> DataFrame:
    return notice_candidates(parsed).where(F.col("has_company")).select(*_NOTICE_COLS)


def notice_rejects(parsed: DataFrame) -> DataFrame:
    """Substantial dated items whose sentence names no company."""
    return notice_candidates(parsed).where(~F.col("has_company")).select(*_NOTICE_COLS)


def parse_failures(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("parse_error").isNotNull()).select("page_id", "parse_error")


def _fetched_ok(status: Column) -> Column:
    """HTTP 200, or no status at all (browser captures carry none)."""
    return status.isNull() | (status == 200)


def capture_outcomes(parsed: DataFrame, with_arrays: bool = False) -> DataFrame:
    """Per capture: notice count and whether it is usable (fetched fine, at least one notice).

    With ``with_arrays`` the page's notices (document order) are attached too.
    """
    per_page = page_notices(parsed) if with_arrays else page_notice_counts(parsed)
    c = (parsed.withColumn("item_count", F.size("items")).drop("items")
         .join(per_page, "page_id", "left")
         .withColumn("notice_count", F.coalesce("notice_count", F.lit(0)).cast("long")))
    return c.withColumn("usable", _fetched_ok(F.col("http_status")) & (F.col("notice_count") > 0))


def run_best_capture(parsed: DataFrame) -> DataFrame:
    return best_captures(capture_outcomes(parsed))


def best_captures(c: DataFrame) -> DataFrame:
    """The capture kept for each run and URL among ``capture_outcomes``, and the run's outcome for it.

    Usable captures rank first by lowest attempt then lowest page id; without a
    usable one, the highest attempt (then page id) is kept.  A ``min`` over a
    struct that encodes this order is a partial aggregate: each task keeps one
    candidate per group before the shuffle.
    """
    rank = F.when(F.col("usable"), F.struct(F.lit(0).alias("u"), F.col("attempt").alias("a"),
                                            F.col("page_id").alias("p"))) \
        .otherwise(F.struct(F.lit(1).alias("u"), (-F.col("attempt")).alias("a"),
                            (-F.col("page_id")).alias("p")))
    pick = F.struct(rank.alias("rank"), "page_id", "attempt", "method", "http_status",
                    "usable", "html_empty", "notice_count", "scraped_at")
    best = c.groupBy("run_id", "url").agg(F.min(pick).alias("b"))
    status = (F.when(F.col("b.usable"), F.lit("success"))
              .when(~F.col("b.html_empty") & _fetched_ok(F.col("b.http_status")), F.lit("no_data_found"))
              .otherwise(F.lit("error")))
    return best.select("run_id", "url", F.col("b.page_id").alias("page_id"),
                       F.col("b.attempt").alias("attempt"), F.col("b.method").alias("method"),
                       F.col("b.http_status").alias("http_status"), status.alias("status"),
                       F.col("b.notice_count").alias("notices"),
                       F.col("b.scraped_at").alias("scraped_at"))


def fetch_method_outcomes(parsed: DataFrame) -> DataFrame:
    c = capture_outcomes(parsed)
    tried = c.groupBy("method").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("usable")).alias("usable"),
        F.count_if(F.col("html_empty")).alias("empty_html"))
    chosen = (run_best_capture(parsed).groupBy("method")
              .agg(F.count_if(F.col("status") == "success").alias("chosen")))
    return (tried.join(chosen, "method", "left")
            .select("method", "attempts", "usable",
                    F.coalesce("chosen", F.lit(0)).cast("long").alias("chosen"), "empty_html"))


def _stored_notices() -> Column:
    """A page's notices as envelopes store them: their six fields, an empty list when it has none."""
    fields = F.transform("notices", lambda n: F.struct(*[n[f].alias(f) for f in NOTICE_FIELDS]))
    return F.coalesce(fields, _no_notices())


def _no_notices() -> Column:
    return F.array().cast(T.ArrayType(NOTICE_STRUCT))


def run_envelopes(outcomes: DataFrame) -> DataFrame:
    """One result envelope per run and URL: the kept capture's notices in document order.

    ``outcomes`` are ``capture_outcomes`` with arrays; runs without success list no notices.
    """
    best = best_captures(outcomes.drop("notices")).drop("notices").join(outcomes.select("page_id", "notices"), "page_id")
    actions = F.when(F.col("status") == "success", _stored_notices()).otherwise(_no_notices())
    return best.select(actions.alias("corporate_actions"), F.size(actions).cast("long").alias("total_actions"),
                       "scraped_at", F.col("url").alias("source_url"), "status", F.col("method").alias("method_used"))


_ERROR_TEXT = "page not fetched"


def capture_envelopes(parsed: DataFrame) -> DataFrame:
    """One result envelope per capture: notices in document order, count, provenance, status."""
    c = capture_outcomes(parsed, with_arrays=True)
    failed = F.col("html_empty") | ~_fetched_ok(F.col("http_status"))
    status = (F.when(failed, F.lit("error"))
              .when(F.col("notice_count") > 0, F.lit("success"))
              .otherwise(F.lit("no_data_found")))
    message = F.when(failed, F.concat(
        F.lit(_ERROR_TEXT + ": "),
        F.when(F.col("html_empty"), F.lit("empty page"))
        .otherwise(F.concat(F.lit("HTTP status "), F.col("http_status").cast("string")))))
    return c.select(
        "page_id",
        F.when(failed, _no_notices()).otherwise(_stored_notices()).alias("corporate_actions"),
        F.when(failed, F.lit(0).cast("long")).otherwise(F.col("notice_count")).alias("total_actions"),
        status.alias("status"),
        F.col("url").alias("source_url"), F.col("method").alias("method_used"),
        "scraped_at", message.alias("error_message"))


# JSON options of saved envelopes: NULL fields written out, times to the microsecond.
_JSON_OPTIONS = {"ignoreNullFields": "false",
                 "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


_ENVELOPE_KEYS = ["page_id", "corporate_actions"]
# Saved files are read whole, so they stay small.
ENVELOPES_PER_FILE = 1000


def write_envelopes(envelopes: DataFrame, root: str, per_file: int = ENVELOPES_PER_FILE) -> str:
    """Envelopes as UTF-8 JSON, one per line, as the next version under ``root``.

    Each holds ``corporate_actions`` and ``metadata``, as saved envelope files do
    (see ``tidemark.sources.files.read_envelope_files``), besides its ``page_id`` if
    ``envelopes`` have one.  A file holds at most ``per_file`` envelopes.

    The new version replaces earlier output for readers once its write has
    committed (see ``tidemark.sources.versioned``); nothing is deleted.
    Returns the folder written.
    """
    saved = envelopes.select(*[c for c in _ENVELOPE_KEYS if c in envelopes.columns], F.struct(
        *[c for c in envelopes.columns if c not in _ENVELOPE_KEYS]).alias("metadata"))
    version = write_next(envelopes.sparkSession, root, saved, "json",
                         {**_JSON_OPTIONS, "maxRecordsPerFile": per_file})
    return version_path(root, version)


def page_profiles(parsed: DataFrame) -> DataFrame:
    c = capture_outcomes(parsed)
    dated = F.size(F.filter("headings", lambda h: heading_date_found(h).isNotNull()))
    return c.select(
        "page_id",
        F.coalesce("title", F.lit("No title found")).alias("title"),
        F.col("h3_count").alias("headings"), F.col("list_count").alias("lists"),
        dated.cast("int").alias("dated_headings"),
        F.col("item_count").cast("int").alias("items"),
        F.col("notice_count").cast("int").alias("notices"),
        F.when(F.col("notice_count") == 0, F.col("preview")).alias("preview"))


def new_main_page_notices(parsed: DataFrame, url: str = MAIN_LISTING_URL) -> DataFrame:
    """Notices on the main page's kept capture of a run that the previous successful run lacked.

    Runs are ordered by the kept capture's time, then run id; the window holds
    one small row per successful run of one URL.  Identities are compared with
    an anti-join against the previous run's page.
    """
    runs = run_best_capture(parsed.where(F.col("url") == url)).where(F.col("status") == "success")
    order = Window.orderBy("scraped_at", "run_id")
    runs = runs.select("run_id", "page_id",
                       F.lag("page_id").over(order).alias("prev_page_id"))
    notices = notice_extraction(parsed.where(F.col("url") == url)).select("page_id", *NOTICE_FIELDS)
    current = runs.join(notices, "page_id").select("run_id", "prev_page_id", *NOTICE_FIELDS) \
        .dropDuplicates(["run_id", *NOTICE_FIELDS])
    prev = notices.withColumnRenamed("page_id", "prev_page_id")
    cond = [current["prev_page_id"] == prev["prev_page_id"]] + \
        [current[f].eqNullSafe(prev[f]) for f in NOTICE_FIELDS]
    return current.join(prev, cond, "left_anti").select("run_id", *NOTICE_FIELDS)


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables


def spread_pages(captures: DataFrame) -> DataFrame:
    """Give page parsing at least one task per core.

    A captures table stored as a few large row groups scans as a few tasks,
    and everything downstream of the parse inherits that.  When the scan has
    fewer partitions than the cluster's default parallelism the pages are
    spread round-robin first; a large table already splits into enough tasks
    and is left alone (no shuffle of the HTML).
    """
    cores = captures.sparkSession.sparkContext.defaultParallelism
    if captures.rdd.getNumPartitions() < cores:
        return captures.repartition(cores)
    return captures


def parsed_captures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_captures(spread_pages(read_table(spark, source_dir, "captures")))


def parsed_once(spark: SparkSession, source_dir: str, out: str) -> DataFrame:
    """Parse every capture once; the parsed pages (HTML dropped) are written and read back."""
    path = f"{out}/parsed_pages"
    parsed_captures_job(spark, source_dir).write.mode("errorifexists").options(**PAGE_ROW_GROUPS).parquet(path)
    parsed = spark.read.parquet(path)
    parse_failures(parsed).write.mode("errorifexists").parquet(f"{out}/parse_failures")
    return parsed


def list_items_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """List items of every capture; pages that fail to parse are reported in a side table."""
    parsed = parsed_once(spark, source_dir, output_dir or run_folder(spark, "list_items"))
    return list_items(parsed)


def heading_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return heading_dates(parsed_captures_job(spark, source_dir))


def notice_extraction_job(spark: SparkSession, source_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Notices of every capture; rejected items and unparsable pages go to side tables."""
    out = output_dir or run_folder(spark, "notice_extraction")
    # The sentence patterns run once: both outputs read the candidates written here.
    notice_candidates(parsed_once(spark, source_dir, out)).write.mode("errorifexists").parquet(f"{out}/candidates")
    candidates = spark.read.parquet(f"{out}/candidates")
    candidates.where("not has_company").select(*_NOTICE_COLS).write.mode("errorifexists").parquet(f"{out}/rejects")
    return candidates.where("has_company").select(*_NOTICE_COLS)


def run_best_capture_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_best_capture(parsed_once(spark, source_dir, run_folder(spark, "run_best_capture"))).drop("scraped_at")


def fetch_method_outcomes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fetch_method_outcomes(parsed_once(spark, source_dir, run_folder(spark, "fetch_method_outcomes")))


def capture_envelopes_job(spark: SparkSession, source_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Write one envelope per capture as JSON lines and return the envelopes read back."""
    work = run_folder(spark, "capture_envelopes")
    envelopes = capture_envelopes(parsed_once(spark, source_dir, work))
    folder = write_envelopes(envelopes, output_dir or f"{work}/envelopes")
    metadata = T.StructType([f for f in envelopes.schema if f.name not in _ENVELOPE_KEYS])
    schema = T.StructType([*[envelopes.schema[c] for c in _ENVELOPE_KEYS], T.StructField("metadata", metadata)])
    return (spark.read.schema(schema).options(**_JSON_OPTIONS).json(folder)
            .select(*_ENVELOPE_KEYS, "metadata.*").select(*envelopes.columns))


def page_profiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return page_profiles(parsed_once(spark, source_dir, run_folder(spark, "page_profiles")))


def new_main_page_notices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_main_page_notices(parsed_once(spark, source_dir, run_folder(spark, "new_main_page_notices")))
