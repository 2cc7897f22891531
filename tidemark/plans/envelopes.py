"""Saved extraction envelopes: loading, validation, re-derivation and export.

An envelope is one JSON document holding ``corporate_actions`` (the notices of
one extraction run) and ``metadata`` (count, time, source, version, status).
Bodies are parsed with ``from_json`` against a declared schema; a body that is
not one valid JSON object is quarantined instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.metadata import is_json_object
from tidemark.functions.text import (action_type, collapse_whitespace, issuer_company,
                                     issuer_ticker, ratio)
from tidemark.schemas import ENVELOPE_BODY, NOTICE_FIELDS, NOTICE_STRUCT
from tidemark.session import run_folder
from tidemark.sources.tables import read_table

# Notices shown per envelope in a preview.
PREVIEW_NOTICES = 3


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add ``valid`` and the parsed ``env`` struct (NULL when the body is not a JSON object)."""
    valid = F.coalesce(is_json_object(F.col("body")), F.lit(False))
    return (envelopes.withColumn("valid", valid)
            .withColumn("env", F.when(F.col("valid"), F.from_json("body", ENVELOPE_BODY))))


def envelope_notices(envelopes: DataFrame) -> DataFrame:
    """One row per stored notice of every valid envelope, fields copied as stored.

    An element that is not an object keeps its place, with NULL fields.
    """
    parsed = parse_envelopes(envelopes).where(F.col("valid"))
    return (parsed.select("envelope_id",
                          F.posexplode("env.corporate_actions").alias("pos", "element"),
                          F.col("env.metadata.status").alias("status"),
                          F.col("env.metadata.scraper_version").alias("scraper_version"))
            .withColumn("n", F.from_json("element", NOTICE_STRUCT))
            .select("envelope_id", F.col("pos").cast("int"),
                    *[F.col("n")[f].alias(f) for f in NOTICE_FIELDS],
                    "status", "scraper_version"))


def envelope_quarantine(envelopes: DataFrame) -> DataFrame:
    """Envelope files whose body is not one valid JSON object."""
    return parse_envelopes(envelopes).where(~F.col("valid")).select("envelope_id", "file_name")


def envelope_validation(envelopes: DataFrame) -> DataFrame:
    p = parse_envelopes(envelopes)
    declared = F.col("env.metadata.total_actions")
    stored = F.col("env.corporate_actions")
    actual = F.when(F.col("valid"), F.when(stored.isNull(), F.lit(0)).otherwise(F.size(stored)))
    return p.select(
        "envelope_id", "file_name", "valid",
        F.col("env.metadata.status").alias("status"),
        F.col("env.metadata.scraper_version").alias("scraper_version"),
        declared.cast("long").alias("declared"),
        actual.cast("long").alias("actual"),
        F.coalesce(declared == actual, F.lit(False)).alias("consistent"))


def with_derived_fields(notices: DataFrame) -> DataFrame:
    """Company, ticker, action type and ratio re-derived from each stored sentence."""
    t = collapse_whitespace(F.col("action_details"))
    return (notices.withColumn("__t", t)
            .withColumn("d_company", issuer_company(F.col("__t")))
            .withColumn("d_ticker", issuer_ticker(F.col("__t")))
            .withColumn("d_action_type", action_type(F.col("__t")))
            .withColumn("d_ratio", ratio(F.col("__t")))
            .drop("__t"))


def notice_issuers(envelopes: DataFrame) -> DataFrame:
    d = with_derived_fields(envelope_notices(envelopes))
    return d.select("envelope_id", "pos", F.col("d_company").alias("company"),
                    F.col("d_ticker").alias("ticker"))


def notice_types(envelopes: DataFrame) -> DataFrame:
    d = with_derived_fields(envelope_notices(envelopes))
    return d.select("envelope_id", "pos", F.col("d_action_type").alias("action_type"))


def notice_ratios(envelopes: DataFrame) -> DataFrame:
    d = with_derived_fields(envelope_notices(envelopes))
    return d.select("envelope_id", "pos", F.col("d_ratio").alias("ratio"))


def envelope_field_check(envelopes: DataFrame) -> DataFrame:
    d = with_derived_fields(envelope_notices(envelopes))

    def ok(stored, derived):
        return F.coalesce(F.col(stored) == F.col(derived), F.lit(False))

    return d.select(
        "envelope_id", "pos",
        F.col("d_company").alias("company"), F.col("d_ticker").alias("ticker"),
        F.col("d_action_type").alias("action_type"), F.col("d_ratio").alias("ratio"),
        ok("company", "d_company").alias("company_ok"),
        ok("ticker", "d_ticker").alias("ticker_ok"),
        ok("action_type", "d_action_type").alias("type_ok"),
        ok("ratio", "d_ratio").alias("ratio_ok"))


def notice_previews(envelopes: DataFrame, n: int = PREVIEW_NOTICES) -> DataFrame:
    """'company (ticker) - action_type' for the first ``n`` notices of each envelope."""
    notices = envelope_notices(envelopes).where(F.col("pos") < n)

    def cell(c):
        return F.coalesce(F.col(c), F.lit(""))

    return notices.select("envelope_id", "pos",
                          F.concat(cell("company"), F.lit(" ("), cell("ticker"), F.lit(") - "),
                                   cell("action_type")).alias("preview"))


# ---------------------------------------------------------------------------
# CSV export


def export_csv(notices: DataFrame, path: str) -> None:
    """Write notices as UTF-8 CSV with a header into a new folder ``path``.

    Quotes are doubled, fields holding a comma, quote or line break are quoted,
    and surrounding spaces are kept.
    """
    (notices.select(*NOTICE_FIELDS).write.mode("errorifexists")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back: every column as text, multi-line fields kept whole."""
    schema = ", ".join(f"{f} string" for f in NOTICE_FIELDS)
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables


def _env(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "envelopes")


def envelope_notices_job(spark: SparkSession, source_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    envelopes = _env(spark, source_dir)
    out = output_dir or run_folder(spark, "envelope_notices")
    envelope_quarantine(envelopes).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return envelope_notices(envelopes)


def envelope_validation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return envelope_validation(_env(spark, source_dir))


def envelope_field_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return envelope_field_check(_env(spark, source_dir))


def notice_issuers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return notice_issuers(_env(spark, source_dir))


def notice_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return notice_types(_env(spark, source_dir))


def notice_ratios_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return notice_ratios(_env(spark, source_dir))


def notice_previews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return notice_previews(_env(spark, source_dir))


def notice_csv_export_job(spark: SparkSession, source_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Export every stored notice as CSV and return the files read back."""
    out = output_dir or run_folder(spark, "notice_csv_export")
    export_csv(envelope_notices(_env(spark, source_dir)), out)
    return read_csv_export(spark, out)
