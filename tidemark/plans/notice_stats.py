"""Statistics over stored notices: type shares, top companies and ratios, trends, history.

The headline report is one aggregation pass: grouping sets count notices by
type, by company, by ratio and overall at once, and a final global aggregate
picks the leaders with ``min`` over (negated count, value) structs, which also
breaks ties by the smallest value.  Every step combines partially before its
shuffle, so a very common value never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import valid_iso_date
from tidemark.plans.envelopes import envelope_notices, export_csv
from tidemark.session import run_folder
from tidemark.sources.tables import read_table

TOP_K = 10
CONSOLIDATION = "Consolidation"
STOCK_SPLIT = "Stock Split"


def _pct(part, whole):
    """100 * part / whole rounded half up to one decimal, computed exactly in decimals."""
    exact = F.try_divide(part.cast("decimal(38,6)") * F.lit(100), whole.cast("decimal(38,6)"))
    return F.round(exact, 1).cast("double")


def _counts(notices: DataFrame, column: str) -> DataFrame:
    return notices.groupBy(column).agg(F.count(F.lit(1)).alias("notices"))


def shares(counts: DataFrame) -> DataFrame:
    """Add ``pct``, the share of all notices, to counts per ``action_type``; commonest first."""
    # At most one row per distinct stored type: the total over that small result is cheap.
    total = F.sum("notices").over(Window.partitionBy())
    return (counts.withColumn("pct", _pct(F.col("notices"), total))
            .orderBy(F.col("notices").desc(), F.col("action_type").asc_nulls_first()))


def top_values(counts: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` commonest values of ``column`` with their ``place``; NULL and '' don't count."""
    present = counts.where(F.col(column).isNotNull() & (F.col(column) != ""))
    top = present.orderBy(F.col("notices").desc(), F.col(column).asc()).limit(k)
    place = F.row_number().over(Window.orderBy(F.col("notices").desc(), F.col(column).asc()))
    return top.select(place.cast("int").alias("place"), column, "notices")


def action_type_share(notices: DataFrame) -> DataFrame:
    return shares(_counts(notices, "action_type"))


def top_companies(notices: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_values(_counts(notices, "company"), "company", k)


def top_ratios(notices: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_values(_counts(notices, "ratio"), "ratio", k)


def monthly_action_counts(notices: DataFrame) -> DataFrame:
    month = F.trunc(valid_iso_date(F.col("date")), "month")
    return (notices.withColumn("notice_month", month)
            .groupBy("notice_month", "action_type").agg(F.count(F.lit(1)).alias("notices")))


def notice_report(notices: DataFrame) -> DataFrame:
    """One row of headline statistics (see module docstring for the plan)."""
    g = notices.select("action_type", "company", "ratio", valid_iso_date(F.col("date")).alias("d"))
    sets = (g.groupingSets([["action_type"], ["company"], ["ratio"], []],
                           "action_type", "company", "ratio")
            .agg(F.count(F.lit(1)).alias("n"), F.min("d").alias("first_date"),
                 F.max("d").alias("last_date"), F.grouping_id().alias("gid")))
    # grouping_id bits are (action_type, company, ratio); a set sets the bits it aggregates away.
    by_type, by_company, by_ratio, overall = 3, 5, 6, 7
    gid, n = F.col("gid"), F.col("n")

    def leader(set_id, column, extra=None):
        cond = (gid == set_id) & F.col(column).isNotNull()
        if extra is not None:
            cond = cond & extra
        return F.min(F.when(cond, F.struct((-n).alias("neg"), F.col(column).alias("v"))))

    def count_of(action):
        return F.sum(F.when((gid == by_type) & (F.col("action_type") == action), n))

    report = sets.agg(
        F.coalesce(F.sum(F.when(gid == overall, n)), F.lit(0)).cast("long").alias("total_notices"),
        leader(by_type, "action_type").alias("t"),
        leader(by_company, "company", F.col("company") != "").alias("c"),
        leader(by_ratio, "ratio", F.col("ratio") != "").alias("r"),
        F.min(F.when(gid == overall, F.col("first_date"))).alias("first_date"),
        F.max(F.when(gid == overall, F.col("last_date"))).alias("last_date"),
        F.coalesce(count_of(CONSOLIDATION), F.lit(0)).alias("consolidations"),
        F.coalesce(count_of(STOCK_SPLIT), F.lit(0)).alias("splits"))
    ratio_text = F.concat(F.lit("1:"), F.round(
        F.try_divide(F.col("consolidations").cast("decimal(38,6)"),
                     F.col("splits").cast("decimal(38,6)")), 1).cast("decimal(38,1)").cast("string"))
    return report.select(
        "total_notices",
        F.col("t.v").alias("top_action_type"),
        _pct(-F.col("t.neg"), F.col("total_notices")).alias("top_action_type_pct"),
        "first_date", "last_date",
        F.datediff("last_date", "first_date").cast("int").alias("span_days"),
        F.col("c.v").alias("top_company"), (-F.col("c.neg")).cast("long").alias("top_company_notices"),
        F.col("r.v").alias("top_ratio"), (-F.col("r.neg")).cast("long").alias("top_ratio_notices"),
        F.when(F.col("splits") > 0, ratio_text).alias("splits_to_consolidations"))


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables


def _notices(spark: SparkSession, source_dir: str) -> DataFrame:
    return envelope_notices(read_table(spark, source_dir, "envelopes"))


def notice_report_job(spark: SparkSession, source_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """Headline statistics; the notices are also exported as CSV beside the report."""
    out = output_dir or run_folder(spark, "notice_report")
    notices_path = f"{out}/notices"
    # Parse the envelopes once: the notices are written and both outputs read them.
    _notices(spark, source_dir).write.mode("errorifexists").parquet(notices_path)
    notices = spark.read.parquet(notices_path)
    export_csv(notices, f"{out}/csv")
    return notice_report(notices)


def action_type_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return action_type_share(_notices(spark, source_dir))


def top_companies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_companies(_notices(spark, source_dir))


def top_ratios_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_ratios(_notices(spark, source_dir))


def monthly_action_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_action_counts(_notices(spark, source_dir))

