"""Pipe-aligned text dumps of query results, one row per printed line.

A SQL client prints a centred header, a ``-+-`` rule, data lines whose cells
are padded and separated by `` | ``, a ``(N rows)`` footer and sometimes a
timing line.  Each line is judged on its own, so the parse is a narrow map
over the lines with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import strip_whitespace
from tidemark.schemas import SHEET_COLUMNS

_RULE = r"(?U)^[-+\s\x1c-\x1f]+$"
_FOOTER = r"^\(\d+ rows?\)$"


def _cells(line: Column) -> Column:
    return F.transform(F.split(line, r"\|", -1), lambda x: strip_whitespace(x))


def classify_lines(lines: DataFrame, columns=SHEET_COLUMNS, line_col: str = "line") -> DataFrame:
    """Add ``__cells`` and ``__kind``: blank, rule, footer, header, row or reject."""
    t = strip_whitespace(F.col(line_col))
    cells = _cells(F.col(line_col))
    header = F.array(*[F.lit(c) for c in columns])
    kind = (F.when(F.col(line_col).isNull() | (t == ""), F.lit("blank"))
            .when(t.rlike(_RULE), F.lit("rule"))
            .when(t.rlike(_FOOTER), F.lit("footer"))
            .when(cells == header, F.lit("header"))
            .when(F.size(cells) == len(columns), F.lit("row"))
            .otherwise(F.lit("reject")))
    return lines.withColumn("__cells", cells).withColumn("__kind", kind)


def dump_rows(lines: DataFrame, columns=SHEET_COLUMNS, keys=("dump_id", "line_no")) -> DataFrame:
    """Accepted data lines as rows of trimmed text cells, in ``columns`` order."""
    judged = classify_lines(lines, columns)
    return (judged.where(F.col("__kind") == "row")
            .select(*keys, *[F.get(F.col("__cells"), i).alias(c) for i, c in enumerate(columns)]))


def rejected_lines(lines: DataFrame, columns=SHEET_COLUMNS, keys=("dump_id", "line_no")) -> DataFrame:
    """Lines with the wrong number of cells, kept whole for the quarantine."""
    judged = classify_lines(lines, columns)
    return (judged.where(F.col("__kind") == "reject")
            .select(*keys, "line", F.size("__cells").alias("cells")))
