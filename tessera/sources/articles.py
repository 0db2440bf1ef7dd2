"""Parse raw article lines of the form ``<page><title>T</title><text>X</text></page>``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN = "<page><title>"
MIDDLE = "</title><text>"
CLOSE = "</text></page>"


def _bounds(line: Column) -> dict[str, Column]:
    title_start = F.instr(line, OPEN) + F.lit(len(OPEN))
    middle = F.call_function("locate", F.lit(MIDDLE), line, title_start)
    body_start = middle + F.lit(len(MIDDLE))
    body_end = F.char_length(line) - F.lit(len(CLOSE)) + 1
    ok = (F.instr(line, OPEN) > 0) & (middle > 0) & F.endswith(line, F.lit(CLOSE)) & (body_start <= body_end)
    return {"ok": F.coalesce(ok, F.lit(False)), "title_start": title_start, "middle": middle,
            "body_start": body_start, "body_end": body_end}


def parse_articles(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split raw lines into accepted articles and rejected lines.

    A line is accepted when it contains the opening tags, then the title/text separator,
    and ends with the closing tags.  The title is the text between the first two tags and
    the body the text between the separator and the final closing tags, both kept exactly.
    Returns ``(articles[line_id, title, body], rejected[line_id, line, reason])``.
    """
    line = F.col(line_col)
    b = _bounds(line)
    tagged = lines.select(F.col(id_col).alias("line_id"), line.alias("line"), b["ok"].alias("_ok"),
                          b["title_start"].alias("_ts"), b["middle"].alias("_mid"),
                          b["body_start"].alias("_bs"), b["body_end"].alias("_be"))
    articles = tagged.where("_ok").select(
        "line_id",
        F.substring(F.col("line"), F.col("_ts"), F.col("_mid") - F.col("_ts")).alias("title"),
        F.substring(F.col("line"), F.col("_bs"), F.col("_be") - F.col("_bs")).alias("body"),
    )
    rejected = tagged.where(~F.col("_ok")).select(
        "line_id", "line",
        F.when(F.col("line").isNull() | (F.col("line") == ""), "empty").otherwise("missing_tags").alias("reason"),
    )
    return articles, rejected
