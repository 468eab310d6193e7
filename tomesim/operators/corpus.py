"""Header rules of the plain-text books: titles and bodies.

Walking a file's lines in order, a body flag starts off and a title starts
as ``UNKNOWN``:

* a line containing the start marker (case-sensitive) turns the flag on;
  otherwise a line containing the end marker turns it off; both are marker
  lines and never text;
* a non-marker line seen with the flag off that contains the title tag sets
  the title to the text between its first tag and the next tag (or the line
  end), white space removed and lower-cased, punctuation kept; a blank title
  leaves the previous one in force;
* non-marker lines seen with the flag on are body text of the title in force.

Books with equal titles merge into one document, within and across files.
Both running states are Spark window functions over each file's lines; the
lines of a file arrive partitioned by path from the shelf snapshot.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tomesim.functions.text import DEFAULT_TITLE, END_MARKER, START_MARKER, TITLE_TAG, normalize_title


def assign_titles(
    lines: DataFrame,
    start: str = START_MARKER,
    end: str = END_MARKER,
    tag: str = TITLE_TAG,
    default: str = DEFAULT_TITLE,
) -> DataFrame:
    """``(path, line_no, line, doc_id, in_body)``: the title in force at each line and whether it is body text."""
    upto = Window.partitionBy("path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = F.col("line")
    marker = F.when(line.contains(start), F.lit(True)).when(line.contains(end), F.lit(False))
    with_flag = lines.withColumn("marker", marker).withColumn(
        "flag", F.coalesce(F.last("marker", ignorenulls=True).over(upto), F.lit(False))
    )
    after_tag = F.element_at(F.split(line, re.escape(tag), -1), 2)
    title = normalize_title(after_tag)
    header = F.col("marker").isNull() & ~F.col("flag") & line.contains(tag)
    with_title = with_flag.withColumn("title", F.when(header & (title != ""), title))
    return with_title.select(
        "path",
        "line_no",
        "line",
        F.coalesce(F.last("title", ignorenulls=True).over(upto), F.lit(default)).alias("doc_id"),
        (F.col("marker").isNull() & F.col("flag")).alias("in_body"),
    )


def extract_body(titled: DataFrame) -> DataFrame:
    """``(path, line_no, doc_id, text)``: non-empty body lines, verbatim, under their title."""
    return titled.where(F.col("in_body") & (F.col("line") != "")).select(
        "path", "line_no", "doc_id", F.col("line").alias("text")
    )
