"""Publish the colour-coded release report as a timestamped HTML file."""

import re
from datetime import UTC, datetime
from html import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, replace, when

from loadgate.functions.keys import partition_key
from loadgate.schemas import COMPARISON_FIELDS
from loadgate.sinks.objects import write_objects

_STAMP_FORMAT = "%Y%m%d%H%M%S"

# The report shows a row index, the comparison, and the run's verdict in its first row.
_HEADERS = (
    "",
    *[field.header for field in COMPARISON_FIELDS],
    "Final JMeter Test Result",
)

_PAGE_START = (
    '<!DOCTYPE html>\n<meta charset="utf-8">\n<title>Release report</title>\n'
    '<table border="1" style="border-collapse: collapse; white-space: pre-wrap">\n'
    f"<tr>{''.join(f'<th>{escape(header)}</th>' for header in _HEADERS)}</tr>\n"
)
_PAGE_END = "</table>\n"


def report_stamp(timestamp: str | None = None) -> str:
    """Validate and return a yyyyMMddHHmmss timestamp, defaulting to the current UTC time."""
    if timestamp is None:
        return datetime.now(UTC).strftime(_STAMP_FORMAT)
    if not re.fullmatch("[0-9]{14}", timestamp):
        raise ValueError(f"a stamp has 14 digits, yyyyMMddHHmmss; got {timestamp!r}")
    datetime.strptime(timestamp, _STAMP_FORMAT)
    return timestamp


def _html_cell(value: Column, fill: Column | None = None, tag: str = "td") -> Column:
    text = value.cast("string")
    for character in "&<>":
        text = replace(text, lit(character), lit(escape(character)))
    style = (
        [] if fill is None else [concat(lit(' style="background: #'), fill, lit('"'))]
    )
    return concat_ws("", lit(f"<{tag}"), *style, lit(">"), text, lit(f"</{tag}>"))


def write_report(
    report: DataFrame, root: str, partition_col: str, timestamp: str | None = None
) -> int:
    """Write `<partition_col>=<value>/report[_<timestamp>].html` for browsers and spreadsheets."""
    cells = [
        _html_cell(col("row_index"), tag="th"),
        *[
            _html_cell(
                col(field.name), col("fill") if field.name == "deviation_pct" else None
            )
            for field in COMPARISON_FIELDS
        ],
        when(
            col("row_index") == 0,
            _html_cell(col("run_verdict"), col("verdict_fill"), "th"),
        ),
    ]
    row_html = concat_ws("", lit("<tr>"), *cells, lit("</tr>\n"))
    key = partition_key(
        partition_col, f"report_{timestamp}.html" if timestamp else "report.html"
    )
    return write_objects(
        report, root, key, row_html, ["row_index"], _PAGE_START, _PAGE_END
    )
