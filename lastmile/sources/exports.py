"""Parsing raw CSV export lines from hub systems into event-log rows.

The input is a table of text lines (FileName, LineNo, Line), so the parsing runs as Spark
expressions over all files at once: each file's header is found with a grouped aggregate
(partial, so one huge file is not a problem), joined back to its lines, and every data line
is split by a CSV field regex, checked and placed into the six log columns by the header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.schema import EVENT_COLUMNS

# One CSV field after its leading comma: a wholly quoted field ("" is an escaped quote inside
# it) or any run of characters other than a comma. Lines get a comma prepended, so every
# match consumes at least that comma and empty fields are never skipped.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'

# Accepted timestamp texts: date and time with a space, or with a T and an optional fraction.
TIMESTAMP_FORMS = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}|\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\z"

_LOWER_COLUMNS = [c.lower() for c in EVENT_COLUMNS]


def _strip_cr(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"\r\z", "")


def split_csv_line(line: F.Column) -> F.Column:
    """The CSV fields of ``line``: fields wholly in double quotes lose them ("" becomes ")."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
    quoted = r'^"([^"]*+(?:""[^"]*+)*+)"\z'
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(quoted), F.regexp_replace(F.regexp_extract(f, quoted, 1), '""', '"')
        ).otherwise(f),
    )


def _headers(lines: DataFrame) -> DataFrame:
    """Per file: its header line number and, if valid, the position of each log column."""
    first = lines.groupBy("FileName").agg(
        F.min_by(F.struct("LineNo", "Line"), "LineNo").alias("_h")
    )
    text = F.regexp_replace(_strip_cr(F.col("_h.Line")), "^\ufeff", "")
    names = F.transform(split_csv_line(text), lambda f: F.lower(f))
    valid = (F.size(names) == len(EVENT_COLUMNS)) & (
        F.array_sort(names) == F.array(*[F.lit(c) for c in sorted(_LOWER_COLUMNS)])
    )
    cols = [F.col("FileName"), F.col("_h.LineNo").alias("_header_no"), valid.alias("_header_ok")]
    for c, low in zip(EVENT_COLUMNS, _LOWER_COLUMNS):
        cols.append(F.array_position(names, low).cast("int").alias(f"_pos_{c}"))
    return first.select(*cols)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty line with its fields, its file's header facts and a reject reason.

    ``reason`` is NULL for a valid data line and for a valid header line (``_is_header``).
    """
    headers = _headers(lines)
    j = lines.join(headers, "FileName")
    text = _strip_cr(F.col("Line"))
    is_header = F.col("LineNo") == F.col("_header_no")
    fields = split_csv_line(text)
    ts_field = F.try_element_at(fields, F.col("_pos_Timestamp"))
    ts_text = F.when(F.col("_header_ok"), ts_field)
    ts_form_ok = (ts_text == "") | ts_text.rlike(TIMESTAMP_FORMS)
    parsed_ts = F.when(ts_text != "", F.regexp_replace(ts_text, "T", " ").try_cast("timestamp_ntz"))
    ts_ok = ts_form_ok & ((ts_text == "") | parsed_ts.isNotNull())
    reason = (
        F.when(~F.col("_header_ok"), F.lit("bad_header"))
        .when(is_header, F.lit(None).cast("string"))
        .when(F.size(fields) != len(EVENT_COLUMNS), F.lit("field_count"))
        .when(~ts_ok, F.lit("bad_timestamp"))
    )
    placed = [
        F.when(F.col("_header_ok"), F.try_element_at(fields, F.col(f"_pos_{c}"))).alias(f"_f_{c}")
        for c in EVENT_COLUMNS
        if c != "Timestamp"
    ]
    return j.where(text != "").select(
        "FileName",
        "LineNo",
        "Line",
        is_header.alias("_is_header"),
        reason.alias("reason"),
        *placed,
        parsed_ts.alias("_ts"),
    )


def load_event_files(lines: DataFrame) -> DataFrame:
    """Valid data lines of the export files as event-log rows, keyed by FileName and LineNo.

    Fields are placed by the file's header and kept as text (no trimming or case change);
    an empty Timestamp field becomes NULL.
    """
    c = classify_lines(lines)
    ok = c.where(F.col("reason").isNull() & ~F.col("_is_header"))
    return ok.select(
        "FileName",
        "LineNo",
        *[F.col(f"_f_{col}").alias(col) for col in EVENT_COLUMNS if col != "Timestamp"],
        F.col("_ts").alias("Timestamp"),
    )


def event_file_rejects(lines: DataFrame) -> DataFrame:
    """Export lines that cannot become events, with the first reason that applies."""
    c = classify_lines(lines)
    return c.where(F.col("reason").isNotNull()).select("FileName", "LineNo", "Line", "reason")


def exported_events(lines: DataFrame) -> DataFrame:
    """The six log columns of the valid export lines, ready to union with the event log."""
    return load_event_files(lines).select(*EVENT_COLUMNS)
