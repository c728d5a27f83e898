"""The station inventory and the configured station list, both small text files.

Both arrive as ``(line_no, line)`` rows: from a landed table, or from a text file
through :func:`read_text_lines`. Fields are cut by character position, so names
with non-ASCII letters keep their columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upperair.functions.text import blank_to_null, field, parse_decimal, parse_int, strip_blanks

# Inventory layout: column name and its 1-based inclusive character positions.
INVENTORY_FIELDS = [
    ("stnid", 1, 11),
    ("lat", 12, 20),
    ("lon", 21, 30),
    ("elev", 31, 37),
    ("state", 38, 40),
    ("city", 41, 70),
    ("start_year", 71, 76),
    ("end_year", 77, 81),
    ("data", 82, 89),
]
DECIMAL_FIELDS = ("lat", "lon", "elev")
INTEGER_FIELDS = ("start_year", "end_year", "data")
ACTIVE_PREFIXES = ("US", "RQM", "GQM")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A small text file as ``(line_no, line)``, numbered from 1.

    Each file is read whole into one row and split, which keeps line order
    exactly; use it for catalogues and configuration, not for bulk data.
    """
    files = spark.read.text(path, wholetext=True)
    # One final newline ends the last line; it does not start another.
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    lines = files.select(F.posexplode(F.split(body, "\n")).alias("pos", "line"))
    return lines.select((F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def _fields(line: Column) -> list[Column]:
    return [blank_to_null(field(line, a, b)).alias(name) for name, a, b in INVENTORY_FIELDS]


def _inventory_text(lines: DataFrame, skip_rows: int) -> DataFrame:
    body = lines.filter(F.col("line_no") > skip_rows)
    return body.filter(F.length(strip_blanks(F.col("line"))) > 0)


def _typed(cols: DataFrame) -> DataFrame:
    out = []
    for name, _, _ in INVENTORY_FIELDS:
        c = F.col(name)
        if name in DECIMAL_FIELDS:
            c = parse_decimal(c)
        elif name in INTEGER_FIELDS:
            c = parse_int(c)
        out.append(c.alias(name))
    return cols.select("line_no", *out)


def read_station_inventory(lines: DataFrame, skip_rows: int = 3,
                           keep_line_no: bool = False) -> DataFrame:
    """Typed inventory rows, one per non-blank line after ``skip_rows`` lines.

    Fields are trimmed of spaces and tabs; an empty or absent field is NULL and
    a number that does not parse is NULL. Missing-value codes stay numbers.
    """
    text = _inventory_text(lines, skip_rows)
    typed = _typed(text.select("line_no", *_fields(F.col("line"))))
    return typed if keep_line_no else typed.drop("line_no")


def inventory_decode_errors(lines: DataFrame, skip_rows: int = 3) -> DataFrame:
    """Non-blank lines that do not give a complete typed record.

    A line is an error when its ID is empty or any number is empty or does not
    parse; state and city may be empty.
    """
    text = _inventory_text(lines, skip_rows)
    raw = text.select("line_no", "line", *_fields(F.col("line")))
    typed = _typed(raw.drop("line"))
    required = ["stnid", *DECIMAL_FIELDS, *INTEGER_FIELDS]
    bad = F.lit(False)
    for name in required:
        bad = bad | F.col(name).isNull()
    return typed.join(text.select("line_no", "line"), "line_no").filter(bad).select(
        "line_no", "line"
    )


def active_stations(inventory: DataFrame, prefixes=ACTIVE_PREFIXES, year: int = 2025,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """IDs starting with any prefix (literal, case-sensitive) whose last year is ``year``.

    An empty prefix list keeps nothing; a repeated inventory row stays repeated.
    """
    starts = F.lit(False)
    for p in prefixes:
        starts = starts | F.col("stnid").startswith(F.lit(p))
    return inventory.filter(starts & (F.col("end_year") == F.lit(year))).select(*keep, "stnid")


def extract_active_stations(lines: DataFrame, prefixes=ACTIVE_PREFIXES, year: int = 2025,
                            skip_rows: int = 3) -> DataFrame:
    """Active IDs in inventory order; a repeated ID is kept each time."""
    inventory = read_station_inventory(lines, skip_rows, keep_line_no=True)
    return active_stations(inventory.select("line_no", "stnid", "end_year"), prefixes, year,
                           keep=("line_no",)).orderBy("line_no").select("stnid")


def read_station_list(lines: DataFrame) -> DataFrame:
    """Configured IDs: '#' lines (first character) dropped, the rest trimmed of
    white space, empty results dropped, one row per distinct ID."""
    kept = lines.filter(~F.col("line").startswith("#"))
    ids = kept.select(F.regexp_replace("line", r"^\s+|\s+$", "").alias("station"))
    return ids.filter(F.length("station") > 0).distinct()


def write_station_list(ids: DataFrame, path: str, column: str = "stnid") -> None:
    """Write IDs as CSV: one per line, no header, no quoting, no index.

    The list is bounded by the inventory, so it is written as one ordered file.
    """
    (
        ids.select(column)
        .coalesce(1)
        .write.mode("errorifexists")
        .option("header", False)
        .option("quoteAll", False)
        .option("escapeQuotes", False)
        .csv(path)
    )


def read_written_list(spark: SparkSession, path: str) -> DataFrame:
    """A written ID list read back as text, one row per non-empty line."""
    return spark.read.text(path).select(F.col("value").alias("line")).filter(F.length("line") > 0)


def read_station_inventory_file(spark: SparkSession, path: str, skip_rows: int = 3) -> DataFrame:
    """Typed inventory straight from the fixed-width inventory text file."""
    return read_station_inventory(read_text_lines(spark, path), skip_rows)


def read_station_list_file(spark: SparkSession, path: str) -> DataFrame:
    """Configured station IDs straight from the hand-edited list file."""
    return read_station_list(read_text_lines(spark, path))
