"""Raw manifest CSV lines: parsing, quarantine and per-file audit.

The ``manifest_lines`` table stores every physical line of the delivered CSV files.
Parsing is done per line with built-in string functions, so it runs in the JVM and
scales with the number of lines; the only per-file fact needed (whether the file's
header carries ``Survived``) comes from a small aggregate with one row per file.

Line rules:

- one trailing carriage return and one leading U+FEFF are dropped first;
- a line equal to either header is a header; empty or spaces-only lines are blank;
- fields are split on commas outside double quotes (quote state toggles at every
  ``"`` from the left); a field wrapped in quotes loses them and each doubled quote
  inside becomes one; nothing is trimmed; an empty field is NULL;
- a data line is well-formed when its field count equals the header's, PassengerId
  is present, the integer fields are empty or integers and Age and Fare are empty or
  decimal numbers. Other lines are rejected with reason ``field_count`` (wrong number
  of fields) or ``bad_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The two header lines of manifest files, with and without the label column.
LABELLED_HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
UNLABELLED_HEADER = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"

# (CSV column, output column, type) in file order; Survived is absent from unlabelled files.
FIELDS = (
    ("PassengerId", "passenger_id", "bigint"),
    ("Survived", "survived", "int"),
    ("Pclass", "pclass", "int"),
    ("Name", "name", "string"),
    ("Sex", "sex", "string"),
    ("Age", "age", "double"),
    ("SibSp", "sib_sp", "int"),
    ("Parch", "parch", "int"),
    ("Ticket", "ticket", "string"),
    ("Fare", "fare", "double"),
    ("Cabin", "cabin", "string"),
    ("Embarked", "embarked", "string"),
)

OUTPUT_COLUMNS = ("file_name", "line_no") + tuple(f[1] for f in FIELDS) + ("loaded_at",)

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Stands for the commas between fields. Where a line holds it itself, it is written as
# the escape character and a letter while the line is split.
_SEPARATOR, _ESCAPE = "\u0001", "\u0002"


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return and one leading U+FEFF."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), "^\\ufeff", "")


def split_fields(text: Column) -> Column:
    """Raw fields of a CSV line: split on commas outside double quotes.

    Of the pieces between quotes, the first, third and so on lie outside quoted fields.
    """
    lit = F.lit
    escaped = F.replace(F.replace(text, lit(_ESCAPE), lit(_ESCAPE + "e")), lit(_SEPARATOR), lit(_ESCAPE + "s"))
    pieces = F.transform(
        F.split(escaped, '"', -1),
        lambda piece, i: F.when(i % 2 == 0, F.replace(piece, lit(","), lit(_SEPARATOR))).otherwise(piece),
    )
    return F.transform(
        F.split(F.array_join(pieces, '"'), _SEPARATOR, -1),
        lambda field: F.replace(F.replace(field, lit(_ESCAPE + "s"), lit(_SEPARATOR)), lit(_ESCAPE + "e"), lit(_ESCAPE)),
    )


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and undouble inner quotes; an empty raw field is NULL."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    body = F.substring(field, F.lit(2), F.length(field) - 2)
    return (
        F.when(field == "", F.lit(None).cast("string"))
        .when(quoted, F.regexp_replace(body, '""', '"'))
        .otherwise(field)
    )


def classify_lines(lines: DataFrame, known_files: DataFrame | None = None) -> DataFrame:
    """Every distinct (file_name, line_no) with its parse: ``kind`` is one of
    'header', 'blank', 'data' or 'rejected', ``reason`` is set for rejected lines,
    and the typed passenger columns are set for data lines.

    ``known_files`` (``file_name``, ``labelled``) tells the header kind of files whose
    first lines were read earlier."""
    distinct = lines.dropDuplicates(["file_name", "line_no"])
    text = clean_line(F.col("line"))
    staged = distinct.withColumn("__text", text)
    # Whether each file's line 1 is the labelled header: one row per file.
    files = staged.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("__text") == LABELLED_HEADER)).alias("__labelled")
    )
    if known_files is not None:
        known = known_files.groupBy("file_name").agg(F.max("labelled").alias("__known"))
        files = files.join(known, "file_name", "left").select(
            "file_name", F.coalesce("__labelled", "__known").alias("__labelled")
        )
    staged = staged.join(files, "file_name", "left").withColumn(
        "__labelled", F.coalesce(F.col("__labelled"), F.lit(False))
    )
    is_header = F.col("__text").isin(LABELLED_HEADER, UNLABELLED_HEADER)
    is_blank = F.col("__text").rlike("^ *$")
    staged = staged.withColumn(
        "__fields", F.transform(split_fields(F.col("__text")), unquote)
    ).withColumn("__expected", F.when(F.col("__labelled"), F.lit(12)).otherwise(F.lit(11)))

    def field(name: str) -> Column:
        # Unlabelled files lack Survived, so the fields after it sit one place earlier.
        pos = [f[0] for f in FIELDS].index(name)
        if name == "Survived":
            return F.when(F.col("__labelled"), F.get(F.col("__fields"), F.lit(pos)))
        if pos == 0:
            return F.get(F.col("__fields"), F.lit(0))
        shifted = F.when(F.col("__labelled"), F.lit(pos)).otherwise(F.lit(pos - 1))
        return F.get(F.col("__fields"), shifted)

    numbers_ok: Column = F.lit(True)
    typed = []
    for csv_name, out, dtype in FIELDS:
        raw = field(csv_name)
        if dtype in ("int", "bigint"):
            value = raw.try_cast(dtype)
            ok = raw.isNull() | (raw.rlike(INTEGER_PATTERN) & value.isNotNull())
        elif dtype == "double":
            value = raw.try_cast("double")
            ok = raw.isNull() | (raw.rlike(DECIMAL_PATTERN) & value.isNotNull())
        else:
            value = raw
            ok = F.lit(True)
        numbers_ok = numbers_ok & ok
        typed.append(value.alias(out))
    count_ok = F.size("__fields") == F.col("__expected")
    id_present = field("PassengerId").isNotNull()
    kind = (
        F.when(is_header, F.lit("header"))
        .when(is_blank, F.lit("blank"))
        .when(count_ok & id_present & numbers_ok, F.lit("data"))
        .otherwise(F.lit("rejected"))
    )
    reason = F.when(kind != "rejected", F.lit(None).cast("string")).when(
        ~count_ok, F.lit("field_count")
    ).otherwise(F.lit("bad_number"))
    return staged.select(
        "file_name",
        "line_no",
        "line",
        "loaded_at",
        F.col("__labelled").alias("labelled"),
        kind.alias("kind"),
        reason.alias("reason"),
        *typed,
    )


def parsed_rows(classified: DataFrame) -> DataFrame:
    """Typed passenger rows of the well-formed data lines."""
    return classified.where(F.col("kind") == "data").select(*OUTPUT_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with the raw text as stored and the reason."""
    return classified.where(F.col("kind") == "rejected").select(
        "file_name", "line_no", "line", "loaded_at", "reason"
    )


def file_summary(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Audit per file: lines, headers, blanks, parsed and rejected lines, distinct
    passengers, whether labelled, deliveries (stored copies of line 1) and first load."""
    deliveries = lines.where(F.col("line_no") == 1).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    data = F.col("kind") == "data"
    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "header").alias("header_lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(data).alias("parsed_rows"),
        F.count_if(F.col("kind") == "rejected").alias("rejected_lines"),
        F.count_distinct(F.when(data, F.col("passenger_id"))).alias("distinct_passengers"),
        F.max("labelled").alias("labelled"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
    return per_file.join(deliveries, "file_name", "left").select(
        "file_name",
        "lines",
        "header_lines",
        "blank_lines",
        "parsed_rows",
        "rejected_lines",
        "distinct_passengers",
        "labelled",
        F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
        "first_loaded_at",
    )
