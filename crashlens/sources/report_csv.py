"""Parsing delivered CSV report lines into the typed 46-column raw report table.

Lines arrive as rows (file name, line number, text), so parsing is a per-row expression and
runs in parallel over any number of files, batch or streaming.  A line is split into fields
with one regular expression (comma separator, double-quote quoting, doubled quotes inside
quoted fields) and is bad unless the fields re-assemble to exactly the line, there are exactly
46 of them and none is at fault: ID, Severity and Start_Time are present, Severity is 1 to 4 and
every non-empty field parses as its column's type.  Bad lines go to a quarantine table with their
file name and number; ``explain_bad_lines`` says what is wrong with each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.timeparts import parse_timestamp
from crashlens.schema import RAW_COLUMNS, RAW_FIELDS

HEADER = ",".join(RAW_COLUMNS)

# One field with its leading comma: a quoted field ("" escapes a quote) or an unquoted run.
# Possessive quantifiers keep long quoted texts from deep regex backtracking.
_FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'

# Accepted text forms per type.
_INT = r"^[+-]?[0-9]+\z"
_DOUBLE = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"
_BOOL = r"^(True|False)\z"

# Fields that a good line must have.
_REQUIRED = ("ID", "Severity", "Start_Time")

# Types by the names the reports on deliveries use, from narrow to wide.
TYPE_NAMES = {T.IntegerType(): "int", T.DoubleType(): "double", T.BooleanType(): "boolean",
              T.TimestampNTZType(): "timestamp", T.StringType(): "string"}


@dataclass
class ParsedLines:
    good: DataFrame
    bad: DataFrame


def reads_as(text: Column, type_name: str) -> Column:
    """Whether non-null text has the form and range of a type of ``TYPE_NAMES``."""
    if type_name == "int":
        return text.rlike(_INT) & text.try_cast("int").isNotNull()
    if type_name == "double":
        return text.rlike(_DOUBLE) & text.try_cast("double").isNotNull()
    if type_name == "boolean":
        return text.rlike(_BOOL)
    if type_name == "timestamp":
        return parse_timestamp(text).isNotNull()
    return F.lit(True)


def split_report_lines(lines: DataFrame) -> DataFrame:
    """The data lines of (file_name, line_no, line) rows with three more columns: ``_f``, the unquoted
    fields (null where empty), ``_quoted_well``, whether the fields re-assemble to the line, and
    ``_whole``, whether they do and there is exactly one for each column.

    A byte-order mark and one trailing carriage return are cut; headers and empty lines are left out.
    """
    text = F.when(F.startswith(F.col("line"), F.lit("\ufeff")), F.expr("substring(line, 2)")).otherwise(F.col("line"))
    text = F.when(F.endswith(text, F.lit("\r")), F.left(text, F.length(text) - 1)).otherwise(text)
    staged = lines.withColumn("_text", text).where(
        (F.col("_text") != "") & (F.col("_text") != F.lit(HEADER)))
    split = staged.select(
        "file_name", "line_no", "line",
        F.concat(F.lit(","), F.col("_text")).alias("_prefixed"),
    ).withColumn("_parts", F.regexp_extract_all(F.col("_prefixed"), F.lit(_FIELD), 0))
    quoted_well = F.array_join("_parts", "") == F.col("_prefixed")
    return split.select(
        "file_name", "line_no", "line", quoted_well.alias("_quoted_well"),
        (quoted_well & (F.size("_parts") == len(RAW_FIELDS))).alias("_whole"),
        F.expr(
            "transform(_parts, x -> CASE WHEN substring(x, 2, 1) = '\"' "
            "THEN nullif(replace(substring(x, 3, length(x) - 3), '\"\"', '\"'), '') "
            "WHEN length(x) > 1 THEN substring(x, 2) END)"
        ).alias("_f"),
    )


def _field_faults() -> Column:
    """For each field null or what is wrong with it: ``missing``, ``type`` or ``range``.

    All checks are one array expression, which keeps the plan small: the field array is referenced
    once, so the split runs only a few times per line however many fields there are.
    """
    rules = F.array(*[F.lit(n if n in _REQUIRED else TYPE_NAMES[t]) for n, t in RAW_FIELDS])

    def fault(text: Column, rule: Column) -> Column:
        wrong = F.lit("type")
        return (
            F.when(text.isNull(), F.when(rule.isin(*_REQUIRED), F.lit("missing")))
            .when(rule.isin("string", "ID"), F.lit(None).cast("string"))
            .when(rule == "boolean", F.when(~reads_as(text, "boolean"), wrong))
            .when(rule == "double", F.when(~reads_as(text, "double"), wrong))
            .when(rule.isin("timestamp", "Start_Time"), F.when(~reads_as(text, "timestamp"), wrong))
            .otherwise(F.when(~reads_as(text, "int"), wrong).when((rule == "Severity") & ~text.try_cast("int").between(1, 4), F.lit("range")))
        )

    return F.zip_with("_f", rules, fault)


def parse_report_lines(lines: DataFrame) -> ParsedLines:
    """Split (file_name, line_no, line) rows into typed reports and quarantined lines."""
    fine = F.forall(_field_faults(), lambda fault: fault.isNull())
    marked = split_report_lines(lines).withColumn("_good", F.coalesce(F.col("_whole") & fine, F.lit(False)))
    typed = []
    for i, (name, dtype) in enumerate(RAW_FIELDS):
        text = F.get("_f", F.lit(i))
        value = text == "True" if isinstance(dtype, T.BooleanType) else text.try_cast(dtype)
        typed.append(value.alias(name))
    good = marked.where(F.col("_good")).select(*typed)
    bad = marked.where(~F.col("_good")).select("file_name", "line_no", "line")
    return ParsedLines(good, bad)


def explain_bad_lines(lines: DataFrame) -> DataFrame:
    """One row per fault of each line that ``parse_report_lines`` quarantines.

    ``position`` counts fields from 1, and ``value`` is the field's text. A line with another number
    of fields gives one row at position 0 with the fault ``field_count`` and that number; one whose
    quotes do not match gives one with the fault ``quoting``.
    """
    names = F.array(*[F.lit(n) for n in RAW_COLUMNS])
    one = lambda position, name, fault, value: F.struct(
        position.cast("int").alias("position"), name.alias("column_name"), fault.alias("fault"), value.alias("value"))
    nothing = F.lit(None).cast("string")
    count = F.size("_f")
    of_fields = F.filter(
        F.transform(_field_faults(), lambda fault, i: one(i + 1, F.get(names, i), fault, F.get("_f", i))),
        lambda x: x["fault"].isNotNull())
    faults = (F.when(~F.col("_quoted_well"), F.array(one(F.lit(0), nothing, F.lit("quoting"), nothing)))
              .when(count != len(RAW_FIELDS), F.array(one(F.lit(0), nothing, F.lit("field_count"), count.cast("string"))))
              .otherwise(of_fields))
    return split_report_lines(lines).select("file_name", "line_no", F.inline(faults))
