"""Reader for SQL dump text, the form in which wikis publish their tables.

A dump has one ``INSERT INTO `table` VALUES (...),(...);`` statement per line, among other
lines.  Text stands in single quotes, with a backslash before quotes, backslashes and the
letters that stand for control characters.  Lines are read in parallel and taken apart by
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A value: text in quotes, or a number or word without any.
VALUE = r"'[^'\\]*+(?:\\.[^'\\]*+)*+'|[^\s,()';]++"
#: Letters after a backslash and the characters they stand for; any other stands for itself.
CONTROLS = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}


def _plain(value: Column) -> Column:
    """The value without quotes and backslashes; the bare word NULL is NULL."""
    inner = F.substring(value, F.lit(2), F.length(value) - 2)

    def unescaped(part: Column) -> Column:
        for letter, character in CONTROLS.items():
            part = F.replace(part, F.lit(f"\\{letter}"), F.lit(character))
        return F.replace(part, F.lit("\\"), F.lit(""))

    # Backslashes come in pairs or before another character, so the pairs are taken out first.
    text = F.array_join(F.transform(F.split(inner, r"\\\\"), unescaped), "\\")
    quoted = value.startswith("'")
    return F.when(quoted & F.contains(inner, F.lit("\\")), text).when(quoted, inner).when(F.upper(value) != "NULL", value)


def read_sql_dump(spark: SparkSession, path: str, table: str, schema: StructType) -> DataFrame:
    """Rows that the dump at ``path`` inserts into ``table``; values follow the order of ``schema``.

    Other lines and statements for other tables are passed over.  A statement whose number of
    values is no multiple of the columns raises an error.
    """
    n = len(schema)
    statement = rf"^INSERT INTO `{table}` (?:\([^()]*\) )?VALUES "
    lines = spark.read.option("lineSep", "\n").text(path).where(F.col("value").rlike(statement))
    values = lines.select(F.regexp_extract_all(F.regexp_replace("value", statement, ""), F.lit(VALUE), F.lit(0)).alias("values"))
    uneven = F.raise_error(F.lit(f"a statement for {table} has rows with another number of values than {n}"))
    checked = values.select(F.when(F.size("values") % n == 0, F.col("values")).otherwise(uneven).alias("values"))
    firsts = F.sequence(F.lit(0), F.size("values") - n, F.lit(n))
    rows = checked.where(F.size("values") > 0).select(F.explode(F.transform(firsts, lambda i: F.slice("values", i + 1, n))).alias("row"))
    return rows.select(*[_plain(F.col("row")[i]).cast(f.dataType).alias(f.name) for i, f in enumerate(schema)])
