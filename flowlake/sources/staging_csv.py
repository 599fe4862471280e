"""Staging tables as semicolon-separated text with a header, and bulk loading them back.

Dialect: separator ``;``, one header line per file, NULL as an empty field,
and text fields quoted with ``"`` (inner quotes doubled) when they hold ``;``,
a quote, a line break or outer white space, which is kept; an empty string is
written as ``""`` so that it stays apart from NULL. Spark's CSV writer trims
or leaves such values unquoted, so lines, the header of each file included,
are formatted as column expressions and written as text.
Columns bind by position when loading (the fact header says ``Date``).
Files can be compressed, which saves most of their size: figures have many zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.schemas import MEASURE_TYPE
from flowlake.session import session_conf
from flowlake.sources import catalog

SEP = ";"
#: Stored data for one compressed file, which only one task can read later.
COMPRESSED_FILE_INPUT = 16 * 1024 * 1024
_NEEDS_QUOTES = r'[;"\r\n]|\A\s|\s\z'


def _field(c: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when((c == F.lit("")) | c.rlike(_NEEDS_QUOTES), quoted).otherwise(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def delimited_lines(df: DataFrame) -> DataFrame:
    """One ``value`` line per row in the semicolon dialect."""
    fields = [_field(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(SEP, *fields).alias("value"))


def write_delimited(
    df: DataFrame, path: str, header: Sequence[str] | None = None, mode: str = "overwrite", compression: str = "none"
) -> None:
    """Write ``df`` as semicolon text files with a header line each, compressed by a codec of Spark's text writer."""
    spark = df.sparkSession
    names = list(header) if header is not None else df.columns
    # The low 33 bits of the id number the rows of a partition, and each partition is written as one file.
    first = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
    header_line = F.when(first, F.lit(SEP.join(names) + "\n")).otherwise("")
    scan = "spark.sql.files.maxPartitionBytes"
    with session_conf(spark, "spark.sql.files.maxRecordsPerFile", "0"), session_conf(
        spark, scan, spark.conf.get(scan) if compression == "none" else str(COMPRESSED_FILE_INPUT)
    ):
        delimited_lines(df).select(F.concat(header_line, "value").alias("value")).write.mode(mode).text(path, compression=compression)


def fact_header(measure: str) -> list[str]:
    return ["Date", "country_origin_id", "country_destination_id", measure]


def export_staging_csv(
    country: DataFrame, migration: DataFrame, remittance: DataFrame, out_dir: str, mode: str = "overwrite", compression: str = "none"
) -> dict[str, str]:
    """Write the three staging tables as folders ``country``, ``migration``, ``remittance`` under ``out_dir``."""
    out = out_dir.rstrip("/")
    targets = {"country": f"{out}/country", "migration": f"{out}/migration", "remittance": f"{out}/remittance"}
    write_delimited(country.select("id", "country"), targets["country"], mode=mode, compression=compression)
    write_delimited(
        migration.select("date", "country_origin_id", "country_destination_id", "migration"),
        targets["migration"],
        header=fact_header("migration"),
        mode=mode,
        compression=compression,
    )
    write_delimited(
        remittance.select("date", "country_origin_id", "country_destination_id", "remittance"),
        targets["remittance"],
        header=fact_header("remittance"),
        mode=mode,
        compression=compression,
    )
    return targets


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, failfast: bool = True, header: bool = True
) -> DataFrame:
    """Read semicolon text (skipping a header line when ``header``), binding columns to ``schema`` by position.

    Only text columns can hold line breaks; files without any are split among tasks.
    """
    has_text = any(isinstance(f.dataType, T.StringType) for f in schema.fields)
    return (
        spark.read.schema(schema)
        .option("sep", SEP)
        .option("header", header)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", has_text)
        .option("nullValue", "\u0001")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST" if failfast else "PERMISSIVE")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def country_schema() -> T.StructType:
    return T.StructType([T.StructField("id", T.LongType()), T.StructField("country", T.StringType())])


def staged_fact_schema(measure: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("country_origin_id", T.LongType()),
            T.StructField("country_destination_id", T.LongType()),
            T.StructField(measure, MEASURE_TYPE),
        ]
    )


def parse_all(df: DataFrame) -> int:
    """Force every field of every row to be parsed; returns the row count.

    A plain count lets the reader skip parsing, and so does a count of a
    never-NULL expression; a sum over a hash of all fields does not.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.hash(*df.columns).cast("long")).alias("h")).collect()[0]
    return row["n"]


def load_fact_csv(
    spark: SparkSession,
    path: str,
    measure: str,
    table: str | None = None,
    layer: str = "staging",
    mode: str = "errorifexists",
    header: bool = True,
) -> DataFrame:
    """Bulk-load a fact folder into ``<layer>.<table>``; any field that does not parse fails before writing."""
    loaded = read_delimited(spark, path, staged_fact_schema(measure), header=header)
    name = table or f"{measure}_loaded"

    def every_field_parses() -> None:
        parse_all(loaded)
        return None

    catalog.publish(spark, layer, {name: loaded}, mode=mode, checks={"fields": every_field_parses})
    return catalog.read_published(spark, layer, name)
