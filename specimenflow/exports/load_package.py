"""Package the export for a manual MySQL bulk load, with control totals for reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    encode,
    lit,
    nullif,
    replace,
    when,
)

from specimenflow.exports import fit
from specimenflow.exports.rows import build_export_rows
from specimenflow.exports.table import EXPORT_TABLE
from specimenflow.operators.ordering import number_rows
from specimenflow.sinks.csv_files import HEADER_PART, write_header_part
from specimenflow.sources.csv_records import read_records, unquoted
from specimenflow.sources.inventory import Inventory
from specimenflow.sources.snapshot import profile
from specimenflow.storage.releases import Destination, Release
from specimenflow.storage.scratch import discarding_intermediates, materialize

DDL_FILE = f"{EXPORT_TABLE}.sql"
LOAD_FILE = f"{EXPORT_TABLE}.csv"
CONTROL_TOTALS = "control_totals"

_ENCODING = "ISO-8859-1"
# All non-null values are quoted, so this unquoted marker is unambiguous.
_NULL_MARKER = "NULL"


def build_table_ddl(table: str = EXPORT_TABLE) -> str:
    """Build the MySQL DDL for the export table, with load instructions in a SQL comment."""
    columns = "".join(
        f"  `{name}` {definition},\n"
        for name, definition in fit.mysql_declarations().items()
    )
    return (
        f"CREATE TABLE IF NOT EXISTS `{table}` (\n{columns}  PRIMARY KEY (`id`)\n);\n"
        f"-- Join the parts of {LOAD_FILE} in order, then:\n"
        f"-- LOAD DATA LOCAL INFILE '{LOAD_FILE}' INTO TABLE `{table}`\n"
        f"--   CHARACTER SET {fit.CHARACTER_SET}\n"
        "--   FIELDS TERMINATED BY ',' ENCLOSED BY '\"' ESCAPED BY '' IGNORE 1 LINES;\n"
    )


def run_load_package(inventory: Inventory, destination: Destination) -> Release:
    """Publish the table DDL, a Latin-1 load file and its ``control_totals``.

    Rows that violate the table's column constraints go to ``quarantine``. Control totals are
    computed from the written file.
    """
    draft = destination.begin(inputs=inventory.paths.values())
    with discarding_intermediates(draft.spark):
        rows = materialize(build_export_rows(inventory), compact=True)
        draft.write(fit.QUARANTINE, rows.filter(~fit.fits()))
        draft.write(
            LOAD_FILE, number_rows(rows.filter(fit.fits()), "id"), _write_load_file
        )
        written_rows = read_load_file(draft.spark, draft.path_for(LOAD_FILE))
        draft.write(CONTROL_TOTALS, _compute_control_totals(draft.spark, written_rows))
    draft.write_text(DDL_FILE, build_table_ddl())
    return draft.publish()


def read_load_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a load file with all columns as strings."""
    records = read_records(spark, path, _ENCODING).filter(
        ~col("file").endswith(HEADER_PART)
    )
    fields = (col("fields")[index] for index in range(len(fit.MYSQL_TYPES)))
    values = (unquoted(nullif(field, lit(_NULL_MARKER))) for field in fields)
    return records.select(*values).toDF(*fit.MYSQL_TYPES)


def _write_load_file(rows: DataFrame, path: str) -> None:
    def format_field(name: str) -> Column:
        escaped = replace(col(name).cast("string"), lit('"'), lit('""'))
        return coalesce(concat(lit('"'), escaped, lit('"')), lit(_NULL_MARKER))

    # The text writer outputs a string's bytes without re-encoding them.
    line = encode(concat_ws(",", *map(format_field, fit.MYSQL_TYPES)), _ENCODING).cast(
        "string"
    )
    rows.select(line).write.text(path)
    write_header_part(rows.sparkSession, path, list(fit.MYSQL_TYPES))


def _compute_control_totals(spark: SparkSession, written_rows: DataFrame) -> DataFrame:
    sql_types = create_map(
        *(lit(item) for pair in fit.MYSQL_TYPES.items() for item in pair)
    )
    column_name = col("column_name")
    is_text = column_name.isin(*fit.TEXT_COLUMNS)
    return profile(spark, {EXPORT_TABLE: written_rows}).select(
        column_name,
        array_position(lit(written_rows.columns), column_name)
        .cast("int")
        .alias("ordinal"),
        sql_types[column_name].alias("sql_type"),
        when(is_text, fit.CHARACTER_SET).alias("character_set"),
        when(is_text, fit.COLLATION).alias("collation_name"),
        "row_count",
        "null_count",
        "distinct_count",
    )
