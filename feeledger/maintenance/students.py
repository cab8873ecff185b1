"""Maintain each student's current attributes and build their change history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct, when

from feeledger.operators.blanks import fill_blanks
from feeledger.operators.grouping import aggregate_in_bounded_tasks
from feeledger.operators.upsert import MergedTable
from feeledger.sources.warehouse import Warehouse

STUDENTS_TABLE_NAME = "students"
ATTRIBUTE_COLUMNS = (
    "rollno",
    "status",
    "fee_category",
    "branch_name",
    "program",
    "batch",
)
STATE_COLUMNS = ("status", "fee_category", "branch_name")


def merge_students(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert the students in `lines` without rereading earlier uploads.

    Each attribute is stored with the date, upload id and serial number of its source line, so a
    late-arriving or blank value never overwrites a newer one and the merge is idempotent.
    """

    def build_versioned_attribute(name: str) -> Column:
        value = col(name)
        return when(
            value != "", struct("trandate", "upload_id", "sr_no", value.alias("value"))
        ).alias(name)

    def aggregate_students(df: DataFrame) -> DataFrame:
        date_columns = [
            col("trandate").alias(name) for name in ("first_date", "last_date")
        ]
        return _get_latest_attributes(
            df.select(
                "admno",
                *date_columns,
                *map(build_versioned_attribute, ATTRIBUTE_COLUMNS),
            )
        )

    # Partition the raw lines, because rows with versioned attributes are several times as wide.
    updates = aggregate_in_bounded_tasks(
        lines.filter(col("admno") != ""), ["admno"], aggregate_students
    )
    with warehouse.change() as draft:
        STUDENT_TABLE.upsert(draft, updates)


def _get_latest_attributes(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("admno").agg(
        F.min("first_date").alias("first_date"),
        *[F.max(name).alias(name) for name in ("last_date", *ATTRIBUTE_COLUMNS)],
    )


STUDENT_TABLE = MergedTable(STUDENTS_TABLE_NAME, _get_latest_attributes)


def get_current_students(warehouse: Warehouse) -> DataFrame:
    """Return one row per student with the latest value of each attribute, or `''` if it was never set."""
    students = aggregate_in_bounded_tasks(
        warehouse.read(STUDENTS_TABLE_NAME), ["admno"], STUDENT_TABLE.combine
    )
    return students.withColumns(
        {name: col(name)["value"] for name in ATTRIBUTE_COLUMNS}
    ).fillna("")


def student_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each student's state, with `valid_from` and `valid_to` dates.

    The last line of a day determines that day's state. Lines are aggregated by day first, so each
    account's window partition has at most one row per date.
    """
    student_window = Window.partitionBy("admno").orderBy("valid_from")
    state = struct(*STATE_COLUMNS)
    return (
        fill_blanks(lines.filter(col("admno") != ""))
        .groupBy("admno", col("trandate").alias("valid_from"))
        .agg(F.max(struct("upload_id", "sr_no", *STATE_COLUMNS)).alias("last_line"))
        .select(
            "admno",
            "valid_from",
            *[col("last_line")[name].alias(name) for name in STATE_COLUMNS],
        )
        .withColumn("unchanged", lag(state).over(student_window).eqNullSafe(state))
        .filter(~col("unchanged"))
        .select(
            "admno",
            row_number().over(student_window).alias("version"),
            "valid_from",
            lead("valid_from").over(student_window).alias("valid_to"),
            *STATE_COLUMNS,
        )
    )
