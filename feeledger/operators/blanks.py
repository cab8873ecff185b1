"""Normalise blank values in staged lines."""

from pyspark.sql import DataFrame

from feeledger.schemas import AMOUNT_COLUMNS


def fill_blanks(lines: DataFrame) -> DataFrame:
    """Replace null strings with `''` and null amounts with 0, so that blanks group and sum like other values.

    Filter first where possible: predicates on a filled column are not pushed down to the Parquet scan.
    """
    return lines.fillna("").fillna(
        0, [name for name in AMOUNT_COLUMNS if name in lines.columns]
    )
