"""Lookups that resolve branches, modules, entry modes and fee heads to their ids.

Duplicate names in a lookup table resolve to the highest id or number, so joins never duplicate rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    create_map,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from feeledger import rules
from feeledger.functions.modes import listed_mode, module_of
from feeledger.operators.joins import Lookup, estimate_table_size
from feeledger.schemas import LOOKUP_TABLES
from feeledger.sources.warehouse import Snapshot

UNKNOWN_BRANCH_ID = 0


def get_branch_ids(branches: DataFrame) -> DataFrame:
    """Return one `brid` per `branch_name`, excluding blank names."""
    return (
        branches.filter(col("branch_name") != "")
        .groupBy("branch_name")
        .agg(F.max("id").alias("brid"))
    )


def get_module_ids(fee_modules: DataFrame) -> DataFrame:
    """Return one `moduleid` for each of the three modules that a fee head can belong to."""
    is_used = col("module_name").isin(
        rules.DEFAULT_MODULE, *rules.MODULE_BY_KEYWORD.values()
    )
    return (
        fee_modules.filter(is_used)
        .groupBy("module_name")
        .agg(F.max("moduleid").alias("moduleid"))
    )


def get_mode_codes(entry_modes: DataFrame) -> DataFrame:
    """Return one `entrymodeno` and debit/credit indicator `crdr` per posted entry mode."""
    is_used = col("entry_modename").isin(
        rules.AID_REVERSAL_LOOKUP_NAME, *rules.POSTED_MODES
    )
    return (
        entry_modes.filter(is_used)
        .groupBy("entry_modename")
        .agg(F.max(struct("entrymodeno", "crdr")).alias("code"))
        .select("entry_modename", "code.*")
    )


def get_head_ids(feetypes: DataFrame) -> DataFrame:
    """Return one `headid` per `f_name` and `brid`."""
    return feetypes.groupBy("f_name", col("br_id").alias("brid")).agg(
        F.max("id").alias("headid")
    )


@dataclass(frozen=True)
class Lookups:
    """The three lookup tables, each loaded lazily and cached for reuse across postings.

    They do not grow with the ledger, so each is read as a single partition. The few modules and modes
    used in posting are inlined as literals.
    """

    branches: DataFrame | None = None
    fee_modules: DataFrame | None = None
    entry_modes: DataFrame | None = None

    @classmethod
    def of(cls, snapshot: Snapshot) -> "Lookups":
        return cls(**snapshot.read_all(filter(snapshot.has, LOOKUP_TABLES)))

    @cached_property
    def _branch_ids(self) -> Lookup:
        return Lookup(get_branch_ids(self.branches.coalesce(1))).named("_name", "brid")

    @cached_property
    def _module_ids(self) -> list[Row]:
        return get_module_ids(self.fee_modules.coalesce(1)).collect()

    @cached_property
    def _mode_codes(self) -> list[Row]:
        return get_mode_codes(self.entry_modes.coalesce(1)).collect()

    def every_branch(self) -> Column:
        """Return an array of all branch ids in ascending order, as a scalar subquery."""
        return self.branches.coalesce(1).agg(sort_array(collect_list("id"))).scalar()

    def module_id(self, fee_head: Column) -> Column:
        """Return the fee head's module id, or null if the module is not in the lookup table."""
        return _lookup_field(module_of(fee_head), self._module_ids, "moduleid").cast(
            "bigint"
        )

    def with_branch(self, df: DataFrame, branch_name: Column) -> DataFrame:
        """Add `branch_known` and `brid`, which is 0 for an unknown branch."""
        return (
            self._branch_ids.join(df.withColumn("_name", branch_name), ["_name"])
            .withColumns(
                {
                    "branch_known": isnotnull("brid"),
                    "brid": coalesce("brid", lit(UNKNOWN_BRANCH_ID)),
                }
            )
            .drop("_name")
        )

    def with_mode_code(self, headers: DataFrame) -> DataFrame:
        """Add the lead line's mode number `entrymode` and its debit/credit indicator `crdr`.

        For an unknown mode, `crdr` is blank and `entrymode` is 0 in the financial ledger and null in
        the collection ledger.
        """
        mode = listed_mode(col("lead.entrymode"))
        default_number = when(col("ledger") == rules.FINANCIAL, 0)
        number, crdr = (
            _lookup_field(mode, self._mode_codes, name)
            for name in ("entrymodeno", "crdr")
        )
        return headers.withColumns(
            {
                "entrymode": coalesce(number, default_number),
                "crdr": coalesce(crdr, lit("")),
            }
        )


def _lookup_field(key: Column, rows: Sequence[Row], field: str) -> Column:
    """Return `field` from the row whose first column equals `key`, or null if there is no match."""
    pairs = [lit(value) for row in sorted(rows) for value in (row[0], row[field])]
    return create_map(*pairs)[key] if pairs else lit(None)


def build_head_lookup(feetypes: DataFrame) -> Lookup:
    """Build a lookup from `get_head_ids`, estimating its size from the master to avoid an extra aggregation."""
    return Lookup(
        get_head_ids(feetypes),
        at_most=estimate_table_size(feetypes.select("id", "f_name", "br_id"))[1],
    )
