"""Graph reports on accounts connected by shared roll numbers or fund transfers."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from feeledger import rules
from feeledger.functions.amounts import net_amount, total
from feeledger.functions.modes import has_mode
from feeledger.operators.blanks import fill_blanks
from feeledger.operators.components import with_connected_component
from feeledger.operators.joins import Lookup, lookup_join, estimate_table_size
from feeledger.sources.scratch import materialize

# Prune visited accounts at this hop interval, so that later hops scan only the remaining accounts.
_PRUNE_INTERVAL_HOPS = 8


def find_linked_accounts(lines: DataFrame) -> DataFrame:
    """Return each account's connected component, linked by shared roll numbers, with its size and balance."""
    account_rolls = materialize(
        fill_blanks(lines.filter(col("admno") != ""))
        .groupBy("admno", "rollno")
        .agg(total(net_amount()).alias("net")),
        "roll-uses",
    )
    # Link each account to the lowest `admno` sharing its roll number, to avoid generating all pairs.
    shared_rolls = (
        account_rolls.filter(col("rollno") != "")
        .groupBy("rollno")
        .agg(F.min("admno").alias("b"), F.count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = lookup_join(
        account_rolls, materialize(shared_rolls, "shared-rolls"), ["rollno"], "inner"
    )
    accounts = with_connected_component(
        account_rolls.groupBy("admno").agg(total("net").alias("net")),
        "admno",
        edges.select(col("admno").alias("a"), "b"),
    )
    components = (
        accounts.groupBy("component")
        .agg(
            F.min("admno").alias("lowest"),
            F.count("*").alias("size"),
            total("net").alias("balance"),
        )
        .filter(col("size") > 1)
    )
    return lookup_join(
        accounts, materialize(components, "account-groups"), ["component"]
    ).select(
        "admno",
        coalesce("lowest", "admno").alias("group_admno"),
        coalesce("size", lit(1)).alias("group_size"),
        coalesce("balance", "net").alias("group_balance"),
    )


def find_reachable_accounts(
    lines: DataFrame, source: str = rules.POOLED_ACCOUNT
) -> DataFrame:
    """Find accounts reachable from `source` by fund transfers, with their minimum hop count and predecessor.

    The breadth-first search goes from sending accounts to vouchers, then from vouchers to receiving
    accounts. This avoids a Cartesian product for vouchers with many legs on both sides.
    """
    voucher_key = ["voucherno", "trandate"]
    legs = materialize(
        lines.filter(
            has_mode(rules.TRANSFER_MODE)
            & (col("voucherno") != "")
            & (col("admno") != "")
        )
        .groupBy(*voucher_key, "admno")
        .agg(F.sum("fund_transfer_amount").alias("moved")),
        "transfer-legs",
    )
    outgoing_legs = legs.filter(col("moved") < 0)
    incoming_legs = legs.filter((col("moved") > 0) & (col("admno") != source))

    # No lookup is larger than `legs`, so if that can be broadcast, none needs its own size estimate.
    _, max_size = estimate_table_size(legs)
    compacted_levels: list[DataFrame] = []
    recent_levels: list[DataFrame] = []
    frontier_legs = outgoing_legs.filter(col("admno") == source)
    for hops in count(1):
        vouchers = Lookup(
            frontier_legs.groupBy(*voucher_key).agg(F.min("admno").alias("via_admno")),
            at_most=max_size,
        )
        candidates = vouchers.join(incoming_legs, voucher_key, "inner").select(
            "admno", lit(hops).alias("hops"), "via_admno"
        )
        frontier = materialize(
            _find_newly_reached_accounts([*recent_levels, candidates], hops),
            "transfer-level",
        )
        recent_levels.append(frontier)
        if frontier.isEmpty():
            return reduce(DataFrame.union, compacted_levels + recent_levels)
        if len(recent_levels) == _PRUNE_INTERVAL_HOPS:
            compacted_levels.append(
                materialize(
                    reduce(DataFrame.union, recent_levels).hint("rebalance"),
                    "transfer-levels",
                )
            )
            visited = Lookup(compacted_levels[-1].select("admno"), at_most=max_size)
            recent_levels = []
            incoming_legs = materialize(
                visited.join(incoming_legs, ["admno"], "left_anti"), "transfer-legs"
            )
        frontier_legs = Lookup(frontier.select("admno"), at_most=max_size).join(
            outgoing_legs, ["admno"], "left_semi"
        )


def _find_newly_reached_accounts(levels: list[DataFrame], hops: int) -> DataFrame:
    """Return the accounts first reached at depth `hops`, each with its lowest predecessor `via_admno`."""
    return (
        reduce(DataFrame.union, levels)
        .groupBy("admno")
        .agg(F.min("hops").alias("hops"), F.min("via_admno").alias("via_admno"))
        .filter(col("hops") == hops)
    )
