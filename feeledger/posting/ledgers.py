"""Build the collection and financial ledgers: one header per document, one detail row per fee head."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from feeledger.functions.modes import inactive_flag
from feeledger.operators.joins import Lookup
from feeledger.operators.upsert import log_uploads, filter_unprocessed_uploads
from feeledger.posting.headers import (
    aggregate_headers_with_heads,
    select_ledger_lines,
    select_postable_lines,
    hash_header_key,
)
from feeledger.posting.lookups import Lookups, build_head_lookup
from feeledger.posting.masters import sync_fee_types
from feeledger.schemas import LEDGERS, Ledger
from feeledger.sources.scratch import materialize
from feeledger.sources.warehouse import Transaction, Snapshot, Warehouse

POSTED_UPLOADS_TABLE = "posted_uploads"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def build_headers(totals: DataFrame, lookups: Lookups) -> DataFrame:
    """Enrich the output of `aggregate_headers` or `aggregate_headers_with_heads` with branch, module and mode."""
    lead_columns = {
        "moduleid": lookups.module_id(col("lead.f_name")),
        "acadyear": col("lead.acadyear"),
        "financialyear": col("lead.financialyear"),
        "inactive": inactive_flag(col("lead.entrymode")),
    }
    headers = lookups.with_mode_code(
        lookups.with_branch(totals, col("lead.branch_name"))
    )
    return headers.withColumns(lead_columns).drop("lead")


def build_parent_headers(
    lines: DataFrame, ledger: Ledger, lookups: Lookups
) -> DataFrame:
    """Build the minimal headers needed to derive the ledger's detail rows."""
    totals = aggregate_headers_with_heads(
        select_ledger_lines(lines, ledger), lead_through="branch_name"
    )
    parent_headers = lookups.with_branch(totals, col("lead.branch_name"))
    return (
        lookups.with_mode_code(parent_headers)
        if "crcd" in ledger.detail_columns
        else parent_headers
    )


def build_details(
    parent_headers: DataFrame, lookups: Lookups, heads: Lookup
) -> DataFrame:
    """Explode each header's `heads` array into one detail row per fee head, keeping the other header columns.

    The `heads` argument must come from `build_head_lookup` on an already synced master. Blank heads and
    heads of unknown branches have no fee type: they count toward the header amount but get no detail row.
    """
    exploded = (
        parent_headers.filter("branch_known")
        .drop("amount")
        .select("*", inline("heads"))
        .drop("heads")
    )
    non_blank = exploded.filter(col("f_name") != "").withColumn(
        "moduleid", lookups.module_id(col("f_name"))
    )
    return heads.join(
        non_blank.withColumnRenamed("crdr", "crcd"), ["f_name", "brid"], "inner"
    )


def select_ledger_columns(
    df: DataFrame, ledger: Ledger, *columns: Column | str
) -> DataFrame:
    """Add `transid` to headers or details, apply the ledger's column names, and select `columns`."""
    column_mapping = {
        "document": ledger.document,
        "trandate": ledger.date,
        "acadyear": ledger.year,
        "f_name": ledger.head_name,
    }
    return (
        df.withColumn("transid", hash_header_key())
        .withColumnsRenamed(column_mapping)
        .select(*columns)
    )


def post_lines(
    draft: Transaction, lines: DataFrame, lookups: Lookups | None = None
) -> None:
    """Sync the fee types, then append the lines' headers and details to the four ledger tables.

    All four tables reuse a single aggregation of the lines. Previously posted uploads are skipped,
    whether they arrived as files or as staged lines.
    """
    lines, lookups = filter_unprocessed_uploads(
        draft, lines, POSTED_UPLOADS_TABLE
    ), lookups or Lookups.of(draft)
    if lines is None:
        return

    def sync_and_build_head_lookup() -> Lookup:
        sync_fee_types(draft, lines, lookups)
        return build_head_lookup(draft.read("feetypes"))

    (headers, id_range_size), heads, _ = draft.concurrently(
        partial(_build_numbered_headers, lines, lookups),
        sync_and_build_head_lookup,
        partial(log_uploads, draft, lines, POSTED_UPLOADS_TABLE),
    )
    writes = []
    for ledger in LEDGERS:
        high_water_mark = get_header_id_high_water_mark(draft, ledger)
        reserve_header_ids(draft, ledger, high_water_mark + id_range_size)
        new_headers = headers.filter(col("ledger") == ledger.name).withColumn(
            "id", col("number") + high_water_mark
        )
        writes.append(partial(_append_headers, draft, ledger, new_headers))
        writes.append(
            partial(append_details, draft, ledger, new_headers, lookups, heads)
        )
    draft.concurrently(*writes)


def append_postings(warehouse: Warehouse, lines: DataFrame) -> None:
    """Post the staged lines of complete uploads, committing all tables in one transaction."""
    with warehouse.change() as draft:
        post_lines(draft, lines)


def get_header_id_high_water_mark(snapshot: Snapshot, ledger: Ledger) -> int:
    """Return an upper bound on header ids and detail parent ids, so new headers never match orphaned details.

    The tables are scanned only if the ledger has never been posted to in this warehouse. After that
    the value comes from a counter, which also prevents the ids of deleted headers from being reused.
    """
    if _get_id_counter_name(ledger) in snapshot.counters:
        return snapshot.counters[_get_id_counter_name(ledger)]
    if not snapshot.has(ledger.header_table):
        return 0
    ids = (
        snapshot.read(ledger.header_table)
        .select("id")
        .union(snapshot.read(ledger.detail_table).select(ledger.parent_id))
    )
    return ids.agg(greatest(F.max("id"), lit(0))).first()[0]


def reserve_header_ids(
    draft: Transaction, ledger: Ledger, high_water_mark: int
) -> None:
    """Set the ledger's id counter so that future header ids are greater than `high_water_mark`."""
    draft.set_counter(_get_id_counter_name(ledger), high_water_mark)


def _get_id_counter_name(ledger: Ledger) -> str:
    return f"{ledger.header_table}.highest_id"


def _build_numbered_headers(
    lines: DataFrame, lookups: Lookups
) -> tuple[DataFrame, int]:
    """Return the materialized headers of both ledgers with a unique 1-based `number`, and its upper bound."""
    totals = aggregate_headers_with_heads(select_postable_lines(lines)).withColumn(
        "row", monotonically_increasing_id()
    )
    headers = materialize(build_headers(totals, lookups), "headers", compact=True)
    # Assign each partition a block of numbers sized to the largest partition to avoid a global sort.
    partition_id = shiftright("row", _ROW_INDEX_BITS)
    row_number = col("row").bitwiseAND((1 << _ROW_INDEX_BITS) - 1) + 1
    num_blocks, block_size = headers.agg(
        zeroifnull(F.max(partition_id + 1)), zeroifnull(F.max(row_number))
    ).first()
    return (
        headers.withColumn("number", partition_id * block_size + row_number),
        num_blocks * block_size,
    )


def _append_headers(draft: Transaction, ledger: Ledger, headers: DataFrame) -> None:
    draft.append(
        ledger.header_table,
        select_ledger_columns(
            headers, ledger, "id", *ledger.key, *ledger.header_columns
        ),
    )


def append_details(
    draft: Transaction,
    ledger: Ledger,
    headers: DataFrame,
    lookups: Lookups,
    heads: Lookup,
) -> DataFrame:
    """Build and append the details for headers that already have an `id`, and return the written rows."""
    details = build_details(
        headers.withColumnRenamed("id", ledger.parent_id), lookups, heads
    )
    projected = select_ledger_columns(
        details, ledger, ledger.parent_id, "upload_id", *ledger.detail_columns
    )
    return draft.append(ledger.detail_table, projected.drop("transid"))
