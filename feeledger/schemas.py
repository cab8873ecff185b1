"""Schemas of the two export formats and the stored ledgers."""

from dataclasses import dataclass

from feeledger import rules

MONEY_TYPE = "decimal(29,2)"
LINE_AMOUNT_TYPE = "decimal(12,2)"
SIMPLE_AMOUNT_TYPE = "decimal(15,2)"

# The fields of a full export, in file order, with their staging data types.
LEDGER_FIELDS = {
    "sr_no": "bigint",
    "trandate": "date",
    "acadyear": "string",
    "financialyear": "string",
    "category": "string",
    "entrymode": "string",
    "voucherno": "string",
    "rollno": "string",
    "admno": "string",
    "status": "string",
    "fee_category": "string",
    "branch_name": "string",
    "program": "string",
    "department": "string",
    "batch": "string",
    "receiptid": "string",
    "f_name": "string",
    "due_amount": LINE_AMOUNT_TYPE,
    "paid_amount": LINE_AMOUNT_TYPE,
    "concession_amount": LINE_AMOUNT_TYPE,
    "scholarship_amount": LINE_AMOUNT_TYPE,
    "rev_concession_amount": LINE_AMOUNT_TYPE,
    "write_off_amount": LINE_AMOUNT_TYPE,
    "adjusted_amount": LINE_AMOUNT_TYPE,
    "refund_amount": LINE_AMOUNT_TYPE,
    "fund_transfer_amount": LINE_AMOUNT_TYPE,
    "remarks": "string",
}
STAGING_COLUMNS = ("upload_id", "uploaded_at", *LEDGER_FIELDS)
AMOUNT_COLUMNS = tuple(
    name for name, dtype in LEDGER_FIELDS.items() if dtype == LINE_AMOUNT_TYPE
)
TEXT_COLUMNS = tuple(name for name, dtype in LEDGER_FIELDS.items() if dtype == "string")

# Maximum text field lengths declared by the format. Longer values are reported, never truncated.
TEXT_WIDTHS = {
    **dict.fromkeys(TEXT_COLUMNS, 50),
    **dict.fromkeys(("acadyear", "financialyear"), 15),
    **dict.fromkeys(
        ("fee_category", "branch_name", "program", "department", "batch"), 100
    ),
    **dict.fromkeys(("f_name", "remarks"), 255),
}

# Lines that match on these columns are duplicates, regardless of upload.
LINE_CONTENT_COLUMNS = (
    "trandate",
    "entrymode",
    "voucherno",
    "admno",
    "receiptid",
    "f_name",
    *AMOUNT_COLUMNS,
)

# Natural key that identifies a voucher across uploads.
VOUCHER_KEY = ("voucherno", "admno", "trandate")

# The fields of a simple export, in file order.
SIMPLE_FIELDS = {
    "voucher_number": "string",
    "trans_date": "date",
    "admission_number": "string",
    "display_receipt_number": "string",
    "roll_number": "string",
    "paid_date": "date",
    "due_amount": SIMPLE_AMOUNT_TYPE,
    "paid_amount": SIMPLE_AMOUNT_TYPE,
    "concession": SIMPLE_AMOUNT_TYPE,
    "scholarship": SIMPLE_AMOUNT_TYPE,
    "refund": SIMPLE_AMOUNT_TYPE,
}
SIMPLE_AMOUNT_COLUMNS = tuple(
    name for name, dtype in SIMPLE_FIELDS.items() if dtype == SIMPLE_AMOUNT_TYPE
)

# The five control totals, mapped to their source columns in each format.
LEDGER_CONTROL_SUMS = {
    "total_due": "due_amount",
    "total_paid": "paid_amount",
    "total_concession": "concession_amount",
    "total_scholarship": "scholarship_amount",
    "total_refund": "refund_amount",
}
SIMPLE_CONTROL_SUMS = dict(zip(LEDGER_CONTROL_SUMS, SIMPLE_AMOUNT_COLUMNS, strict=True))


@dataclass(frozen=True)
class Ledger:
    """Definition of a ledger: its entry modes, tables and column names.

    `key` identifies a header; `header_columns` and `detail_columns` list the columns after the key.
    """

    name: str
    modes: tuple[str, ...]
    amounts: tuple[str, ...]
    staged_document: str
    header_table: str
    detail_table: str
    document: str
    date: str
    year: str
    parent_id: str
    head_name: str
    key: tuple[str, ...]
    header_columns: tuple[str, ...]
    detail_columns: tuple[str, ...]


COLLECTION_LEDGER = Ledger(
    name=rules.COLLECTION,
    modes=rules.COLLECTION_MODES,
    amounts=rules.COLLECTION_AMOUNTS,
    staged_document="receiptid",
    header_table="commonfeecollection",
    detail_table="commonfeecollectionheadwise",
    document="displayreceiptno",
    date="paiddate",
    year="acadamicyear",
    parent_id="receiptid",
    head_name="headname",
    key=("upload_id", "displayreceiptno", "admno", "rollno", "paiddate"),
    header_columns=(
        "transid",
        "moduleid",
        "amount",
        "brid",
        "acadamicyear",
        "financialyear",
        "entrymode",
        "inactive",
    ),
    detail_columns=("headname", "transid", "moduleid", "headid", "brid", "amount"),
)
FINANCIAL_LEDGER = Ledger(
    name=rules.FINANCIAL,
    modes=rules.FINANCIAL_MODES,
    amounts=rules.FINANCIAL_AMOUNTS,
    staged_document="voucherno",
    header_table="financialtran",
    detail_table="financialtrandetail",
    document="voucherno",
    date="trandate",
    year="acadyear",
    parent_id="financialtranid",
    head_name="head_name",
    key=("upload_id", "voucherno", "trandate", "admno"),
    header_columns=(
        "transid",
        "moduleid",
        "amount",
        "crdr",
        "acadyear",
        "entrymode",
        "brid",
        "typeofconcession",
    ),
    detail_columns=(
        "head_name",
        "transid",
        "moduleid",
        "amount",
        "headid",
        "crcd",
        "brid",
    ),
)
LEDGERS = (COLLECTION_LEDGER, FINANCIAL_LEDGER)
LEDGER_TABLES = tuple(
    table for ledger in LEDGERS for table in (ledger.header_table, ledger.detail_table)
)
DETAIL_TABLES = tuple(ledger.detail_table for ledger in LEDGERS)

LOOKUP_TABLES = ("branches", "fee_modules", "entry_modes")
MASTER_TABLES = ("feecategory", "feetypes")

# Schemas of the tables that can seed a warehouse. A ledger table's first column is a header id.
TABLE_SCHEMAS = {
    "branches": "id bigint, branch_name string",
    "fee_modules": "moduleid bigint, module_name string",
    "entry_modes": "entry_modename string, crdr string, entrymodeno int",
    "feecategory": "fee_category string, br_id bigint",
    "feetypes": (
        "id bigint, fee_category int, f_name string, collection_id int, br_id bigint, seq_id int, "
        "fee_type_ledger string, fee_headtype bigint"
    ),
    "financialtran": (
        f"id bigint, moduleid bigint, transid string, admno string, amount {MONEY_TYPE}, crdr string, trandate date, "
        "acadyear string, entrymode int, voucherno string, brid bigint, typeofconcession int"
    ),
    "financialtrandetail": (
        f"financialtranid bigint, moduleid bigint, amount {MONEY_TYPE}, headid bigint, crcd string, brid bigint, "
        "head_name string"
    ),
    "commonfeecollection": (
        f"id bigint, moduleid bigint, transid string, admno string, rollno string, amount {MONEY_TYPE}, brid bigint, "
        "acadamicyear string, financialyear string, displayreceiptno string, entrymode int, paiddate date, inactive int"
    ),
    "commonfeecollectionheadwise": (
        f"receiptid bigint, moduleid bigint, headid bigint, headname string, brid bigint, amount {MONEY_TYPE}"
    ),
}
