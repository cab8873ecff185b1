"""Business rules of the fee ledger: the entry modes and amount columns posted to each ledger."""

from dataclasses import dataclass

COLLECTION = "collection"
FINANCIAL = "financial"

# Canonical entry mode names used by the ledgers.
ORDINARY_MODES = ("RCPT", "JV", "PMT")
REVERSAL_MODES = ("REVRCPT", "REVJV", "REVPMT")
TRANSFER_MODE = "Fundtransfer"
COLLECTION_MODES = (*ORDINARY_MODES, *REVERSAL_MODES, TRANSFER_MODE)
FINANCIAL_MODES = (
    "DUE",
    "SCHOLARSHIP",
    "CONCESSION",
    "REVDUE",
    "REVSCHOLARSHIP",
    "REVCONCESSION",
)
POSTED_MODES = COLLECTION_MODES + FINANCIAL_MODES

# Both aid reversal modes share one name in the entry mode table.
AID_REVERSAL_MODES = ("REVSCHOLARSHIP", "REVCONCESSION")
AID_REVERSAL_LOOKUP_NAME = "SCHOLARSHIPREV/REVCONCESSION"

# Modes that a simple export posts as financial. All others, including reversals, are collections.
SIMPLE_FINANCIAL_MODES = ("DUE", "SCHOLARSHIP", "CONCESSION")

# Amount columns summed by each ledger.
COLLECTION_AMOUNTS = (
    "paid_amount",
    "adjusted_amount",
    "refund_amount",
    "fund_transfer_amount",
)
FINANCIAL_AMOUNTS = (
    "due_amount",
    "concession_amount",
    "scholarship_amount",
    "rev_concession_amount",
    "write_off_amount",
)

# Amount columns that increase a student's outstanding balance. The other six decrease it.
DEBIT_AMOUNTS = ("due_amount", "rev_concession_amount", "refund_amount")

# A fee head's module is determined by the first of these keywords that its name contains.
FINE_KEYWORD = "Fine"
MODULE_BY_KEYWORD = {FINE_KEYWORD: "academicmisc", "Mess": "hostel"}
DEFAULT_MODULE = "academic"

# Financial header codes: the aid type, and the mode numbers that the check sums filter on.
CONCESSION_TYPE = 1
SCHOLARSHIP_TYPE = 2
DUE_MODE_NUMBER = 0
AID_MODE_NUMBER = 15
DEBIT = "D"
CREDIT = "C"

# Suspense account for applicants and unclaimed credits.
POOLED_ACCOUNT = "SUSPENSE"

# Two-digit years are parsed as 1970 through this year.
LAST_TWO_DIGIT_YEAR = 2069


@dataclass(frozen=True)
class Dialect:
    """Parsing options for an export: the number of preamble lines and the date formats to try, in order."""

    preamble_lines: int
    date_forms: tuple[str, ...]


# In a full export, dates ending in a year are month-first with slashes and day-first with dashes or dots.
LEDGER_DIALECT = Dialect(
    preamble_lines=6,
    date_forms=(
        "yyyy-M-d",
        "yyyy/M/d",
        "d-M-yyyy",
        "d.M.yyyy",
        "M/d/yyyy",
        "M/d/yy",
        "d-MMM-yyyy",
        "d-MMM-yy",
    ),
)
SIMPLE_DIALECT = Dialect(preamble_lines=0, date_forms=("yyyy-M-d",))
