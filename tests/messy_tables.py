"""A small synthetic dataset in which nearly every row is an edge case.

Values are sampled from short lists, so duplicate keys, ties and blank values are frequent.
"""

import datetime
import itertools
import random

from feeledger import rules
from feeledger.schemas import AMOUNT_COLUMNS, LEDGERS
from tests.support import make_staging_line

BLANKS = ["", None]
UNEXPECTED_MODES = ["OPENING", "due", "a/b=%c " * 50, *BLANKS]
MODES = [
    *rules.POSTED_MODES,
    *["DUE", "RCPT"] * 6,
    "REVRCPT",
    "Fundtransfer",
    *UNEXPECTED_MODES,
]
FEE_HEADS = ["Tuition Fee"] * 4 + [
    "Mess Fee",
    "Mess Fine",
    "library fine",
    'Émile\'s "Fee"',
    "émile",
    "𝔉ee",
    "ﬁne",
    " ",
]
BRANCHES = ["North"] * 4 + ["South", "Zero", "north", "Nörth ", *BLANKS]
ACCOUNTS = [rules.POOLED_ACCOUNT] * 4 + [
    "A1",
    "A2",
    "a1",
    "A1|x",
    "𝔄",
    "\uffee",
    *BLANKS,
]
RECEIPTS = ["R1", "R2", "R3", " ", "451000000000", "451000000001", *BLANKS]
VOUCHERS = ["V1", "V2", "V10", *BLANKS]
YEARS = ["2022-2023", "2023-2024", "2023-2024", "x" * 16, *BLANKS]
DATES = "1970-01-01 2023-06-30 2023-07-01 2024-03-31 2024-04-01 2024-05-31 2024-06-03 2024-06-30 2034-07-01".split()
AMOUNTS = [0, 0, 0, 0, 0, 0, None, None, 100, -100, "0.01", "9999999999.99"]
UPLOAD_TIMESTAMPS = {
    7: "2024-05-16 23:59:59",
    8: "2024-05-16",
    20: "2024-06-02",
    300: "2025-01-01",
}

TYPICAL_DATES = [
    "2024-7-1",
    "2024/07/01",
    " 1-7-2024 ",
    "1.7.2024 10:00",
    "7/1/2024",
    "7/7/24",
    "01-JUL-2024",
]
OUTLIER_DATES = ["1-jul-69", "1-Jul-70", "2/29/00", "12/31/99", "1500-03-01"]
INVALID_DATES = [
    "13/7/2024",
    "2023-02-29",
    "1-July-2024",
    "0000-00-00",
    "2024-07-01T10",
    "",
]
INVALID_AMOUNTS = ["1E+10", '"1,000"', "NaN", "1d"]
AMOUNT_TEXTS = (
    ["0"] * 60
    + ["", " ", "12", " +1.005 ", "-.005", "5.", "1.5e2", '"7"'] * 6
    + INVALID_AMOUNTS
)
RECEIPT_TEXTS = [
    "",
    "R1",
    "4.51E+11",
    " 4.515E+2 ",
    "4.51e+11",
    "RE+7",
    "1E+38",
    "-2.5E+0",
]
REMARK_TEXTS = [""] * 8 + [
    '"a, ""b"""',
    "back\\slash\\",
    '5" nail',
    '"never closed',
    '"',
    "a\rb",
    " padded ",
    "#",
]


def make_messy_tables(seed: int) -> dict:
    rng = random.Random(seed)
    return {
        "ledger_staging": _make_staging_lines(rng),
        "ledger_export": _make_archive_rows(
            rng,
            _make_ledger_record,
            preamble=["\ufeffTitle", "", '"open', "a,b", "", "Sr,Date"],
        ),
        "simple_export": _make_archive_rows(rng, _make_simple_record, preamble=[]),
        "branches": [
            (1, "North"),
            (5, "North"),
            (2, "South"),
            (0, "Zero"),
            (8, ""),
            (9, None),
        ],
        "fee_modules": [
            (1, "academic"),
            (4, "academic"),
            (2, "academicmisc"),
            (3, "Hostel"),
            (6, None),
        ],
        "entry_modes": [
            ("DUE", "D", 0),
            ("RCPT", "C", 2),
            ("RCPT", "C", None),
            ("JV", "C", None),
            ("CONCESSION", "C", 15),
            ("CONCESSION", None, 15),
            ("SCHOLARSHIP", "C", 15),
            ("SCHOLARSHIP", "D", 3),
            ("REVDUE", "D", None),
            ("REVCONCESSION", "C", 99),
            (rules.AID_REVERSAL_LOOKUP_NAME, None, 16),
            (None, "C", 1),
        ],
        "feecategory": [
            ("Regular", 1),
            ("Regular", 1),
            ("regular", 2),
            (None, 2),
            ("Staff", None),
            ("", 5),
        ],
        "feetypes": [
            {"id": 3, "f_name": "Tuition Fee", "br_id": 5, "seq_id": 2},
            {"id": 9, "f_name": "Tuition Fee", "br_id": 5, "seq_id": 4},
            {"id": 10, "f_name": "Mess Fine", "br_id": None, "seq_id": 4},
            {"id": 11, "f_name": "", "br_id": 5, "seq_id": 1},
            {"id": 12, "f_name": None, "br_id": 2, "seq_id": 30},
            *[
                {"id": 20 + branch_id, "f_name": "library fine", "br_id": branch_id}
                for branch_id in (0, 1, 2, 5, 8, 9)
            ],
        ],
        **_make_posted_ledgers(rng),
        "head_corrections": [
            (
                n,
                rng.choice(list(UPLOAD_TIMESTAMPS)),
                rng.choice([*range(6), 10**17]),
                rng.choice([*FEE_HEADS, "New Fine", *BLANKS]),
            )
            for n in rng.sample(range(99), 50)
        ],
    }


def _make_staging_lines(rng: random.Random) -> list[dict]:
    lines = []
    for _ in range(1500):
        upload_id = rng.choice(list(UPLOAD_TIMESTAMPS))
        amounts = {
            name: rng.choice(AMOUNTS) for name in AMOUNT_COLUMNS if rng.random() < 0.5
        }
        lines.append(
            make_staging_line(
                upload_id=upload_id,
                uploaded_at=UPLOAD_TIMESTAMPS[upload_id],
                sr_no=rng.choice(
                    [rng.randint(-1, 4), rng.randint(9_900, 10_100), 10**17]
                ),
                trandate=rng.choice(DATES),
                acadyear=rng.choice(YEARS),
                financialyear=rng.choice(YEARS),
                category=rng.choice(["Merit", *BLANKS]),
                entrymode=rng.choice(MODES),
                voucherno=rng.choice(VOUCHERS),
                rollno=rng.choice(["N1", "x|N1", *BLANKS]),
                admno=rng.choice(ACCOUNTS),
                status=rng.choice(["Active"] * 5 + BLANKS),
                fee_category=rng.choice(["Regular"] * 5 + ["Staff", *BLANKS]),
                branch_name=rng.choice(BRANCHES),
                program=rng.choice(["Law", "Law", *BLANKS]),
                department=None,
                receiptid=rng.choice(RECEIPTS),
                f_name=rng.choice(FEE_HEADS + BLANKS),
                remarks=rng.choice(["two\nlines ", "😀" * 300, *BLANKS]),
                **{"paid_amount": rng.choice([0, 100])} | amounts,
            )
        )
    reuploaded_lines = [
        line | {"upload_id": upload_id}
        for upload_id in UPLOAD_TIMESTAMPS
        for line in rng.sample(lines[:60], 40)
    ]
    music_due_fields = {
        "entrymode": "DUE",
        "acadyear": YEARS[0],
        "program": "Music",
        "due_amount": 10,
    }
    music_due_lines = [
        make_staging_line(
            admno=f"M{n}", f_name=fee_head, trandate=date, **music_due_fields
        )
        for fee_head, num_students in (("Tuition Fee", 5), ("Piano", 4), ("Harp", 3))
        for n in range(num_students)
        for date in DATES
    ]
    partial_payments = [
        make_staging_line(entrymode="RCPT", admno=f"M{n}", paid_amount=35 * n)
        for n in range(5)
    ]
    transfer_lines = [
        make_staging_line(
            entrymode="Fundtransfer",
            voucherno="T1",
            admno=admno,
            fund_transfer_amount=amount,
        )
        for admno, amount in ((rules.POOLED_ACCOUNT, -1), ("A1", 1))
    ]
    return (
        lines
        + lines[:30]
        + reuploaded_lines
        + music_due_lines
        + partial_payments
        + transfer_lines
        + [make_staging_line(remarks="long " * 8000)]
    )


def _make_ledger_record(rng: random.Random) -> list[str]:
    categories = ["Regular", "New", ""]
    return [
        rng.choice(
            [str(rng.randint(1, 9))] * 20 + [" 007 ", "", "-1", "1.0", "1" * 19, "٣"]
        ),
        rng.choice(TYPICAL_DATES * 4 + OUTLIER_DATES + INVALID_DATES),
        *[rng.choice(["2024-2025", ""]) for _ in range(3)],
        rng.choice(
            [
                *rules.POSTED_MODES,
                "rcpt",
                "FUNDTRANSFER",
                "RevDue",
                " DUE",
                "ſcholarship",
                "OPENING",
                "",
            ]
        ),
        *[
            _quote_csv_field(rng.choice(values))
            for values in (VOUCHERS, ["N1", ""], ACCOUNTS, ["Active"], categories)
        ],
        *[_quote_csv_field(rng.choice(BRANCHES)), "Law", '""', "2024"],
        rng.choice(RECEIPT_TEXTS),
        _quote_csv_field(rng.choice(FEE_HEADS + BLANKS)),
        *[rng.choice(AMOUNT_TEXTS) for _ in AMOUNT_COLUMNS],
        rng.choice(REMARK_TEXTS),
    ]


def _make_simple_record(rng: random.Random) -> list[str]:
    valid_dates = ["2024-07-01", "2024-7-2", " 2024-07-03 ", "", " "]
    dates = valid_dates * 5 + ["2024-07-01 10:00", "7/1/2024", "2024-02-30", "2024"]
    return [
        rng.choice(
            [
                "DUE",
                '"DUE"',
                "SCHOLARSHIP",
                "CONCESSION",
                "REVDUE",
                "due",
                "RCPT",
                "\ufeffDUE",
                "",
            ]
        ),
        rng.choice(dates),
        *[_quote_csv_field(rng.choice(ACCOUNTS)), rng.choice(RECEIPT_TEXTS), "N1"],
        rng.choice(dates),
        *[rng.choice(AMOUNT_TEXTS) for _ in range(4)],
        rng.choice(["0", "3", "", '"', '"4']),
    ]


def _quote_csv_field(text: str | None) -> str:
    return '"' + text.replace('"', '""') + '"' if text else ""


def _make_archive_rows(
    rng: random.Random, make_record, preamble: list[str]
) -> list[tuple]:
    lines_by_upload = {1: preamble[:3] or ["\ufeff\r"]}
    for upload_id in UPLOAD_TIMESTAMPS:
        records = [make_record(rng) for _ in range(150)]
        fuzzed_records = [
            rng.choice([fields] * 20 + [fields[:-1], ["", *fields], [""], ["  "]])
            for fields in records
        ]
        leading_lines = preamble or ["\ufeffDUE,2024-07-01,A1,,N1,,1,2,3,4,5"]
        lines_by_upload[upload_id] = leading_lines + [
            ",".join(fields) + rng.choice(["", "", "\r"]) for fields in fuzzed_records
        ]
    uploaded_at = datetime.datetime(2024, 7, 1, 23)
    rows = [
        (upload_id, uploaded_at, line_no, text)
        for upload_id, lines in lines_by_upload.items()
        for line_no, text in enumerate(lines, 1)
    ]
    rng.shuffle(rows)
    return [row for row in rows if row[2] != 50]


def _make_posted_ledgers(rng: random.Random) -> dict:
    def make_header() -> dict:
        return {
            "moduleid": rng.choice([1, 1, None]),
            "admno": rng.choice(ACCOUNTS),
            "amount": rng.choice([0, 100, 100, "-250000.01", 500000, 2500000]),
            "brid": rng.choice([0, 1, 9, 77]),
            "crdr": rng.choice(["D", "C", "c", *BLANKS]),
            "entrymode": rng.choice([0, 15, 2, None]),
            "typeofconcession": rng.choice([1, 2, None]),
            "inactive": rng.choice([0, 0, 1, 2, None]),
            **dict.fromkeys(("trandate", "paiddate"), rng.choice(DATES)),
            **dict.fromkeys(("acadyear", "acadamicyear"), rng.choice(YEARS)),
            **dict.fromkeys(("voucherno", "displayreceiptno"), rng.choice(VOUCHERS)),
        }

    def make_detail() -> dict:
        return {
            "moduleid": rng.choice([1, 2, None]),
            "amount": rng.choice([0, 50, 100, -100]),
            "headid": rng.choice([3, 9, 10, 11, 12, 999]),
            "crcd": rng.choice(["D", "C", "d", *BLANKS]),
            "brid": rng.choice([0, 2, 5]),
            **dict.fromkeys(
                ("financialtranid", "receiptid"),
                rng.choice([4, *rng.sample(range(1, 201), 2)]),
            ),
            **dict.fromkeys(("head_name", "headname"), rng.choice(FEE_HEADS + BLANKS)),
        }

    def make_headers() -> list[dict]:
        templates = [make_header() for _ in range(100)]
        return [
            rng.choice(templates) | {"id": n, "transid": f"t{n}"}
            for n in rng.sample(range(180), 150)
        ]

    tables = {
        "financialtran": make_headers(),
        "commonfeecollection": make_headers(),
        "financialtrandetail": [make_detail() for _ in range(400)],
        "commonfeecollectionheadwise": [make_detail() for _ in range(400)],
    }
    # Add three identical detail rows of 50 per header, with header amounts matching one, two or all three rows.
    for ledger, required_copies in itertools.product(LEDGERS, (1, 2, 3)):
        tables[ledger.header_table].append(
            make_header() | {"id": -required_copies, "amount": 50 * required_copies}
        )
        tables[ledger.detail_table] += [
            make_detail() | {ledger.parent_id: -required_copies, "amount": 50}
        ] * 3
    return tables
