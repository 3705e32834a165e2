"""Generates small random tables of schema-valid edge cases. All names, passwords and corrupt files are synthetic.

Each table is skewed so that one key holds about a third of the rows. The data includes nulls, duplicates, ties,
negative ids, orphaned foreign keys, and boundary values for numbers and timestamps.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.sheets import RawCell, workbook

NUMBERS = [
    "1",
    "2",
    "3",
    "0.25",
    " 2 ",
    "+3",
    ".5",
    "2.",
    "1e1",
    "1.2345",
    "0.0005",
    "7",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "0",
    "-1",
    "0.0004",
    "1,5",
    "nan",
    "inf",
    "1d",
    "1e30",
    "\t2",
    "2\n",
    "٣",
    "9" * 400,
]
TIMESTAMPS = [
    "2025-03-07",
    "2025-03-07T23:59:59",
    "2025-03-07 08:15",
    "2025-03-30 02:30:00",
    "2025-06-30",
    "2025-06-02",
]
EDGE_CASE_TIMESTAMPS = [
    "",
    "07.03.2025",
    "2025-3-07",
    "2025-02-30",
    "2025-03-07 24:00:00",
    " 2025-03-07",
    "2025-03-07\n",
]
NAMES = [
    "Ёлкин",
    "ёлкин ",
    "Елкин",
    "Елкина",
    "Белкин",
    "Белкина",
    "Ёлкин",
    "",
    "a",
    "ab",
    "ba",
    "🙂b",
    "Ли" * 60,
]
# The hour after this timestamp does not exist in the test time zone (DST gap).
START_TIME = datetime(2025, 3, 30, 2, 0)
MAX_DECIMAL = "999999999999.999"
# Rows with boundary values for their column types.
BOUNDARY_ROWS = {
    "student": [
        (1000, 1, 1, 1, "'\\%s", "{x}", None, 999999999.5),
        (1001, 1, 1, 1, "\0", "{x}", None, -0.0),
    ],
    "products": [
        (-9, "'\\%s{x}", "9999999999.99", -(2**63), MAX_DECIMAL),
        (-8, "\0", "-9999999999.99", 1, f"-{MAX_DECIMAL}"),
    ],
    "receipts": [(-9, "0000-01-01", 1)],
    "sale_items": [
        (-(2**63), 1, -9, MAX_DECIMAL),
        (-2, 1, -9, MAX_DECIMAL),
        (-3, 1, -8, MAX_DECIMAL),
        (-4, 2**63 - 1, -(2**63), MAX_DECIMAL),
    ],
    "test_logs": [(-9, 1, 4, datetime(1500, 1, 1)), (-8, 1, 4, datetime(9999, 12, 31))],
    "answers": [
        (-9, 1, 5, datetime(1, 1, 2)),
        (-8, 1, 1, datetime(9999, 1, 1)),
        (-8, 2**31 - 1, 5, START_TIME),
    ],
}


class RandomDataGenerator(random.Random):
    def key(self, count: int, nullable: bool = False) -> int | None:
        """Return a skewed key: 1 a third of the time, else one of about ``count`` ids, a few of which do not exist."""
        if nullable and self.random() < 0.05:
            return None
        return 1 if self.random() < 1 / 3 else self.randint(-3, count + 1)

    def mostly(self, common_values: list, edge_cases: list):
        return self.choice(common_values if self.random() < 0.8 else edge_cases)

    def moment(self, days: int = 3) -> datetime:
        return START_TIME + timedelta(
            self.randrange(days),
            minutes=self.randrange(4) * 20,
            milliseconds=self.randrange(2) * 999,
        )

    def with_copies(self, rows: list) -> list:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 4)
        )
        self.shuffle(rows)
        return rows


def tables(seed: int) -> dict[str, list]:
    rng = RandomDataGenerator(seed)
    rows_by_table = {
        "lookups": _generate_lookups(),
        "student": _generate_students(rng),
        "form_entries": _generate_form_entries(rng),
        "workbooks": _generate_workbooks(rng),
        **_generate_retail_tables(rng),
        **_generate_survey_tables(rng),
    }
    return {
        name: rows + BOUNDARY_ROWS.get(name, []) for name, rows in rows_by_table.items()
    }


def _generate_lookups() -> list[tuple]:
    titles = {
        "level_of_education": ["first", "first", None],
        "direction": [
            "прикладная математика",
            None,
            "прикладная математика",
            None,
            "Art",
            "art",
            "🙂",
            "ｚ",
        ],
        "types_of_training": ["очное", "очное", None, "Очное"],
        "categories": ["tea", "tea", None],
        "jobs_titles": ["cashier", None],
        "departments": ["North", "North", None, None, "south", ""],
        "test_list": ["calm", "calm", None, "short", "", "long"],
    }
    employees = [
        ("employees", key, "Ann", f"Surname{key}", key) for key in (1, 2, 3, -2)
    ]
    return employees + [
        (name, key, title)
        for name, values in titles.items()
        for key, title in enumerate(values, 1)
    ]


def _generate_students(rng: RandomDataGenerator) -> list[tuple]:
    scores = [5.0, 5.0, 5.5, 4.0, 3.995, 4.005, 3.0, 2.999999999, 0.0, -1.005, 4.125]
    choices = (NAMES, ["Ия", " ия", "Ян"], [None, "", " ", "Львович"], scores)
    return [
        (key, *(rng.key(count, True) for count in (3, 8, 4)), *map(rng.choice, choices))
        for key in range(-5, 400)
    ]


def _generate_retail_tables(rng: RandomDataGenerator) -> dict[str, list]:
    prices = ["0.01", "2.50", "-0.01", "0", "19.99", "9999999.99"]
    stocks = ["0", "-2", "3", "3", "12.5", "40", "200"]
    names = [*NAMES, "100%\ntea"]
    products = [
        (
            key,
            rng.choice(names),
            rng.choice(prices),
            rng.key(3),
            "90" if key == 1 else rng.choice(stocks),
        )
        for key in range(-2, 25)
    ]
    receipts = [
        (
            key,
            (
                TIMESTAMPS[0]
                if key == 1
                else rng.mostly(
                    [*TIMESTAMPS, str(rng.moment(95))[:19]], EDGE_CASE_TIMESTAMPS
                )
            ),
            rng.key(3),
        )
        for key in range(-2, 90)
    ]
    quantities = ["1", "2", "0.25", "0.005", "-0.4", "0", "10", "-2"]
    sale_items = [
        (key * 97, rng.key(80), rng.key(22), rng.choice(quantities))
        for key in range(-5, 900)
    ]
    cart_events = []
    for event_id in range(-5, 700):
        cart_id = 0 if rng.random() < 1 / 3 else event_id // 12 + rng.randint(1, 4)
        kind = rng.choices(
            ["add", "remove", "checkout"], [7, 2, 1 if cart_id or event_id > 600 else 0]
        )[0]
        product_and_qty = (
            (rng.key(24, True), rng.mostly(NUMBERS, EDGE_CASE_NUMBERS))
            if kind == "add"
            else (None, None)
        )
        line_no = rng.key(4 if cart_id else 200, True)
        cart_events.append(
            (event_id, cart_id, kind, line_no, *product_and_qty, rng.moment())
        )
    return {
        "products": products,
        "receipts": receipts,
        "sale_items": sale_items,
        "cart_events": rng.with_copies(cart_events),
    }


def _generate_form_entries(rng: RandomDataGenerator) -> list[dict]:
    def generate_raw_id(count: int) -> str | None:
        key = rng.key(count)
        return rng.mostly(
            [str(key), f" {key} ", f"{key:+04}"],
            [None, "", f"{key}.0", f"№{key}", "9" * 19, "1e0"],
        )

    kinds = [
        "delivery",
        "delivery",
        "new_product",
        "new_employee",
        "new_test",
        "new_question",
        "start_test",
    ]
    entries = [
        {
            "entry_id": key,
            "entered_at": rng.moment(40),
            "kind": "delivery" if key == -5 else rng.choice(kinds),
            "typed_product": generate_raw_id(45),
            "typed_quantity": rng.mostly(
                NUMBERS, [*EDGE_CASE_NUMBERS, "999999999999.999", "999999999999.9995"]
            ),
            "name_product": rng.mostly(NAMES, [None, " "]),
            "typed_price": rng.mostly(NUMBERS, [*EDGE_CASE_NUMBERS, "9999999999.995"]),
            "typed_category": generate_raw_id(3),
            "full_name": rng.mostly(NAMES, [None, "nobody"]),
            "department": rng.mostly(
                ["North", "north", "East", "East", f"New {key % 5}"], [None, "", " "]
            ),
            "job_position": rng.choice([None, "", "clerk"]),
            "test_name": rng.mostly(
                ["calm", "short", "long", f"new {key % 9}", f"new {key % 9}"],
                [None, "", " "],
            ),
            "quest_text": rng.mostly(["Why?", " "], [None, ""]),
        }
        for key in range(-5, 500)
    ]
    return rng.with_copies(entries)


def _generate_survey_tables(rng: RandomDataGenerator) -> dict[str, list]:
    question_counts = {1: 8, 2: 4, 3: 11, 4: 1, 6: 50, 7: 5, None: 2}
    test_ids = [
        test_id for test_id, count in question_counts.items() for _ in range(count)
    ]
    rng.shuffle(test_ids)
    attempts = [
        (key, rng.key(20, True), 1 if key == 1 else rng.key(6, True), rng.moment(80))
        for key in range(-2, 160)
    ]
    answers = []
    for key, _, test_id, _ in attempts:
        baseline = rng.randint(1, 4)
        seqs = range(1, question_counts.get(test_id, 3) + 1)
        answers += [
            (key, seq, rng.randint(baseline, baseline + 1), rng.moment())
            for seq in seqs
            if rng.random() < 0.98
        ]
    answers += [
        (rng.key(165), rng.key(55, True), rng.key(6, True), rng.moment())
        for _ in range(900)
    ]
    return {
        "survey_employees": [
            (key, rng.choice([None, *NAMES]), "clerk", rng.key(5, True))
            for key in range(-1, 24)
        ],
        "questions": [
            (key * 3, test_id, rng.choice([None, "", "Why?"]))
            for key, test_id in enumerate(test_ids)
        ],
        "test_logs": attempts,
        "answers": rng.with_copies(answers),
    }


def _generate_workbooks(rng: RandomDataGenerator) -> list[tuple]:
    error_cell = RawCell(' t="e"><f>NA()</f><v>#N/A</v></c>')
    generators = {
        "key": lambda: rng.mostly(
            [rng.key(600), rng.key(600), 777, " 778 ", 779.0],
            [None, None, 1.5, "x", error_cell, 1e19],
        ),
        "id": lambda: rng.mostly(
            [rng.key(30), "2", "1e1", RawCell("><f>1+2</f><v>3</v></c>")],
            [None, 4, 5, "2.5", error_cell],
        ),
        "text": lambda: rng.mostly([*NAMES, "<&>", 17], [None, error_cell, " "]),
        "number": lambda: rng.mostly(
            [*NUMBERS, 4.5, Decimal("2.0005"), -1], [None, "five", "1e999", 1e10, 3, 4]
        ),
        "time": lambda: rng.mostly(
            [*TIMESTAMPS, rng.moment()], [None, "07.03.2025", 45_000]
        ),
    }

    def make_sheet(*columns: str) -> list[list]:
        return [list(columns)] + [
            [generators[column]() for column in columns] if row != 3 else []
            for row in range(14)
        ]

    def make_academic_sheets() -> dict:
        lookups = {
            name: make_sheet("key", "text")
            for name in ("direction", "types_of_training", "level_of_education")
        }
        return {
            "student": make_sheet(
                "key", "id", "id", "id", "text", "text", "text", "number", "text"
            ),
            **lookups,
        }

    def make_retail_sheets() -> dict:
        return {
            "sale_items": make_sheet("key", "id", "id", "number") + [[97, 1, 1, 1]],
            "receipts": make_sheet("key", "time", "id"),
            "products": make_sheet("key", "text", "number", "id", "number"),
            "employees": make_sheet("key", "text", "text", "id"),
            "jobs_titles": make_sheet("key", "text"),
            "categories": make_sheet("key", "text"),
            "notes": make_sheet("text", "text", "text"),
        }

    def make_survey_sheets(*headers: str) -> dict:
        # The password is a dummy test value.
        roster = [
            [
                ("made-up-secret" if header == "password" else generators["text"]())
                for header in headers
            ]
            for _ in range(12)
        ]
        return {
            "Employees": [list(headers), *roster],
            "Questions": [["no", "quest_text"], *make_sheet("id", "text")[1:]],
        }

    contents = [
        *[("academic", make_academic_sheets()) for _ in range(3)],
        ("academic", {"student": make_academic_sheets()["student"]}),
        *[("retail", make_retail_sheets()) for _ in range(4)],
        (
            "retail",
            make_retail_sheets()
            | {
                "receipts": make_sheet("key", "time", "id", "text")
                + [[None, None, None, "aside"]]
            },
        ),
        (
            "retail",
            {
                "Receipts" if name == "receipts" else name: rows
                for name, rows in make_retail_sheets().items()
            },
        ),
        (
            "survey",
            make_survey_sheets(
                "password", "department", "full_name", "position", "department"
            ),
        ),
        ("survey", make_survey_sheets("position", "password", "department")),
        (
            "survey",
            make_survey_sheets("full_name", "position", "Department", "password"),
        ),
        ("payroll", make_retail_sheets()),
    ]
    files = [
        (kind, workbook(sheets, shared=rng.random() < 0.5)) for kind, sheets in contents
    ]
    files += [
        (kind, content[:300]) for kind, content in (files[0], files[4], files[10])
    ]
    files += [files[4]] * 3 + [("retail", b"")]
    file_ids = rng.sample(range(-3, 60), len(files))
    return [
        (file_id, "upload.xlsx", kind, content)
        for file_id, (kind, content) in zip(file_ids, files)
    ]
