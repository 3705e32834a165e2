"""Row-by-row Python reference implementations of the jobs that cannot be expressed in SQL."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Context, Decimal

from tests.sheets import read_workbook
from tests.tables import read_rows


def number(text: str | None) -> Decimal | None:
    well_formed = text is not None and re.fullmatch(
        r" *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *", text, re.ASCII
    )
    return Decimal(text) if well_formed else None


def parse_decimal(text: str | None, precision: int, scale: int) -> Decimal | None:
    value = number(text)
    limit = 10 ** (precision - scale)
    if value is None or value.copy_abs() >= limit:
        return None
    value = value.quantize(Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=60))
    return value if abs(value) < limit else None


def quantity(text: str | None) -> Decimal | None:
    return parse_decimal(text, 15, 3)


def price(text: str | None) -> Decimal | None:
    return parse_decimal(text, 12, 2)


def whole(text: str | None) -> int | None:
    value = number(text)
    return (
        int(value)
        if value is not None and -(2**63) <= value < 2**63 and value == int(value)
        else None
    )


def score(text: str | None) -> float | None:
    return (
        float(text) if number(text) is not None and math.isfinite(float(text)) else None
    )


COLUMN_PARSERS = {
    "academic": {
        "level_of_education": (whole, str),
        "direction": (whole, str),
        "types_of_training": (whole, str),
        "student": (whole, whole, whole, whole, str, str, str, score),
    },
    "retail": {
        "categories": (whole, str),
        "jobs_titles": (whole, str),
        "employees": (whole, str, str, whole),
        "products": (whole, str, price, whole, quantity),
        "receipts": (whole, str, whole),
        "sale_items": (whole, whole, whole, quantity),
    },
    "survey": {"Employees": (), "Questions": ()},
}
OPTIONAL_COLUMNS = {"student": {1, 2, 3, 6}}
TABLES_REQUIRING_KEY = {"types_of_training", "student", "sale_items"}


def iter_workbooks(data_dir: str, kind: str) -> Iterator[tuple[int, dict]]:
    for file_id, _, file_kind, content in sorted(read_rows(data_dir, "workbooks")):
        if file_kind == kind and (sheets := read_workbook(content)) is not None:
            yield file_id, sheets


def data_rows(sheet: dict) -> list[tuple[int, dict]]:
    return [(row_no, cells) for row_no, cells in sorted(sheet.items()) if row_no > 1]


def parse_sheet_by_header(sheet: dict) -> tuple[set[str], list[tuple[int, dict]]]:
    """Return a sheet's headers and its numbered data rows, with cell text keyed by header."""
    columns = {}
    for column, header in sorted(sheet.get(1, {}).items()):
        columns.setdefault(header, column)
    rows = [
        (row_no, {header: cells.get(i) for header, i in columns.items()})
        for row_no, cells in data_rows(sheet)
    ]
    return set(columns), rows


@dataclass
class LoadedTable:
    rows: dict[int, tuple]
    origins: dict[int, tuple[int, str]] = field(default_factory=dict)
    skipped: list[tuple] = field(default_factory=list)


def load(data_dir: str, kind: str) -> dict[str, LoadedTable]:
    """Load the valid workbooks of the given kind row by row and return the resulting tables by name."""
    table_parsers = COLUMN_PARSERS[kind]

    def has_extra_columns(sheets: dict) -> bool:
        return any(
            max(cells) >= len(table_parsers[name])
            for name in table_parsers
            for cells in sheets[name].values()
        )

    valid_workbooks = [
        (file_id, sheets)
        for file_id, sheets in iter_workbooks(data_dir, kind)
        if set(table_parsers) <= set(sheets)
        and not (kind == "retail" and has_extra_columns(sheets))
    ]
    return {
        name: _load_table(data_dir, name, parsers, valid_workbooks)
        for name, parsers in table_parsers.items()
    }


def _load_table(
    data_dir: str, name: str, parsers: tuple, workbooks: list
) -> LoadedTable:
    if name in ("student", "products", "receipts", "sale_items"):
        existing_rows = read_rows(data_dir, name)
    else:
        existing_rows = [
            row[1 : 1 + len(parsers)]
            for row in read_rows(data_dir, "lookups")
            if row[0] == name
        ]
    table = LoadedTable({row[0]: row for row in existing_rows})
    rows_without_key = []
    required_columns = set(range(1, len(parsers))) - OPTIONAL_COLUMNS.get(name, set())
    for file_id, sheets in workbooks:
        for row_no, cells in data_rows(sheets[name]):
            row = tuple(
                parse(cells[i]) if i in cells else None
                for i, parse in enumerate(parsers)
            )
            key, reason = row[0], None
            if min(cells) >= len(parsers):
                continue
            if 0 not in cells and name in TABLES_REQUIRING_KEY:
                reason = "blank_key"
            elif required_columns - set(cells):
                reason = "missing_value"
            elif any(value is None and i in cells for i, value in enumerate(row)):
                reason = "not_a_number"
            elif key in table.rows:
                reason = "key_repeated" if key in table.origins else "key_stored"
            if reason:
                table.skipped.append((file_id, row_no, key, reason))
            elif key is None:
                rows_without_key.append((file_id, row[1:]))
            else:
                table.rows[key], table.origins[key] = row, (file_id, "loaded")
    for key, (file_id, values) in enumerate(
        rows_without_key, max(table.rows, default=0) + 1
    ):
        table.rows[key], table.origins[key] = (key, *values), (file_id, "generated")
    return table


def bootstrap(data_dir: str) -> list[tuple]:
    departments, employees, questions = {}, [], []
    for _, sheets in iter_workbooks(data_dir, "survey"):
        headers, employee_rows = parse_sheet_by_header(sheets.get("Employees", {}))
        question_headers, question_rows = parse_sheet_by_header(
            sheets.get("Questions", {})
        )
        if not (
            {"department", "position"} <= headers and "quest_text" in question_headers
        ):
            continue
        for _, employee in employee_rows:
            if employee["department"] is not None:
                dept_id = departments.setdefault(
                    employee["department"], len(departments) + 1
                )
                name = employee["full_name" if "full_name" in headers else "position"]
                employees.append(
                    (
                        "employees",
                        len(employees) + 1,
                        name,
                        employee["position"],
                        dept_id,
                    )
                )
        questions += [
            row["quest_text"] for _, row in question_rows if row["quest_text"]
        ]
    return [
        *employees,
        *(
            ("departments", key, title, None, None)
            for title, key in departments.items()
        ),
        *(("questions", key, text, None, 1) for key, text in enumerate(questions, 1)),
        ("test_list", 1, "Общий психологический тест", None, None),
    ]


def replay_cart_events(
    cart_events: list[tuple], products: list[tuple]
) -> tuple[list[list], dict[int, Decimal]]:
    """Replay deduplicated cart events in id order; return the add events with their outcomes, and the final stock."""
    stock = {row[0]: Decimal(row[4]) for row in products}
    add_events = []
    carts = defaultdict(list)
    closed_carts = set()
    for event_id, cart_id, kind, line_no, product, raw_qty, *_ in sorted(
        set(cart_events), key=lambda event: event[0]
    ):
        if cart_id in closed_carts:
            continue
        if kind == "add":
            qty = quantity(raw_qty)
            add_event = [
                event_id,
                cart_id,
                product,
                qty,
                stock.get(product),
                "abandoned",
            ]
            add_events.append(add_event)
            if product not in stock:
                add_event[5] = "unknown_product"
            elif qty is None or qty <= 0:
                add_event[5] = "bad_quantity"
            elif qty > stock[product]:
                add_event[5] = "over_stock"
            else:
                carts[cart_id].append((line_no, add_event))
            continue
        for added_line_no, add_event in carts[cart_id]:
            if kind == "remove" and line_no is not None and added_line_no == line_no:
                add_event[5] = "removed"
            elif kind == "checkout" and add_event[5] != "removed":
                add_event[5] = "sold"
                stock[add_event[2]] -= add_event[3]
        if kind == "checkout":
            closed_carts.add(cart_id)
    return add_events, stock


def frequent_sets(
    basket_items: set[tuple[int, int]], min_support: float
) -> dict[tuple, int]:
    """Return the support of every frequent itemset in ``(basket, item)`` pairs, using depth-first search."""
    baskets_by_item = defaultdict(set)
    for basket, item in basket_items:
        baskets_by_item[item].add(basket)
    support_by_itemset = {}

    def extend(prefix: tuple, candidates: list[tuple[int, set]]) -> None:
        candidates = [
            (item, baskets)
            for item, baskets in candidates
            if len(baskets) >= min_support
        ]
        for i, (item, baskets) in enumerate(candidates):
            support_by_itemset[(*prefix, item)] = len(baskets)
            extend(
                (*prefix, item),
                [
                    (other, baskets & other_baskets)
                    for other, other_baskets in candidates[i + 1 :]
                ],
            )

    extend((), sorted(baskets_by_item.items()))
    return support_by_itemset
