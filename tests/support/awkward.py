"""Small synthetic tables dense in edge cases, so that rare conditions are tested in combination.

Names can be null, empty, padded, long or identical to report labels. Quantities can be null, zero
or negative. Plans can be missing, tied, negative or sum to zero. Files span multiple days and
arrive exactly at run start times.
"""

import random
from datetime import date, datetime, time, timedelta

from tests.support.tables import mail, order, stock, target

TOWNS = [
    "North",
    "north",
    "South ",
    "Überlingo",
    "Trade",
    "overall",
    "",
    None,
    'A, "B"\nC',
    "\U0001f3d8",
]
PRODUCTS = ["Soap", "SOAP", "Crème", "Unspecified", "שׁ", "", None, "Tea " + "x" * 320]
QUANTITIES = [None, 0, 0.01, 0.3, 0.27, 1, 4.5, 5, 9, 9, 10, 10, 20, -2, 31.458333]
BAD_DATES = [
    None,
    "",
    "Date",
    "30 Feb 2024",
    "2024-02-05",
    " 5 Feb 2024",
    "5 February 2024",
]


def _days(start_date: str, count: int) -> list[date]:
    return [
        date.fromisoformat(start_date) + timedelta(offset) for offset in range(count)
    ]


ORDER_DATES = [
    *_days("2023-11-20", 2),
    *_days("2023-12-29", 7),
    *_days("2024-01-27", 21),
    *_days("2024-02-27", 12),
]


def _random_arrival_time(rng: random.Random, day: date) -> datetime:
    delay = timedelta(rng.choice([-1, 0, 0, 1, 1, 2, 12]))
    return datetime.combine(day + delay, time(rng.choice([0, 8, 9, 9, 21])))


def _random_cell(rng: random.Random) -> tuple:
    return rng.choice(TOWNS), rng.choice(PRODUCTS)


def _generate_order_file(
    rng: random.Random, day: date, file_id: int, received_at: datetime
) -> list[tuple]:
    rows = [
        order(
            rng.choice([day] * 9 + [rng.choice(ORDER_DATES)]),
            *_random_cell(rng),
            *rng.choices(QUANTITIES, k=2),
            file_id=file_id,
            received=received_at,
            remark=rng.choice([None, None, "late truck"]),
        )
        for _ in range(rng.randrange(1, 16))
    ]
    return rows + rows[: rng.randrange(3)]


def _generate_orders(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    order_rows, resend_rows = [], []
    for file_id, day in enumerate(ORDER_DATES * 2):
        if rng.random() < 0.9:
            order_rows += _generate_order_file(
                rng, day, file_id, _random_arrival_time(rng, day)
            )
        for resend_id in rng.sample(range(50), rng.choice([0, 0, 0, 1, 3])):
            received_at = datetime.combine(
                day + timedelta(rng.choice([-2, 3])), time(7)
            )
            resend_rows += [
                (resend_id, *row)
                for row in _generate_order_file(rng, day, file_id, received_at)
            ]
    low_fill_cells = [
        (town, f"Pack {number}")
        for town in ("North", "Trade", None)
        for number in range(8)
    ]
    for day in ORDER_DATES[2:]:
        order_rows += [
            order(day, *cell, 10, rng.choice([0, 5] * 9 + [9]), 999)
            for cell in low_fill_cells
        ]
    return order_rows, resend_rows


def _generate_replenishment(rng: random.Random) -> list[tuple]:
    rows = []
    for file_id, day in enumerate(rng.choices([*ORDER_DATES, date(2024, 5, 31)], k=60)):
        valid_dates = [f"{day:%d %b %Y}".upper(), f"{day.day} {day:%b %Y}"] * 5
        received_at = _random_arrival_time(rng, day)
        for _ in range(rng.randrange(1, 25)):
            date_text = rng.choice([*valid_dates, rng.choice(BAD_DATES)])
            rows.append(
                stock(
                    date_text,
                    *_random_cell(rng),
                    *rng.choices(QUANTITIES, k=3),
                    file_id,
                    received_at,
                )
            )
    return [*rows, *rows[:20], stock("5 Feb 0024", "North", "Soap", 1, 2, 3)]


def _generate_targets(rng: random.Random) -> list[tuple]:
    def generate_month_targets(month: str, target_values: list) -> list[tuple]:
        return [
            target(
                rng.choice(["Skin", "skin", "Bath", "", None]),
                rng.choice([*TOWNS[1:], "Planned only"]),
                rng.choice([*PRODUCTS, "Never sold"]),
                rng.choice([None, 0, 10, 25, 1000, -5]),
                rng.choice(target_values),
                month,
            )
            for _ in range(30)
        ]

    zero_sum_targets = [
        target("Skin", "South ", "Soap", 5, 2, "2023-12"),
        target("Skin", "North", "Crème", 5, -2, "2023-12"),
    ]
    low_fill_targets = [
        target("Food", town, f"Pack {number}", 30, [1, 1, None, 2][number % 4], month)
        for month in ("2024-02", "2024-03")
        for town in ("North", "Trade")
        for number in range(7)
    ]
    return [
        *zero_sum_targets,
        *low_fill_targets,
        *generate_month_targets("2024-01", [None, 0, -1, -2, 1]),
        *generate_month_targets("2024-02", [None, 0, 1, 1, 2, -3, 0.123456789012]),
        *generate_month_targets("2024-03", [1]),
        *generate_month_targets("2024-04", [None]),
        *generate_month_targets("2024-2", [7]),
    ]


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    subjects = [
        "RE: secondary ccfot",
        "Secondary  CCFOT",
        "FW: REPLENISHMENT REPORT",
        "Lunch",
        None,
    ]
    file_names = [
        "Daily fill A 5 April 2024_all.xlsx",
        " Daily fill A\t22  APR 2024_all.xlsx",
        "Daily fill A 23 Apr 2024_all.xlsx",
        "Daily fill A 31 Apr 2024_all.xlsx",
        "Daily fill A 1 Apr 2024_all (1).xlsx",
        "Daily fill A 1 Apr 2024_all.xlsx and more",
        "Replenishment Repot A.xlsx",
        "replenishment repot a.xlsx",
        "Replenishment Report A.xlsx",
        "",
        None,
    ]
    sent_times = [
        None,
        "2024-03-31 23:59:59",
        "2024-04-01 00:00",
        "2024-04-22 23:59:59",
        "2024-04-23 00:00",
    ]
    messages = [(0, None, subjects[0], None)]
    for message_id in rng.sample(range(1, 500), 150):
        files = [
            (rng.choice(file_names), rng.choice([None, f"inbox/{message_id}/{index}"]))
            for index in range(3)
        ]
        attachments = rng.sample([*files, None], rng.randrange(5))
        messages.append(
            mail(message_id, rng.choice(sent_times), rng.choice(subjects), *attachments)
        )
    return messages


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every input table except ``workbooks``."""
    rng = random.Random(seed)
    order_rows, resend_rows = _generate_orders(rng)
    tables = {
        "order_invoice": order_rows,
        "order_resends": resend_rows,
        "replenishment": _generate_replenishment(rng),
        "targets": _generate_targets(rng),
        "deliveries": _generate_deliveries(rng),
        "town_lists": [
            *[
                ("national_exclude", town)
                for town in ("Trade", "TRADE", "", "unspecified")
            ],
            *[("alert_exclude", town) for town in ("trade", "overall")],
            *[
                ("alert_focus", town)
                for town in ("north", "North", "Trade", "Elsewhere")
            ],
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
