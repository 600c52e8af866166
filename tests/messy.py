"""Generate a small synthetic business dataset that combines all kinds of data quality issues.

Values are drawn from short lists so that ties, duplicates and boundary dates are common. Foreign keys are
skewed: a third of the rows belong to one customer or subscription.
"""

import random
from datetime import date, timedelta

from subtally.sources.raw import SOURCE_COLUMNS

PLANS = [
    ("1", " Free ", "0", "0", "monthly"),
    ("2", 'Basic, "Plus"', "1", "9.5", " Monthly"),
    ("3", "Basic Yearly", "01", "7.925", "ANNUAL\xa0"),
    ("4", "Team", " 2", "+34.00", "monthly"),
    ("5", "Team Twin", "10", "34", None),
    ("6", "Old", "Legacy", " 21 ", "quarterly"),
    ("7", "Quote", None, None, None),
    ("8", "Credit", "3", "-5", "monthly"),
    ("9", "Broken", "", "1e3", "annual"),
    ("10", "Unused", "4", "420", "monthly"),
]

BOUNDARY_DATES = [
    *(
        "2022-12-31",
        "2023-01-01",
        "2023-01-29",
        "2023-01-31",
        "2023-02-28",
        "2023-03-30",
        "2023-07-31",
    ),
    *(
        "2023-12-31",
        "2024-02-29",
        "2024-06-30",
        "2024-07-01",
        "2024-09-30",
        "2024-10-01",
        "2024-12-31",
    ),
    *("2025-01-01", "2025-03-15"),
]
DIRTY_DATES = [
    None,
    "",
    " ",
    "2023-02-30",
    "2024-03",
    "2024/03/04",
    "2024-3-4",
    "2024-03-04\n",
    "\xa02024-03-04 ",
]
AMOUNTS = [
    "9.5",
    "9.50",
    "34",
    "95.16",
    "0.005",
    "-0.005",
    "-100.07",
    " 21.00\xa0",
    "252",
    "0",
]
DIRTY_AMOUNTS = [
    None,
    "",
    "1e2",
    ".5",
    "5.",
    "9,50",
    "99999999.995",
    "99999999.99",
    "\t5",
]
NOTES = [
    None,
    "",
    "none",
    'ask "desk", floor 2',
    "a\\b",
    "two\nlines",
    "carriage\r\nreturn",
    "未登録",
    "\\",
    '"',
]


class MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "plans": PLANS,
            "customers": [
                self.customer(str(customer_id)) for customer_id in range(1, 131)
            ],
            "subscriptions": [
                self.subscription(str(subscription_id))
                for subscription_id in range(1, 401)
            ],
            "subscription_events": self.with_copies(
                [self.event(self.some_id(500)) for _ in range(700)]
            ),
            "payments": self.with_copies(
                [self.payment(self.some_id(2500)) for _ in range(2000)]
            ),
            "export_lines": self.export_lines(),
        }

    def pick(self, *values):
        return self.random.choice(values)

    def some_id(self, max_id: int) -> str:
        return str(self.random.randint(1, max_id))

    def foreign_id(self, max_id: int) -> str | None:
        dirty_id = self.pick(None, "", " 1", "01", "99999")
        return self.random.choices(["1", self.some_id(max_id), dirty_id], [33, 60, 7])[
            0
        ]

    def day(self) -> str | None:
        random_date = str(date(2023, 1, 1) + timedelta(self.random.randrange(760)))
        return self.random.choices(
            [random_date, self.pick(*BOUNDARY_DATES), self.pick(*DIRTY_DATES)],
            [45, 47, 8],
        )[0]

    def plan_id(self) -> str | None:
        return self.pick(*"1112223344556789", None, "", " 2", "77")

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def customer(self, customer_id: str | None) -> tuple:
        email_templates = (
            "{}@a.example",
            " {}@A.example\xa0",
            "\t{}@a.example",
            "Ä{}@a.example",
            "ä{}@a.example",
        )
        emails = ";".join(
            self.pick(*email_templates).format(self.some_id(50))
            for _ in range(self.pick(1, 1, 2, 3))
        )
        return (
            customer_id,
            self.day(),
            self.pick("direct", "direct", "ads", " ads", "", "unknown", None),
            self.pick("US", "US", " US", "us", "NA", " ", "unknown", None),
            self.pick("1-4", "1,000+ ", None),
            self.pick(emails, emails, emails, self.pick(*NOTES)),
        )

    def subscription(self, subscription_id: str | None) -> tuple:
        start = self.day()
        end = self.pick(None, start, self.day(), self.day(), self.day())
        status = self.pick(
            "active",
            " Active",
            "canceled",
            "CANCELED",
            "superseded",
            "superseded ",
            "paused",
            None,
        )
        return subscription_id, self.foreign_id(130), self.plan_id(), start, end, status

    def event(self, event_id: str | None) -> tuple:
        lifecycle_types = (
            "created",
            "Created ",
            "reactivated",
            "upgraded",
            "downgraded",
            "canceled",
            "CANCELED",
        )
        event_type = self.pick(
            *lifecycle_types, *lifecycle_types, "renewed", "canceled\t", None
        )
        event_date = self.day()
        loaded_at = self.pick(event_date, event_date, self.day())
        return (
            event_id,
            self.foreign_id(400),
            event_type,
            event_date,
            self.plan_id(),
            self.plan_id(),
            loaded_at,
        )

    def payment(self, payment_id: str | None) -> tuple:
        return (
            payment_id,
            self.foreign_id(150),
            self.pick(*AMOUNTS * 5, *DIRTY_AMOUNTS),
            self.pick("USD", "USD", " usd", "EUR", None),
            self.pick(
                *["succeeded"] * 5,
                " Succeeded",
                "failed",
                "failed",
                "FAILED",
                "refunded",
                "failed\t",
                None,
            ),
            self.day(),
        )

    def export_lines(self) -> list[tuple]:
        row_factories = {
            "customers": (self.customer, 150),
            "subscriptions": (self.subscription, 450),
            "subscription_events": (self.event, 600),
            "payments": (self.payment, 600),
        }
        files = [("Customers", "other.csv", date(2025, 1, 7), ["customer_id", "5"])]
        for source, (make_row, max_id) in row_factories.items():
            columns = list(SOURCE_COLUMNS[source])
            headers = [
                columns,
                columns[::-1],
                [*columns[:-1], "", "note", "note"],
                [*columns, columns[1]],
            ]
            for file_index, header in enumerate(headers):
                rows = [
                    make_row(self.pick(None, *(self.some_id(max_id) for _ in range(9))))
                    for _ in range(60)
                ]
                rows += rows[:5]
                lines = [
                    self.csv_line(header),
                    *(self.data_line(header, columns, row) for row in rows),
                ]
                files.append(
                    (
                        source,
                        f"{source}_{file_index}.csv",
                        date(2025, 1, 7 + 7 * min(file_index, 2)),
                        lines,
                    )
                )
            files.append(
                (
                    source,
                    f"{source}_bad_header.csv",
                    date(2025, 1, 7),
                    [f'"{columns[0]}', "1"],
                )
            )
            files.append(
                (source, f"{source}_no_header.csv", date(2025, 1, 7), [None, "1"])
            )
        lines = [
            (source, file_name, exported_on, line_no, text)
            for source, file_name, exported_on, file_lines in files
            for line_no, text in enumerate(file_lines, start=1)
            if text is not None
        ]
        return [
            (line_id, *line)
            for line_id, line in enumerate(self.random.sample(lines, len(lines)))
        ]

    def data_line(self, header: list[str], columns: list[str], row: tuple) -> str:
        """Format a row as a CSV line in header order, occasionally corrupting it on purpose."""
        values = dict(zip(columns, row, strict=True))
        line = self.csv_line([values.pop(name, "extra") for name in header])
        return self.pick(
            *[line] * 25,
            line[: len(line) // 2],
            f"{line},more",
            f'"{line}',
            f'x"{line}',
            "",
        )

    def csv_line(self, values: list[str | None]) -> str:
        quote_all = self.random.random() < 0.3
        fields = [value or "" for value in values]
        return ",".join(
            '"' + f.replace('"', '""') + '"' if quote_all or {*f} & {*',"'} else f
            for f in fields
        )
