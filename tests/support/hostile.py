"""Generate a small, random, fully synthetic bank dataset with frequent edge cases.

Values are drawn from small domains, so ties, duplicates, conflicts and boundary values are common,
as are nulls in every nullable column. The fact table is heavily skewed towards one card and,
within that card, towards one duplicated row.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from fraudmart.schemas import OPEN_END_DATE
from tests.support.bank import HEADER, day, make_file_lines
from tests.support.workbook import build_workbook

PENDING_DAYS = [day("02-29"), day("03-01"), day("03-03")]
CITIES = ["Аск", "Бовск", "аск", "Аск "]
EDGE_CASE_SURNAMES = ["Ёлкин", "ЁЛКИН ", "Елкин", "Ёлкина", "Белкина", "Ли", "Лим", ""]
# Deliberately corrupted or unusual field values.
EDGE_CASE_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01",
    "2024-02-29 23:59:59.5",
]
EDGE_CASE_AMOUNTS = [
    "1,",
    "1e3",
    " 5",
    "-0,005",
    "999999999999,995",
    "999999999999.994",
    "007,1249",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Return generated rows for every bank table, keyed by table name."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.known: dict[str, dict] = {}

    def tables(self) -> dict[str, list[tuple]]:
        stored_rows = self.operations(day("02-22"), days=7, bursts=450)
        stored_rows += [
            self.choice([row for row in stored_rows if row[3] == "K0" and row[1]])
        ] * 150
        return {
            "stored_transactions": [
                (*row[:7], min(row[7], day("02-28")), row[8])
                for row in stored_rows
                if row[7] != day("02-25")
            ],
            "client_history": self.history(self.client, "C", 40),
            "account_history": self.history(self.account, "A", 40),
            "card_history": self.history(self.card, "K", 40),
            "terminal_history": self.history(self.terminal, "T", 12),
            "client_extracts": self.snapshots(self.client, "C", 44, PENDING_DAYS),
            "account_extracts": self.snapshots(
                self.account, "A", 44, PENDING_DAYS, padded=1
            ),
            "card_extracts": self.snapshots(
                self.card, "K", 44, [*PENDING_DAYS, day("03-02")], padded=2
            ),
            "terminal_sheets": [
                (*row[:4], row[5])
                for row in self.snapshots(self.terminal, "T", 14, PENDING_DAYS[1:])
            ],
            "blacklist_sheets": self.blacklist(),
            "transaction_lines": self.lines(stored_rows),
            "branch_workbooks": self.workbooks(),
        }

    def maybe(self, value, null_rate: float = 0.04):
        return None if self.random() < null_rate else value

    def key(self, prefix: str, count: int) -> str | None:
        number = 0 if self.random() < 0.3 else self.randrange(count + 2)
        return self.maybe("" if self.random() < 0.02 else f"{prefix}{number}")

    def near(self, max_offset_days: int = 6) -> date:
        return day("02-26") + timedelta(
            days=self.randint(-max_offset_days, max_offset_days)
        )

    def expiry(self) -> date | None:
        return self.choices(
            [None, date(2030, 1, 1), self.near(), day("03-29")], [3, 9, 3, 1]
        )[0]

    def client(self) -> tuple:
        return (
            self.maybe(self.choice(EDGE_CASE_SURNAMES)),
            self.maybe(self.choice(["Ия", " ия", "Ян"])),
            self.maybe("Янович", 0.2),
            self.maybe(date(1980, 1, self.randint(1, 2))),
            self.maybe(self.choice(["", *(f"P{number}" for number in range(150))])),
            self.expiry(),
            self.maybe(f"+0 {self.randrange(300)}"),
        )

    def account(self) -> tuple:
        return (self.expiry(), self.key("C", 40))

    def card(self) -> tuple:
        return (self.key("A", 40),)

    def terminal(self) -> tuple:
        return (
            self.maybe(self.choice(["POS", "WEB"])),
            self.maybe(self.choice(CITIES)),
            "д. 1",
        )

    def history(self, make_values, prefix: str, count: int) -> list[tuple]:
        rows = []
        for key in [None, "", *(f"{prefix}{number}" for number in range(count))]:
            values = make_values()
            for _ in range(self.choice([1, 1, 1, 2, 3])):
                values = make_values() if self.random() < 0.6 else values
                start = self.maybe(
                    self.choice([day("01-31"), self.near(), self.near(1)]), 0.1
                )
                end = self.choice(
                    [
                        OPEN_END_DATE,
                        OPEN_END_DATE,
                        OPEN_END_DATE,
                        self.near(),
                        day("01-31"),
                    ]
                )
                row = (key, *values, start, end, self.choices("01", [6, 1])[0])
                rows += [row] * self.choices([1, 2], [9, 1])[0]
        self.known[prefix] = {row[0]: row[1:-3] for row in rows}
        return rows

    def snapshots(
        self, make_values, prefix: str, count: int, days: list, padded: int = 0
    ) -> list[tuple]:
        rows = []
        for key in [
            None,
            "",
            "x" * 45,
            *(f"{prefix}{number}" for number in range(count)),
        ]:
            values = self.known[prefix].get(key) or make_values()
            created_date = self.maybe(self.near(10), 0.2)
            for snapshot_date in sorted(days):
                values = make_values() if self.random() < 0.2 else values
                variants = self.choices(
                    [[], [values], [values, values], [values, make_values()]],
                    [3, 12, 1, 1],
                )[0]
                for variant in variants:
                    row = [key, *variant, self.maybe(created_date, 0.05), snapshot_date]
                    row[:padded] = [
                        key and key + " " * self.randrange(3) for key in row[:padded]
                    ]
                    rows.append(tuple(row))
        return rows

    def operations(self, start_date: date, days: int, bursts: int) -> list[tuple]:
        """Generate bursts of transactions, each on a single card and often around midnight.

        Most bursts are rejected attempts with decreasing amounts, followed by a success.
        """
        rows = []
        for _ in range(bursts):
            card = self.key("K", 40)
            amount = self.randint(5, 9) * 100
            event_time = datetime.combine(start_date, datetime.min.time()) + timedelta(
                days=self.randrange(days),
                minutes=self.choice([0, 1420, self.randrange(1440)]),
            )
            for remaining in reversed(range(self.randint(1, 6))):
                default_result = "REJECT" if remaining else "SUCCESS"
                delay_days = self.choices([0, -1, -5, 1, 2, 3], [40, 3, 0.3, 4, 2, 2])[
                    0
                ]
                row = (
                    self.maybe(self.choice(["", "0"]) + str(self.randrange(4000))),
                    self.maybe(event_time, 0.01),
                    self.maybe(Decimal(amount), 0.02),
                    card,
                    self.maybe(self.choice(["PAYMENT", "WITHDRAW"])),
                    self.choices(
                        [default_result, "SUCCESS", "Reject", None], [40, 1, 1, 1]
                    )[0],
                    (
                        self.key("T", 12)
                        if self.random() < 0.5 or not rows
                        else rows[-1][6]
                    ),
                    event_time.date() + timedelta(days=delay_days),
                    self.choices([None, False, True], [12, 3, 1])[0],
                )
                rows += [row] * self.choices([1, 2, 5], [40, 2, 1])[0]
                amount -= self.choices([100, 0, -100], [20, 1, 1])[0]
                gap_seconds = (
                    [0, 1, 300, 600, 600, 601]
                    if remaining > 1
                    else [0, 300, 3599, 3600, 86400]
                )
                event_time += timedelta(seconds=self.choice(gap_seconds))
        return rows

    def blacklist(self) -> list[tuple]:
        batch_dates = [
            day("01-30"),
            day("01-31"),
            *(self.near() for _ in range(8)),
            *PENDING_DAYS[:2],
        ]
        return [(None, None, day("02-10"))] + [
            (
                self.maybe(f"P{self.randrange(20)}", 0.1),
                self.maybe(self.near(2), 0.2),
                batch_date,
            )
            for batch_date in batch_dates
            for _ in range(self.randint(1, 8))
        ]

    def line(self, row: tuple, column_order: list[int]) -> str:
        fields = ["" if value is None else str(value) for value in row[:7]]
        edge_cases = {
            1: EDGE_CASE_TIMESTAMPS,
            2: EDGE_CASE_AMOUNTS,
            3: ["я" * 25, "я" * 26],
            4: ['"', 'a"b"', "x" * 21],
        }
        for index, values in edge_cases.items():
            if self.random() < 0.03:
                fields[index] = self.choice(values)
        text = ";".join(
            f'"{fields[n]}"' if self.random() < 0.05 else fields[n]
            for n in column_order
        )
        return self.choices(
            [text, text + ";", text[:20], "", HEADER], [80, 1, 1, 1, 1]
        )[0]

    def lines(self, stored_rows: list[tuple]) -> list[tuple]:
        lines = []
        delivered_rows = self.sample(stored_rows, 40)
        for file_date in [day("02-28"), *PENDING_DAYS]:
            for folder in ("north", "south"):
                column_order = self.sample(range(7), 7)
                header = ";".join(HEADER.split(";")[n] for n in column_order)
                rows = self.operations(file_date, days=1, bursts=30) + self.sample(
                    delivered_rows, 20
                )
                rows += self.operations(file_date - timedelta(days=1), days=1, bursts=5)
                delivered_rows += self.sample(rows, 20)
                data_lines = [self.line(row, column_order) for row in rows]
                lines += make_file_lines(
                    folder, f"transactions_{file_date:%d%m%Y}.txt", header, *data_lines
                )
        valid_line = "1;2024-03-01 10:00:00;1;K1;PAYMENT;SUCCESS;T1"
        return [
            *lines,
            *make_file_lines(
                "east", "transactions_01032024.txt", HEADER + ";amount", valid_line
            ),
            *make_file_lines("east", "transactions_05032024.txt", HEADER),
            *make_file_lines("west", "transactions_01032024.txt", HEADER, valid_line)[
                1:
            ],
            *make_file_lines("west", "transactions_30022024.txt", HEADER, valid_line),
            *make_file_lines("west", "transactions_01030024.txt", HEADER, valid_line),
            *make_file_lines("west", "Transactions_01032024.txt", HEADER, valid_line),
            *make_file_lines("west", "transactions_01032024.txt\n", HEADER, valid_line),
        ]

    def workbooks(self) -> list[tuple]:
        header = ("terminal_id", "terminal_type", "terminal_city", "terminal_address")
        blacklist = build_workbook([("date", "passport"), (1, 2)])
        files = [("b0", "passport_blacklist_01032024.xlsx", blacklist)]
        for folder in ("b0", "b1", "b2"):
            for offset in range(8):
                rows = [
                    (self.key("T", 6), *self.terminal())
                    for _ in range(self.randrange(9))
                ]
                rows += [
                    (f"S{n}", "POS", "Аск", None)
                    for n in range(3)
                    if self.random() < 0.6
                ]
                content = build_workbook([header, *rows])
                name = f"terminals_{day('02-26') + timedelta(days=offset):%d%m%Y}.xlsx"
                files.append(
                    (folder, name, content[:-30] if self.random() < 0.1 else content)
                )
        return files
