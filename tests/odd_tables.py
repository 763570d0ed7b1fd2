"""Small synthetic versions of all input tables, seeded with edge cases and malformed data.

Keys have low cardinality, so duplicates are common. SCD histories are random, and sequence
numbers are sparse and uncorrelated with batch years. One year is missing, one has only wage
data and one has only invalid rows.
"""

from __future__ import annotations

import datetime
import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq

from starloom.model import schema
from starloom.sources.tables import Table
from tests.builders import (
    OPEN_END_DATE,
    make_arrow_table,
    make_csv_bytes,
    make_wage_row,
    make_records_with_header,
    report,
    make_xlsx_bytes,
)

NULL_VALUES = [None, "", "NA", "N/A", "NULL", "NaN"]
INVALID_NUMBERS = ["(5)", "450d", "$-", " ", ".", "1 2"]
INVALID_NUMBERS += ["1e999", "Infinity", "12\n", "\t7", "١٢", "0x10"]
INVALID_DATES = [
    "02/30/2020",
    "13/1/2020",
    "2020-7-1",
    "7/1/20",
    " 7/1/2020",
    "1/1/0000",
    "7/1/2020\n",
]
HOSPITAL_NAMES = [
    "MERCY",
    "Mercy",
    "MERCY ",
    "CLÍNICA",
    "CLÍNICA",
    'O"NEIL,\nEAST',
    "LONG" * 70,
]
STORED_LOCATIONS = [
    ("AL", "A_B", "C"),
    ("AL", "A", "B_C"),
    ("al", "A", "C"),
    ("GA", "A", "C"),
]
LOCATIONS = [*STORED_LOCATIONS, ("#", "*", "C")]
OCCUPATION_TITLES = ["Nurses", "nurses", "Clerks", "\U0001f9ea" * 200, "T" * 256]


def write_edge_case_tables(output_dir: Path, seed: int = 0, size: int = 1) -> None:
    """Write each table as ``<name>.parquet``. A ``size`` of 0 writes empty tables."""
    for table, rows in _EdgeCaseRowGenerator(seed, size).tables():
        path = output_dir / f"{table.name}.parquet"
        pq.write_table(make_arrow_table(table, rows), path, row_group_size=64)


class _EdgeCaseRowGenerator:
    def __init__(self, seed: int, size: int):
        self.random, self.size = random.Random(seed), size
        self.pick = self.random.choice

    def tables(self) -> list[tuple[Table, list]]:
        ids, pick = self.ids, self.pick
        fixes = [(i, self.moment(), *self.occupation(), self.code()) for i in ids(120)]
        occupations = self.versions(90, lambda: (*self.occupation(), self.code()))
        reports = self.reports(500)
        estimates = self.estimates(400)
        return [
            (schema.COST_REPORTS, reports),
            (schema.WAGE_ROWS, estimates),
            (schema.LANDING_FILES, self.files() if self.size else []),
            (schema.OCCUPATION_FIXES, fixes + fixes[::4]),
            (
                schema.HOSPITAL_INFO,
                self.versions(50, lambda: (self.provider(), pick(HOSPITAL_NAMES))),
            ),
            (
                schema.GEOGRAPHIC_INFO,
                self.versions(9, lambda: (*pick(STORED_LOCATIONS), pick("RU"))),
            ),
            (schema.OCCUPATIONAL_INFO, occupations),
            (schema.DATE_DIMENSION, [(i, *self.calendar()) for i in ids(20)]),
            (
                schema.COST_STAGING,
                [self.staged_report(seq) for seq in self.positions(150)],
            ),
            (
                schema.WAGE_STAGING,
                [self.staged_estimate(seq) for seq in self.positions(150)],
            ),
            (schema.COST_FACTS, [self.fact(i, (20, 50, 9), 8) for i in ids(900)]),
            (schema.WAGE_FACTS, [self.fact(i, (90, 20), 7) for i in ids(300)]),
            (
                schema.RESTATEMENT_TABLES["cost"],
                self.corrected(reports, {2020: 2020, 2023: 2018}),
            ),
            (
                schema.RESTATEMENT_TABLES["wage"],
                self.corrected(estimates, {2023: 2023}),
            ),
        ]

    def corrected(self, rows: list[dict], year_mapping: dict[int, int]) -> list[dict]:
        """Build restatements by sampling rows, remapping their years and replacing some values."""
        restated_rows = [
            row for row in rows + rows[::7] if row["batch_year"] in year_mapping
        ]
        restated_rows = self.random.sample(restated_rows, len(restated_rows) * 4 // 5)
        for seq, row in enumerate(restated_rows):
            random_row = self.pick(rows)
            overrides = {
                name: random_row[name]
                for name in random_row
                if self.random.random() < 0.03
            }
            restated_rows[seq] = (
                row
                | overrides
                | {"src_seq": seq, "batch_year": year_mapping[row["batch_year"]]}
            )
        return restated_rows

    def ids(self, count: int) -> list[int]:
        return self.random.sample(
            range(1, count * self.size * 5 // 4 + 1), count * self.size
        )

    def positions(self, count: int) -> list[int]:
        return self.random.sample(range(-(2**61), 2**61), count * self.size)

    def provider(self) -> int:
        return self.pick(
            [7, self.random.randrange(30), self.random.randrange(30) + 10**17]
        )

    def day(self) -> datetime.date:
        year = self.random.randint(2017, 2022)
        return datetime.date(year, self.pick([1, 12]), self.pick([1, 31]))

    def moment(self) -> datetime.datetime:
        return datetime.datetime(
            2019, 12, self.random.randint(25, 31), self.pick([0, 23])
        )

    def calendar(self) -> tuple:
        date = self.day()
        return date.year, (date.month + 2) // 3, date.month, date.day

    def period(self) -> tuple:
        return (
            self.day(),
            self.pick([OPEN_END_DATE, self.day()]),
            self.random.random() < 0.6,
        )

    def versions(self, count: int, make_values: Callable[[], tuple]) -> list[tuple]:
        return [(row_id, *make_values(), *self.period()) for row_id in self.ids(count)]

    def occupation(self) -> tuple:
        column_options = [[0, 62], OCCUPATION_TITLES[:3], ["North"], ["AL", "GA", "al"]]
        return tuple(
            self.pick([*options, *options, None]) for options in column_options
        )

    def code(self) -> str | None:
        return self.pick(["00-0000", "29-1141", "99-9999", None])

    def measures(self, count: int) -> list[float | None]:
        edge_values = [None, 0.0, -5.0, 5.0]
        return [
            self.pick(edge_values + self.random.sample(range(900), 4))
            for _ in range(count)
        ]

    def staged_report(self, seq: int) -> tuple:
        dimension_values = (
            self.provider(),
            self.pick(HOSPITAL_NAMES),
            *self.pick(LOCATIONS),
        )
        return (
            seq,
            self.pick([2018, 2025]),
            *self.calendar(),
            *dimension_values,
            *self.measures(8),
        )

    def staged_estimate(self, seq: int) -> tuple:
        return seq, self.pick([2019, 2020, 2030]), *self.occupation(), *self.measures(7)

    def fact(self, fact_id: int, dimension_sizes: tuple, num_measures: int) -> tuple:
        foreign_keys = (
            self.random.randint(-1, count * self.size) for count in dimension_sizes
        )
        return (
            fact_id,
            self.pick([2017, 2018, 2020, 2024]),
            *foreign_keys,
            *self.measures(num_measures),
        )

    def amount(self) -> str:
        value = self.pick([0, 0, 1200, -1200, self.random.randrange(10**6)])
        return self.pick(["{}", "${:,}", " {:,}.00 ", "{:E}", "{:+}."]).format(value)

    def reports(self, count: int) -> list[dict]:
        rows = []
        for seq in self.positions(count):
            date = self.day()
            date_strings = [
                f"{date:%m/%d/%Y}",
                f"{date.month}/{date.day}/{date.year}",
                str(date),
            ]
            row = report(
                seq,
                self.pick([2020, 2021, 2023]),
                provider_ccn=self.provider(),
                hospital_name=self.pick(
                    [*HOSPITAL_NAMES, f"NO. {self.random.randrange(200)}"]
                ),
                rural_versus_urban=self.pick("RRUUu"),
                fiscal_year_begin_date=self.pick(date_strings),
                **dict(zip(schema.GEOGRAPHY_KEY, self.pick(LOCATIONS))),
                **{name: self.amount() for name in schema.AMOUNT_COLUMNS},
            )
            if rows and self.random.random() < 0.3:
                row = {**self.pick(rows), "src_seq": seq, "remarks": "sent again"}
            row["total_other_expenses"] = self.pick(["0", "-0", "$0.0"])
            corruptions = [
                {self.pick(schema.COST_COLUMNS[1:]): self.pick(NULL_VALUES)},
                {self.pick(schema.AMOUNT_COLUMNS): self.pick(INVALID_NUMBERS)},
                {"cost_to_charge_ratio": "$1"},
                {
                    "fiscal_year_begin_date": self.pick(
                        [*INVALID_DATES, "2/29/1600", "1500-03-01"]
                    )
                },
                {"provider_ccn": None, "batch_year": 2017},
            ]
            while self.random.random() < 0.2:
                row |= self.pick(corruptions)
            rows.append(row)
        return rows

    def estimates(self, count: int) -> list[dict]:
        rows = []
        for seq in self.positions(count):
            unparseable_values = ["#", "*", "**", "41,250", self.pick(INVALID_NUMBERS)]
            numeric_values = [
                "0",
                "-3",
                " 7.5 ",
                *(str(self.random.randrange(900)) for _ in range(9)),
            ]
            row = make_wage_row(
                seq,
                self.pick([2020, 2023, 2024]),
                naics=self.pick(
                    ["0", "000000", "62", "0062", "62", "31-33", "1234567890"]
                ),
                occ_title=self.pick([*OCCUPATION_TITLES, "*"]),
                area_title=self.pick(["North", "North", "#", "**"]),
                prim_state=self.pick(["AL", "GA", "al", "*", "NORTH COAST"]),
                occ_code=self.code() or "#",
                **{
                    name: self.pick(unparseable_values + numeric_values)
                    for name in schema.WAGE_NUMERIC_COLUMNS
                },
            )
            if row["batch_year"] == 2023:
                row |= {"tot_emp": "**", "h_mean": "*"}
            while self.random.random() < 0.1:
                row[self.pick(schema.WAGE_COLUMNS)] = self.pick(NULL_VALUES)
            rows.append(row)
        return rows

    def files(self) -> list[tuple]:
        files = []
        ccn_formats = ["{}", "{}", "0{}", "{}T"]
        for index, year in enumerate([2023, 2020, 2021, 2020, 2023, 2020]):
            cost_rows = [
                row
                | {"provider_ccn": self.pick(ccn_formats).format(row["provider_ccn"])}
                for row in self.reports(40)
            ]
            for feed, rows in {"cost": cost_rows, "wage": self.estimates(40)}.items():
                columns = [*schema.FEED_COLUMNS[feed], "remarks"]
                records = make_records_with_header(
                    self.random.sample(columns, len(columns)), rows
                )
                name = f"{'aZ～\U0001f600b_'[index]} {feed}"
                if index % 2:
                    files.append(
                        (
                            f"{name}.csv",
                            feed,
                            year,
                            make_csv_bytes(records, "\r\n", bom=True),
                        )
                    )
                else:
                    files.append(
                        (
                            f"{name}.xlsx",
                            feed,
                            year,
                            make_xlsx_bytes(records, index < 3),
                        )
                    )
        records = make_records_with_header(schema.COST_COLUMNS, self.reports(5))
        return [
            *files,
            ("upper.CSV", "cost", 2020, make_csv_bytes(records)),
            ("cut.csv", "cost", 2020, make_csv_bytes(records) + b'1,"never closed'),
            ("cut.xlsx", "cost", 2022, make_xlsx_bytes(records)[:-40]),
            ("other_feed.csv", "wage", 2021, make_csv_bytes(records)),
            ("header_only.csv", "cost", 2021, make_csv_bytes(records[:1])),
            ("empty.csv", "cost", 2021, b""),
        ]
