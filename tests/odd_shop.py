"""Generate a small shop dataset that covers edge cases.

All people, places and malformed CSV lines are synthetic. The data is skewed: one customer and one
order key each account for about a third of the rows.
"""

import csv
import io
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import NEW_HEADER, OLD_HEADER, make_csv_line, write_inputs

GUEST_CUSTOMER_ID = 7
CUSTOMER_IDS = [-(2**63), -1, 0, 2**40, 2**63 - 1, *range(100, 160)]
ITEM_IDS = [-3, 0, 2**33, *range(1, 13)]
CITY_IDS = [-1, 0, 2**35, *range(1, 7)]

_AMOUNTS = [
    None,
    "0.00",
    "0.01",
    "-5.00",
    "99999999.99",
    "-99999999.99",
    "2.00",
    "50.00",
]
_STATUSES = [None, "", "Refunded", "refunded ", "refunded      ", "cancelled"]
_FIRST_NAMES = [
    None,
    "",
    " ",
    "NA",
    "Ада",
    "ΟΔΥΣ",
    "οδυς",
    "İpek",
    " Mira ",
    "MIRA",
    "🙂" * 15,
]
_LAST_NAMES = [
    None,
    "Holt",
    "holt",
    'O"Neil, Jr',
    "x" * 16,
    "y" * 15 + "   ",
    "Tab\t",
    "Two\r\nRows",
]
_EDGE_CASE_TIMESTAMPS = [
    datetime(1, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(1970, 1, 1),
    datetime(2018, 11, 4, 0, 30),
    datetime(2049, 12, 31, 23, 59, 59),
    datetime(2050, 1, 1),
    datetime(9999, 12, 31, 23, 59, 59),
]
_BAD_DATE_IDS = [
    0,
    -1,
    20210229,
    20210431,
    20211301,
    20210100,
    19691231,
    20500101,
    2**31 - 1,
]
_CONSTRAINT_VIOLATIONS = [
    {"uniq_id": None},
    {"uniq_id": "k" * 33},
    {"uniq_id": "k" * 33 + " "},
    {"date_time": None},
    {"city_id": None, "item_id": None},
    {"customer_id": None},
    {"item_name": 'long "name", ' * 400},
    {"status": "refunded twice"},
    {"payment_amount": "100000000.00"},
    {"payment_amount": "-9999999999.99"},
]
_MALFORMED_LINES = [
    " ",
    NEW_HEADER,
    make_csv_line("extra") + ",",
    make_csv_line("cut")[:30],
    make_csv_line("open", status='"shipped'),
    make_csv_line("inner", item_name='a"b'),
    make_csv_line("after", item_name='"a"b'),
    make_csv_line("leap", date_time="2021-02-29"),
    make_csv_line("hour", date_time="2021-02-28 24:00:00"),
    make_csv_line("iso", date_time="2021-02-28T10:00:00"),
    make_csv_line("plus", quantity="+1"),
    make_csv_line("spaced", quantity=" 1"),
    make_csv_line("half", quantity="1.5"),
    make_csv_line("huge", city_id=2**63),
    make_csv_line("script", city_id="١"),
    make_csv_line("exponent", payment_amount="1e3"),
    make_csv_line("dot", payment_amount="1."),
    make_csv_line("overflow", payment_amount="9999999999.995"),
]
_EDGE_CASE_LINES = [
    make_csv_line("midnight", date_time="2020-02-29", quantity="-0.0", city_id="007"),
    make_csv_line("tie", payment_amount="-1.005", quantity='"3.0"', item_name='""'),
    make_csv_line("digits", payment_amount="2." + "4" * 60, id='"any, thing"'),
]


def write_edge_case_inputs(output_dir: Path, seed: int = 1) -> str:
    generator = _ShopDataGenerator(Random(seed))
    staging_rows = generator.staging()
    files, lines = generator.csv_increments()
    return write_inputs(
        output_dir,
        user_order_log=staging_rows,
        user_order_log_inc=generator.typed_increments(),
        increment_files=files,
        increment_lines=lines,
        d_city=generator.dimension("city_id", CITY_IDS),
        d_customer=generator.dimension(
            "customer_id", [GUEST_CUSTOMER_ID, *CUSTOMER_IDS]
        ),
        d_item=generator.dimension("item_id", ITEM_IDS),
        f_sales=generator.facts(staging_rows),
    )


class _ShopDataGenerator:
    def __init__(self, rng: Random) -> None:
        self.random = rng
        self.keys = ["", " ", "A", "a", "a ", "é", "￿", "🙂", "k" * 32]
        self.keys += [f"{rng.getrandbits(128):032x}" for _ in range(900)]
        self.names = {
            customer_id: (rng.choice(_FIRST_NAMES), rng.choice(_LAST_NAMES))
            for customer_id in [GUEST_CUSTOMER_ID, *CUSTOMER_IDS]
        }

    def mostly(self, default, alternatives, probability: float = 0.15):
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else default
        )

    def line(self, uniq_id: str) -> dict:
        choice = self.random.choice
        customer_id = self.mostly(GUEST_CUSTOMER_ID, CUSTOMER_IDS, 0.67)
        item_id = choice(ITEM_IDS)
        city_id = choice(CITY_IDS)
        day = datetime(2019, 12, 23) + timedelta(
            choice([0, 40, 130, 364, 460]) + choice(range(12))
        )
        timestamp = day + timedelta(
            minutes=choice([0, 30, 60, 91, 1425]), seconds=choice([0, 0, 1])
        )
        return {
            "uniq_id": uniq_id,
            "date_time": self.mostly(timestamp, _EDGE_CASE_TIMESTAMPS, 0.03),
            "city_id": city_id,
            "city_name": self.mostly(
                f"City {city_id}".ljust(55), [None, "c" * 51], 0.004
            ),
            "customer_id": customer_id,
            "first_name": self.mostly(self.names[customer_id][0], _FIRST_NAMES, 0.02),
            "last_name": self.names[customer_id][1],
            "item_id": item_id,
            "item_name": self.mostly(f"Item {item_id}", [None, "ITEM"], 0.005),
            "quantity": self.mostly(choice([1, 2, 3]), [None, 0, -1, 8, 10**12]),
            "payment_amount": self.mostly(
                choice(["10.00", "20.00", "0.05"]), _AMOUNTS, 0.3
            ),
            "status": self.mostly(
                choice(["shipped", "shipped", "refunded"]), _STATUSES
            ),
        }

    def staging(self) -> list[dict]:
        return [self.line(key) for key in self.keys[:800]]

    def delivered_key(self) -> str:
        rare_keys = [*self.keys[:9], "k" * 32 + "  ", *self.keys[760:]]
        return self.mostly(self.keys[20], rare_keys, 0.67)

    def typed_increments(self) -> list[dict]:
        rows = []
        violations = list(_CONSTRAINT_VIOLATIONS)
        line_ids = iter(self.random.sample(range(-500, 10**6), 2000))
        for index, offset in enumerate(
            [0, 1, 2, 4, 5, 7, 12, 30, 31, 35, 61, 62, 63, 94, 95, 96]
        ):
            metadata = {
                "increment_date": date(2020, 12, 24) + timedelta(offset),
                "has_status": index % 4 != 2,
            }
            lines = [self.line(self.delivered_key()) for _ in range(45)]
            lines.append(lines[0] | {"city_name": "padded".ljust(120)})
            if index % 3 == 1:
                lines += [
                    self.line(self.delivered_key()) | violations.pop() for _ in range(2)
                ]
            lines += lines[:3]
            rows += [
                metadata | line | {"line_id": next(line_ids), "id": 1} for line in lines
            ]
        return rows + self.random.sample(rows, 40)

    def csv_increments(self) -> tuple[list[dict], list[dict]]:
        quoted_header = ",".join(
            f'"{name}"' for name in reversed(NEW_HEADER.split(","))
        )
        file_specs = [
            (NEW_HEADER, _EDGE_CASE_LINES),
            (OLD_HEADER, [""]),
            (NEW_HEADER, _MALFORMED_LINES),
            (NEW_HEADER.removeprefix("id,"), []),
            (NEW_HEADER + ",status", []),
            (NEW_HEADER, [make_csv_line("wide", payment_amount="99999999.995")]),
            (
                quoted_header,
                [
                    make_csv_line(
                        self.keys[20], quoted_header.replace('"', ""), city_id=""
                    )
                ],
            ),
        ]
        files, raw_lines = [], [(-1, make_csv_line("of no file"))]
        for index, (header, extra_lines) in enumerate(file_specs):
            file_id = index * 5 % 7
            day = date(2021, 4, 2 + index)
            files.append(
                {"increment_id": file_id, "increment_date": day, "header_text": header}
            )
            well_formed_lines = [self.csv_text(header) for _ in range(60)]
            raw_lines += [(file_id, text) for text in well_formed_lines + extra_lines]
        empty_file = {
            "increment_id": 9,
            "increment_date": date(2021, 4, 1),
            "header_text": NEW_HEADER,
        }
        lines = [
            {"line_id": 3 * index, "increment_id": file_id, "line_text": text}
            for index, (file_id, text) in enumerate(raw_lines)
        ]
        self.random.shuffle(lines)
        return [*files, empty_file], lines

    def csv_text(self, header: str) -> str:
        values = {"id": 1} | self.line(self.delivered_key() or "b")
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            values[name.strip('"')] for name in header.split(",")
        )
        return buffer.getvalue().removesuffix("\r\n")

    def dimension(self, key_column: str, member_ids: list[int]) -> list[dict]:
        existing_ids = [*member_ids[::2], 999]
        return [
            self.line("")
            | {
                "city_id": self.mostly(1, [None, 2, 77], 0.6),
                "id": 3 * n,
                key_column: member_id,
            }
            for n, member_id in enumerate(existing_ids)
        ]

    def facts(self, staging_rows: list[dict]) -> list[dict]:
        recent_lines = [
            line for line in staging_rows if 2019 <= line["date_time"].year <= 2021
        ]
        lines = recent_lines[:600] + recent_lines[:80] + recent_lines[:1] * 150
        ids = self.random.sample(range(-100, 10**12), len(lines))
        return [
            line | {"id": n, "date_id": self.date_id(line)}
            for n, line in zip(ids, lines)
        ]

    def date_id(self, line: dict) -> int:
        return self.mostly(int(f"{line['date_time']:%Y%m%d}"), _BAD_DATE_IDS, 0.04)
