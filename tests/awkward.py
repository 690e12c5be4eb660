"""A small edge-case dataset with many ties, duplicates, boundary values and invalid records.

All data is synthetic, including the deliberately corrupted fields and lines.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallymill.schemas import TRANSACTIONS
from tests.support import (
    RATE_HEADER,
    TRANSACTION_HEADER,
    Rate,
    Transaction,
    at,
    line,
    make_operation_id,
)

# Covers midnight boundaries, the 02:00-03:00 DST gap in the test time zone, and dates outside the schedule.
BASE_TIMESTAMPS = [
    at(14, "23:30:00"),
    at(15, "00:00:00"),
    at(15, "23:59:00"),
    at(2, "01:59:30"),
]
BASE_TIMESTAMPS += [datetime(2022, 9, 30, 23, 0), datetime(2022, 11, 1, 23, 30)]
STEPS_MS = [
    0,
    0,
    1,
    30_000,
    60_000,
    60_001,
    120_000,
    1_800_000,
    1_800_001,
    3_600_000,
    3_600_001,
]
DAYS = sorted({timestamp.date() for timestamp in BASE_TIMESTAMPS})
CURRENCIES = [420, 430, 90, 1000, 990]

FORMAT_VARIANTS = {
    "operation_id": [str.upper, " {} ".format, lambda text: text[:-1], "{}\t".format],
    "account_number_from": ["{}.00".format, " {} ".format, "{}.5".format, "{}.".format],
    "currency_code": ["+{}".format, "00{}".format, lambda _: "４２０", lambda _: "1e3"],
    "country": [
        lambda _: "é" * 25,
        lambda _: "é" * 26,
        lambda _: " NA",
        "{:<60}".format,
    ],
    "status": ["{:<15}".format, "{:<16}".format],
    "amount": [lambda _: "9223372036854775808", lambda _: "1,200", lambda _: "  "],
    "transaction_dt": [
        lambda text: text.replace(" ", "T") + "Z",
        "{}999999-11:30".format,
        "{}9999999".format,
        "{} ".format,
        lambda text: text[:10],
        lambda text: text[:19],
        lambda text: text[:16],
        lambda _: "2022-02-30",
    ],
}


def _random_transaction(rng: random.Random, num_operations: int) -> Transaction:
    operation_index = rng.randrange(num_operations)
    timestamp = (
        BASE_TIMESTAMPS[operation_index % len(BASE_TIMESTAMPS)]
        if rng.random() < 0.9
        else rng.choice(BASE_TIMESTAMPS)
    )
    return Transaction(
        make_operation_id(operation_index),
        rng.choice([1, 1, 1, 1, 2, 3, 2**40, 0, -1]),
        rng.choice([9, 9, 9, 9, 1, 2, 0]),
        rng.choice([420] * 6 + CURRENCIES),
        rng.choice(["norland", "Norland", 'isle, "free"', "a\\b", "é", "é"]),
        rng.choice(
            ["done"] * 6
            + ["queued"] * 2
            + ["processing", "blocked", "reversed", "Done", "done "]
        ),
        rng.choice(["payout", "refund"]),
        rng.choice([5] * 9 + [-5, 0, 250, 251, -(2**40)]),
        timestamp + timedelta(milliseconds=rng.choice(STEPS_MS)),
    )


def _random_redeliveries(
    rng: random.Random, history: list[Transaction], count: int
) -> list[Transaction]:
    """Sample existing and new transactions, including corrections and duplicates."""
    pool = rng.sample(history, count // 3) + [
        _random_transaction(rng, 400) for _ in range(count // 3)
    ]
    corrections = [{}] * 6 + [
        {"amount": 7},
        {"status": "blocked"},
        {"currency_code": 430, "country": "x"},
    ]
    return [rng.choice(pool)._replace(**rng.choice(corrections)) for _ in range(count)]


def _to_raw_fields(rng: random.Random, row: Transaction) -> dict[str, str | None]:
    fields = {name: str(value) for name, value in row._asdict().items()}
    fields["transaction_dt"] = row.transaction_dt.isoformat(" ", "milliseconds")
    for name in fields:
        if name in FORMAT_VARIANTS and rng.random() < 0.06:
            fields[name] = rng.choice(FORMAT_VARIANTS[name])(fields[name])
        elif rng.random() < 0.01:
            fields[name] = rng.choice([None, "", "NA", "#N/A N/A", "null"])
    return fields


def _csv_line(fields, quote_all: bool) -> str:
    def format_field(text: str) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or {",", '"'} & set(text)
            else text
        )

    return ",".join(format_field(text or "") for text in fields)


def _batch_lines(rng: random.Random, rows: list[Transaction]) -> list[tuple]:
    columns = TRANSACTIONS.columns
    headers = {
        2: columns,
        3: [*reversed(columns), "note", "amount"],
        4: [name for name in columns if name != "country"],
        10: columns[1:] + columns[:1],
    }
    files = {
        file_id: [_csv_line(names, file_id == 10)] for file_id, names in headers.items()
    }
    for row in rows:
        file_id, fields = rng.choice([2, 2, 2, 3, 3, 10, 10, 4]), _to_raw_fields(
            rng, row
        )
        text = _csv_line(
            [fields.get(name, "-") for name in headers[file_id]], file_id == 10
        )
        files[file_id].append(
            rng.choice(
                [text] * 30 + [text + ",", text + ',"x"', text.partition(",")[2]]
            )
        )
    files[2] += [
        "",
        "   ",
        "\t",
        TRANSACTION_HEADER,
        TRANSACTION_HEADER,
        ",,,,,,,,",
        "#" + "x" * 20_000,
    ]
    files[11] = [TRANSACTION_HEADER]
    return [
        (file_id, 5 + 2 * n, text)
        for file_id, lines in files.items()
        for n, text in enumerate(lines)
    ]


def _random_rates(rng: random.Random, fraction: float) -> list[Rate]:
    values = ["0.000", "0.500", "0.900", "1.000", "1.100", "2.000", "99.999"]
    quoted_currencies = CURRENCIES[:-1]
    rate_keys = [
        (base, currency, day)
        for base in quoted_currencies
        for currency in quoted_currencies
        for day in DAYS
    ]
    return [
        Rate(*key, Decimal(rng.choice(values)))
        for key in rate_keys
        if rng.random() < fraction
    ]


def generate_edge_case_exports(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    history = [_random_transaction(rng, 150) for _ in range(600)]
    history += rng.sample(history, 40)

    delays = [
        timedelta(0),
        timedelta(days=1, hours=12, minutes=5),
        timedelta(days=1, hours=12, seconds=301),
    ]
    feed = [
        (record_id, midnight + rng.choice(delays), *_to_raw_fields(rng, row).values())
        for record_id, row in zip(
            rng.sample(range(-(10**6), 10**6), 500),
            _random_redeliveries(rng, history, 500),
        )
        for midnight in [
            datetime.combine(row.transaction_dt.date(), datetime.min.time())
        ]
    ]

    edge_case_rates = [
        "0.9235",
        "99.9995",
        "99.99949",
        " -1.0005 ",
        '"1,5"',
        ".5",
        "NaN",
        "1,2",
    ]
    rate_lines = [
        RATE_HEADER,
        *map(line, _random_rates(rng, 0.5) + _random_rates(rng, 0.2)),
    ]
    rate_lines += [
        f"420,{n},2022-10-15T23:30:00-03:00,{text}"
        for n, text in enumerate(edge_case_rates)
    ]

    mart_days = [date(2022, 9, 1), *DAYS[1:4]]
    return {
        "transaction_history": history,
        "transaction_increment": _random_redeliveries(rng, history, 150),
        "transaction_lines": _batch_lines(rng, _random_redeliveries(rng, history, 500)),
        "transaction_feed": feed,
        "rate_history": _random_rates(rng, 0.55),
        "rate_increment": _random_rates(rng, 0.3) + _random_rates(rng, 0.2),
        "rate_lines": list(enumerate(rate_lines)),
        "mart_history": [
            (day, currency, 1, 1, 1, 1) for day in mart_days for currency in (420, 777)
        ],
    }
