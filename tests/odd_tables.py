"""Small edge-case tables covering ties, nulls, duplicates and boundary values.

All data is synthetic, including the corrupt messages and support notes.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from random import Random

from tests.support import at, envelope, invoice, make_message

LARGE_ID = 3_000_000_000
LOWEST, HIGHEST = -(2**63), 2**63 - 1
PARTIES = [1] * 7 + [2, 2, 2, 3, 4, 5, 6, 7, 0, -4, 99, LARGE_ID, None, None]
AMOUNTS = ["10.00"] * 5 + [
    "20.00",
    "20.00",
    "0.00",
    "-0.10",
    "0.01",
    "30.00",
    "300.00",
    "9999999999.99",
]
TIMES = [
    "1969-12-31 23:59:59.500000",
    "2022-11-30 10:00:00",
    "2023-01-15 00:00:00",
    # DST transitions in New York: this local time does not exist, and the next one is ambiguous.
    "2023-03-12 02:30:00",
    "2023-11-05 01:30:00",
    "2023-07-31 23:59:59.999999",
    "2023-10-02 00:00:00",
    "2023-11-01 00:00:00",
    "2023-11-02 00:00:00",
    "2023-11-02 00:00:00.000001",
    "2023-11-30 23:59:59.999999",
    "2023-12-01 00:00:00",
    "2023-12-31 00:00:00",
    "2024-01-01 00:00:00",
    "2024-01-31 23:59:59.999999",
    "2024-02-01 00:00:00",
]
NAMES = [
    *(
        "Acme",
        "ACME ",
        " ac  me",
        "Acne",
        "Acmee",
        "Aacme",
        "Acem",
        "cme",
        "Acmé",
        "ACMÉ",
        "Acm🙂",
        "Acme",
    ),
    *("", "  ", "a", "b", "ab", "ba", 'O\'Neil "Ltd"\n', "🙂" * 255, "🙂" * 254),
]
ID_TEXTS = [
    "1",
    " 2 ",
    "003",
    "1",
    "2",
    "3",
    "4",
    None,
    "",
    " ",
    "99",
    "-1",
    "1.0",
    "١",
    "1\n",
    "1" * 19,
]
TIME_TEXTS = [
    *(
        "2024-01-05",
        "2024-02-29T23:59:59.999999",
        " 2023-03-12 02:30:00.5 ",
        "DEFAULT",
        "0001-01-01",
    )
    * 4,
    *(
        "default",
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00",
        "0000-01-01",
        None,
        "",
    ),
    *("2024-01-05 10:00:00Z", "2024-01-05 10:00:00.1234567", "2024-01-05 10:00:60"),
]
AMOUNT_TEXTS = [
    *(
        "1.005",
        "-1.005",
        "+7",
        " 0012.3 ",
        "9999999999.994",
        "0." + "4" * 60,
        "0" * 50 + "1",
    )
    * 3,
    *("9999999999.995", "1e3", ".5", "5.", "1,000", "NaN", "9" * 50, None, ""),
]
NOTES = [
    "Please look at INV-1 and inv-0002, and again at Inv-1.",
    "DISPUTED: (INV-2) INV-3,INV-4_",
    "XINV-5 INV-5B INV- 5 9INV-5 INV-0000000000000000005",
    "請求書INV-3000000000の件です。 undisputed",
    "filler " * 3000 + "INV-6 diſpute",
    "INV-INV-7 INV-777777",
    "",
    None,
]


def _random_invoice(rng: Random, invoice_id: int) -> tuple:
    return invoice(
        invoice_id, *rng.choices(PARTIES, k=2), rng.choice(AMOUNTS), rng.choice(TIMES)
    )


def _invoices(rng: Random) -> list[tuple]:
    random_invoices = [
        _random_invoice(rng, invoice_id)
        for invoice_id in [*range(1, 200), *range(900, 1100, 2), LARGE_ID]
    ]
    ids = count(5000)
    cycle_invoices = [
        invoice(next(ids), 20 + i, 20 + (i + 1) % 7, "77.00") for i in range(7)
    ]
    chain_invoices = [invoice(next(ids), 40 + i, 41 + i, "5.00") for i in range(9)] + [
        invoice(next(ids), 49, 7)
    ]
    isolated_invoices = [
        invoice(next(ids), 60, 60),
        invoice(next(ids), 61, None),
        invoice(next(ids), None, 62),
    ]
    boundary_invoices = [
        invoice(LOWEST, 1, LOWEST, "-9999999999.99", datetime.min),
        invoice(0, HIGHEST, 2, issued="1582-10-10"),
    ]
    return (
        random_invoices
        + cycle_invoices
        + chain_invoices
        + isolated_invoices
        + boundary_invoices
    )


def _corrupt_message_values() -> list[bytes | None]:
    valid_envelope = envelope("c", 9000, invoice(7000))
    return [
        *(
            None,
            b"",
            b"null",
            b"[]",
            b"{}",
            b"timed out",
            b"\x01\xff\xfe",
            valid_envelope[:-1],
            valid_envelope[:90],
            valid_envelope + b" x",
        ),
        valid_envelope.replace(b'"schema": null', b'"schema": "\xff"'),
        valid_envelope.replace(b'"', b"'"),
        valid_envelope.replace(b'"c"', b'"t"'),
        valid_envelope.replace(b"9000", b'"9000"'),
        envelope("d", 9001, invoice(None)),
        *(
            envelope("c", 9002, invoice(7001), amount_usd=amount)
            for amount in ("NaN", "1e2", "10000000000.00", None)
        ),
        *(
            envelope("c", 9003, invoice(7002), issue_date=value)
            for value in (None, 1.5, "1", 10**18)
        ),
    ]


def _generate_messages(rng: Random) -> list[tuple]:
    time_offsets = [
        timedelta(minutes=minutes)
        for minutes in (0, 0, 0, 1, 4, 5, 10, 40, 70, 71, 200, 72 * 60)
    ]
    commit_times = [
        None,
        at("2023-03-12 02:30:00"),
        *(at("2023-12-31 23:50:00") + delta for delta in time_offsets),
    ]
    invoice_ids = [*range(1, 25), *range(2000, 2110)]
    events = [
        (invoice_id, envelope("r", 1, _random_invoice(rng, invoice_id)))
        for invoice_id in invoice_ids[:8]
    ]
    ops = [(invoice_id, "c") for invoice_id in invoice_ids[24:]] + [
        (invoice_id, rng.choice("uuud"))
        for invoice_id in rng.choices(invoice_ids, k=70)
    ]
    ops += [(3, op) for op in "uuduuuuddu"] + [(8888, "d")]
    for lsn, (invoice_id, op) in enumerate(ops, start=2):
        events.append(
            (
                invoice_id,
                envelope(
                    op, lsn, _random_invoice(rng, invoice_id), rng.choice(commit_times)
                ),
            )
        )
        if rng.random() < 0.2:
            events.append(rng.choice(events))
    events.append(
        (
            1,
            envelope(
                "c",
                8000,
                invoice(7003),
                issuer_id="1",
                receiver_id=2.5,
                amount_usd=" 1.005",
            ),
        )
    )
    events.append(
        (2, envelope("c", HIGHEST, invoice(HIGHEST, issued=datetime.max), datetime.max))
    )
    events.append(
        (2, envelope("c", LOWEST, invoice(-7, issued=datetime.min), datetime.min))
    )
    events += enumerate(_corrupt_message_values())
    records = [
        make_message(
            offset,
            value,
            key % 3,
            sent=at("2024-01-01") + timedelta(microseconds=rng.randrange(10**10)),
        )
        for offset, (key, value) in enumerate(events, start=50)
    ]
    records += [
        make_message(
            i, envelope("c", i, invoice(6000 + i)), topic="postgres.sandbox.invoices"
        )
        for i in range(3)
    ]
    return rng.sample(records, len(records))


def _generate_profiles(rng: Random) -> list[tuple]:
    def make_profile_version(customer_id, valid_from, parent_id) -> tuple:
        attributes = (
            rng.choice(values)
            for values in (["food", "Food", None], ["DE", "unknown", None], "ABC")
        )
        return (
            next(ids),
            customer_id,
            valid_from and at(valid_from),
            *attributes,
            parent_id,
        )

    ids = count(1)
    random_profiles = [
        make_profile_version(rng.choice(PARTIES), rng.choice([*TIMES[1:], None]), None)
        for _ in range(40)
    ]
    unrated_profiles = [(next(ids), 2, at("2023-11-02"), None, None, None, None)]
    parent_by_child = {
        3: 4,
        4: 555,
        5: 5,
        6: 5,
        20: 23,
        21: 22,
        22: 23,
        23: 24,
        24: 25,
        25: 26,
        26: 22,
    }
    parent_by_child |= {child_id: child_id + 1 for child_id in range(40, 49)}
    return (
        random_profiles
        + unrated_profiles
        + [
            make_profile_version(child_id, "2024-03-01", parent_id)
            for child_id, parent_id in parent_by_child.items()
        ]
    )


def _generate_payments(rng: Random) -> list[tuple]:
    delays = [
        timedelta(0),
        timedelta(days=90),
        timedelta(days=90, microseconds=1),
        timedelta(microseconds=-1),
    ]
    payments = [
        (
            payment_id,
            rng.choice([None, rng.randrange(60), 123456]),
            rng.choice(PARTIES),
            at(rng.choice(TIMES)) + rng.choice(delays),
            Decimal(rng.choice([*AMOUNTS, "-10.00"])),
        )
        for payment_id in range(240)
    ]
    return payments + rng.choices(payments, k=30)


def _generate_portal_activity(rng: Random) -> list[tuple]:
    def make_payload(customer_id, device_id) -> str:
        event_type = rng.choice(
            ["login", "login_failed", "dispute_opened", "bank_account_changed", None]
        )
        return json.dumps(
            {
                "type": event_type,
                "actor": {"customer_id": customer_id},
                "device": {"id": device_id},
            }
        )

    device_ids = ["d1", "D1", "é", "z", None]
    payloads = [
        make_payload(rng.choice([*PARTIES, "1", 1.5]), rng.choice(device_ids))
        for _ in range(90)
    ]
    payloads += [
        make_payload(customer_id, "ten users") for customer_id in range(40, 50)
    ]
    payloads += [
        make_payload(customer_id, "eleven users") for customer_id in range(20, 31)
    ]
    payloads += [None, "", payloads[0][:-1], payloads[1] + "}", "[1]"]
    event_times = [*TIMES[7:], "2023-12-31 23:50:00", "2023-12-28 23:50:00"]
    events = [
        (event_id, at(rng.choice(event_times)), payload)
        for event_id, payload in enumerate(payloads)
    ]
    return events + rng.choices(events, k=20)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)

    def random_timestamp():
        return at(rng.choice(TIMES))

    def make_raw_invoice(row_id: int) -> tuple:
        corrected_id = (
            rng.choice(ID_TEXTS + ["777777"])
            if row_id % 3 == 0
            else rng.choice([None, "", " "])
        )
        issuer_id, receiver_id = (
            rng.choice(ID_TEXTS[: rng.choice([10, 10, 16])]) for _ in range(2)
        )
        raw_fields = (
            corrected_id,
            rng.choice(TIME_TEXTS),
            issuer_id,
            receiver_id,
            rng.choice(AMOUNT_TEXTS),
        )
        return row_id, rng.randrange(90), *raw_fields

    categories = ["dispute", "copy_request", None]
    return {
        "customers": list(zip([*range(1, 8), LARGE_ID, *range(20, 60)], NAMES)),
        "invoices": _invoices(rng),
        "invoice_messages": _generate_messages(rng),
        "raw_customers": [
            (-7 * i, name)
            for i, name in enumerate([*NAMES, None, "x" * 256, "x" * 255 + " "])
        ],
        "raw_invoices": [
            make_raw_invoice(row_id) for row_id in rng.sample(range(1000), 300)
        ],
        "invoice_lookups": [
            (lookup_id, random_timestamp(), invoice_id)
            for lookup_id, invoice_id in enumerate(
                [1, 1, 2, None, -1, LARGE_ID, 777777]
            )
        ],
        "business_profiles": _generate_profiles(rng),
        "payments": _generate_payments(rng),
        "portal_activity": _generate_portal_activity(rng),
        "support_notes": [
            (
                note_id,
                random_timestamp(),
                rng.choice(PARTIES),
                text,
                rng.choice(categories),
            )
            for note_id, text in enumerate(NOTES * 3)
        ],
        "risk_reviews": [
            (
                review_id,
                rng.randrange(210),
                random_timestamp(),
                rng.choice([True, False, False, None]),
            )
            for review_id in range(200)
        ],
    }
