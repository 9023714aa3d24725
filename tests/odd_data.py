"""Small synthetic tables covering edge cases: nulls, ties, duplicates and boundary values."""

import math
import random
from datetime import UTC, date, datetime, timedelta

from riskloom.sources.pictures import JPEG_END, JPEG_START, PNG_END, PNG_START

NAN = math.nan
DPD_BOUNDARY_VALUES = [
    None,
    -3,
    0,
    0,
    0,
    0,
    1,
    29,
    30,
    31,
    45,
    59,
    60,
    61,
    89,
    90,
    91,
    119,
    120,
    180,
    181,
    360,
]
AMOUNTS = [None, 0, 0.01, -40, 100, 333.33, 2500]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, deterministically for a given seed."""
    generator = random.Random(seed)
    builders = (
        _generate_ledger,
        _generate_bookings,
        _generate_scores,
        _generate_applicants,
        _generate_crm,
        _generate_meter_readings,
        _generate_image_files,
    )
    return {name: rows for build in builders for name, rows in build(generator).items()}


def generate_learnable_applicants(seed: int = 7) -> list[dict]:
    """Generate applicants whose features predict default, plus edge-case and duplicate rows."""
    generator, rows = random.Random(seed), []
    for _ in range(1500):
        latent_risk = generator.gauss()
        signals = [latent_risk + generator.gauss() for _ in range(7)]
        income = round(generator.lognormvariate(8.5, 0.6))
        rows.append(
            {
                "utilization": 1 / (1 + math.exp(1 - signals[0])),
                "age": round(48 - 6 * signals[1]),
                "late_30_59": max(0, round(signals[2])),
                "debt_ratio": generator.expovariate(2),
                "monthly_income": generator.choice([None, income, income, income]),
                "open_lines": generator.randrange(20),
                "late_90": max(0, round(signals[3] - 1)),
                "real_estate_loans": generator.randrange(3),
                "late_60_89": max(0, round(signals[4] - 1)),
                "dependents": generator.randrange(4),
                "months_on_book": generator.randrange(-1, 80),
                "products": generator.randrange(1, 4),
                "total_debt": income * generator.expovariate(1 / 12),
                "worst_dpd": 30 * max(0, round(signals[5])),
                "inquiries": generator.randrange(6),
                "bureau_score": generator.choice([NAN, *[700 - 40 * signals[6]] * 40]),
                "defaulted": generator.choice(
                    [None, *[int(latent_risk + generator.gauss() > 1.6)] * 9]
                ),
            }
        )
    edge_cases = _generate_applicants(generator)["applicants"]
    rows += [
        generator.choice(rows) | overrides for overrides in edge_cases[:40]
    ] + generator.choices(rows, k=20)
    return [
        row | {"applicant_id": applicant_id} for applicant_id, row in enumerate(rows)
    ]


def _rows(
    generator: random.Random, key_column: str, count: int, **choices: list
) -> list[dict]:
    return [
        {key_column: row_id}
        | {name: generator.choice(values) for name, values in choices.items()}
        for row_id in generator.sample(range(1, count + 1), count)
    ]


def _generate_ledger(generator: random.Random) -> dict:
    month_ends = (
        date(2023, 12, 31),
        date(2024, 2, 29),
        date(2024, 7, 31),
        date(2025, 7, 31),
    )
    event_dates = [
        month_end + timedelta(offset)
        for month_end in month_ends
        for offset in range(-7, 3)
    ]
    event_dates += [
        date(2025, 7, 15),
        date(2025, 7, 16),
        date(2025, 6, 30),
        date(2025, 2, 28),
    ]
    disbursement_dates = [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 6, 30),
        date(2024, 7, 1),
    ]
    loan_ids = [1] * 30 + list(range(1, 64))
    periods = [year * 100 + month for year in (2024, 2025) for month in range(1, 13)][
        :18
    ]
    return {
        "borrowers": _rows(
            generator, "client_id", 9, name=[None, " Añez "], segment=[None, "A", "B"]
        ),
        "loans": _rows(
            generator,
            "loan_id",
            60,
            client_id=[1] * 5 + list(range(1, 12)),
            disbursed_on=disbursement_dates,
            principal=[0, 500, 10_000, 99_999.99],
            term_months=[None, -1, 0, 3, 18, 60],
            rate=[None, -0.1, 0, 0.25],
            product=[None, "CONSUMO", "HIPOTECARIO"],
            credit_limit=[None, 50, 5000.01],
            collateral_value=[None, 0, 20_000],
            origination_pd=[None, NAN, -1.0, 0.0, 0.025, 0.05, 1.0],
            refinanced_on=[None, date(2024, 6, 30), date(2024, 7, 1), date(2025, 6, 1)],
            written_off_on=[
                None,
                None,
                date(2024, 2, 29),
                date(2024, 7, 31),
                date(2025, 7, 1),
            ],
            written_off_amount=[None, 0, 1000, 900_000],
        ),
        "loan_payments": _rows(
            generator,
            "payment_id",
            500,
            loan_id=loan_ids,
            paid_on=event_dates,
            amount=AMOUNTS,
        ),
        "collection_contacts": _rows(
            generator,
            "contact_id",
            500,
            loan_id=loan_ids[:-10],
            contacted_on=event_dates,
            channel=[None, "CALL", "SMS", "sms"],
            result=[
                None,
                "PAGO",
                "PAGO",
                "pago",
                "PROMESA",
                "PROMESA",
                "LOCALIZADO",
                "TERCERO",
            ],
            agent=[None, "AUTO", "A", "B", "C"],
            cost=[None, 0, 12.5],
        ),
        "monthly_balances": [
            {
                "loan_id": loan_id,
                "period": period,
                "principal_balance": generator.choice(AMOUNTS + [800] * 6),
                "overdue_balance": generator.choice(AMOUNTS + [1]),
                "dpd": generator.choice(DPD_BOUNDARY_VALUES),
            }
            for loan_id in range(1, 64)
            for period in [202312, *periods]
            if period != 202409 and generator.random() < 0.9
        ],
    }


def _generate_bookings(generator: random.Random) -> dict:
    prices = [
        None,
        NAN,
        math.inf,
        0.0,
        0.004,
        49_999.99,
        50_000.0,
        100_000.0,
        123_456.789,
    ]
    check_ins = [None, datetime(1995, 1, 1, 23, 59), datetime(1995, 1, 2)]
    return {
        "orders": _rows(
            generator,
            "o_orderkey",
            120,
            o_custkey=[None, *[1] * 10, *range(25)],
            o_totalprice=prices,
            o_orderdate=check_ins,
        ),
        "lineitem": _rows(
            generator, "line", 200, l_orderkey=range(1, 140), l_extendedprice=prices
        ),
    }


def _boundary_timestamps() -> list[datetime]:
    month_starts = [
        datetime(2024, month, 1, tzinfo=UTC) for month in (1, 1, 1, 4, 7, 8)
    ]
    return [
        start + timedelta(seconds=offset)
        for start in month_starts
        for offset in (-1, 0, 86_400)
    ]


def _generate_scores(generator: random.Random) -> dict:
    near_ties = [0.3 + step * 1e-9 for step in range(12)]
    uniform_scores = [round(generator.random(), 3) for _ in range(20)]
    ties = [
        None,
        NAN,
        -1.0,
        0.0,
        1.0,
        1.5,
        0.05,
        0.05,
        0.1,
        0.2,
        0.2,
        0.5,
        0.01,
        0.03,
        0.07,
    ]
    rows = _rows(
        generator,
        "score_id",
        900,
        loan_id=[None, *[1] * 30, *range(1, 70)],
        scored_at=_boundary_timestamps(),
        model=["champion"] * 5
        + ["challenger"] * 3
        + ["constant", "all_good", "late", "useless"],
        pd=ties * 2 + near_ties + uniform_scores,
        defaulted=[None, 2, 0, 0, 0, 1],
    )
    model_overrides = {
        "constant": {"pd": 0.01},
        "all_good": {"defaulted": 0},
        "late": {"scored_at": datetime(2025, 7, 1, tzinfo=UTC)},
        "useless": {"pd": None},
    }
    return {"score_log": [row | model_overrides.get(row["model"], {}) for row in rows]}


def _generate_applicants(generator: random.Random) -> dict:
    late_counts = [None, 0, 0, 0, 0, 0, 1, 2, 10, 100, 101, 999]
    ratios = [None, NAN, -0.5, 0.0, 0.7, 50.0, 500.0, 900.0] + [
        generator.random() for _ in range(90)
    ]
    return {
        "applicants": _rows(
            generator,
            "applicant_id",
            401,
            received_at=_boundary_timestamps(),
            utilization=ratios,
            age=[None, 0, 17, 18, 110, 111, *range(20, 70)],
            late_30_59=late_counts,
            debt_ratio=ratios + [0.25 + step * 1e-7 for step in range(90)],
            monthly_income=[None, NAN, 0.0, 1e6, 3e6, 1200.0, 5400.5, 5401.0, 30_000.0],
            open_lines=[None, 0, 0, 50],
            late_90=late_counts,
            real_estate_loans=[3],
            late_60_89=late_counts,
            dependents=[None, -1, 0, 1, 2, 20, 21],
            defaulted=[None, 2, 0, 0, 0, 0, 1],
        )
    }


def _generate_crm(generator: random.Random) -> dict:
    raw_timestamps = [
        *(
            None,
            "",
            "sin fecha",
            "2025-02-30 10:00:00",
            "2025-01-01 24:00:00",
            "2025-01-05",
        ),
        *(
            "2025-1-05 10:00:00",
            " 2025-01-05 10:00:00",
            "2025-01-05 10:00:00.5",
            "2025-01-05 10:00:00\n",
        ),
        *(
            "2025-01-01T02:00:00.000Z",
            "2024-12-31T21:00:00-05:00",
            "2025-01-01 02:00:00",
        ),
        *(
            "2024-12-31T23:59:59.999Z",
            "2025-02-01 01:59:59+00:00",
            "2025-07-31 00:00:01",
        ),
    ]
    raw_amounts = [
        None,
        "",
        "N/D",
        "310000,50",
        "1e5",
        "NaN",
        "+5",
        ".5",
        "5.",
        "\t5",
        " -12.50 ",
        "700",
    ]
    debtors = [None, *["hot"] * 15, *(f"D{i}" for i in range(40))]
    outcomes = [
        None,
        "",
        "Localizado sin acuerdo",
        "\tTitular cuelga llamada\xa0",
        "titular",
        "Otro",
    ]
    notes = [
        None,
        " ",
        "\N{EM SPACE}a\x85",
        'dijo "no",\r\ny colgó',
        "é",
        "z",
        "Z",
        "1",
        "2",
        "3",
        "4",
    ]
    sellers = [None, "S1", "S2", "S3", "s1"]
    return {
        "crm_offers": _rows(
            generator,
            "row_no",
            260,
            offer_month=[None, "2024-12", "2025-01", "2025-02", "2025-03"],
            contact_key=debtors[:-5],
            product_key=[None, "P1", "P2"],
            capital=raw_amounts,
            monthly_fee=raw_amounts,
            agreement_total=raw_amounts,
            agreement_id=[None, None, None, "", "A"],
        ),
        "crm_contacts": _rows(
            generator,
            "row_no",
            400,
            extract_year=[2024, 2025],
            contact_key=debtors[:25] + debtors[-8:],
            contacted_at=raw_timestamps + raw_timestamps[10:],
            outcome=outcomes,
            outcome_detail=notes,
            explanation=notes,
            seller_key=[*sellers, "gone"],
        ),
        "crm_sellers": _rows(
            generator, "line", 14, seller_key=sellers, created_at=raw_timestamps
        ),
    }


def _generate_meter_readings(generator: random.Random) -> dict:
    def make_reading(
        meter_id: int, ts: datetime, power: float, error_rate: float
    ) -> dict:
        values = {
            "active_power": f"{power:.3f}",
            "reactive_power": f"{generator.random():.3f}",
            "voltage": f" {230 + generator.random():.2f} ",
            "intensity": f"{4 * power:.1f}",
            "sub_metering_1": "0.100",
            "sub_metering_2": str(generator.randrange(3)),
            "sub_metering_3": str(ts.hour),
        }
        corrupt_values = {
            name: generator.choice([None, "?", "", "1e3"])
            for name in values
            if generator.random() < error_rate
        }
        ts_fields = {
            "reading_date": f"{ts.day}/{ts.month}/{ts.year}",
            "reading_time": f"{ts:%H:%M:%S}",
        }
        return {"meter_id": meter_id} | ts_fields | values | corrupt_values

    start, readings = datetime(2023, 12, 20), []
    for hour in range(2200):
        power = generator.choice(
            [1 + math.sin(hour / 24 * 2 * math.pi) + generator.random()] * 60
            + [0, -1, 55]
        )
        if generator.random() < 0.97:
            readings.append(
                make_reading(1, start + timedelta(hours=hour), power, error_rate=0.01)
            )
    ts = start
    for _ in range(700):
        gap_minutes = generator.choice(
            [0, 1, 1, 1, 1, 2, 59, 60, 61, 62, 200] * 8 + [50_000]
        )
        ts += timedelta(minutes=gap_minutes, seconds=generator.choice([0, 0, 20]))
        readings.append(make_reading(2, ts, generator.random(), error_rate=0.1))
    readings += [
        make_reading(3, start + timedelta(hours=hour), 0.5, error_rate=0)
        for hour in range(1700)
    ]
    readings += [
        make_reading(4, datetime(1969, 12, 31, 23, 59, 30), 1, error_rate=0),
        make_reading(5, start, 1, error_rate=1),
    ]
    swapped_nulls = [
        {"voltage": None, "intensity": "7"},
        {"voltage": "7", "intensity": None},
    ]
    invalid_timestamps = [
        {"reading_date": raw_date}
        for raw_date in (None, "?", "31/2/2025", "1/1/24", "2024-01-01")
    ]
    invalid_timestamps += [
        {"reading_time": raw_time}
        for raw_time in (None, "24:00:00", "1:00:00", "10:60:00")
    ]
    readings += [
        readings[0] | overrides for overrides in swapped_nulls + invalid_timestamps
    ] + generator.choices(readings, k=200)
    generator.shuffle(readings)
    return {"meter_readings": readings}


def _generate_image_files(generator: random.Random) -> dict:
    directories = [
        "train/NORMAL/",
        "train/PNEUMONIA/",
        "test/NORMAL/",
        "train/normal/",
        "train/NORMAL/x/",
        "val/",
        "",
    ]
    suffixes = [".jpeg", ".jpeg", ".jpg", ".png", ".PNG", ".txt", ".jpeg.bak", "jpeg"]
    # These payloads only mimic image header and trailer bytes; they cannot be decoded.
    payloads = [
        b"",
        b"text",
        JPEG_START,
        JPEG_START + JPEG_END,
        PNG_START + PNG_END,
        PNG_START + JPEG_END,
    ]
    files = []
    for i in range(150):
        content = generator.choice([*payloads, JPEG_START + bytes([i]) + JPEG_END])
        path = f"{generator.choice(directories)}é {i}{generator.choice(suffixes)}"
        modified_at = datetime(2025, 1, 1, tzinfo=UTC)
        files.append(
            {
                "path": path,
                "modification_time": modified_at,
                "length": len(content),
                "content": content,
            }
        )
    return {"image_files": files}
