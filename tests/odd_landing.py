"""Generate a small, deterministic landing folder of synthetic, deliberately dirty data.

Amounts are multiples of 12 and products have at most four links, so equal splits are exact and
offsetting amounts sum to exactly zero.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

PRODUCTS = [
    f"{chapter:02d}01{item}" for chapter in (1, 2, 27, 84) for item in range(21, 31)
]
CLASSES = [
    "1101",
    "02131",
    "02199",
    "21111",
    "21112",
    "41211",
    "42100",
    "44100",
    "99999",
    "421000",
]
PARTNERS = ["VELMORA", "TASKARIA", "ORUNDEL", "CÔTE D'AMBREL", "KORVANE, REPUBLIC OF"]
EDGE_CASE_PARTNERS = [
    "WORLD",
    "Velmora",
    " VELMORA\t",
    "CÔTE D'AMBREL",
    'A "B"\nC',
    "𝔸",
    "ｚ",
    " ",
]
INVALID_AMOUNTS = [
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "12d",
    "0x1p3",
    "(12)",
    "１２",
    " ",
    ",",
    ".",
    "1 2",
]
EDGE_CASE_NUMBERS = ["0", "-0", "+12", "12.", ".12e2", "1.2E+02", "\t24\n", "1,2,0"]
RATES = [
    0.0,
    5.0,
    5.0,
    12.5,
    20.0,
    40.0,
    150.0,
    -4.0,
    None,
    math.nan,
    math.inf,
    -math.inf,
]
MISSING_CODES = [None, "", "NULL", "missing", "999999"]

MAPPING_FILES = {
    "end_use.json": {
        "Intermediate": ["21", "22", "3"],
        "Household": ["61", "22"],
        "Equipment": ["41", "NULL"],
        "Valuables": ["95"],
        "Dual use": ["41"],
    },
    "sectors_default.json": (
        '{"FARM": ["0"], "HERD": ["021"], "FOOD": ["21111"], "DRINK": ["2"], "IDLE": [],'
        ' "METAL": ["41", "42"], "GEAR": ["4", "42"], "FARM": ["02199", "0"], "CARE": ["8"]}'
    ),
    "sectors_medium.json": {
        "Rest": [""],
        "Récoltes": ["01"],
        'a "b".c': ["4"],
        "rest": ["44"],
    },
    "sectors_none.json": {},
    "sectors_numbers.json": {"FARM": [0]},
    "sectors_nulls.json": {"FARM": ["0"], "FOOD": None},
    "sectors_shouting.JSON": {"FARM": ["0"]},
    "sectors_cut.json": '{"FARM": ["0"], "FOOD": ["2',
    "sectors_trailing.json": '{"FARM": ["0"]} {}',
}


class _RandomDataGenerator(random.Random):
    def mostly(self, common_values, edge_values, edge_probability=0.08):
        return self.choice(
            edge_values if self.random() < edge_probability else common_values
        )

    def product(self):
        return self.mostly(PRODUCTS, PRODUCTS[:1], 1 / 3)

    def line_text(self):
        amount = (
            f"{12 * self.mostly(range(1, 400), [-300, -40, -1, 1, 40, 300], 0.3):,}"
        )
        code = self.product() + "00"
        return {
            "trd_desc_en": self.mostly(
                ["Imports", "Imports", "Imports", "Exports", "Rexports"],
                ["imports", "", None],
            ),
            "trd_yr": self.mostly(
                ["2018", "2020", "2021", "2022", "2023", "2023"],
                ["23", "2023\n", "0999", "", None],
            ),
            "country_desc_en": self.mostly(
                PARTNERS, [*EDGE_CASE_PARTNERS, "", None], 0.2
            ),
            "commodity_code": self.mostly(
                [code, code.lstrip("0"), code + "11"],
                ["0", "010121", "99999999", "SEALED", "", None],
            ),
            "value_sr": self.mostly(
                [amount], [*INVALID_AMOUNTS, *EDGE_CASE_NUMBERS, "", None], 0.12
            ),
        }

    def instant(self):
        month = datetime(
            self.randrange(2020, 2025), self.randrange(1, 13), 1, tzinfo=UTC
        )
        return month + timedelta(microseconds=self.choice([-1, 0, 10**12]))

    def rate_row(self, partners, edge_probability):
        return {
            "indicator": self.mostly(
                ["Imports", "Imports", "Exports"], ["imports", None], edge_probability
            ),
            "partner_name": self.mostly(
                partners, ["world", "", None], edge_probability
            ),
            "product_code": self.mostly(
                PRODUCTS, ["10121", "01012100", "𝔸𝔸𝔸", "", None], edge_probability
            ),
            "value": self.choice(RATES),
        }


def _generate_lines(rng):
    lines = []
    for line_id in [*range(-5, 2500), 2**62]:
        declared_at = rng.instant()
        lines.append(
            {
                "line_id": line_id,
                **rng.line_text(),
                "commodity_desc": rng.choice(
                    ['Pipes, 3/4"\nséché', "live horses", "", None]
                ),
                "net_weight_kg": rng.mostly([8.0, 10.0, 16.0], [1e-3, 1e5, *RATES]),
                "declared_at": rng.mostly([declared_at], [None]),
                "received_at": declared_at
                + timedelta(days=rng.choice([-1, 0, 15, 46, 400])),
            }
        )
    return lines + rng.choices(lines, k=200) + lines[10:11] * 300


def _generate_revisions(rng):
    revisions = [
        {
            "revision_id": revision_id,
            "line_id": rng.mostly(range(150), [None, 9000, 9001]),
            "change_type": rng.mostly(
                ["upsert", "upsert", "delete"], ["UPSERT", "hold", None]
            ),
            **rng.line_text(),
            "revised_at": datetime(2025, 1, rng.randrange(1, 4), tzinfo=UTC),
        }
        for revision_id in range(400)
    ]
    return revisions + rng.choices(revisions, k=40)


def _scenarios(rng):
    rows = []
    for scenario_id in range(1, 17):
        partners = ["WORLD", *PARTNERS[: scenario_id % 3]]
        rate_rows = [
            rng.rate_row(partners, 0.02 * (scenario_id > 9)) for _ in range(45)
        ]
        if scenario_id <= 8:
            rate_rows = {tuple(row.values())[:3]: row for row in rate_rows}.values()
        rows += [{"scenario_id": scenario_id, **row} for row in rate_rows]
    free_trade = {
        "scenario_id": 0,
        "indicator": "Imports",
        "partner_name": "WORLD",
        "value": 0.0,
    }
    return rows + [{**free_trade, "product_code": product} for product in PRODUCTS]


def _generate_requests(rng):
    common_countries = [
        "WORLD",
        " VELMORA\t",
        "VELMORA,VELMORA",
        "TASKARIA, VELMORA",
        "WORLD,VELMORA",
        None,
    ]
    country_lists = [
        PARTNERS,
        [" ORUNDEL"],
        ["WORLD"],
        ["Velmora"],
        [],
        [None],
        ["VELMORA", None],
        None,
    ]
    return [
        {
            "request_id": request_id,
            "countries": rng.mostly(
                common_countries, ["", "VELMORA,", "NOWHERE", "WORLD,WORLD"]
            ),
            "country_list": rng.choice(country_lists),
            "year_text": rng.mostly(
                ["2023", " 2021\n", "002022"], ["2019", "999", "+2023", "", None]
            ),
            "scenario_id": rng.mostly(range(9), [None, None, None, *range(9, 18)], 0.5),
            "map_file": rng.mostly(
                [None, "sectors_medium.json"], [*MAPPING_FILES, ""], 0.2
            ),
            "consider_intermediates": rng.choice([True, False, None]),
        }
        for request_id in range(400)
    ]


def _generate_classifications(rng):
    def generate_code(index):
        product = PRODUCTS[min(index, len(PRODUCTS) - 1)]
        return rng.mostly([product], [product.lstrip("0"), *MISSING_CODES], 0.15)

    links = [
        {
            "hs_2017": f"{int(product[:4])}.{product[4:]}",
            "cpc_ver_21": rng.choice(CLASSES),
        }
        for index, product in enumerate(PRODUCTS)
        for _ in range([3, 1, 0, 2, 1, 4, 1][index % 7])
    ]
    incomplete_links = [
        {"hs_2017": "", "cpc_ver_21": "1"},
        {"hs_2017": "0101.23", "cpc_ver_21": None},
    ]
    rates = [
        "5",
        "10",
        " 15 ",
        "30",
        "1.5e2",
        "0",
        "-2",
        "",
        None,
        " ",
        "6,5",
        "unbound",
        "1e999",
    ]
    return {
        "hs_cpc_links": links + incomplete_links,
        "hs_correlations": [
            {
                "hs12": generate_code(index + (index % 5 == 0)),
                "hs17": generate_code(index + (index % 7 == 2)),
                "hs22": generate_code(index + (20 < index < 30)),
                "sitc4": "1",
                "bec4": rng.choice(
                    ["21", "22", "61", "61", "41", "41", "31", "21 ", "NULL", None]
                ),
            }
            for index in [*range(len(PRODUCTS))] * 2
        ],
        "bound_rate_lines": [
            {
                "product_code": rng.mostly([generate_code(index)], ["01012100"]),
                "value": rng.choice(rates),
            }
            for index in [*range(len(PRODUCTS))] * 2
        ],
    }


def _generate_rate_tables(rng):
    def generate_dated_tariff():
        start_year = rng.randrange(2017, 2025)
        return {
            **rng.rate_row(["WORLD", "WORLD", *PARTNERS[:2]], 0.05),
            "valid_from": rng.mostly([start_year], [None, -(2**63)]),
            "valid_to": rng.choice(
                [None, None, start_year, start_year + 1, start_year - 1, 9999]
            ),
        }

    def generate_duty_line(product):
        return {
            "product_code": rng.mostly(
                [product, product.lstrip("0")], ["01012100", *MISSING_CODES]
            ),
            "line_suffix": "00",
            "ad_valorem": rng.choice(RATES),
            "specific_amount": rng.choice([None, None, None, *RATES]),
            "specific_unit": rng.mostly(
                ["kg", "100 kg", "t"], ["litre", "KG", "", None], 0.2
            ),
            "duty_rule": rng.choice(["plus", "higher", "lower", "HIGHER", None]),
        }

    return {
        "dated_tariffs": [generate_dated_tariff() for _ in range(900)],
        "bound_duty_lines": [
            generate_duty_line(product)
            for product in [*PRODUCTS, "010199", "550000"] * 4
        ],
    }


def write_edge_case_landing(folder, seed=1):
    """Write every landing table into ``folder`` and return its path."""
    rng = _RandomDataGenerator(seed)
    tables = {
        "customs_lines": _generate_lines(rng),
        "customs_revisions": _generate_revisions(rng),
        "scenario_tariffs": _scenarios(rng),
        "run_requests": _generate_requests(rng),
        "applied_tariffs": [
            rng.rate_row(["WORLD", "WORLD", *PARTNERS], 0.1) for _ in range(500)
        ],
        "correlation_workbooks": [
            {"workbook_id": 1, "file_name": "empty.xlsx", "content": b""}
        ],
        "mapping_files": [
            {
                "file_name": name,
                "kind": "use_map" if name == "end_use.json" else "sector_map",
                "body": body if isinstance(body, str) else json.dumps(body, indent=1),
            }
            for name, body in MAPPING_FILES.items()
        ],
        **_generate_classifications(rng),
        **_generate_rate_tables(_RandomDataGenerator(-seed)),
    }
    for name, rows in tables.items():
        shuffled = pa.Table.from_pylist(rows).take(
            rng.sample(range(len(rows)), len(rows))
        )
        pq.write_table(shuffled, f"{folder}/{name}.parquet")
    return str(folder)
