"""Generate a small synthetic fleet in which nearly every record is an edge case.

Values are sampled from short lists, so ties, duplicates, nulls, shared identifiers and events
exactly on a month boundary are common. Keys are skewed: one device, one SIM and one billing number
account for about a third of the rows. The malformed JSON and CSV are intentional.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from simcost.suppliers import (
    AMOUNT,
    COUNT,
    LAYOUTS,
    SUPPLIERS,
    WL_LAYOUT,
    InvoiceLayout,
)

OWNERS = [
    "Consortium",
    "Unknown Entity",
    "Recycler",
    "Engineering",
    "Factory",
    "Factory",
    "factory",
    'North, "East"',
    " padded ",
    "two\nlines",
    "灯台",
    "",
    None,
]
PRODUCTS = ["Lamp", "Lamp", 'Screen 24"', None]
STATES = ["Active", "Locked", "<none>", "", None]
PART_TYPES = [
    ("Aeris SIM", 32),
    ("Eseye Embedded SIM", 32),
    ("Wireless Logic Intelligent Solution SIM", 32),
    ("Vodafone SIM", 32),
    ("Plain SIM", 32),
    (None, 32),
    ("Aeris SIM", 33),
    ("Cable", None),
]

_FLEET_SIZE = 24
_MONTHS = [
    date(2013, 12, 1),
    date(2014, 1, 1),
    date(2014, 3, 1),
    date(2014, 12, 1),
    date(2016, 1, 1),
]
_MONTHS += [date(2015, month, 1) for month in (1, 2, 3, 4, 5, 6, 7, 8, 12)]
_LATE_MONTHS = ["201405", "201510", "201503", "201601"]

_TEXT_VALUES = {
    "rate_plan_name": [
        "A",
        '="A"',
        "B",
        "90DAYSTRIAL_GLOBAL",
        '="90DAYSTRIAL_GLOBAL_10MB"',
        '="',
    ],
    "pool_name": ['="P, 1"', "P", '=="Q"='],
    "home_zone": ["Z1", "Z2"],
    "zone_name": ["Z1", "Zé"],
    "bill_status": ["BILL", "BILL", "PROV", "prov"],
    "item_ref": [
        "Service",
        "Service",
        "Data",
        "Data",
        "SMS",
        "SMS",
        "APISMSMT",
        "data",
    ],
    "package_id": ["'1'", "'1", "2'", "''"],
    "currency": ["USD", "EUR"],
    "tariff_name": ["T1", "T2", "T2 ", 'T "3"'],
    "product": ["Access", "Data, extra"],
    "usage_type_desc": [
        "Recurring Charge",
        "Non Recurring Charge",
        "Packet Data Usage",
        "SMS MO",
        "Ad hoc",
        "é",
    ],
    "net_charge": [
        "1.5",
        "0.000001",
        "12",
        "-7.25",
        "60",
        "TRUE",
        "(0.42)",
        "1e3",
        "1.",
        " 2",
        "3\n",
        "+1",
    ],
}


class _FleetGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, values: list):
        return None if self.random.random() < 0.06 else self.random.choice(values)

    def identifier(self, prefix: str) -> str | None:
        valid_ids = [f"{prefix}{n:03d}" for n in range(_FLEET_SIZE)]
        return self.pick([*valid_ids, *[valid_ids[1]] * (_FLEET_SIZE // 2), "", "000"])

    def moment(self) -> datetime | None:
        # 02:30 on 9 March 2014 does not exist in time zones that switched to DST that night.
        offsets = [
            0,
            0,
            -1e-6,
            1e-6,
            600,
            1800,
            3600,
            5400.000001,
            7200,
            700_200,
            1_300_000.5,
        ]
        offset = self.pick(offsets)
        start = datetime.combine(self.random.choice(_MONTHS), datetime.min.time())
        return None if offset is None else start + timedelta(seconds=offset)

    def cells(self, layout: InvoiceLayout) -> dict:
        def generate_value(name: str, data_type: str):
            if data_type == AMOUNT:
                return self.pick(["0", "0", "0.5", "0.333333", "1.25", "-0.75", "30"])
            if data_type == COUNT:
                return self.pick([0, 0, 1, 7, -1])
            if name in _TEXT_VALUES:
                return self.pick(_TEXT_VALUES[name])
            value = self.identifier({"ctn": "07", "imsi": "001", "iccid": "89"}[name])
            wrappers = {"aeris_lines": ["{}", '="{}"'], "eseye_lines": ["'{}'", "'{}"]}
            return value and self.random.choice(
                wrappers.get(layout.table, ["{}"])
            ).format(value)

        return {c.name: generate_value(c.name, c.type) for c in layout.cells}

    def with_repeats(self, records: list) -> list:
        return records + self.random.choices(records, k=len(records) // 6)

    def lines(self, layout: InvoiceLayout) -> list[dict]:
        def generate_line() -> dict:
            supplier_fields = {}
            if layout == WL_LAYOUT:
                supplier_fields["supplier"] = self.random.choice(layout.suppliers)
            return {
                **supplier_fields,
                "invoice_month": self.random.choice(_MONTHS),
                **self.cells(layout),
            }

        lines = self.with_repeats([generate_line() for _ in range(400)])
        if layout == WL_LAYOUT:
            no_usage = {"gprs_usage": "0", "sms_usage": None}
            lines += [
                generate_line() | no_usage | {"ctn": f"08{n % 3}"} for n in range(120)
            ]
        ids = self.random.sample(range(-100, 10**12), len(lines))
        return [
            {"line_id": line_id, **line}
            for line_id, line in zip(ids, lines, strict=True)
        ]

    def responses(self) -> list[tuple]:
        def generate_sim() -> dict:
            return {
                "id": self.pick([1, 2**40, "x"]),
                "iccid": self.pick([self.identifier("89")] * 8 + [89002, 10**19]),
                "imsi": self.identifier("001"),
                "msisdn": self.identifier("07"),
                "status": self.pick(["active", " é "]),
                "package_id": self.pick(["1", "2"]),
            }

        def generate_sim_details() -> dict:
            connection = {
                "customer_tariff": {"name": self.pick(["S", "S", "L, xl", ""])}
            }
            networks = ["intelligent", "intelligent", "Vodafone Global", "Other"]
            return {
                "iccid": self.pick([f"89{n:03d}" for n in range(_FLEET_SIZE)]),
                "active_connection": self.pick([connection] * 8 + [[], {}]),
                "mno_account": {"mno": {"name": self.pick(networks)}},
            }

        def generate_invoice() -> dict:
            dates = [
                "2014-06-30",
                "2014-06-01",
                "2015-11-02",
                "2015-02-03",
                "2015-02-30",
                "2015-3-1",
            ]
            return {
                "invref": self.pick(["A/1", "A/2", "A-1"]),
                "date": self.pick(dates),
            }

        def generate_body(entry_factory, template: str) -> str | None:
            entries = [
                self.pick([entry_factory()] * 12 + [7, "text", []]) for _ in range(5)
            ]
            body = template % json.dumps(entries)
            return self.pick(
                [body] * 14 + [body[:-3], f"{body} x", '{"error": 1}', template % "[]"]
            )

        endpoint_specs = [
            ("sim_list", ["WL"], generate_sim, '{"sims": %s}'),
            ("sim_details", ["WL"], generate_sim_details, "%s"),
            ("sim_page", ["Eseye"], generate_sim, '{"data": {"sims": %s}}'),
            ("invoice_list", WL_LAYOUT.suppliers, generate_invoice, "%s"),
            ("invoice_body", WL_LAYOUT.suppliers, lambda: self.cells(WL_LAYOUT), "%s"),
        ]
        return [
            (
                n,
                self.random.choice(suppliers),
                endpoint,
                self.pick(["A-1", "A-2"]),
                "2016-01-14",
                generate_body(entry_factory, template),
            )
            for n, (endpoint, suppliers, entry_factory, template) in enumerate(
                endpoint_specs * 12
            )
        ]

    def inbox(self) -> list[tuple]:
        def format_csv_row(values: list) -> str:
            texts = [
                "" if value is None else str(value).strip("\n") for value in values
            ]
            quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
            return ",".join(
                q if "," in t or self.random.random() < 0.2 else t
                for t, q in zip(texts, quoted, strict=True)
            )

        rows = []
        for n, supplier in enumerate(SUPPLIERS * 6):
            columns = [(c.name, c.header) for c in supplier.layout.cells]
            columns = self.random.choice(
                [columns] * 5 + [[*columns, ("x", "")], columns[1:], columns * 2]
            )
            self.random.shuffle(columns)
            file_lines = ["title,,"] * (supplier.layout.header_line - 1)
            file_lines.append(
                self.random.choice(["", "\ufeff"])
                + format_csv_row([header for _, header in columns])
            )
            for _ in range(self.random.choice([0, 8, 8, 20])):
                cells = self.cells(supplier.layout)
                line = format_csv_row([cells.get(name) for name, _ in columns])
                malformed_lines = [
                    "",
                    f"{line},,",
                    f"{line},x",
                    f'{line},"cut',
                    line[:9],
                    line.replace("0", "o"),
                ]
                file_lines.append(self.random.choice([line] * 12 + malformed_lines))
            name = f"{self.random.choice(_LATE_MONTHS)}_invoice_{supplier.name}.csv"
            name = self.random.choice(
                [name] * 12 + [f"old_{name}", f"201513{name[6:]}", f"{name}.bak"]
            )
            rows += [
                (f"in/{n}/{name}", line_number, line)
                for line_number, line in enumerate(file_lines, 1)
            ]
        return [*rows, ("in/title/201405_invoice_Eseye.csv", 1, "only a title")]


def generate_edge_case_fleet(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    fleet = _FleetGenerator(seed)
    pick = fleet.pick
    identifier = fleet.identifier
    timestamp = fleet.moment

    def pick_foreign_key(names: list) -> int | None:
        return pick(list(range(len(names) + 1)))

    return {
        "registry_names": [
            *(("entity", n, name) for n, name in enumerate(OWNERS)),
            *(("product_type", n, name) for n, name in enumerate(PRODUCTS)),
            *(("state_type", n, name) for n, name in enumerate(STATES)),
            *(("part_type", n, *part_type) for n, part_type in enumerate(PART_TYPES)),
        ],
        "products": [
            (
                f"35{n:03d}",
                identifier("001"),
                identifier("89"),
                pick_foreign_key(PRODUCTS),
            )
            for n in range(_FLEET_SIZE - 2)
        ],
        "product_states": [
            (state_id, identifier("35"), pick_foreign_key(STATES), timestamp())
            for state_id in [
                -(2**63),
                2**63 - 1,
                *fleet.random.sample(range(10**6), 600),
            ]
        ],
        "product_entity_linker": fleet.with_repeats(
            [
                (
                    identifier("35"),
                    pick_foreign_key(OWNERS),
                    timestamp(),
                    pick([timestamp(), timestamp(), None]),
                )
                for _ in range(150)
            ]
        ),
        "part_records": [(n, pick_foreign_key(PART_TYPES)) for n in range(60)],
        "part_product_linker": fleet.with_repeats(
            [(pick(list(range(62))), identifier("35")) for _ in range(70)]
        ),
        "api_responses": fleet.responses(),
        "invoice_inbox": fleet.inbox(),
        **{layout.table: fleet.lines(layout) for layout in LAYOUTS},
        "vodafone_volumes": [
            (line_id, pick([0, "0.000001", 12.5, -3]), pick([0, 1, 40, -1]))
            for line_id in fleet.random.sample(range(3000), 2000)
        ],
        "tariff_offers": [
            (n, "Aeris", "2015-01", "Offer", *(pick([-1, 0, 2]) for _ in range(4)))
            for n in range(40)
        ],
    }
