"""The smallest sample tables plus edge-case rows. All names, addresses and malformed strings here are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import get_data_dir, write_source

NAN, INFINITY = float("nan"), float("inf")
EARLY = datetime(2024, 6, 1)
MIDDLE = datetime(2025, 1, 1)
LATE = datetime(2025, 12, 15, 12)
# A wall-clock time that does not exist in New York, the tests' session time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 120000)

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "NULL",
        "null",
        "Null",
        "None",
        "NA",
        "00501",
        " padded ",
        "#comment",
        "\t",
        "\x00",
        "\ufeffmark",
    ),
    *('"', '""', '"quoted"', 'a,"b",c', "\\", "ends in \\", '\\"', "it's"),
    *(
        "\n",
        "\r",
        "\r\n",
        "two\nlines",
        "two\r\nlines",
        "ends in \r",
        "é",
        "\uffff",
        "😀",
        "long " * 6000,
    ),
]
EDGE_CASE_DATES = [
    *(
        "2024-02-29",
        "2025-02-29",
        "2024-1-2",
        "2024",
        "2024-01-02 junk",
        " 2024-01-02",
        "2024-01-02\n",
    ),
    *("0000-01-01", "1500-03-01", "9999-12-31", "２０２４-01-02", "NULL", ""),
]
EDGE_CASE_NUMBERS = [
    *(
        "3.0",
        "2.5",
        "-2.5",
        "9.995",
        "-0",
        "007",
        "+1",
        "1e3",
        ".5",
        "5.",
        " 1",
        "1\n",
        "1,000",
        "١",
        "NaN",
        "Null",
    ),
    *(
        "2147483647.4",
        "2147483647.5",
        "-2147483648",
        "99999999.994",
        "99999999.995",
        "9999999999.995",
        "9" * 50,
    ),
]

HEADER = "id,day,store,product,category,quantity,price,amount,customer,rep,region"
VALID_CSV_RECORD = "R1,2024-01-02,S1,Pen,Office,1,2.50,2.50,C1,Ann,West"
CSV_TEXTS = [
    *(
        None,
        "",
        "\n",
        HEADER,
        f"{HEADER}\r\n",
        f"\n{HEADER}\n\n{VALID_CSV_RECORD}\r\n\r\n{VALID_CSV_RECORD}",
        "one\n1\n2.5\n",
        "a,,\n1,x,\n",
    ),
    f'{HEADER}\n"R2","2024-01-02","","12"" ruler, ""long""","NULL",3.0,9.995,,\\,"two\r\nlines","""ends\n"\n',
    f"{HEADER}\n{VALID_CSV_RECORD}\n{VALID_CSV_RECORD},extra\nshort,row\n \n{VALID_CSV_RECORD.replace('2024-01-02', '2024-02-30')}\n,,,,,,,,,,\n",
    f"{HEADER}\n{VALID_CSV_RECORD.replace('R1', 'R-tie')}\n",
]
LLM_RESPONSE_TEXTS = [
    *(
        None,
        "",
        "Sorry, no.",
        "] [",
        "[]",
        "{}",
        "42",
        "null",
        '"[1]"',
        "1, 2",
        '[{"a":1}] and [2]',
        '[{"a":1}]]',
    ),
    *(
        "[{'a': 1}]",
        '[{"a":1},]',
        '[{"a":NaN}]',
        '[{"CustomerID": "cut',
        '{"CustomerID":"x"} done',
    ),
    ' \n{"CustomerID":"lone","LoyaltyPoints":-5,"customerid":"wrong case"}\n',
    'Here:\n```json\n[{"Email":" a\\u00e9\\"\\\\ ","Status":"","Extra":{"Email":"x"}}, 1, null, "{}", [{}]]\n```',
    "["
    + ",".join(
        f'{{"LoyaltyPoints":{p}}}'
        for p in ('"007"', '"-5"', "12.5", '"1 "', "2147483648", "true")
    )
    + "]",
]


def _make_customers() -> list[dict]:
    rows = [
        dict(customer_id="hot", last_name=text, inserted_at=EARLY)
        for text in [None, *EDGE_CASE_TEXTS]
    ]
    statuses = ["Active", "Active", None, None, "Active", "active", "", "Active"] * 3
    rows += [
        dict(
            customer_id="hot",
            customer_status=status,
            inserted_at=EARLY + timedelta(days=20 * (n + 1)),
        )
        for n, status in enumerate(statuses)
    ]
    rows += [
        dict(customer_id=f"d{n}", join_date=date_str, inserted_at=MIDDLE)
        for n, date_str in enumerate(EDGE_CASE_DATES)
    ]
    rows += [
        dict(
            customer_id=f"chain{n}",
            email=f" P{n // 2}@Test.example",
            phone_number=f"555-01{(n + 1) // 2:02d}X{n}",
        )
        | dict(inserted_at=LATE, loyalty_points=-n)
        for n in range(30)
    ]
    return rows + [
        dict(customer_id=key, email="É@test.example", inserted_at=LATE)
        for key in (None, None, "", " ")
    ]


def _make_sales() -> list[dict]:
    base = dict(
        record_id="R-tie",
        sale_date="2025-06-30",
        store_id="S1",
        sales_region="West",
        inserted_at=MIDDLE,
    )
    rows = [
        base | dict(product_name=text, sales_rep=text, total_amount="0")
        for text in EDGE_CASE_TEXTS
    ]
    rows += [
        base | dict(sales_region=text, inserted_at=DST_GAP_TIMESTAMP)
        for text in EDGE_CASE_TEXTS
    ]
    rows += [base | dict(sale_date=date_str) for date_str in EDGE_CASE_DATES]
    rows += [
        base | {column: text}
        for text in EDGE_CASE_NUMBERS
        for column in ("quantity", "unit_price", "total_amount")
    ]
    rows += [
        base | dict(store_id="😀" * length, quantity="x" * (length - 20))
        for length in (20, 21)
    ]
    return [*rows, dict(inserted_at=LATE)]


def _make_routes() -> list[dict]:
    statuses = ["DOWN", "DOWN", "down", None, "DOWN", "ACTIVE", "ACTIVE", "DOWN"] * 4
    return [
        dict(
            transaction_id=-1 - n // 12,
            audit_id=-1 - n,
            audit_load_dtm=(LATE, EARLY)[n % 2],
            vehicle_id=-1,
        )
        | dict(
            vehicle_status=status,
            site_cd=("hot", "hot", "None", None)[n % 4],
            carryallow=n % 2 == 0,
        )
        | dict(
            updated_timestamp=(
                DST_GAP_TIMESTAMP + timedelta(minutes=n // 3) if n % 7 else None
            )
        )
        | dict(
            route_efficiency_at_route_start=Decimal("0.50"),
            return_service_date=date(2025, 3, 9),
        )
        for n, status in enumerate(statuses)
    ]


def _make_assets() -> list[dict]:
    downstream_by_asset = {
        "j1": ["t1", "t2", "t1", None, "unknown", "j1"],
        "j2": ["t3", "hub"],
        "t1": ["t3", "t4"],
        "t3": ["j1", "between"],
        "between": ["c0"],
        "c9": ["c7", "r1"],
        "hub": [f"leaf{n}" for n in range(22)],
        **{f"c{n}": [f"c{n + 1}"] for n in range(9)},
    }
    shared_table_ref = dict(
        connection_name="c", database_name="d", schema_name="s", table_name="twin"
    )
    rules = [
        None,
        *(
            dict(asset_id="t1", comparison=operator, threshold=50.0)
            for operator in (">", "=", "<", ">=", None)
        ),
        *(
            dict(
                asset_id=asset_id,
                comparison=">",
                threshold=0.0,
                table_ref=shared_table_ref,
            )
            for asset_id in ("t2", "unknown", None)
        ),
        dict(asset_id="t1", comparison="<", threshold=NAN),
        dict(comparison=">", threshold=0.0),
    ]
    base_job = dict(is_job=True, connection_type="scheduler", asset_group="pipeline")
    overrides = {
        "j1": base_job | dict(item_name="x.y", gate_rules=rules),
        "j2": base_job | dict(item_name="x.y", gate_rules=[None]),
        "j3": base_job | dict(item_name="100% idle"),
        "j4": base_job,
        "t1": dict(item_name="%s $1", asset_group="data", quality_score=50.0),
        "t2": shared_table_ref
        | dict(asset_group="data", quality_score=NAN, redirect_id="a b/%s"),
        "t4": shared_table_ref,
        "r1": dict(item_name="", asset_group="report"),
    }
    asset_ids = {*downstream_by_asset, *overrides, *downstream_by_asset["hub"]}
    return [
        dict(
            asset_id=asset_id,
            is_job=False,
            downstream_ids=downstream_by_asset.get(asset_id),
        )
        | overrides.get(asset_id, dict(item_name=asset_id))
        for asset_id in sorted(asset_ids)
    ]


def _make_events() -> list[dict]:
    commits = [
        None,
        dict(added=["x.y.py", None, "", " b.py"]),
        dict(removed=["a/.py", "100% idle.py", "z/x.y.py"]),
    ]
    changed_lists = [
        None,
        "",
        " , ",
        "\u00a0dags/x.y.py\t,,\nx.y.PY\u2003",
        *["x.y.py"] * 6,
    ]
    rows = [
        dict(event_id=-1 - n, received_at=LATE, changed_list=text, commits=commits)
        for n, text in enumerate(changed_lists)
    ]
    return [*rows, *rows[:2], dict(event_id=-99, received_at=EARLY)]


def _make_landed_files() -> list[dict]:
    texts = [
        *(("retail", text) for text in CSV_TEXTS),
        *(("sample", text) for text in LLM_RESPONSE_TEXTS),
        ("other", "é"),
    ]
    return [
        dict(file_id=-1 - n, feed=feed, file_path=f"odd{n // 2}.GZ", file_text=text)
        | dict(landed_at=MIDDLE if n % 3 else EARLY)
        for n, (feed, text) in enumerate(texts)
    ]


def _with_inserted_at(rows: list[dict]) -> list[dict]:
    return [
        row | dict(inserted_at=(EARLY, MIDDLE, LATE, DST_GAP_TIMESTAMP)[n % 4])
        for n, row in enumerate(rows)
    ]


def _make_edge_case_text_rows(
    key_column: str, text_column: str, **fixed_values: object
) -> list[dict]:
    return _with_inserted_at(
        [
            {key_column: f"odd{n}", text_column: text, **fixed_values}
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ]
    )


_DOUBLES = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    1.005,
    -2.675,
    2.5,
    1e13,
    9999999999999.99,
    3e9,
]
_AMOUNTS = [None, *map(Decimal, ["12.50", "-12.50", "0.00", "0.49", "1000.01"])]
_PAYMENTS = [
    dict(payment_id=f"p{n}", order_id=f"o{n // 5}", payment_amount=_AMOUNTS[n % 6])
    for n in range(18)
]
_TRUCK_TICKETS = [
    dict(ticket_no=-n, site_cd=("hot", "None", None)[n % 3]) for n in range(1, 10)
]

EDGE_CASE_ROWS = {
    "crm_customers": _make_customers(),
    "customer_addresses": _make_edge_case_text_rows(
        "address_id", "country", customer_id="hot"
    ),
    "customer_orders": _with_inserted_at(
        [
            dict(order_id=f"o{n}", customer_id="hot", total_amount=amount)
            for n, amount in enumerate(_AMOUNTS)
        ]
        + [
            dict(order_id=f"d{n}", customer_id=f"d{n}", order_date=date_str)
            for n, date_str in enumerate(EDGE_CASE_DATES)
        ]
    ),
    "order_items": 2
    * _make_edge_case_text_rows(
        "order_item_id", "product_name", order_id="o1", quantity=2**31 - 1
    ),
    "customer_payments": 2 * _with_inserted_at(_PAYMENTS),
    "support_tickets": 2
    * _make_edge_case_text_rows("ticket_id", "description", customer_id=""),
    "raw_retail_sales": 2 * _make_sales(),
    "landed_files": _make_landed_files(),
    "customer_rcp": 2 * _make_routes(),
    "truck_tickets": 2 * _with_inserted_at(_TRUCK_TICKETS),
    "catalog_assets": _make_assets(),
    "change_events": _make_events(),
    "orders": [
        dict(
            o_orderkey=-1 - n,
            o_custkey=-(n % 3) or None,
            o_totalprice=price,
            o_orderstatus="",
        )
        for n, price in enumerate(_DOUBLES)
    ],
    "lineitem": [
        dict(
            l_orderkey=-1 - n,
            l_partkey=-n or None,
            l_quantity=price,
            l_extendedprice=price,
            l_tax=tax,
        )
        for n, price in enumerate(_DOUBLES)
        for tax in (0.005, NAN)
    ],
    "customer": [dict(c_custkey=-1, c_name="", c_mktsegment=" ")],
    "erp_headers": [
        *(
            dict(header_type="order", salesorderid=-1, partnerid=partner)
            for partner in (-1, -2, None)
        ),
        *(
            dict(header_type="partner", partnerid=-1, companyname=name)
            for name in EDGE_CASE_TEXTS
        ),
        dict(header_type="partner", companyname="without an id"),
        dict(header_type="Order", salesorderid=-1),
    ],
    "erp_sales_order_items": 7
    * [dict(salesorderid=-1, salesorderitem=1, deliverydate=date(9999, 12, 31))],
}
TABLES = tuple(EDGE_CASE_ROWS)


def write_edge_case_source(folder: Path) -> str:
    sample_rows = {
        name: pq.read_table(f"{get_data_dir('sf0.001')}/{name}.parquet").to_pylist()
        for name in TABLES
    }
    return write_source(
        folder, **{name: sample_rows[name] + EDGE_CASE_ROWS[name] for name in TABLES}
    )
