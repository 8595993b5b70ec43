"""Generators for small source tables full of edge cases. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from ledgerloom.functions import keywords
from ledgerloom.functions.matching import Keywords

MICROSECOND = timedelta(microseconds=1)

# Run times, tariff changes, month boundaries, and hours that daylight saving skips or repeats.
EDGE_CASE_TIMESTAMPS = [
    timestamp + offset
    for timestamp in (
        datetime(2023, 10, 24),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30),
        datetime(2025, 1, 1),
        datetime(2025, 3, 5),
        datetime(2025, 3, 9, 2),
        datetime(2025, 3, 12),
        datetime(2025, 6, 1),
        datetime(2025, 6, 9),
        datetime(2025, 6, 16),
        datetime(2025, 6, 24),
        datetime(2025, 6, 28),
    )
    for offset in (-MICROSECOND, 0 * MICROSECOND, MICROSECOND)
]

TRANSACTION_TYPES = [
    *["CARD_TRANSACTION", "DOMESTIC_TRANSFER"] * 9,
    *["ADJUSTMENT", "CASH_DEPOSIT", "INTERNAL_BOOK_TRANSFER"] * 2,
    "OWN_ACCOUNT_TRANSFER",
    "DIRECT_DEBIT",
    "CROSSBORDER_TRANSFER",
    "DOMESTIC_TRANSFER_REFUND",
    "REWARD",
    "ACQUIRER_SETTLEMENT",
    "FEE",
    "CARD_TRANSACTION_REFUND",
    "CARD_TRANSACTION_CHARGE",
    "INTEREST",
    "CASH_WITHDRAWAL",
    "CARD_TO_CARD_TRANSFER",
    "DIRECT_DEBIT_REFUND",
    "FX_TRANSFER",
    "UNKNOWN",
    "fee",
    None,
]
LAST_NAMES = [
    "Ørn",
    "O'Neil",
    "a%z",
    "x_z",
    "(jr.)",
    "back\\slash_",
    "é_🙂",
    "",
    " pad ",
    "\\",
    None,
]


def _collect_keywords() -> list[str]:
    groups = [*vars(keywords).values(), *keywords.SOFTWARE.values()]
    return [
        *(
            term
            for group in groups
            if isinstance(group, Keywords)
            for term in (*group.anywhere, *group.words)
        ),
        *[
            "IBAN",
            "INV",
            "INV- ",
            "SUMUP",
            "FDMS",
            "ref",
            "REF",
            "house fees",
            "first\nbig data",
            "Eorg",
        ]
        * 4,
        *[
            "expenses",
            "salary",
            "wages",
            "trip",
            "cabs",
            "50%",
            "50p",
            "Checkout-com",
            "ExORG",
        ]
        * 2,
        *["ØRN", "o'neil", "a\n z", "x\nz", "(jr.)", "back\\slash!", "É🙂🙂", " pad "]
        * 3,
    ]


def generate_edge_case_ledger(
    num_transactions: int = 2500, seed: int = 7
) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    terms = _collect_keywords()
    pick = rng.choice

    def random_text() -> str | None:
        parts = [
            pick([str, str, str.upper, str.lower])(pick(terms))
            for _ in range(pick([0, 1, 1, 2, 3]))
        ]
        return pick(
            [
                None,
                *[
                    pick([" ", " ", " ", "", "\t", "\xa0"]).join(parts)
                    + pick(["", "", "", "\n"])
                ]
                * 4,
            ]
        )

    def skewed_key(max_key: int) -> int | None:
        """Return a random nullable key, skewed so that about a third of the rows get key 1."""
        return pick([1, 1, 1, None, *rng.sample(range(1, max_key + 1), 5)])

    def random_amount() -> Decimal | None:
        return pick(
            [
                None,
                *map(
                    Decimal,
                    (
                        "0",
                        "-7.25",
                        "0.01",
                        "499.99",
                        "500",
                        "500.01",
                        "12",
                        "99999999.99",
                    ),
                ),
            ]
        )

    def random_balance_json() -> str | None:
        entries = [
            {
                "amount": {
                    "currency": "GBP",
                    "amount": pick(
                        [1200, "1200", "0", "-50", "0.1234567", "n/a", None]
                    ),
                },
                "type": pick(
                    [
                        "InterimCleared",
                        "InterimCleared",
                        "InterimBooked",
                        "interimcleared",
                    ]
                ),
                **pick(
                    [
                        {},
                        {"creditDebitIndicator": "DEBIT"},
                        *[{"creditDebitIndicator": "CREDIT"}] * 3,
                    ]
                ),
            }
            for _ in range(pick([0, 1, 2, 3]))
        ]
        payload = json.dumps(
            {"balances": pick([[], [], [], [7, None]]) + entries},
            indent=pick([None, 1]),
        )
        return pick(
            [
                None,
                "",
                "{}",
                "[]",
                payload[:-1],
                payload + "}",
                payload.replace('"', "'"),
                *[payload] * 12,
            ]
        )

    ledger = []
    for ledger_id in range(1, num_transactions + 1):
        for loaded_at in rng.sample(EDGE_CASE_TIMESTAMPS, pick([1, 1, 2, 3])):
            row = {
                "ledger_id": ledger_id,
                "transaction_loaded_at": loaded_at,
                "synced_at": loaded_at
                + pick(
                    [
                        0 * MICROSECOND,
                        0 * MICROSECOND,
                        timedelta(1),
                        timedelta(1) + MICROSECOND,
                        timedelta(9),
                    ]
                ),
                "status": pick([*["CLEARED"] * 9, "PENDING", "cleared", None]),
                "issuer": pick([*["HOUSE"] * 12, "PARTNER", None]),
                "txn_type": pick(TRANSACTION_TYPES),
                "credit_debit_indicator": pick(
                    [*["DEBIT", "CREDIT"] * 6, "debit", None]
                ),
                "amount_amount": random_amount(),
                "house_fee_amount_amount": random_amount(),
                "amount_currency": pick([*["GBP"] * 8, "EUR", "gbp", None]),
                "account_id": skewed_key(30),
                "company_id": skewed_key(20),
                "transaction_id": skewed_key(900),
                "exchange_id": skewed_key(12),
                "reference_transaction_id": pick(
                    [
                        None,
                        None,
                        ledger_id,
                        skewed_key(num_transactions + 200),
                        skewed_key(40),
                        skewed_key(40),
                    ]
                ),
                "transaction_reference": pick(
                    [None, "", "r1", "R1 ", *[f"R{skewed_key(300)}"] * 8]
                ),
                "value_date_time": pick([None, *EDGE_CASE_TIMESTAMPS]),
                "booking_date_time": pick([None, *EDGE_CASE_TIMESTAMPS]),
                "card_identification": pick([None, "a", "b", "B"]),
                "card_serial_no": pick([None, "1", "2", "3"]),
                "card_auth_type": pick(
                    [None, "CHIP", "CONTACTLESS_CHIP", "contactless", ""]
                ),
                "local_instrument": pick(
                    [
                        None,
                        "PAYPOINT",
                        "LEDGER",
                        "POSTOFFICE",
                        "POST_OFFICE",
                        "uk.obie.fps",
                        "UK.OBIE.BACS",
                        "uk.obie.bacs",
                        "UK.OBIE.CHAPS",
                        "night__safe",
                    ]
                ),
                "mcc": pick(
                    [
                        *[None] * 9,
                        "",
                        "n/a",
                        "4900",
                        "04900",
                        " 6012 ",
                        "09311",
                        "6211",
                        "6300",
                        "4111",
                    ]
                ),
                "status_reason": pick([*[None] * 12, "NOT_SUFFICIENT_FUNDS"]),
                "transaction_information": pick(
                    [*[random_text()] * 8, "MIGRATION_CHAPS_HELD_ADJUSTMENT"]
                ),
                "balance": random_balance_json(),
                "event_json": pick([None, "{}", '{"a":"\\n"}']),
                **{
                    column: random_text()
                    for column in ("creditor_name", "debtor_name", "merchant_name")
                },
            }
            ledger += [row] * pick([1, 1, 1, 1, 3])
    rng.shuffle(ledger)

    def random_card() -> dict | None:
        entry = {
            "serial_number": pick([None, "1", "2"]),
            "card_status": pick([None, "ACTIVE", "FROZEN"]),
        }
        return pick(
            [
                None,
                *[entry | {"card_activation_date": pick([None, *EDGE_CASE_TIMESTAMPS])}]
                * 6,
            ]
        )

    return {
        "ledger_transactions": ledger,
        "service_transactions": [
            {
                "transaction_id": skewed_key(900),
                "service_transaction_type": pick([None, "In", "Out"]),
                "transaction_loaded_at": pick(EDGE_CASE_TIMESTAMPS[-4:]),
            }
            for _ in range(1500)
        ],
        "transaction_categories": [
            {
                "transaction_id": skewed_key(900) or 2,
                "category_name": pick(
                    [
                        None,
                        "Tax",
                        "LOAN",
                        "rent",
                        "Tax refund",
                        "Invoices",
                        "Énergie",
                        "Goods",
                    ]
                ),
            }
            for _ in range(900)
        ],
        "card_clearings": [
            {
                "clearing_id": i,
                "txn_id": pick([None, "", *[f"R{skewed_key(300)}"] * 8]),
                "amt_interchange_val": pick([None, Decimal("0.1234"), Decimal("-2")]),
                "mer_cntry": pick([None, "GBR", "FRA"]),
                "loaded_at": pick(EDGE_CASE_TIMESTAMPS),
            }
            for i in range(400)
        ],
        "exchange_rates": [
            {
                "exchange_id": i,
                "instructed_amount_amount": random_amount(),
                "synced_at": datetime(2025, 7, 1) + MICROSECOND,
            }
            for i in range(9)
        ],
        "accounts": [
            {
                "account_id": i,
                "account_number": f"{i:08}",
                "cards": pick([None, *[cards] * 5]),
            }
            for i in range(26)
            for cards in [[random_card() for _ in range(rng.randrange(6))]]
        ],
        "companies": [{"company_id": i, "member_id": i - 1 or None} for i in range(17)],
        "members": [
            {"member_id": i, "last_name": name} for i, name in enumerate(LAST_NAMES, 1)
        ],
        "company_plans": [
            {
                "subscription_id": i,
                "company_id": skewed_key(60) or 2,
                "plan_id": pick([None, 1, 2]),
                "plan_name": pick(
                    [
                        None,
                        "standard",
                        "plus_with_cashback",
                        *["Plus_with_cashback"] * 3,
                    ]
                ),
                "plan_start_at": pick([None, *EDGE_CASE_TIMESTAMPS]),
                "plan_end_at": pick([*[None] * 4, *EDGE_CASE_TIMESTAMPS]),
            }
            for i in range(600)
        ],
    }


COLUMN_NAMES = [
    "ID",
    "id",
    "AMOUNT",
    "AMOUNTS",
    "DUE_DATE",
    "LOADED_TS",
    "UNIQUE_REF",
    "Unit Price",
    "NET-VALUE",
    "Nº",
]
TAG_SUFFIXES = ["='AMBER'", " = 'Red'", "='RED'", "=''", "='red '", "='a: \x85'"]
EDGE_CASE_DOCUMENTS = [
    None,
    "",
    "# nothing yet\n",
    "models: pending\n",
    "- a\n- list\n",
    "models: [\n",
    "a: 1\n---\nb: 2\n",
    "models:\n  - 7\n  - name: 12\n  - name: ''\n",
    "when: 2025-13-45\n",
    "models: [{name: t1, columns: [{name: id}, 5]}]  # flow style\n",
    "shared: &columns\n  - name: amount\n"
    "models:\n  - name: t2\n    columns: *columns\n  - name: t3\n    columns: *columns\n",
    "\ufeffmodels:\n- name: T4\n  columns: none yet",
]
SOURCES_YAML = """\
sources:
  - name: feed
    database: a-{{env_var("profile")}}-{{ env_var( 'profile' ) }}-{{ env_var('other') }}
    schema: 7
    loaded_at_field: synced_at
    freshness: {warn_after: {count: 90, period: minute}, error_after: {count: true, period: day}}
    tables: [{name: A}, {name: A}, {name: 1}, B]
  - name: slow
    freshness: {warn_after: {count: 1, period: week}, error_after: {count: 2, period: day}}
    tables: [{name: C}]
  - tables: [{name: D}]
"""


def generate_edge_case_project(
    num_tables: int = 60, seed: int = 11
) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice

    def random_name() -> str:
        return pick([str, str, str.upper])(f"t{rng.randrange(num_tables + 5)}")

    def random_list(factory, max_size: int) -> list:
        return [factory() for _ in range(rng.randint(0, max_size))]

    def random_column_ddl() -> str:
        column = pick(COLUMN_NAMES)
        tags = ", ".join(random_list(lambda: "G.T" + pick(TAG_SUFFIXES), 2))
        comment = pick(
            [
                "",
                "it''s: #1",
                "once WITH TAG (G.T=''RED'')",
                'a "b" \\ \u2028 🙂',
                "yes",
            ]
        )
        return "".join(
            [
                pick(["\t", "  "]),
                column if column.isidentifier() and column.isascii() else f'"{column}"',
                pick([" NUMBER(38,0)", "\tDATE NOT NULL"]),
                pick(["", f" WITH TAG ({tags})", f" with tag ({tags})"]),
                pick(["", f" COMMENT '{comment}'", f" comment '{comment}'"]),
                pick([",", ",\r", ""]),
            ]
        )

    def random_column_yaml() -> list[str]:
        column_name = pick([str, str.lower])(
            pick([*COLUMN_NAMES, "AMUONT", "DUE_DAT", "LOADED__TSx", "I"])
        )
        long_description = ["  description: |", "    two", "", "", "    parts"]
        tests = [
            "  tests:",
            "    - unique",
            "    - not_null: {where: x > 1}",
            "    - 5",
        ]
        policy = ["  meta:", "    policy_tags: policy/red"]
        return [
            f"- name: {column_name}",
            *pick(
                [
                    [],
                    ["  description:"],
                    ["  description: ''  # to do"],
                    long_description,
                ]
            ),
            *pick([[], [], [""], ["  # a remark"], tests]),
            *pick(
                [[], [], ["  meta: {}"], ["  meta:"], ["  meta: {steward: me}"], policy]
            ),
        ]

    def random_model_yaml() -> list[str]:
        indent = pick(["  ", "    "])
        return [
            f"- name: {pick([random_name(), random_name(), random_name(), repr(f' {random_name()} ')])}",
            *pick([[], ["  tests: [steady, {a: 1, b: 2}, {3: x}]"]]),
            "  columns:",
            *(
                indent + line if line else ""
                for entry in random_list(random_column_yaml, 6)
                for line in entry
            ),
        ]

    def random_document() -> str:
        indent = pick(["", "  "])
        models = "".join(
            f"{indent}{line}\n"
            for entry in random_list(random_model_yaml, 7)
            for line in entry
        )
        text = (
            pick(["version: 2\n", "version: 1\n", ""])
            + "models:\n"
            + models
            + pick(["", "\n" + SOURCES_YAML])
        )
        return text.replace("\n", pick(["\n", "\n", "\r\n"]))

    def random_model_sql() -> str | None:
        config = pick(
            [
                "",
                "{{config()}}",
                '{{ CONFIG ( materialized = "VIEW" ) }}',
                "{{\n config(\n a=f(1),\n )\n}}",
                "-- 🙂 $1\n{{ config(cluster_by = ['x'], my_partition_by=1) }} {{ config(b='\\') }}",
                "{{ config(partition_by={}, clustered_by=[]) }}",
            ]
        )
        column_templates = ["{}", "a.{}", '"{}"', "{}_old", "é{}"]
        select_list = ", ".join(
            random_list(lambda: pick(column_templates).format(pick(COLUMN_NAMES)), 6)
        )
        ref_templates = [
            "{{{{ ref('{}') }}}}",
            "{{{{ ref('{}') }}}}",
            '{{{{ref ( "{}" )}}}}',
            "{{{{ REF('{}') }}}}",
        ]
        refs = " join ".join(
            random_list(lambda: pick(ref_templates).format(random_name()), 3)
        )
        source_call = pick(
            [
                "",
                " {{ source('feed', 'A') }}",
                ' {{source("SLOW","c")}}',
                " {{ source('feed', 'Z') }}",
            ]
        )
        return pick(
            [None, *[f"{config}\nselect {select_list} from {refs}{source_call}\n"] * 15]
        )

    def random_columns_cell() -> str | None:
        return pick(
            [
                None,
                " , ".join(
                    random_list(
                        lambda: pick([*COLUMN_NAMES, "a.id", '"id"', "", "nowhere"]), 2
                    )
                ),
            ]
        )

    def random_name_variant(name: str) -> str | None:
        return pick([*[name, f" {name.lower()} "] * 12, "nan", " ", None])

    warehouse_tables = [
        {
            "table_id": i,
            "database_name": f"DB{i % num_tables % 2}",
            "schema_name": ["S", "S", "S/../..", ".."][i % num_tables % 4],
            "table_name": pick(["T", "t"]) + str(i % num_tables),
            "ddl": pick(
                [
                    None,
                    *[
                        "\n".join(
                            [
                                "create TABLE T (",
                                *random_list(random_column_ddl, 9),
                                "unique (ID)",
                                ");",
                            ]
                        )
                    ]
                    * 15,
                ]
            ),
            "info_columns": random_list(
                lambda: {
                    "ordinal_position": pick([None, 1, 2, 3]),
                    "column_name": pick([None, *COLUMN_NAMES]),
                },
                7,
            )
            or None,
            "tag_refs": random_list(
                lambda: {
                    "column_name": pick([None, *COLUMN_NAMES[:4]]),
                    "tag_name": pick([None, "", "B", "A"]),
                    "tag_value": pick([None, "", "RED", "AMBER"]),
                },
                14,
            )
            or None,
        }
        for i in range(num_tables + 8)
    ]
    inventory = [
        {
            "sheet": "inventory",
            "database_name": random_name_variant(table["database_name"]),
            "schema_name": random_name_variant(table["schema_name"]),
            "table_name": pick(
                [*[table["table_name"]] * 20, f" {random_name()} ", " ", None]
            ),
        }
        for table in warehouse_tables
    ]
    layouts = [
        {
            "sheet": "layout",
            "partition_by_column": random_columns_cell(),
            "clustered_by_column": random_columns_cell(),
        }
        for _ in range(24)
    ]
    sheet_rows = [*inventory, *layouts, *layouts[:3]]
    rng.shuffle(sheet_rows)
    documents = [*EDGE_CASE_DOCUMENTS, *(random_document() for _ in range(25))]
    files = {
        "models/schema.yml": "# the default document\r\nmodels:\r\n  - name: t5\r\n\r\nowner: nobody\r\n",
        "retargeted/schema.yml": random_document(),
        "target/t1.sql": random_model_sql(),
        "target.sql": random_model_sql(),
        **{
            f"models/{pick('aB')}{i}/{pick(['schema.yml', 'Schema.YAML'])}": text
            for i, text in enumerate(documents)
        },
        **{f"models/a b%20/t{i}.sql": random_model_sql() for i in range(num_tables)},
        **{f"models/Z/{random_name()}.SQL": random_model_sql() for _ in range(8)},
    }
    return {
        "warehouse_tables": warehouse_tables,
        "sheet_rows": [row | {"row_id": i} for i, row in enumerate(sheet_rows)],
        "project_files": [
            {"file_path": path, "file_text": text} for path, text in files.items()
        ],
    }
