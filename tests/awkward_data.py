"""Generate small, random synthetic tables that consist mostly of edge cases.

Values are sampled from small pools so that nulls, ties, duplicate keys and duplicate rows occur
in every combination. Keys are skewed: the first key in each pool gets about a third of the rows.
"""

import gzip
import json
from random import Random

from tests.support import (
    to_export_timestamp,
    make_raw_line_rows,
    tar_gz,
    make_upload_row,
)

SAMPLE_BARCODES = [
    "4011",
    "1234",
    "",
    "007",
    "7",
    "7 ",
    "b7",
    "B7",
    "12\n",
    "٣",
    *map(str, range(20, 34)),
]
SAMPLE_STATUSES = [
    "FINISHED",
    "REJECTED",
    "FLAGGED",
    "PENDING",
    "SUBMITTED",
    "finished",
    "FINISHED ",
]
SAMPLE_DATES = [
    "2023-11-30",
    "2024-01-31",
    "2024-02-01",
    "2024-02-29",
    "2024-03-01",
    "2024-03-02",
]
SAMPLE_TIMESTAMPS = [
    "2024-08-31 12:00:00.250",
    "2024-02-29 12:00:00.250",
    "2024-02-29 12:00:00.249",
    "2024-05-31 23:59:59.999",
    "2021-01-01 00:00:00.000",
]
SAMPLE_AMOUNTS = [
    "0.00",
    "0.49",
    "0.50",
    "1.00",
    "1.50",
    "2.00",
    "2.50",
    "-0.50",
    "-3.35",
    "99.99",
]
SAMPLE_NAMES = [
    "Acme",
    "ACME ",
    "acme\tfarms",
    "Acme Farms Kids",
    "Acme Farms Kids Plus",
    "Éclair",
    " ",
    "",
]
# Deliberately messy descriptions. The last two sort differently in code point and UTF-16 order.
SAMPLE_DESCRIPTIONS = [
    "ACME mint tea",
    " acme  MINT\ntea",
    "acme mint teas",
    "Acme Farms Kids Plus oats",
    "acme farms",
    "acmeish soap",
    "ÉCLAIR\x0bcake",
    "acme\xa0tea",
    "123",
    "",
    "\t",
    "～ wave",
    "\U0001f600 grin",
]
INVALID_VALUES = ["n/a", "", "12,50", "$4.99", {"value": 1}, [1], None]
BAD_LINES = [
    "",
    " \t",
    "null",
    "[{}]",
    "7",
    "not json",
    '{"_id": {"$oid": "cut',
    '{"a": 1} {}',
]


class _TestDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def pick(self, pool):
        return None if self.random.random() < 0.15 else self.random.choice(list(pool))

    def key(self, prefix: str, n_keys: int):
        use_hot_key = self.random.random() < 1 / 3
        return (
            f"{prefix}0"
            if use_hot_key
            else self.pick(f"{prefix}{i}" for i in range(n_keys))
        )

    def flag(self):
        return self.pick([True, False])

    def many(self, make_row, n_rows: int) -> list:
        rows = [make_row() for _ in range(n_rows)]
        rows += self.random.choices(rows, k=n_rows // 5)
        self.random.shuffle(rows)
        return rows

    def user(self) -> dict:
        return {
            "user_id": self.key("u", 20),
            "active": self.flag(),
            "created_date": self.pick(SAMPLE_TIMESTAMPS),
            "last_login": self.pick(SAMPLE_TIMESTAMPS),
            "role": self.pick(["consumer", "staff"]),
            "sign_up_source": self.pick(["Email", ""]),
            "state": self.pick(["WI", "wi"]),
        }

    def brand(self) -> dict:
        return {
            "brand_id": self.pick(f"b{i}" for i in range(30)),
            "barcode": self.pick(SAMPLE_BARCODES[:4] + SAMPLE_BARCODES[10:16]),
            "brand_code": self.pick(["", "007", *(f"C{i}" for i in range(40))]),
            "category": self.pick(["Tea", "tea", "Soap", ""]),
            "category_code": self.pick(["TEA", "SOAP", "", None, None]),
            "cpg_id": self.pick(["c1", "c2"]),
            "cpg_ref": self.pick(["Makers"]),
            "name": self.pick(SAMPLE_NAMES),
            "top_brand": self.flag(),
        }

    def receipt(self) -> dict:
        return {
            "receipt_id": self.key("r", 90),
            "bonus_points_earned": self.pick(SAMPLE_AMOUNTS),
            "bonus_points_reason": self.pick(["streak", ""]),
            "date_scanned": self.pick(SAMPLE_DATES),
            "modify_date": self.pick(SAMPLE_DATES),
            "points_earned": self.pick(SAMPLE_AMOUNTS),
            "purchase_date": self.pick(SAMPLE_DATES[1:3]),
            "purchased_item_count": self.pick(
                [-1, 0, 1, 2, 3, self.random.randrange(500)]
            ),
            "rewards_receipt_status": self.pick(SAMPLE_STATUSES),
            "total_spent": self.pick([*SAMPLE_AMOUNTS, self.random.randrange(900)]),
            "user_id": self.key("u", 25),
        }

    def item(self) -> dict:
        return {
            "receipt_id": self.key("r", 100),
            "barcode": self.pick(SAMPLE_BARCODES + [None] * 8),
            "description": self.pick(SAMPLE_DESCRIPTIONS),
            "final_price": self.pick(SAMPLE_AMOUNTS),
            "item_price": self.pick(SAMPLE_AMOUNTS),
            "needs_review": self.flag(),
            "partner_item_id": self.pick("12"),
            "quantity_purchased": self.pick([0, 1, 2]),
            "user_flagged_barcode": self.pick(SAMPLE_BARCODES + [None] * 20),
        }

    def rescans(self) -> tuple[list[dict], list[dict]]:
        """Generate receipts with the same date and total, and identical or similar line items."""
        item_templates = [{"barcode": "x"}, {"description": "x"}, {}]
        header = {"purchase_date": SAMPLE_DATES[0], "total_spent": "5.00"}
        receipt_ids = [f"s{i}" for i in range(25)]
        headers = [
            header | {"receipt_id": receipt_id, "user_id": self.key("u", 4)}
            for receipt_id in receipt_ids
        ]
        return headers, [
            item | {"receipt_id": receipt_id}
            for receipt_id in receipt_ids
            for item in self.random.choices(item_templates, k=self.random.randint(1, 3))
        ]

    def written(self, value):
        """Simulate an exported value: unchanged, JSON-encoded, or replaced by an invalid value."""
        return self.random.choice(
            [value, value, json.dumps(value), self.random.choice(INVALID_VALUES)]
        )

    def when(self, pool) -> dict:
        return {
            "$date": self.written(
                to_export_timestamp(self.random.choice(pool))["$date"]
            )
        }

    def money(self):
        return self.written(
            float(self.random.choice([*SAMPLE_AMOUNTS, "2.675", "-0.005"]))
        )

    def sparse(self, fields: dict) -> dict:
        """Randomly drop some keys and uppercase others."""
        retained_fields = {
            key: value for key, value in fields.items() if self.random.random() > 0.08
        }
        return {
            k.upper() if self.random.random() < 0.05 else k: v
            for k, v in retained_fields.items()
        }

    def user_doc(self) -> dict:
        return {
            "_id": {"$oid": self.key("u", 40)},
            "active": self.written(self.flag()),
            "createdDate": self.when(SAMPLE_TIMESTAMPS),
            "lastLogin": self.when(SAMPLE_TIMESTAMPS),
            "role": self.pick(["consumer", " Staff"]),
            "signUpSource": self.pick(["Email", ""]),
            "prefs": {"push": True},
        }

    def brand_doc(self) -> dict:
        return {
            "_id": {"$oid": self.key("b", 12)},
            "barcode": self.pick([*SAMPLE_BARCODES, 21, 31]),
            "name": self.pick(SAMPLE_NAMES),
            "topBrand": self.written(self.flag()),
            "cpg": self.pick(
                [{"$id": {"$oid": "c1"}, "$ref": "Makers"}, {"$id": "c2"}, "c3"]
            ),
        }

    def item_doc(self):
        fields = {
            "barcode": self.pick([*SAMPLE_BARCODES, 21]),
            "description": self.pick(SAMPLE_DESCRIPTIONS),
            "finalPrice": self.money(),
            "quantityPurchased": self.written(self.random.choice([1, 2.0, 2.5, -0.5])),
            "needsReview": self.written(self.flag()),
        }
        return (
            self.sparse(fields)
            if self.random.random() > 0.1
            else self.pick(["void", 3, []])
        )

    def receipt_doc(self) -> dict:
        items = [self.item_doc() for _ in range(self.random.randrange(6))]
        return {
            "_id": {"$oid": self.key("r", 120)},
            "userId": self.key("u", 40),
            "dateScanned": self.when([*SAMPLE_DATES, "2024-02-29 23:59:59.999"]),
            "modifyDate": self.when([*SAMPLE_DATES, "2024-03-02 00:00:00.001"]),
            "rewardsReceiptStatus": self.pick(SAMPLE_STATUSES),
            "totalSpent": self.money(),
            "purchasedItemCount": self.written(self.random.choice([1, 5.0, 1.5])),
            "rewardsReceiptItemList": self.pick([items] * 8 + ["none", {"error": "x"}]),
        }

    def lines(self, make_doc, n_docs: int) -> list[str]:
        json_lines = self.many(
            lambda: json.dumps(self.sparse(make_doc()), ensure_ascii=False), n_docs
        )
        json_lines += self.random.sample(BAD_LINES, min(n_docs // 2, len(BAD_LINES)))
        self.random.shuffle(json_lines)
        return json_lines

    def uploads(self, export_name: str, make_doc) -> list[dict]:
        def make_jsonl() -> bytes:
            return (
                self.random.choice(["\n", "\r\n"])
                .join(self.lines(make_doc, 5))
                .encode()
            )

        archive = {
            "d": None,
            "d/a.json": make_jsonl(),
            "d/notes.txt": make_jsonl(),
            "b.json": make_jsonl() + b"\n",
        }
        payloads = [make_jsonl(), gzip.compress(make_jsonl()), tar_gz(archive), b""]
        payloads += [payloads[1][:-5], payloads[2][:-40], payloads[2]]
        return [
            make_upload_row(f"{export_name}-{index}.json.gz", payload, export_name)
            for index, payload in enumerate(payloads)
        ]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all nine input tables, keyed by table name."""
    generator = _TestDataGenerator(seed)
    rescanned_receipts, rescanned_items = generator.rescans()
    factories = {
        "users": generator.user_doc,
        "brands": generator.brand_doc,
        "receipts": generator.receipt_doc,
    }
    return {
        "users": generator.many(generator.user, 50),
        "brands": generator.many(generator.brand, 30),
        "receipts": generator.many(generator.receipt, 150) + rescanned_receipts,
        "receipt_items": generator.many(generator.item, 330) + rescanned_items,
        "brand_dictionary": [{"brand_name": name} for name in [*SAMPLE_NAMES, None]],
        "user_docs": make_raw_line_rows(*generator.lines(generator.user_doc, 60)),
        "brand_docs": make_raw_line_rows(*generator.lines(generator.brand_doc, 50)),
        "receipt_docs": make_raw_line_rows(*generator.lines(generator.receipt_doc, 120))
        + make_raw_line_rows("junk", "", first_id=1000, file_name="only-junk.json"),
        "staged_files": [
            row
            for name, make_doc in factories.items()
            for row in generator.uploads(name, make_doc)
        ]
        + generator.uploads("coupons", generator.user_doc),
    }
