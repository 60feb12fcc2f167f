"""A synthetic retail dataset small enough to compute every job's expected output by hand.

It covers duplicate and null keys in every table, a barcode shared by two brands, a receipt with
two statuses, a purchase scanned twice, and a user who signed up exactly six months ago.
"""

from tests.support import make_raw_line_rows, make_upload_row

LONG_BARCODE = "1234567890" * 4


def _parse_table(text: str) -> list[dict]:
    """Parse a pipe-delimited table into rows, treating a dash as null."""
    columns, *rows = (
        [cell.strip() for cell in line.split("|")] for line in text.strip().split("\n")
    )
    return [
        {name: cell for name, cell in zip(columns, row) if cell != "-"} for row in rows
    ]


def _parse_wide_table(*texts: str) -> list[dict]:
    rows = [
        {k: v for part in parts for k, v in part.items()}
        for parts in zip(*map(_parse_table, texts))
    ]
    int_columns = ("purchased_item_count", "quantity_purchased")
    return [
        row | {name: int(row[name]) for name in int_columns if name in row}
        for row in rows
    ]


TABLES = {
    "users": _parse_table("""
        user_id | created_date | last_login | role     | sign_up_source | state
        u1      | 2024-08-31   | 2024-09-10 | consumer | -              | WI
        u1      | 2024-08-31   | 2024-09-01 | consumer | -              | -
        u2      | 2024-02-29   | 2024-03-09 | staff    | Email          | WI
        u3      | 2024-02-28   | -          | consumer | Email          | IL
        u3      | 2024-01-05   | 2024-03-10 | consumer | -              | IL
        -       | 2024-01-01   | -          | -        | -              | -
    """),
    "brands": _parse_table("""
        brand_id | barcode | brand_code | category | category_code | name
        b1       | 0100    | A          | Tea      | TEA           | Acme
        b2       | 0100    | P          | Tea      | -             | ACME Plus
        b3       | 0200    | P          | Soap     | -             | Bolt
        b3       | 0200    | P          | Soap     | -             | Bolt
        b5       | -       | -          | -        | -             | Dune
        b6       | 0900    | -          | Tea      | TEA           | -
    """),
    "receipts": _parse_wide_table(
        """
        receipt_id | user_id | rewards_receipt_status | date_scanned | purchase_date | modify_date
        r1         | u1      | FINISHED               | 2024-09-01   | 2024-09-01    | 2024-09-02
        r1         | u1      | PENDING                | 2024-09-01   | 2024-09-01    | 2024-09-01
        r2         | u2      | FINISHED               | 2024-09-15   | 2024-09-16    | 2024-09-15
        r3         | u3      | REJECTED               | 2024-08-10   | 2024-07-01    | 2024-08-10
        r4         | ghost   | FLAGGED                | 2024-08-31   | 2024-07-01    | 2024-08-31
        -          | -       | -                      | -            | -             | -
        """,
        """
        total_spent | purchased_item_count | points_earned | bonus_points_earned
        5.00        | 3                    | 10            | 5.00
        -           | -                    | -             | -
        4.00        | 1                    | 20            | 0.01
        3.00        | 5                    | 5             | -
        3.00        | -                    | 5             | -
        9.00        | 9                    | -             | -
        """,
    ),
    "receipt_items": _parse_wide_table(
        """
        receipt_id | barcode | description    | final_price | item_price | user_flagged_barcode
        r1         | 0100    | ACME PLUS tea  | 2.00        | 2.50       | -
        r1         | 0100    | ACME PLUS tea  | 2.00        | 2.50       | -
        r1         | 4011    | ITEM NOT FOUND | 1.00        | 1.00       | 777
        r2         | 0100    | acme tea       | 1.00        | 0.51       | -
        r2         | -       | Old Mill rye   | 3.25        | -          | -
        r3         | 200     | old mill rye   | 1.50        | 1.50       | 777
        r3         | 0200    | -              | 1.50        | 1.50       | -
        r4         | 200     | old mill rye   | 1.50        | 1.50       | -
        r4         | 0200    | -              | 1.50        | 1.50       | -
        r9         | 777     | 42             | -           | -          | 0200
        -          | 4011    | -              | -           | 1.00       | -
        """,
        "\n".join("quantity_purchased 1 1 1 1 - 1 1 1 1 - -".split()),
    ),
    "brand_dictionary": [{"brand_name": name} for name in ("Old", "old  MILL", None)],
    "user_docs": make_raw_line_rows(
        '{"_id": {"$oid": "u1"}, "lastLogin": {"$date": 1727567999999}, "Role": null}'
    ),
    "brand_docs": make_raw_line_rows(
        *[
            {
                "barcode": int(LONG_BARCODE),
                "cpg": {"$id": {"$oid": "c1"}, "$ref": "Cogs"},
            }
        ]
        * 2
    ),
    "receipt_docs": make_raw_line_rows(
        '{"_id": {"$oid": "r7"}, "modifyDate": {"$date": 1727567999999}, "totalSpent": 12.50, '
        '"purchasedItemCount": 1e2, "rewardsReceiptItemList": [{"barcode": "1"}, 7]}',
        '{"totalSpent": "n/a", "purchasedItemCount": 5.0}',
        '{"cut',
    ),
    "staged_files": [
        *(make_upload_row(name, b"{}") for name in ("b.json", "a.json")),
        *(make_upload_row(name, b"") for name in ("d.json", "e.json")),
        make_upload_row("c.json", b"{}", export_name="brands"),
    ],
}
