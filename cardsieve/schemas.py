"""Column names and explicit schemas.

Schemas are never inferred: card numbers may have leading zeros or exceed 64 bits, and a state may
look numeric, so these columns remain strings throughout the pipeline.
"""

CARD = "credit_card_number"
ADDRESS = "ipv4"
MASKED_CARD = "masked_card_number"

PAIR = (CARD, ADDRESS)
TRANSACTION_FIELDS = (CARD, ADDRESS, "state")
WATCH_LIST_FIELDS = (CARD, ADDRESS, "status")
FLAGGED_FIELDS = (*TRANSACTION_FIELDS, "vendor")
EXPORT_FIELDS = (*FLAGGED_FIELDS, MASKED_CARD)


def text_schema(*columns: str) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{column} string" for column in columns)


FLAGGED_SCHEMA = text_schema(*FLAGGED_FIELDS)
EXPORT_SCHEMA = text_schema(*EXPORT_FIELDS)
WATCH_LIST_SCHEMA = text_schema(*WATCH_LIST_FIELDS)

CARD_TRANSACTIONS_SCHEMA = f"txn_id bigint, {text_schema(*TRANSACTION_FIELDS)}, txn_time timestamp, received_at timestamp"
TRANSACTION_LINES_SCHEMA = (
    "file_id bigint, line_no bigint, line string, landed_at timestamp"
)
WATCH_LIST_LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
WATCH_LIST_CHANGES_SCHEMA = (
    f"change_id bigint, change_type string, {WATCH_LIST_SCHEMA}, "
    "changed_at timestamp, received_at timestamp"
)
REVIEW_LABELS_SCHEMA = "txn_id bigint, is_fraud boolean, reviewed_at timestamp"
PREFIX_RULES_SCHEMA = "rule_no bigint, vendor string, prefixes array<string>"
