"""Mask and tokenize card numbers in outgoing data, and measure the anonymity of the masks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.cards import tokenize_card, mask_card
from cardsieve.functions.text import utf8_size
from cardsieve.schemas import ADDRESS, CARD, MASKED_CARD, TRANSACTION_FIELDS

PAYLOAD_FIELDS = (MASKED_CARD, ADDRESS, "state")


def add_mask(df: DataFrame) -> DataFrame:
    """Add the masked card number, keeping the plaintext column."""
    return df.withColumn(MASKED_CARD, mask_card(CARD))


def replace_with_mask(df: DataFrame) -> DataFrame:
    """Replace the plaintext card number with the masked one."""
    return df.withColumn(CARD, mask_card(CARD)).withColumnRenamed(CARD, MASKED_CARD)


def replace_with_token(df: DataFrame, key: bytes) -> DataFrame:
    """Mask the card number and prepend a keyed `card_token` so cards remain distinguishable."""
    return replace_with_mask(
        df.select(tokenize_card(CARD, key).alias("card_token"), "*")
    )


def build_payloads(df: DataFrame) -> DataFrame:
    """Each row's outgoing record (masked card, address, state) and its size in UTF-8 bytes."""
    return add_mask(df).select(
        *PAYLOAD_FIELDS, utf8_size(*PAYLOAD_FIELDS).alias("num_bytes")
    )


def measure_mask_anonymity(transactions: DataFrame) -> DataFrame:
    """Count, per masked number, the distinct cards and the rows whose payload identifies a card."""
    txn_counts = add_mask(
        transactions.filter(F.isnotnull(CARD))
        .groupBy(*TRANSACTION_FIELDS)
        .agg(F.count("*").alias("rows"))
    )
    anonymity_sets = txn_counts.groupBy(MASKED_CARD).agg(
        F.count_distinct(CARD).alias("cards"), F.sum("rows").alias("txn_count")
    )
    identifiable_counts = (
        txn_counts.groupBy(*PAYLOAD_FIELDS)
        .agg(F.when(F.count("*") == 1, F.sum("rows")).otherwise(0).alias("rows"))
        .groupBy(MASKED_CARD)
        .agg(F.sum("rows").alias("singled_out_rows"))
    )
    return anonymity_sets.join(identifiable_counts, MASKED_CARD)
