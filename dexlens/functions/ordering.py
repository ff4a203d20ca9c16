"""Chain order of swaps and block-time parsing.

A swap's position on chain is (block time in whole seconds, slot,
transaction_index, instruction_index, signature); amount_in and amount_out
settle what remains.  Comparing these as one struct lets a single ``max`` or
``min`` aggregate pick a whole row, which Spark combines map-side before the
shuffle, so a market holding a large share of all swaps never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHAIN_ORDER = [
    "block_timestamp",
    "slot",
    "transaction_index",
    "instruction_index",
    "signature",
    "amount_in",
    "amount_out",
]
# Names under which a state table keeps the chain position of its chosen row.
KEY_FIELDS = ["k_ts", "k_slot", "k_tx", "k_ix", "k_sig", "k_in", "k_out"]


def chain_fields() -> list[Column]:
    """The chain order of a staged row, aliased to the state key field names."""
    return [F.col(src).alias(dst) for src, dst in zip(CHAIN_ORDER, KEY_FIELDS)]


def key_fields() -> list[Column]:
    return [F.col(k) for k in KEY_FIELDS]


def utc_time(text: str) -> Column:
    """A caller's 'YYYY-MM-DD HH:MM:SS' time (UTC) as a timestamp literal, independent of the session zone."""
    return parse_block_time(F.lit(text))


def parse_block_time(col: Column) -> Column:
    """Block time text to a UTC timestamp in whole seconds; NULL when unparsable.

    Only the first 19 characters count, so fractions of a second are dropped.
    A 'Z' zone suffix is written explicitly so the session time zone plays no
    part; the built-in string-to-timestamp cast parses this form without a
    per-row formatter.
    """
    return F.concat(F.substring(col, 1, 19), F.lit("Z")).try_cast("timestamp")
