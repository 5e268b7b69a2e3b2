"""Readers for the two topics and for stored tables, batch and stream alike."""

from ledgerstream.sources.tables import TableSet, read_table
from ledgerstream.sources.topics import (
    account_envelopes,
    attributes_map,
    envelopes_from_broker,
    messages_from_broker,
    read_account_envelopes,
    read_transfer_messages,
    transfer_messages,
)

__all__ = [
    "TableSet",
    "account_envelopes",
    "attributes_map",
    "envelopes_from_broker",
    "messages_from_broker",
    "read_account_envelopes",
    "read_table",
    "read_transfer_messages",
    "transfer_messages",
]
