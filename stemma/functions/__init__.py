"""Column expressions used across the jobs; all are built-in Spark functions."""

from stemma.functions.commits import (
    author_email,
    chain_label,
    commit_message,
    default_author,
    default_comment,
)
from stemma.functions.dates import parse_serial, serial_to_epoch
from stemma.functions.references import coded_reference, study_reference

__all__ = [
    "author_email",
    "chain_label",
    "coded_reference",
    "commit_message",
    "default_author",
    "default_comment",
    "parse_serial",
    "serial_to_epoch",
    "study_reference",
]
