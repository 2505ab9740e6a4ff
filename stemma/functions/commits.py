"""Commit metadata derived from registry fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders written when a registry field is missing. The missing-comment
# text differs between a family's first chain and its later chains.
NO_AUTHOR = "no_author_found"
NO_COMMENT_FIRST_CHAIN = "no_comment_found"
NO_COMMENT_LATER_CHAIN = "no_comments_found"
INITIAL_MESSAGE = "First init"
DEFAULT_BRANCH = "master"
DEFAULT_EMAIL_DOMAIN = "example.com"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_author(author: str | Column = "author") -> Column:
    return F.coalesce(_col(author), F.lit(NO_AUTHOR))


def default_comment(comments: str | Column, on_first_chain: Column) -> Column:
    """The comment, or a placeholder that depends on the chain."""
    placeholder = F.when(on_first_chain, F.lit(NO_COMMENT_FIRST_CHAIN)).otherwise(
        F.lit(NO_COMMENT_LATER_CHAIN)
    )
    return F.coalesce(_col(comments), placeholder)


def commit_message(reference: str | Column, comment: str | Column) -> Column:
    """``[<reference>] <comment>``, nothing trimmed."""
    return F.concat(F.lit("["), _col(reference), F.lit("] "), _col(comment))


def author_email(name: str | Column, lowercase: Column, domain: str = DEFAULT_EMAIL_DOMAIN) -> Column:
    """Name without plain spaces (U+0020), lower-cased where asked, then ``@domain``."""
    squeezed = F.replace(_col(name), F.lit(" "), F.lit(""))
    local = F.when(lowercase, F.lower(squeezed)).otherwise(squeezed)
    return F.concat(local, F.lit("@" + domain))


def chain_label(root: str | Column = "root", chain_no: str | Column = "chain_no") -> Column:
    """``<root>_<chain_no>``, the name a chain is stored and selected under."""
    return F.concat(F.coalesce(_col(root), F.lit("")), F.lit("_"), _col(chain_no).cast("string"))
