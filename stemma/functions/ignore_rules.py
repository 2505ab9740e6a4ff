"""Git ignore rule lines → regular expressions (Java syntax).

A small per-rule helper: each rule line is translated once, and the match
itself runs JVM-side with ``rlike`` against candidate paths relative to the
folder of the ignore file.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stemma.workers import ship_by_value


@dataclass(frozen=True)
class IgnoreRule:
    negate: bool
    dir_only: bool
    regex: str


def _strip_trailing_spaces(line: str) -> str:
    """Trailing spaces are dropped unless escaped with a backslash."""
    end = len(line)
    while end > 0 and line[end - 1] == " ":
        backslashes = 0
        i = end - 2
        while i >= 0 and line[i] == "\\":
            backslashes += 1
            i -= 1
        if backslashes % 2 == 1:
            break
        end -= 1
    return line[:end]


# Named character classes, and what the JVM's expressions call them.
_CLASS_NAMES = {
    "alnum": "Alnum",
    "alpha": "Alpha",
    "blank": "Blank",
    "cntrl": "Cntrl",
    "digit": "Digit",
    "graph": "Graph",
    "lower": "Lower",
    "print": "Print",
    "punct": "Punct",
    "space": "Space",
    "upper": "Upper",
    "xdigit": "XDigit",
}
_NAMED_CLASS = re.compile(r"\[:(" + "|".join(_CLASS_NAMES) + r"):\]")


def _bracket(pattern: str, i: int) -> tuple[str, int] | None:
    """Translate a ``[...]`` class starting at ``i``; None when it is not closed."""
    j = i + 1
    negate = j < len(pattern) and pattern[j] in "!^"
    if negate:
        j += 1
    if j < len(pattern) and pattern[j] == "]":
        j += 1
    while j < len(pattern) and pattern[j] != "]":
        named = _NAMED_CLASS.match(pattern, j)
        j = named.end() if named else j + 1
    if j >= len(pattern):
        return None
    body = pattern[i + 1 + (1 if negate else 0) : j]
    escaped, at = "", 0
    for named in [*_NAMED_CLASS.finditer(body), None]:
        plain = body[at : named.start() if named else len(body)]
        escaped += "".join("\\" + c if c in "\\[]&^" else c for c in plain)
        if named:
            escaped += "\\p{" + _CLASS_NAMES[named[1]] + "}"
            at = named.end()
    return ("[^/" + escaped + "]" if negate else "[" + escaped + "]"), j + 1


def _glob(pattern: str) -> str:
    """Translate a glob where ``*`` and ``?`` stay within one path component."""
    out, i, n = [], 0, len(pattern)
    while i < n:
        if pattern.startswith("**/", i) and (i == 0 or pattern[i - 1] == "/"):
            out.append("(?:.*/)?")
            i += 3
        elif pattern.startswith("**", i) and i + 2 == n and i > 0 and pattern[i - 1] == "/":
            out.append(".*")
            i += 2
        elif pattern[i] == "*":
            while i < n and pattern[i] == "*":
                i += 1
            out.append("[^/]*")
        elif pattern[i] == "?":
            out.append("[^/]")
            i += 1
        elif pattern[i] == "[":
            translated = _bracket(pattern, i)
            if translated is None:
                out.append("\\[")
                i += 1
            else:
                out.append(translated[0])
                i = translated[1]
        elif pattern[i] == "\\" and i + 1 < n:
            out.append(re.escape(pattern[i + 1]))
            i += 2
        else:
            out.append(re.escape(pattern[i]))
            i += 1
    return "".join(out)


def parse_rule(line: str) -> IgnoreRule | None:
    """One ignore-file line as a rule, or None for blank and comment lines.

    ``!`` re-includes; a trailing ``/`` matches folders only; a pattern with
    another ``/`` is anchored to the ignore file's folder, otherwise it
    matches a name at any depth; ``**`` spans folders.
    """
    text = _strip_trailing_spaces(line.rstrip("\r"))
    if not text or text.startswith("#"):
        return None
    negate = text.startswith("!")
    if negate:
        text = text[1:]
    elif text.startswith("\\!") or text.startswith("\\#"):
        text = text[1:]
    dir_only = text.endswith("/")
    if dir_only:
        text = text.rstrip("/")
    if not text:
        return None
    anchored = "/" in text
    if text.startswith("/"):
        text = text[1:]
    body = _glob(text)
    regex = "^" + body + "$" if anchored else "^(?:.*/)?" + body + "$"
    return IgnoreRule(negate=negate, dir_only=dir_only, regex=regex)


RULE_TYPE = T.StructType(
    [
        T.StructField("negate", T.BooleanType()),
        T.StructField("dir_only", T.BooleanType()),
        T.StructField("regex", T.StringType()),
    ]
)


@F.pandas_udf(RULE_TYPE)
def ignore_rule(lines: pd.Series) -> pd.DataFrame:
    """Vectorised :func:`parse_rule`; null fields for lines that are not rules."""
    parsed = [parse_rule(x) if isinstance(x, str) else None for x in lines]
    return pd.DataFrame(
        {
            "negate": [p.negate if p else None for p in parsed],
            "dir_only": [p.dir_only if p else None for p in parsed],
            "regex": [p.regex if p else None for p in parsed],
        }
    )


ship_by_value(__name__)
