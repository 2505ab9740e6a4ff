"""Conversations written as training texts that can be read back exactly.

A turn is written as ``<|start|>role``, a line feed, its text and ``<|end|>``. The
grammar is deterministic: a control string ends whatever comes before it. Every
turn is written, parsed again and compared with its source, and where a text
says something that the parser takes for a control string, that content is
escaped. Everything is done with Spark's own functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """The strings that mark turns.

    ``reserved`` are further control strings that must not occur in a text, such
    as those of other templates. No control string may hold a backslash, and its
    first character may occur in none of them again: so no string can begin inside
    another, and a backslash after that character takes the string its meaning.
    """

    start: str = "<|start|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first = {c[0] for c in self.controls}
        if any(len(c) < 2 or "\\" in c or first & set(c[1:]) for c in self.controls):
            raise ValueError("control strings need a first character that occurs in none of them again, and no backslash")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.end, *self.reserved)

    @property
    def _first(self) -> str:
        return "[" + "".join(sorted({re.escape(c[0]) for c in self.controls})) + "]"

    @property
    def _rest(self) -> str:
        return "(?:" + "|".join(_quoted(c[1:]) for c in self.controls) + ")"

    def escape(self, text: Column) -> Column:
        """One backslash more in each control string of a text, escaped or not."""
        return F.regexp_replace(text, rf"({self._first})(?=\\*{self._rest})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """One backslash less in each control string that has any."""
        return F.regexp_replace(text, rf"({self._first})\\(?=\\*{self._rest})", "$1")

    def write(self, role: Column, text: Column) -> Column:
        """One turn; ``role`` and ``text`` must be free of control strings."""
        return F.concat(F.lit(self.start), role, F.lit("\n"), text, F.lit(self.end))

    def parse(self, output: Column) -> Column:
        """The turns of an output as an array of ``role, text``, both null where the
        grammar is broken."""
        control = "|".join(_quoted(c) for c in self.controls)
        pieces = F.split(output, _quoted(self.end))  # the last piece follows the last turn

        def turn(piece: Column) -> Column:
            body = F.substring(piece, len(self.start) + 1, 2**31 - 1)
            role = F.substring_index(body, "\n", 1)
            text = F.substr(body, F.length(role) + 2)
            sound = piece.startswith(self.start) & body.contains("\n") & ~body.rlike(control)
            return F.struct(
                F.when(sound, F.url_decode(role)).alias("role"),
                F.when(sound, self.unescape(text)).alias("text"),
            )

        return F.transform(F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def _quoted(text: str) -> str:
    """A pattern that matches exactly this text."""
    return "".join(f"\\{c}" if not c.isalnum() and c.isascii() else c for c in text)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    trained: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """One training text for each conversation: ``key, output, loss``.

    ``loss`` is an array of ``start, length`` in code points of ``output``: the texts of
    the roles in ``trained``, which a model is to learn, without their marks. Each turn
    is checked and escaped on its own row, before turns are brought together, and an
    error is raised should one not read back as it was.

    Roles and texts that are null count as empty. Turns that share a number, repeated
    rows among them, are all kept, ordered by role and text; those without a number
    come first. Rows without a key are one conversation. Other columns are not read,
    whatever their names, and an empty table gives an empty table. A conversation is one
    training text, so it must fit one value (2 GB).
    """
    source = turns.select(
        F.col(key).alias("key"),
        F.col(order).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    name = F.url_encode("role")

    def differs(body: Column) -> Column:
        """Whether a turn, once written and parsed, is not what it was."""
        return ~template.parse(template.write(name, body)).eqNullSafe(F.array(F.struct("role", "text")))

    # a second escape is never needed: the first leaves no control string in the text
    checked = (
        source.withColumn("body", F.when(differs(F.col("text")), template.escape(F.col("text"))).otherwise(F.col("text")))
        .withColumn("body", F.when(differs(F.col("body")), F.raise_error(F.lit("a turn can't be read back"))).otherwise(F.col("body")))
        .withColumn("turn_text", template.write(name, F.col("body")))
    )
    before = Window.partitionBy("key").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = checked.select(
        "key",
        F.coalesce(F.sum(F.length("turn_text")).over(before), F.lit(0)).alias("place"),
        "turn_text",
        F.when(
            F.col("role").isin(*trained),
            F.struct(
                (F.length("turn_text") - F.length("body") - len(template.end)).cast("long").alias("start"),
                F.length("body").cast("long").alias("length"),
            ),
        ).alias("learn"),
    )
    written = placed.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("place", "turn_text", "learn"))).alias("turns"))
    learnt = F.filter("turns", lambda t: t["learn"].isNotNull())
    return written.select(
        "key",
        F.array_join("turns.turn_text", "").alias("output"),
        F.transform(
            learnt,
            lambda t: F.struct((t["place"] + t["learn"]["start"]).alias("start"), t["learn"]["length"].alias("length")),
        ).alias("loss"),
    )


def loss_texts(output: Column, loss: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The texts under the loss mask, in order and without escapes."""
    wide = F.encode(output, "UTF-32")  # four bytes a code point, so that no place has to be searched for
    space = F.encode(F.lit(" "), "UTF-32")  # goes first, as decoding drops a leading byte-order mark

    def cut(span: Column) -> Column:
        place, size = (span["start"] * 4 + 1).cast("int"), (span["length"] * 4).cast("int")
        text = F.decode(F.concat(space, F.substr(wide, place, size)), "UTF-32")
        return template.unescape(F.substring(text, 2, 2**31 - 1))

    return F.transform(loss, cut)
