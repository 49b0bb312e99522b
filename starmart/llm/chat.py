"""Chat formatting: a declarative template, a state machine over roles, and segments with loss flags."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import whole

START = "start"


@dataclass(frozen=True)
class Template:
    """How turns are written, which roles are learned from, and which role may follow which.

    A turn is `turn_start`, the role, a line break, the text, `turn_end`.
    Control strings of the template and of `foreign` formats are escaped inside
    texts: a backslash after the first character breaks them, one more where
    backslashes stand there already, so that `unescape` restores any text.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    foreign: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    learned: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: MappingProxyType(
            {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
        )
    )

    def _pattern(self, backslashes: str) -> str:
        controls = (self.turn_start, self.turn_end, *self.foreign)
        first = "".join(sorted({re.escape(c[0]) for c in controls}))
        return f"([{first}]){backslashes}(?={'|'.join(re.escape(c[1:]) for c in controls)})"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(r"(\\*)"), r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(r"\\(\\*)"), "$1$2")

    def first_fault(self, roles: Column) -> Column:
        """The first turn, from 0, whose role may not stand there; NULL when all may."""
        table = F.create_map(*[x for s, to in self.follows.items() for x in (F.lit(s), F.array(*map(F.lit, to)))])
        allowed = lambda state, role: F.coalesce(
            F.array_contains(F.try_element_at(table, state), role),
            F.lit(False),
        )
        begin = F.struct(F.lit(START).alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("fault"))
        step = lambda acc, role: F.struct(
            role.alias("state"), (acc["at"] + 1).alias("at"),
            F.coalesce(acc["fault"], F.when(~allowed(acc["state"], role), acc["at"])).alias("fault"),
        )
        return F.aggregate(roles, begin, step, lambda acc: acc["fault"])


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text): conv_id, n_turns, first_fault, segments, formatted.

    `segments` is a list of (text, loss); only the texts of learned roles have
    `loss` set, and all segments in order make up `formatted`.  `first_fault`
    is the first turn whose role breaks the order.  Turns are ordered by turn,
    then role and text; repeated rows are repeated turns; NULL roles and texts
    are empty, NULL turns come first, and NULL conv_ids are one conversation.
    Roles are written URL-encoded, so any role can be read back.
    """
    turn = F.struct("turn", whole("role").alias("role"), whole("text").alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.turn_start), F.url_encode(t["role"]), F.lit("\n")), F.lit(False)),
        segment(template.escape(t["text"]), t["role"].isin(*template.learned)),
        segment(F.lit(template.turn_end), F.lit(False)),
    )))
    return ordered.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), template.first_fault(F.col("turns.role")).alias("first_fault"), segments.alias("segments")
    ).withColumn("formatted", F.array_join("segments.text", ""))


def parse_formatted(formatted: Column, template: Template = Template()) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""
    pieces = F.split(formatted, re.escape(template.turn_end))
    turn = lambda piece: F.struct(
        F.url_decode(F.substring_index(F.substring(piece, len(template.turn_start) + 1, 1 << 30), "\n", 1)).alias("role"),
        template.unescape(F.substring(piece, F.locate("\n", piece) + 1, F.length(piece))).alias("text"),
    )
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)
