"""Chat records of any layout as training text with a loss mask.

A record's layout is known by a fingerprint: the hash of the paths of its
filled fields. It selects a mapping, which says where roles and texts are.
Each turn becomes one piece of training text; the pieces of a conversation in
order are its text, so a conversation of any length is formatted in parallel.

Defined results: a null text or role is empty; turns with equal numbers are
ordered by role and text, null numbers come first, and repeated rows are all
kept; a record of unknown layout gives one row with a null ``layout`` and no
text, so it can be found; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|turn|>", "<|end|>\n"
# Where a control string of this or another chat template may begin; an escape
# puts a backslash behind its first character.
_CONTROL = r"([<\[])(\\*)(?=\||/?s>|/?INST\]|</?SYS)"
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|</?SYS)")


@dataclass(frozen=True)
class Layout:
    """Where the turns of a record are.

    ``turns`` pairs a role, fixed or a path, with the path of a text. In a
    list of messages both paths lie within ``messages``. ``optional`` paths may
    be null. Where ``renamed`` holds, ``ROLES`` gives speakers their usual names.
    """

    name: str
    turns: tuple[tuple[str, str], ...]
    messages: str | None = None
    optional: tuple[str, ...] = ()
    renamed: bool = True


LAYOUTS = (
    Layout("turn", (("@role", "text"),), optional=("role", "text"), renamed=False),
    Layout("prompt", (("system", "system"), ("user", "prompt"), ("assistant", "completion")),
           optional=("system",)),
    Layout("question", (("user", "prompt"), ("assistant", "response"))),
    Layout("instruction", (("user", "instruction"), ("user", "input"), ("assistant", "output")),
           optional=("input",)),
    Layout("messages", (("@role", "content"),), "messages"),
    Layout("shared", (("@from", "value"),), "conversations"),
)
# Names of speakers in other layouts.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def _paths(name: str, kind: DataType) -> list[str]:
    """Paths of the fields below a column; a list adds brackets."""
    if isinstance(kind, ArrayType):
        return _paths(f"{name}[]", kind.elementType)
    if isinstance(kind, StructType):
        return [path for field in kind for path in _paths(f"{name}.{field.name}", field.dataType)]
    return [name]


def _required(layout: Layout) -> set[str]:
    if layout.messages:
        return {f"{layout.messages}[].{name.removeprefix('@')}"
                for pair in layout.turns for name in pair}
    fields = {text for _, text in layout.turns}
    return fields | {role[1:] for role, _ in layout.turns if role[0] == "@"}


def _fingerprints(layout: Layout) -> list[Column]:
    """Fingerprints of the layout, with and without its optional paths."""
    paths = _required(layout)
    return [F.xxhash64(F.lit("\n".join(sorted(paths - set(gone)))))
            for size in range(len(layout.optional) + 1)
            for gone in combinations(layout.optional, size)]


def canonical_turns(records: DataFrame, conversation: str = "conv_id",
                    turn: str = "turn") -> DataFrame:
    """(conversation, turn, part, layout, role, text): a row for every turn.

    ``records`` may hold any mix of layouts, each in its own columns; other
    columns are ignored. ``part`` counts turns within a record.
    """
    fields = {field.name: field.dataType for field in records.schema
              if field.name not in (conversation, turn)}
    known = {path for layout in LAYOUTS for path in _required(layout)}
    filled = [F.when(F.col(name).isNotNull(), F.array(*map(F.lit, paths)))
              .otherwise(F.array().cast("array<string>"))
              for name, kind in fields.items()
              if (paths := [path for path in _paths(name, kind) if path in known])]
    present = F.flatten(F.array(*filled)) if filled else F.array().cast("array<string>")
    columns = {path for name, kind in fields.items() for path in _paths(name, kind)}
    mapped, named = None, None
    for layout in LAYOUTS:
        if not _required(layout) - set(layout.optional) <= columns or not columns & _required(
                layout):
            continue
        chosen = F.col("_layout").isin(*_fingerprints(layout))
        turns = _turns(layout, set(fields))
        mapped = F.when(chosen, turns) if mapped is None else mapped.when(chosen, turns)
        named = F.when(chosen, layout.name) if named is None else named.when(chosen, layout.name)
    if mapped is None:
        raise ValueError("no column of a known chat layout")
    number = F.col(turn).cast("bigint") if turn in records.columns else F.lit(0).cast("bigint")
    return (records.withColumn("_layout", F.xxhash64(F.array_join(F.sort_array(present), "\n")))
            .select(F.col(conversation), number.alias("turn"), named.alias("layout"),
                    F.posexplode_outer(mapped).alias("part", "_turn"))
            .select(conversation, "turn", "part", "layout", "_turn.role", "_turn.text"))


def _turns(layout: Layout, fields: set[str]) -> Column:
    """The turns of a record as an array of role and text."""
    def pair(role: Column, text: Column) -> Column:
        for old, new in ROLES.items() if layout.renamed else ():
            role = F.when(role == old, new).otherwise(role)
        return F.struct(F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(text.cast("string"), F.lit("")).alias("text"))

    if layout.messages:
        role, text = layout.turns[0]
        return F.transform(layout.messages, lambda m: pair(m[role[1:]], m[text]))
    turns = []
    for role, text in layout.turns:
        value = F.col(text) if text in fields else F.lit(None)
        speaker = F.lit(role)
        if role[0] == "@":
            speaker = F.col(role[1:]) if role[1:] in fields else F.lit(None)
        made = F.array(pair(speaker, value))
        skipped = text in layout.optional and role[0] != "@"
        turns.append(F.when(value.isNotNull(), made).otherwise(F.slice(made, 1, 0))
                     if skipped else made)
    return F.flatten(F.array(*turns))


def escape(text: Column) -> Column:
    """The text with every control string broken by a backslash."""
    return F.regexp_replace(text, F.lit(_CONTROL), F.lit(r"$1\\$2"))


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``piece``, its training text, and the ``loss`` span in it.

    ``loss_start`` and ``loss_end`` count code points; they are equal where
    nothing is learned. Only texts of the assistant are.
    """
    role = F.replace(F.replace(escape(F.col("role")), F.lit("\\"), F.lit("\\\\")),
                     F.lit("\n"), F.lit("\\n"))
    body = escape(F.col("text"))
    start = F.length(role) + len(START) + 1
    learned = F.col("role") == "assistant"
    return (turns.filter(F.col("layout").isNotNull())
            .withColumn("piece", F.concat(F.lit(START), role, F.lit("\n"), body, F.lit(END)))
            .withColumn("loss_start", start)
            .withColumn("loss_end", start + F.when(learned, F.length(body)).otherwise(0)))


def read_back(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Length and digests of every conversation, parsed from its training text.

    Turns of a conversation are sorted together and read one at a time, so its
    length does not matter.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now: list | None = None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                key = None if pd.isna(row[0]) else row[0]
                if now is None or now[0] != key:
                    if now is not None:
                        done.append(_summary(now))
                    now = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, _, text = row.piece[len(START):-len(END)].partition("\n")
                plain = _ESCAPED.sub(r"\1\2", text)
                learned = _ESCAPED.sub(r"\1\2", row.piece[row.loss_start:row.loss_end])
                now[1] += 1
                now[2].update(f"{_read_role(role)}\n{plain}\n".encode())
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += len(row.piece)
            yield _summaries(done)
        if now is not None:
            yield _summaries([_summary(now)])

    kind = formatted.schema[conversation].dataType.simpleString()
    return (formatted.select(F.col(conversation).alias("conv_id"), "turn", "part", "role", "text",
                             "piece", "loss_start", "loss_end")
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "part", "role", "text")
            .select("conv_id", "piece", "loss_start", "loss_end")
            .mapInPandas(digest, f"conv_id {kind}, n_turns bigint, turns_sha256 string, "
                                 "loss_chars bigint, loss_sha256 string, formatted_chars bigint"))


def _read_role(role: str) -> str:
    """A role as it was before its backslashes, line ends and control strings were escaped."""
    lines = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return _ESCAPED.sub(r"\1\2", lines)


def _summary(now: list) -> tuple:
    return now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5]


def _summaries(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars",
                                        "loss_sha256", "formatted_chars"])
    return frame.astype({"conv_id": object})
