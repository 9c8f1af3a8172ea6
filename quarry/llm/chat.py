"""Chat formatting: records of many layouts to one template, and back.

A record's schema fingerprint is a hash of its nested field paths. It selects a
declarative mapping that says where the turns are; adding a layout means adding
an entry to ``LAYOUTS``. Turns then go into a template that marks where each
begins and ends. Control strings inside texts are escaped, so a text can never
pose as a turn, and ``read_turns`` restores every text exactly.

Conversations are streamed in order, never gathered: one beyond ``ROW_CHARS``
continues in further rows.

Defined results: a null text or role counts as empty; a record whose layout is
unknown keeps its id and gives one row with a null role and layout
``unknown``; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>"
ROW_CHARS = 1 << 20


@dataclass(frozen=True)
class Layout:
    """Where turns are: fields with a fixed role, or a list of messages."""

    name: str
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()  # (role, fields joined by a blank line)
    messages: str = ""
    role: str = "role"
    text: str = "content"

    def paths(self) -> list[str]:
        if self.messages:
            return [self.messages, f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"]
        return [name for _, names in self.fields for name in names]

    def turns(self, record: dict) -> Iterator[tuple[str, str]]:
        if self.messages:
            for message in record[self.messages]:
                role = message[self.role] or ""
                yield ROLES.get(role, role), message[self.text] or ""
        else:
            for role, names in self.fields:
                yield role, "\n\n".join(x for x in (record[n] for n in names) if x)


#: Other names of roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

LAYOUTS = (
    Layout("messages", messages="messages"),
    Layout("dialogue", messages="conversations", role="from", text="value"),
    Layout("prompt", (("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("completion", (("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("instruction", (("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("short instruction", (("user", ("instruction",)), ("assistant", ("output",)))),
)


def field_paths(value, at: str = "") -> set[str]:
    """Nested field paths of parsed JSON; list items share the path ``name[]``."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in {f"{at}{k}"} | field_paths(v, f"{at}{k}.")}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{at[:-1]}[].")}
    return set()


def schema_fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def escape(text: str) -> str:
    """Put a backslash into ``<|``, and one more where there are some already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """(conv_id, part, step, role, text, layout) from ``records`` (conv_id, part, record).

    ``record`` is JSON; ``part`` orders the records of a conversation.
    """
    known = {schema_fingerprint(layout.paths()): layout for layout in layouts}
    columns = ["conv_id", "part", "step", "role", "text", "layout"]

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for conv, part, text in pdf.itertuples(index=False):
                record = json.loads(text) if text else {}
                layout = known.get(schema_fingerprint(field_paths(record)))
                if layout is None:
                    rows.append((conv, part, 0, None, text, "unknown"))
                else:
                    rows += [(conv, part, i, *turn, layout.name) for i, turn in enumerate(layout.turns(record))]
            yield pd.DataFrame(rows, columns=columns)

    return records.select("conv_id", "part", "record").mapInPandas(
        convert, "conv_id long, part long, step int, role string, text string, layout string")


def _in_order(df: DataFrame, *order: str) -> DataFrame:
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, row, formatted, loss) from canonical turns.

    ``loss`` lists the (start, length) spans, in characters of ``formatted``,
    that a model learns from: what assistants say.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, row, parts, size, loss = None, 0, [], 0, []

        def finished() -> pd.DataFrame:
            return pd.DataFrame({"conv_id": [conv], "row": [row], "formatted": ["".join(parts)], "loss": [loss]})

        for pdf in batches:
            for conv_id, role, text in pdf.itertuples(index=False):
                if parts and (conv_id != conv or size >= ROW_CHARS):
                    yield finished()
                    row, parts, size, loss = row + 1 if conv_id == conv else 0, [], 0, []
                conv = conv_id
                head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
                body = escape(text)
                if role == "assistant":
                    loss.append({"start": size + len(head), "length": len(body)})
                parts += [head, body, END, "\n"]
                size += len(head) + len(body) + len(END) + 1
        if parts:
            yield finished()

    known = _in_order(turns.where("role IS NOT NULL"), "part", "step").select("conv_id", "role", "text")
    return known.mapInPandas(
        write, "conv_id long, row long, formatted string, loss array<struct<start: long, length: long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns in a formatted text."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, _, text = turn.removesuffix(END + "\n").partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its formatted rows hold when they are read back.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars):
    the first digest covers role, newline, text, newline of each turn, the other
    all text under the loss spans, unescaped.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, found = None, None
        for pdf in batches:
            rows = []
            for conv_id, text, loss in pdf.itertuples(index=False):
                if conv_id != conv:
                    if found:
                        rows.append(_closed(conv, *found))
                    conv, found = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text):
                    found[0] += 1
                    found[1].update(f"{role}\n{said}\n".encode("utf-8", "replace"))
                for span in loss:
                    said = unescape(text[span["start"]:span["start"] + span["length"]])
                    found[2] += len(said)
                    found[3].update(said.encode("utf-8", "replace"))
                found[4] += len(text)
            yield pd.DataFrame(rows, columns=columns)
        if found:
            yield pd.DataFrame([_closed(conv, *found)], columns=columns)

    return _in_order(formatted, "row").select("conv_id", "formatted", "loss").mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")


def _closed(conv: int, turns: int, turns_hash, chars: int, loss_hash, size: int) -> tuple:
    return conv, turns, turns_hash.hexdigest(), chars, loss_hash.hexdigest(), size
