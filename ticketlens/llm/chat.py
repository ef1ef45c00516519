"""Brings conversations of any known layout into one chat template.

Records come as JSON.  A record's layout is told by its fingerprint, a hash of
its nested field paths, which selects a mapping from ``LAYOUTS``; a new layout is
a new entry there.  Paths that no layout uses do not count, so that a name or an id
beside the texts changes nothing.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Halves of a character, which JSON can hold after a text was cut, but UTF-8 cannot.
HALVES = re.compile("[\ud800-\udfff]")
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.S)

#: Field paths of a layout, and either the list of turns with its role and text
#: fields, or the role that each field speaks for; fields are joined by role.
LAYOUTS = [
    (["messages[].role", "messages[].content"], ("messages", "role", "content")),
    (["conversations[].from", "conversations[].value"], ("conversations", "from", "value")),
    (["instruction", "output"], [("user", ["instruction"]), ("assistant", ["output"])]),
    (["instruction", "input", "output"], [("user", ["instruction", "input"]), ("assistant", ["output"])]),
    (["prompt", "completion"], [("user", ["prompt"]), ("assistant", ["completion"])]),
    (["prompt", "response"], [("user", ["prompt"]), ("assistant", ["response"])]),
    (["question", "answer"], [("user", ["question"]), ("assistant", ["answer"])]),
]
#: Other names of the roles, as some layouts have them.
ROLES = {"human": "user", "gpt": "assistant"}


def field_paths(value, at: str = "") -> Iterator[str]:
    """The paths of all leaves; list items share one path."""
    if isinstance(value, dict) and value:
        for name, inner in value.items():
            yield from field_paths(inner, f"{at}.{name}" if at else name)
    elif isinstance(value, list) and value:
        for inner in value:
            yield from field_paths(inner, at + "[]")
    else:
        yield at


USED = {path for paths, _ in LAYOUTS for path in paths}


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(USED.intersection(paths))).encode()).hexdigest()


MAPPINGS = {fingerprint(paths): mapping for paths, mapping in LAYOUTS}


def _is_text(value) -> bool:
    return value is None or isinstance(value, str)


def turns_of(record: dict) -> list[tuple[str, str]] | None:
    """Role and text of each turn, or None for a record of no known layout or with other values than texts in it."""
    mapping = MAPPINGS.get(fingerprint(field_paths(record)))
    if isinstance(mapping, tuple):
        turns, role, text = mapping
        own = record.get(turns)
        if not isinstance(own, list) or not all(isinstance(t, dict) and _is_text(t.get(role)) and _is_text(t.get(text)) for t in own):
            return None
        return [(ROLES.get(t.get(role), t.get(role)) or "", t.get(text) or "") for t in own]
    if mapping is None or not all(_is_text(record[f]) for _, fields in mapping for f in fields):
        return None
    return [(role, "\n".join(record[f] for f in fields if record[f])) for role, fields in mapping]


def escaped(text: str) -> str:
    """``text`` without control strings: a backslash goes between ``<`` and ``|``, one more where some are."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def formatted(turns: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """The template's text, and start and end of each assistant text in it, one after the other."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"{START}{escaped(role).replace('%', '%25').replace(chr(10), '%0A')}\n"
        body = escaped(text)
        if role == "assistant":
            spans += [at + len(head), at + len(head) + len(body)]
        parts.append(f"{head}{body}{END}\n")
        at += len(parts[-1])
    return "".join(parts), spans


def parsed(text: str) -> list[tuple[str, str]]:
    """The turns that ``formatted`` was given."""
    return [(unescaped(r.replace("%0A", "\n").replace("%25", "%")), unescaped(t)) for r, t in TURN.findall(text)]


def format_records(records: DataFrame) -> DataFrame:
    """Formats each conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``records`` has ``conv_id`` and ``record``, a JSON object.  ``loss_spans`` are
    code point positions: start and end of each assistant text.  Null roles and
    texts are empty, and half a character becomes U+FFFD.  A null or unreadable
    record, one of no known layout and one with a number or list for a text keep
    their rows with nulls.  An empty table gives an empty one.
    """

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for record in batch.column("record").to_pylist():
                try:
                    value = json.loads(record or "null")
                except ValueError:
                    value = None
                turns = turns_of(value) if isinstance(value, dict) else None
                out.append((None, None) if turns is None else formatted(turns))
            texts, spans = [x[0] and HALVES.sub("\ufffd", x[0]) for x in out], [x[1] for x in out]
            yield pa.record_batch({"conv_id": batch.column("conv_id"), "formatted": pa.array(texts, pa.string()), "loss_spans": pa.array(spans, pa.list_(pa.int64()))})

    return records.select(F.col("conv_id").cast("long"), "record").mapInArrow(form, "conv_id long, formatted string, loss_spans array<long>")


def records_of_turns(turns: DataFrame) -> DataFrame:
    """One JSON record a conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are in order of ``turn``, nulls first; ties by role, then text, and repeated rows all stay.
    """
    own = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(n) for c, n in (("role", "role"), ("text", "content"))))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(own)).alias("turns"))
    messages = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return grouped.select("conv_id", F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def checksums(chats: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them: counts and digests of turns and loss texts."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_spans"))):
                turns = parsed(text or "")
                loss = "".join(unescaped(text[a:b]) for a, b in zip((spans or [])[::2], (spans or [])[1::2]))
                rows.append(
                    {
                        "conv_id": conv_id,
                        "n_turns": len(turns),
                        "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                        "loss_chars": len(loss),
                        "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                        "formatted_chars": len(text or ""),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, kinds)

    kinds = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("n_turns", pa.int64()),
            ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()),
            ("formatted_chars", pa.int64()),
        ]
    )
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return chats.mapInArrow(check, schema)
