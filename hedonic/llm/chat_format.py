"""Chat logs as training text.

A log is a stream of events: a message begins, text is streamed to it, it is
edited, or it is generated again.  Events are dealt out by conversation and
sorted, so each task folds its conversations message by message and never
holds more than one message.

A message becomes

    <|im_start|>role
    text<|im_end|>

with a loss mask over the texts of assistants.  Control strings inside a text
get a backslash after their "<"; :func:`parse_message` takes it away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

_MESSAGES = pa.schema(
    [("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())]
)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render_message(role: str, text: str) -> tuple[str, int, int]:
    """The formatted message and the code points of it under the loss mask."""
    head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    body = escape(text)
    end = len(head) + len(body)
    return head + body + END + "\n", len(head) if role == TRAINED_ROLE else end, end


def parse_message(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted message, as they were."""
    role, body = formatted.removeprefix(START).removesuffix(END + "\n").split("\n", 1)
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return role, unescape(body)


def fold_messages(events: Iterable[tuple]) -> Iterator[tuple]:
    """Final messages (conv_id, turn, role, text) of sorted events (conv_id, turn, seq, action, role, text).

    An edit or a new generation replaces the message's text and voids what
    later turns held up to then.
    """
    conversation = turn = None
    void_before, void_next = None, None
    role, parts = "", None
    for conv_id, at, seq, action, who, text in events:
        if (conv_id, at) != turn:
            if parts is not None:
                yield *turn, role, "".join(parts)
            if turn is None or conv_id != conversation:
                conversation, void_next = conv_id, None
            turn, role, parts, void_before = (conv_id, at), "", None, void_next
        if void_before is not None and seq is not None and seq < void_before:
            continue
        if action == "delta" and parts is not None:
            parts.append(text or "")
        else:
            parts = [text or ""]
            if action in ("edit", "regenerate") and seq is not None:
                void_next = seq if void_next is None else max(void_next, seq)
        role = role if who is None else who
    if parts is not None:
        yield *turn, role, "".join(parts)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    chars = 0
    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == 10_000 or chars > 8_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def format_chats(events: DataFrame) -> DataFrame:
    """Formatted messages of chat logs, one row each: a conversation's text is its rows joined by turn.

    ``events`` has conv_id, turn (the message's place), seq (order of the
    events), action, role and text.  Actions: ``message`` begins a message,
    ``delta`` adds to it, ``edit`` and ``regenerate`` replace it and void
    what later turns held up to then; any other action, null included,
    begins a message.  The last role that isn't null counts; a null text is
    empty.  Events that tie are taken by action, role and text; an event
    repeated exactly counts once.  Null conv_id and turn are values of their
    own, before all others.  Other columns are ignored.

    Returns conv_id, turn, formatted, loss_start and loss_end (code points of
    ``formatted`` to train on; equal where there are none).
    """
    columns = ["conv_id", "turn", "seq", "action", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def distinct() -> Iterator[tuple]:
            last = None
            for row in _rows(batches):
                if row != last:
                    yield row
                last = row

        rendered = ((conv, turn, *render_message(role, text)) for conv, turn, role, text in fold_messages(distinct()))
        yield from _in_batches(rendered, _MESSAGES)

    return (
        events.selectExpr("cast(conv_id as long)", "cast(turn as long)", "cast(seq as long)", "action", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions(*columns)
        .mapInArrow(run, "conv_id long, turn long, formatted string, loss_start long, loss_end long")
    )


_DIGESTS = pa.schema(
    [
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ]
)


def chat_digests(messages: DataFrame) -> DataFrame:
    """What can be read back from formatted chats: per conversation its turns, its loss text and its length.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn;
    ``loss_sha256`` all text under the loss mask, nothing between.
    """

    def read_back(rows: Iterator[tuple]) -> Iterator[tuple]:
        conversation, counted = None, None
        for conv_id, _, formatted, start, end in rows:
            if counted is None or conv_id != conversation:
                if counted:
                    yield conversation, counted[0], counted[1].hexdigest(), counted[2], counted[3].hexdigest(), counted[4]
                conversation, counted = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = parse_message(formatted)
            trained = unescape(formatted[start:end])
            counted[0] += 1
            counted[1].update(f"{role}\n{text}\n".encode())
            counted[2] += len(trained)
            counted[3].update(trained.encode())
            counted[4] += len(formatted)
        if counted:
            yield conversation, counted[0], counted[1].hexdigest(), counted[2], counted[3].hexdigest(), counted[4]

    return (
        messages.select("conv_id", "turn", "formatted", "loss_start", "loss_end")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn")
        .mapInArrow(
            lambda batches: _in_batches(read_back(_rows(batches)), _DIGESTS),
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
