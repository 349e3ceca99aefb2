"""Reconstruct conversations from event logs and render them as training text with a loss mask.

Each log row is ``(conv_id, turn, seq, kind, role, text)``. Within a turn, events are applied in
``seq`` order to the latest message of that turn:

- ``message`` starts a message with a role and its initial text,
- ``delta`` appends streamed text,
- ``edit`` replaces the text,
- ``regenerate`` discards the text and restarts the response with the event's text,
- ``delete`` removes the message.

Events never affect other turns, so a long conversation is split into parts of consecutive turns
that separate tasks can replay. A task holds one part in memory at a time, never the whole log.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.tasks import MAX_SLICE_BYTES, slice_batches
from starcast.operators.batches import Batches, Columns, map_batches

TURNS_PER_PART = 128
TRAINED_ROLE = "assistant"

# Part number assigned to null turns so that they sort last.
_LAST_PART = (1 << 63) - 1


class ChatEvent(NamedTuple):
    """One row of a conversation's event log."""

    turn: int | None
    seq: int | None
    kind: str | None
    role: str | None
    text: str


class ChatMessage(NamedTuple):
    """The final state of a message after all its events are applied."""

    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each message as ``opening + role + separator + text + closing``.

    To prevent turn injection, roles and texts are escaped: backslashes are doubled, and a backslash
    is inserted after the first character of any marker. Markers must therefore have at least two
    characters, no backslash, and a first character that appears at no later position in any marker.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        first_chars = {m[:1] for m in self.markers}
        suffixes = [m[1:] for m in self.markers]
        if (
            not all(suffixes)
            or "\\" in "".join(self.markers)
            or first_chars & set("".join(suffixes))
        ):
            raise ValueError(
                "a marker needs a first character of its own, a rest and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The opening, separator and closing delimiters."""
        return self.opening, self.separator, self.closing

    def escape(self, text: str) -> str:
        """Reversibly escape the text so that it contains no markers."""
        text = text.replace("\\", "\\\\")
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]}\\{marker[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        """Undo ``escape``."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, messages: Iterable[ChatMessage]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the training text and the code point spans of the assistant's messages."""
        segments, spans, offset = [], [], 0
        for role, text in messages:
            header = self.opening + self.escape(role) + self.separator
            body = self.escape(text)
            if role == TRAINED_ROLE:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            segments.append(header + body + self.closing)
            offset += len(segments[-1])
        return "".join(segments), spans

    def parse(self, rendered: str) -> Iterator[ChatMessage]:
        """Parse rendered training text back into messages."""
        for turn in rendered.split(self.closing)[:-1]:
            role, text = turn.removeprefix(self.opening).split(self.separator)
            yield ChatMessage(self.unescape(role), self.unescape(text))


def apply_turn_events(events: Iterable[ChatEvent]) -> Iterator[ChatMessage]:
    """Apply one turn's events in order and yield the resulting messages."""
    role, chunks, previous_event = "", None, None
    for event in events:
        if event == previous_event and event.seq is not None:
            continue
        previous_event = event
        if event.kind == "message":
            if chunks is not None:
                yield ChatMessage(role, "".join(chunks))
            role, chunks = event.role or "", [event.text]
        elif event.kind == "delta" and chunks is not None:
            chunks.append(event.text)
        elif event.kind in ("delta", "edit", "regenerate"):
            role, chunks = event.role or role, [event.text]
        elif event.kind == "delete":
            chunks = None
    if chunks is not None:
        yield ChatMessage(role, "".join(chunks))


def turns_to_events(turns_df: DataFrame) -> DataFrame:
    """Convert each ``(conv_id, turn, role, text)`` row to a single ``message`` event."""
    null_seq = F.lit(None).cast("long").alias("seq")
    kind = F.lit("message").alias("kind")
    return turns_df.select("conv_id", "turn", null_seq, kind, "role", "text")


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in slice_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _chunk_rows_by_size(
    rows: Iterable[tuple], text_place: int
) -> Iterator[list[tuple]]:
    """Buffer rows into chunks, flushing when the estimated size reaches ``MAX_SLICE_BYTES``."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += len(row[text_place]) + 64
        if size >= MAX_SLICE_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def format_conversations(
    events_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Replay an event log and render the final messages, using a single shuffle.

    Returns ``conv_id``, ``part``, ``chunk``, ``text`` and ``loss_spans``, whose ``start`` and
    ``stop`` are code point offsets into ``text``. Concatenating a conversation's texts in ``part``
    and ``chunk`` order gives the full conversation; most have only one row.

    A null role or text is treated as empty. Null turns and sequence numbers sort last, and ties are
    broken by kind, role and text. Identical events are deduplicated unless ``seq`` is null. An
    update to a turn with no message starts one. Events with an unknown kind or a null ``conv_id``
    are ignored, as are extra columns. Conversations with no remaining messages produce no rows.
    """
    turn = F.col("turn").cast("long")
    part = F.coalesce(
        F.call_function("div", turn, F.lit(turns_per_part)), F.lit(_LAST_PART)
    )
    log_df = events_df.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        part.alias("part"),
        turn,
        F.col("seq").cast("long"),
        "kind",
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
    )
    sorted_df = log_df.repartition("conv_id", "part").sortWithinPartitions(
        *(F.asc_nulls_last(name) for name in log_df.columns)
    )

    def render_chunks(batches: Batches) -> Iterator[tuple]:
        for key, rows in groupby(_iter_rows(batches), itemgetter(0, 1)):
            turns = groupby((ChatEvent(*row[2:]) for row in rows), itemgetter(0))
            messages = chain.from_iterable(
                apply_turn_events(events) for _, events in turns
            )
            for chunk_index, chunk in enumerate(
                _chunk_rows_by_size(messages, text_place=1)
            ):
                yield *key, chunk_index, *template.render(chunk)

    def process_partition(batches: Batches) -> Iterator[Columns]:
        return (
            list(zip(*rows))
            for rows in _chunk_rows_by_size(render_chunks(batches), text_place=3)
        )

    spans_ddl = "loss_spans array<struct<start: long, stop: long>>"
    return map_batches(
        sorted_df,
        process_partition,
        f"conv_id long, part long, chunk long, text string, {spans_ddl}",
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_conversations`` and compute checksums of the training content.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over each role and text, each followed by a
    newline), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans) and
    ``formatted_chars``. SHA-256 is sequential, so one task streams all parts of a conversation.
    """

    def compute_checksums(batches: Batches) -> Iterator[tuple]:
        for conv_id, rows in groupby(_iter_rows(batches), itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = n_chars = 0
            for _, text, spans in rows:
                for message in template.parse(text):
                    turns_hash.update(f"{message.role}\n{message.text}\n".encode())
                    n_turns += 1
                loss_text = "".join(
                    template.unescape(text[s["start"] : s["stop"]]) for s in spans
                )
                loss_hash.update(loss_text.encode())
                loss_chars = loss_chars + len(loss_text)
                n_chars = n_chars + len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars

    def process_partition(batches: Batches) -> Iterator[Columns]:
        return (
            list(zip(*rows))
            for rows in _chunk_rows_by_size(compute_checksums(batches), text_place=2)
        )

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "chunk"
    )
    return map_batches(
        sorted_df.select("conv_id", "text", "loss_spans"),
        process_partition,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long",
    )
