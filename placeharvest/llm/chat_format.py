"""Render conversations as training text, with round-trip validation.

Every rendered conversation is parsed and compared with its source. Turns that fail the round trip,
such as those containing the template's special tokens, are escaped until the two match. All other
text is left unchanged.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.llm.batches import sanitize_text
from placeharvest.operators.membership import BloomFilter

TURNS_PER_BLOCK = 4096
PART_CHARS = 1 << 18

_PARTS_SCHEMA = (
    "conv_id bigint, block bigint, part int, n_turns int, n_escaped int, formatted string,"
    " loss_spans array<struct<start: int, end: int>>"
)
_DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint"
)
_PARTS_PER_BATCH = 256


class Turn(NamedTuple):
    role: str
    text: str


class RenderedChat(NamedTuple):
    n_escaped: int
    formatted: str
    loss_spans: list[tuple[int, int]]


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(start role "\\n" text end "\\n")*``; ChatML by default.

    Roles and texts must not contain an unescaped special token: ``start``, ``end`` or one of
    ``reserved``. A token is escaped by inserting a backslash after its first character, even if
    there are already backslashes there. In a role, a newline is written as ``\\n`` and a backslash
    as ``\\\\``.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Sequence[Turn]) -> RenderedChat:
        """Render the turns, escaping those that need it until the output round-trips."""
        to_escape = set()
        while self.parse((rendered := self._write(turns, to_escape)).formatted) != list(
            turns
        ):
            per_turn = (
                (turn, self._write([turn], to_escape).formatted) for turn in turns
            )
            conflicts = {
                turn for turn, formatted in per_turn if self.parse(formatted) != [turn]
            }
            if conflicts <= to_escape:
                raise ValueError(f"the markers of {self} can't be escaped")
            to_escape |= conflicts
        return rendered

    def parse(self, formatted: str) -> list[Turn] | None:
        """Parse text into unescaped turns, or return None if it does not match the grammar."""
        turns, position = [], 0
        while position < len(formatted):
            if not formatted.startswith(self.start, position):
                return None
            position += len(self.start)
            end_match = self._control.search(formatted, position)
            if end_match is None or not formatted.startswith(
                f"{self.end}\n", end_match.start()
            ):
                return None
            role, newline, text = formatted[position : end_match.start()].partition(
                "\n"
            )
            if not newline:
                return None
            turns.append(
                Turn(_unescape_newlines(self.unescape(role)), self.unescape(text))
            )
            position = end_match.start() + len(self.end) + 1
        return turns

    def escape(self, text: str) -> str:
        return self._escapable.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escapable.sub(lambda match: match[0][0] + match[0][2:], text)

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(
            "|".join(map(re.escape, (self.start, self.end, *self.reserved)))
        )

    @cached_property
    def _escapable(self) -> re.Pattern:
        """Regex matching a special token's first character and any backslashes right after it."""
        markers = (self.start, self.end, *self.reserved)
        patterns = (
            rf"{re.escape(marker[0])}\\*+(?={re.escape(marker[1:])})"
            for marker in markers
        )
        return re.compile("|".join(patterns))

    def _write(self, turns: Sequence[Turn], to_escape: set[Turn]) -> RenderedChat:
        segments, spans, offset = [], [], 0
        for turn in turns:
            role, text = turn
            if turn in to_escape:
                role = self.escape(_escape_newlines(role))
                text = self.escape(text)
            header = f"{self.start}{role}\n"
            if turn.role in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(text)))
            segments.append(f"{header}{text}{self.end}\n")
            offset += len(segments[-1])
        return RenderedChat(
            sum(turn in to_escape for turn in turns), "".join(segments), spans
        )


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render a table of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Each conversation produces one row, with its text in ``formatted`` and the code point ranges of
    the trained roles' texts in ``loss_spans``. A very large conversation produces several rows, to
    be concatenated in ``block`` and ``part`` order: it is partitioned into blocks of
    ``TURNS_PER_BLOCK`` turn numbers, and a part ends with the turn that takes it over
    ``PART_CHARS`` characters.

    A null role or text is treated as empty. Ties on ``turn`` are broken by role and text, and null
    turn numbers sort last, in a null block. Duplicate rows are kept as separate turns. Rows with a
    null ``conv_id`` form one conversation.
    """

    def render_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for key, block in groupby(rows, itemgetter("conv_id", "block")):
            for index, part in enumerate(
                _split_into_parts(Turn(row["role"], row["text"]) for row in block)
            ):
                yield *key, index, len(part), *template.render(part)

    role = F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role")
    sorted_turns = (
        turns.select(
            F.col("conv_id").cast("bigint"), _block(), "turn", role, sanitize_text()
        )
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "role", "text")
    )
    return cluster.map_rows(
        sorted_turns, render_partition, _PARTS_SCHEMA, _PARTS_PER_BATCH
    )


def audit_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format the conversations, then parse the output and compute checksums for each one.

    ``turns_sha256`` covers the role and text of each parsed turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. Hashing is
    sequential, so all parts of a multi-block conversation stream through one task.
    """

    def digest_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            yield conv_id, *_parse_and_digest(parts, template)

    multi_block_filter = BloomFilter(
        turns.filter(~_block().eqNullSafe(0)).select("conv_id")
    )
    single_block = format_chats(multi_block_filter.others(turns), template)
    multi_block = format_chats(
        multi_block_filter.candidates(turns), template
    ).repartition("conv_id")
    sort_keys = ("conv_id", F.asc_nulls_last("block"), "part")
    return cluster.map_rows(
        single_block.union(multi_block).sortWithinPartitions(*sort_keys),
        digest_partition,
        _DIGESTS_SCHEMA,
    )


def _block() -> Column:
    return F.floor(F.col("turn") / TURNS_PER_BLOCK).alias("block")


def _split_into_parts(turns: Iterable[Turn]) -> Iterator[list[Turn]]:
    part, n_chars = [], 0
    for turn in turns:
        if n_chars > PART_CHARS:
            yield part
            part, n_chars = [], 0
        part.append(turn)
        n_chars += len(turn.role) + len(turn.text) + 1
    yield part


def _parse_and_digest(parts: Iterable[dict], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = template.unescape(part["formatted"][span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _escape_newlines(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def _unescape_newlines(role: str) -> str:
    return "\\".join(segment.replace("\\n", "\n") for segment in role.split("\\\\"))
