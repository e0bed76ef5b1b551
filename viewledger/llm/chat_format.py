"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewledger.llm.arrays import CHUNK_BYTES

_SLICE_ROWS = 500
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

_PART_DDL = (
    "section long, part int, text string, loss array<struct<start: int, end: int>>"
)
_DIGESTS_DDL = """digests struct<n_turns: long, turns_sha256: binary, loss_chars: long,
                                 loss_sha256: binary, formatted_chars: long>"""


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Roles and texts are escaped so they cannot inject these markers or the ``reserved`` special
    tokens: backslashes are doubled, and a backslash is inserted after the first character of each
    control string. The loss mask covers only the text of ``trained_role`` turns.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        markers = (self.turn_start, self.text_start, self.turn_end)
        if any(
            len(control) < 2 or "\\" in control for control in markers + self.reserved
        ):
            raise ValueError(
                "A control string needs two or more characters, and no backslash"
            )
        if any(
            b.startswith(a[n:])
            for a in markers
            for b in markers
            for n in range(1, len(a))
        ):
            raise ValueError("The end of one marker must not be the start of another")

    def escape(self, text: str) -> str:
        return self._control_start.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and its loss mask spans, as code point offsets."""
        parts, loss_spans, offset = [], [], 0
        for role, text in turns:
            head = self.turn_start + self.escape(role) + self.text_start
            body = self.escape(text)
            if role == self.trained_role:
                loss_spans.append((offset + len(head), offset + len(head) + len(body)))
            parts.append(head + body + self.turn_end)
            offset += len(parts[-1])
        return "".join(parts), loss_spans

    def parse(self, text: str) -> list[tuple[str, str]]:
        """Parse the output of ``render`` back into (role, text) turns."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in text.split(self.turn_end)[:-1]
        )
        return [
            tuple(map(self.unescape, turn.split(self.text_start))) for turn in turns
        ]

    def format(
        self,
        records: DataFrame,
        section_positions: int = 4096,
        part_chars: int = 1_000_000,
    ) -> DataFrame:
        """Render ``conv_id``, ``position`` and ``turns`` as conversation ``text`` and ``loss``.

        Records are ordered by position (nulls last), with ties broken by roles and texts.
        Duplicates are kept, records with null turns are skipped, and null IDs form one
        conversation.

        Positions are bucketed by ``section``, and each section may run in a separate task. To limit
        row size, a new ``part`` starts at the first turn after ``part_chars`` is reached.
        Concatenating a conversation's rows by section and part gives its full text. Most
        conversations fit in the first part of section 0, in which case ``is_whole`` is true. Empty
        input produces an empty result.
        """

        def render_parts(rows: Iterator[dict]) -> Iterator[tuple]:
            for (conv_id, section), group in groupby(
                rows, itemgetter("conv_id", "section")
            ):
                part, turns, n_chars = 0, [], 0
                is_only_section, has_records = section == 0, False
                for record in group:
                    if record["turns"] is None:
                        is_only_section = False
                        continue
                    has_records = True
                    for turn in record["turns"]:
                        if n_chars >= part_chars:
                            yield conv_id, section, part, *self.render(turns), False
                            part, turns, n_chars = part + 1, [], 0
                        turns.append((turn["role"] or "", turn["text"] or ""))
                        n_chars += len(self.turn_start) + sum(map(len, turns[-1]))
                if has_records:
                    yield conv_id, section, part, *self.render(
                        turns
                    ), is_only_section and part == 0

        sections = records.selectExpr(
            "conv_id",
            "position",
            "turns",
            f"position DIV {section_positions} AS section",
        )
        # A sentinel row with null turns in section 0 flags conversations that have other sections.
        sentinels = sections.where("NOT section <=> 0").select("conv_id").distinct()
        sentinels = sentinels.selectExpr("conv_id", "0 AS position", "0 AS section")
        sorted_df = (
            sections.where("turns IS NOT NULL")
            .unionByName(sentinels, allowMissingColumns=True)
            .repartition("conv_id", "section")
            .sortWithinPartitions("conv_id", F.asc_nulls_last("position"), "turns")
        )
        return _map_rows(sorted_df, render_parts, f"{_PART_DDL}, is_whole boolean")

    def audit(self, formatted_df: DataFrame) -> DataFrame:
        """Parse formatted conversations and hash their turns and the text covered by the loss mask.

        Conversations marked ``is_whole`` are hashed before the shuffle. Only the text of split
        conversations is shuffled: hashing depends on order, so their parts are sorted and streamed
        one at a time.
        """

        def digest_whole(rows: Iterator[dict]) -> Iterator[tuple]:
            for row in rows:
                part_key = row["conv_id"], row["section"], row["part"]
                if row["is_whole"]:
                    yield *part_key, None, None, self._digests([row])
                else:
                    yield *part_key, row["text"], row["loss"], None

        def digest_split(rows: Iterator[dict]) -> Iterator[tuple]:
            for conv_id, parts in groupby(rows, itemgetter("conv_id")):
                first = next(parts)
                yield conv_id, first["digests"] or self._digests(chain([first], parts))

        sorted_df = (
            _map_rows(formatted_df, digest_whole, f"{_PART_DDL}, {_DIGESTS_DDL}")
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_last("section"), "part")
        )
        digests = _map_rows(sorted_df, digest_split, _DIGESTS_DDL).select(
            "conv_id", "digests.*"
        )
        return digests.withColumns(
            {n: F.lower(F.hex(n)) for n in ("turns_sha256", "loss_sha256")}
        )

    def _digests(self, parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["text"])
            for role, text in self.parse(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss"]:
                text = self.unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
        return {
            "n_turns": n_turns,
            "turns_sha256": turns_hash.digest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss_hash.digest(),
            "formatted_chars": formatted_chars,
        }

    @cached_property
    def _control_start(self) -> re.Pattern:
        controls = (self.turn_start, self.text_start, self.turn_end, *self.reserved)
        return re.compile(
            "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls)
        )


def _map_rows(df: DataFrame, transform, ddl: str) -> DataFrame:
    """Stream each partition through ``transform``, which yields ``conv_id`` plus ``ddl`` fields."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(ddl)])
    row_type = pa.struct(to_arrow_schema(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            b.slice(n, _SLICE_ROWS)
            for b in batches
            for n in range(0, len(b), _SLICE_ROWS)
        )
        buffer, buffer_size = [], 0
        for result in transform(row for chunk in slices for row in chunk.to_pylist()):
            buffer.append(result)
            buffer_size += sum(
                len(value) if isinstance(value, str) else 8 for value in result
            )
            if buffer_size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(map_batches, schema)
