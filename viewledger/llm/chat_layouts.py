"""Normalize chat records in different layouts to canonical turns using schema fingerprints.

A record's *fingerprint* is a hash of its nested field paths, such as ``messages[].content``, so it
is independent of values, key order and list length. Each fingerprint maps to one declarative
layout, which specifies the paths of the roles and texts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from viewledger.llm.documents import pack_rows, unpack_rows, with_computed_columns


class TurnSpec(NamedTuple):
    """Specifies how to extract a turn from the record, or from every object at the path ``each``.

    The role is ``role`` if set, otherwise the value at ``role_at``. The text is the values at the
    ``text`` paths, separated by blank lines. An ``optional`` turn is skipped if it has no text.
    """

    text: tuple[str, ...]
    role: str = ""
    role_at: str = ""
    each: str = ""
    optional: bool = False


class Layout(NamedTuple):
    """Parsing rules for records with all ``required`` paths; ``roles`` maps role aliases."""

    name: str
    required: tuple[str, ...]
    turns: tuple[TurnSpec, ...]
    roles: tuple[tuple[str, str], ...] = ()

    def read(self, record: Any) -> list[tuple[str, str]]:
        turns = []
        for spec in self.turns:
            for node in _values(record, spec.each) if spec.each else [record]:
                role = spec.role or "".join(_extract_texts(node, spec.role_at))
                text = "\n\n".join(
                    part for path in spec.text for part in _extract_texts(node, path)
                )
                if text or not spec.optional:
                    turns.append((dict(self.roles).get(role, role), text))
        return turns


_SYSTEM = TurnSpec(("system", "system_prompt"), role="system", optional=True)
_CONTENT = ("content", "content[]", "content[].text")
_ROLE_ALIASES = (
    ("human", "user"),
    ("gpt", "assistant"),
    ("bot", "assistant"),
    ("model", "assistant"),
)


def _single_turn_layout(
    name: str, prompt_paths: tuple[str, ...], reply_path: str
) -> Layout:
    turns = (
        _SYSTEM,
        TurnSpec(prompt_paths, role="user"),
        TurnSpec((reply_path,), role="assistant"),
    )
    return Layout(name, (prompt_paths[0], reply_path), turns)


def _multi_turn_layout(
    name: str, turns_path: str, role_path: str, text_paths: tuple[str, ...], roles=()
) -> Layout:
    required = (
        turns_path,
        f"{turns_path}.{role_path}",
        f"{turns_path}.{text_paths[0]}",
    )
    return Layout(
        name,
        required,
        (_SYSTEM, TurnSpec(text_paths, role_at=role_path, each=turns_path)),
        roles,
    )


def _message_layout(
    name: str, role_path: str, text_paths: tuple[str, ...], roles=()
) -> Layout:
    return Layout(
        name,
        (role_path, text_paths[0]),
        (TurnSpec(text_paths, role_at=role_path),),
        roles,
    )


# Common layouts of published instruction and chat datasets.
LAYOUTS = (
    _single_turn_layout("prompt_completion", ("prompt",), "completion"),
    _single_turn_layout("prompt_response", ("prompt",), "response"),
    _single_turn_layout("question_answer", ("question", "context"), "answer"),
    _single_turn_layout("instruction_output", ("instruction", "input"), "output"),
    _single_turn_layout("instruction_response", ("instruction", "context"), "response"),
    _multi_turn_layout("messages", "messages[]", "role", _CONTENT),
    _multi_turn_layout(
        "speakers", "conversations[]", "from", ("value",), _ROLE_ALIASES
    ),
    _multi_turn_layout("parts", "contents[]", "role", ("parts[].text",), _ROLE_ALIASES),
    _message_layout("turn", "role", ("text",)),
    _message_layout("message", "role", _CONTENT),
    _message_layout("speaker", "from", ("value",), _ROLE_ALIASES),
    _message_layout(
        "authored_message", "message.author.role", ("message.content.parts[]",)
    ),
)


def field_paths(record: Any) -> frozenset[str]:
    """Return all nested field paths in a JSON value, using ``[]`` for list elements."""
    paths, stack = set(), [("", record)]
    while stack:
        path, value = stack.pop()
        paths.add(path.removeprefix("."))
        if isinstance(value, dict):
            # Quote keys that contain path syntax so they are not mistaken for nested paths.
            keys = (
                json.dumps(key) if "." in key or "[" in key else key for key in value
            )
            stack += [
                (f"{path}.{key}", child) for key, child in zip(keys, value.values())
            ]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
    return frozenset(paths - {""})


def fingerprint(paths: frozenset[str]) -> str:
    return hashlib.blake2b(
        json.dumps(sorted(paths)).encode(), digest_size=8
    ).hexdigest()


@dataclass(frozen=True)
class LayoutRegistry:
    """Resolves each fingerprint to its ``pinned`` layout, falling back to the best match.

    Among layouts whose required paths are all present, the best match is the one that requires the
    most paths. Ties go to the earlier layout.
    """

    layouts: tuple[Layout, ...] = LAYOUTS
    pinned: Mapping[str, Layout] = field(default_factory=dict)

    def canonical_turns(self, records: DataFrame) -> DataFrame:
        """Parse the JSON ``record`` and add ``fingerprint``, ``layout`` and ``turns`` (role, text).

        Null roles and texts become ''. Records with no matching layout get a null layout and null
        turns, so their fingerprints can be counted and assigned a layout. Null or invalid JSON
        records also get a null fingerprint. Every row, including duplicates, is parsed
        independently and in full.
        """
        ddl = "fingerprint string, layout string, turns array<struct<role: string, text: string>>"
        parsed_df = with_computed_columns(
            pack_rows(records), self._read, ddl, "row.record"
        )
        return unpack_rows(parsed_df, "fingerprint", "layout", "turns")

    def _read(self, column: pa.Array) -> list[tuple]:
        results, cache = [], dict(self.pinned)
        for text in column.fill_null("").to_pylist():
            try:
                record = json.loads(text)
            except (ValueError, RecursionError):
                results.append((None, None, None))
                continue
            paths = field_paths(record)
            if (schema_id := fingerprint(paths)) not in cache:
                matches = (
                    layout
                    for layout in self.layouts
                    if paths.issuperset(layout.required)
                )
                cache[schema_id] = max(
                    matches, key=lambda layout: len(layout.required), default=None
                )
            layout = cache[schema_id]
            results.append(
                (schema_id, layout and layout.name, layout and layout.read(record))
            )
        return results


def _values(node: Any, path: str) -> list:
    values = [node]
    for segment in path.split("."):
        key = segment.removesuffix("[]")
        values = [
            parent[key]
            for parent in values
            if isinstance(parent, dict) and key in parent
        ]
        if segment != key:
            values = [
                child
                for parent in values
                if isinstance(parent, list)
                for child in parent
            ]
    return values


def _extract_texts(node: Any, path: str) -> Iterator[str]:
    """Yield non-null, non-empty scalars at a path as text, replacing lone surrogates with '?'."""
    for value in _values(node, path):
        if isinstance(value, (bool, int, float)):
            yield json.dumps(value)
        elif value and isinstance(value, str):
            yield value.encode(errors="replace").decode()
