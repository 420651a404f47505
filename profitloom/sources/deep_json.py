"""Fallback parser for JSON that exceeds Spark's limits on nesting depth or number length."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import Any

# No field in the record schemas is nested this deeply.
_MAX_SCHEMA_DEPTH = 16

_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
_CLOSING_BRACKETS = {list: "]", dict: "}"}


class NumberLiteral(str):
    """The source text of an unquoted JSON number."""


def second_look(body: str, list_key: str) -> Iterator[tuple]:
    yield revalidate_page(body, list_key)


def revalidate_page(body: str, list_key: str) -> tuple[str, list | None, list | None]:
    """Return a page's status, its records truncated to the schema depth, and its raw records."""
    raw_json_by_id: dict[int, str] = {}
    try:
        document = _parse_iteratively(body, raw_json_by_id)
    except ValueError:
        return "malformed", None, None
    if not isinstance(document, dict) or not isinstance(
        items := document.get(list_key), list
    ):
        return "no_list", None, None
    raw_records = [
        raw_json_by_id[id(item)] if isinstance(item, dict) else None for item in items
    ]
    return (
        "ok",
        [
            text and json.dumps(_truncate_depth(item))
            for item, text in zip(items, raw_records)
        ],
        raw_records,
    )


def leaves(record: str, number_mark: str) -> Iterator[tuple[str, str]]:
    """Yield the path and text of each non-empty scalar.

    Numbers keep their source text and are prefixed with `number_mark`.
    """
    try:
        fields = _decoder().decode(record)
    except RecursionError:
        fields = _parse_iteratively(record, {})
    # A Unicode escape can encode an unpaired surrogate, which Arrow rejects.
    sanitize = _replace_surrogates if "\\ud" in record or "\\uD" in record else str
    stack = list(fields.items())
    while stack:
        path, value = stack.pop()
        if isinstance(value, NumberLiteral):
            yield sanitize(path), number_mark + value
        elif isinstance(value, dict):
            stack.extend((f"{path}.{key}", child) for key, child in value.items())
        elif isinstance(value, list):
            stack.extend(
                (f"{path}[{index}]", child) for index, child in enumerate(value)
            )
        elif isinstance(value, bool):
            yield sanitize(path), "true" if value else "false"
        elif value:
            yield sanitize(path), sanitize(value)


def _decoder() -> json.JSONDecoder:
    def reject_constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    return json.JSONDecoder(
        parse_float=NumberLiteral,
        parse_int=NumberLiteral,
        parse_constant=reject_constant,
    )


def _parse_iteratively(text: str, raw_json_by_id: dict[int, str]) -> Any:
    """Parse JSON with an explicit stack instead of recursion.

    Fills `raw_json_by_id` with the source text of each container two levels below the root.
    """
    decode_scalar, root, pos = _decoder().raw_decode, [], 0
    stack: list[tuple[list | dict, int]] = [(root, 0)]

    def consume(token: str) -> bool:
        nonlocal pos
        pos = _WHITESPACE_PATTERN.match(text, pos).end()
        pos += (matched := text.startswith(token, pos))
        return matched

    while len(stack) > 1 or not root:
        parent, start = stack[-1]
        if parent is not root and consume(_CLOSING_BRACKETS[type(parent)]):
            if len(stack) == 4:
                raw_json_by_id[id(parent)] = text[start:pos]
            stack.pop()
            continue
        if parent and not consume(","):
            raise ValueError(f"expected a comma at {pos}")
        if isinstance(parent, dict):
            key, pos = decode_scalar(text, pos - 1) if consume('"') else (None, pos)
            if key is None or not consume(":"):
                raise ValueError(f"expected a name at {pos}")
        if consume("{") or consume("["):
            stack.append((value := {} if text[pos - 1] == "{" else [], pos - 1))
        else:
            value, pos = decode_scalar(text, pos)
        if isinstance(parent, dict):
            parent[key] = value
        else:
            parent.append(value)
    if _WHITESPACE_PATTERN.match(text, pos).end() < len(text):
        raise ValueError(f"unexpected text at {pos}")
    return root[0]


def _truncate_depth(value: Any, depth: int = _MAX_SCHEMA_DEPTH) -> Any:
    if isinstance(value, dict):
        return {
            key: _truncate_depth(child, depth - 1)
            for key, child in value.items()
            if depth
        }
    if isinstance(value, list):
        return [_truncate_depth(child, depth - 1) for child in value if depth]
    return value


def _replace_surrogates(text: str) -> str:
    return text.encode(errors="replace").decode()
