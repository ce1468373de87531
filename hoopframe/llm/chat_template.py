"""Chat template that renders each turn as ``### role: text</turn>`` followed by a newline.

Delimiters inside a role or text are escaped by inserting a backslash, and backslashes are doubled. Content
therefore cannot be mistaken for a turn boundary, and removing the escaping backslashes restores it.
"""

from __future__ import annotations

import re

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
_ESCAPE_PATTERN = re.compile(r"\\|#(?=#)|<(?=/turn>)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(
    rf"{TURN_START}((?:\\.|[^\\:])*+){ROLE_END}(.*){TURN_END}", re.DOTALL
)


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as ``(header, body, footer)``."""
    return (
        TURN_START + escape(role).replace(":", "\\:") + ROLE_END,
        escape(text),
        TURN_END,
    )


def parse_turn(formatted: str) -> tuple[str, str]:
    """Parse a rendered turn into ``(role, text)``."""
    match = _TURN_PATTERN.fullmatch(formatted)
    if not match:
        raise ValueError(f"Not a formatted turn: {formatted[:80]!r}")
    return unescape(match[1]), unescape(match[2])
