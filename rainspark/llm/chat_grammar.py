"""Chat template grammar, with a renderer, a deterministic parser and escaping rules.

    conversation = "<s>" turn*
    turn         = "<<SYS>>" text "<</SYS>>"                       a system turn
                 | "[INST]" text "[/INST]"                         a user turn
                 | "[REPLY]" text "</s>"                           an assistant turn
                 | "[ROLE]" text "[TEXT]" text "[/TEXT]"           any other role, by name

`text` never contains a control string. In it, `&lt;`, `&#91;` and `&amp;` encode `<`, `[` and `&`.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *CUSTOM_ROLE_MARKERS,
)

_CHAR_TO_ENTITY = {"<": "&lt;", "[": "&#91;", "&": "&amp;"}
_ENTITY_TO_CHAR = {entity: character for character, entity in _CHAR_TO_ENTITY.items()}
_OPENER_TO_ROLE = {opener: role for role, (opener, _) in ROLE_MARKERS.items()}
_CONTROL_RE = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_ENTITY_RE = re.compile("|".join(_ENTITY_TO_CHAR))
# Tried in order: escape nothing, the first character of control strings, then of entities too.
_ESCAPE_LEVELS = (
    re.compile("(?!)"),
    re.compile(f"(?={_CONTROL_RE.pattern})."),
    re.compile(f"(?={_CONTROL_RE.pattern}|{_ENTITY_RE.pattern})."),
)


class GrammarError(ValueError):
    """Raised when text does not conform to the chat template grammar."""


class Turn(NamedTuple):
    """A parsed turn; `start` and `end` are the offsets of its escaped text in the input."""

    role: str
    text: str
    start: int
    end: int


def unescape(text: str) -> str:
    """Replace entities with the characters they encode."""
    return _ENTITY_RE.sub(lambda match: _ENTITY_TO_CHAR[match[0]], text)


def parse(formatted: str) -> Iterator[Turn]:
    """Parse the turns of a conversation, or of a part that starts at a turn boundary."""
    position = len(BOS_TOKEN) if formatted.startswith(BOS_TOKEN) else 0

    def read_until(closer: str) -> tuple[str, int, int]:
        nonlocal position
        start, match = position, _CONTROL_RE.search(formatted, position)
        if not match or match[0] != closer:
            raise GrammarError(f"expected {closer} to end the text at {start}")
        position = match.end()
        return unescape(formatted[start : match.start()]), start, match.start()

    while position < len(formatted):
        opener = _CONTROL_RE.match(formatted, position)
        if not opener or opener[0] not in (*_OPENER_TO_ROLE, CUSTOM_ROLE_MARKERS[0]):
            raise GrammarError(f"expected a turn at {position}")
        position = opener.end()
        if role := _OPENER_TO_ROLE.get(opener[0]):
            yield Turn(role, *read_until(ROLE_MARKERS[role][1]))
        else:
            role_name, _, _ = read_until(CUSTOM_ROLE_MARKERS[1])
            yield Turn(role_name, *read_until(CUSTOM_ROLE_MARKERS[2]))


def render_turn(role: str, text: str) -> tuple[str, bool]:
    """Render a turn so that it round-trips; return the result and whether it needed escaping.

    The turn is first rendered verbatim. Stricter escape levels are tried only if the round trip
    fails, so ordinary text is never modified.
    """
    for level, pattern in enumerate(_ESCAPE_LEVELS):
        role_name, body = (
            pattern.sub(lambda match: _CHAR_TO_ENTITY[match[0]], x)
            for x in (role, text)
        )
        if role in ROLE_MARKERS:
            rendered = body.join(ROLE_MARKERS[role])
        else:
            rendered = f"{CUSTOM_ROLE_MARKERS[0]}{role_name}{CUSTOM_ROLE_MARKERS[1]}{body}{CUSTOM_ROLE_MARKERS[2]}"
        try:
            if [turn[:2] for turn in parse(rendered)] == [(role, text)]:
                return rendered, level > 0
        except GrammarError:
            continue
    raise GrammarError(f"a turn of the role {role!r} does not survive the round trip")
