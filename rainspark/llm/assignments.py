"""Find literals assigned to sensitive names in source code and configuration files.

The lexer recognizes common assignment syntax: `name = value` and the variants `:`, `:=`, `=>`
and `+=`, quoted keys, type annotations, `#define` and XML elements. A value is a concatenation of
string literals, unquoted words and references to earlier names, including string interpolation.
Constant propagation locates a secret at its definition even if it is assigned to a sensitive name
only later.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# Confidence that a word, or a pair of adjacent words, in an identifier indicates a secret.
SENSITIVE_WORD_SCORES = {
    **dict.fromkeys(("password", "passwd", "passphrase", "pwd", "secret"), 1.0),
    **dict.fromkeys(
        ("apikey", "accesskey", "privatekey", "signingkey", "encryptionkey"), 1.0
    ),
    **dict.fromkeys(
        ("token", "credential", "credentials", "authorization", "bearer"), 0.9
    ),
    **dict.fromkeys(("pass", "auth", "dsn"), 0.7),
    **dict.fromkeys(("key", "salt"), 0.55),
}
# An identifier ending in one of these words holds metadata about a secret, not the secret itself.
METADATA_WORDS = frozenset(
    "count dir env field file header hint id label length name path prompt size type url".split()
)

_IDENTIFIER_PATTERN = r"[A-Za-z_][\w.-]*+"
_ASSIGNMENT_RE = re.compile(
    rf"""\#define[ \t]++(?P<macro>{_IDENTIFIER_PATTERN})[ \t]++
    | <(?P<element>{_IDENTIFIER_PATTERN})>(?P<content>[^<>\n]++)</(?P=element)>
    | (?<![\w.-])-{{0,2}}(?P<name>{_IDENTIFIER_PATTERN})["']?\]?
      (?:[ \t]*+:[ \t]*+[A-Za-z&][\w.\[\]]*+[ \t]++(?==))?
      [ \t]*+(?P<operator>:=|=>|\+=|=(?!=)|:(?![:/]))[ \t]*+(?:\(\s*+)?""",
    re.VERBOSE | re.ASCII,
)
_TERM_RE = re.compile(
    r"""[bfru]{0,2}(?P<quote>"{3}|'{3}|["'`])(?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
    | (?P<bare>(?:\$\{\w++\}|&(?!&|\w++=)|[^\s"'`,;&<>(){}\[\]])++)(?P<call>[(\[])?""",
    re.VERBOSE,
)
_CONCAT_OPERATOR_RE = re.compile(
    r"""[ \t]*+(?:\+|\|\||\.\.?(?=[ \t]*+["'$]))\s*+|[ \t]*+(?=["'])"""
)
_INTERPOLATION_RE = re.compile(
    r"\$?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)|%\((\w++)\)s"
)
_IDENTIFIER_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PLACEHOLDER_RE = re.compile(
    r"<.*>|\[.*\]|\{\{.*\}\}|\$?\{[\w.]+\}|\$[a-z_]\w*|%s|(.)\1*+"
    r"|change_?me|example|placeholder|redacted|undefined|password|your[_ -].*",
    re.IGNORECASE,
)
_CHARACTER_CLASSES = (
    str.islower,
    str.isupper,
    str.isdigit,
    lambda c: c in "!#$%&*+/=?@^~",
)
_MIN_SECRET_LENGTH = 6


class SecretFinding(NamedTuple):
    """A secret literal. `direct` is false if it reaches the sensitive name via another variable."""

    start: int
    end: int
    score: float
    direct: bool


@dataclass
class _Constant:
    """An assigned value: its literal spans, the constants it references, and text statistics.

    The full string is never materialized, so values that grow exponentially stay cheap to track.
    """

    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["_Constant"] = field(default_factory=list)
    characters: set[str] = field(default_factory=set)
    length: int = 0
    reported: bool = False

    def add_literal(self, text: str, start: int, end: int) -> None:
        if start < end and not _PLACEHOLDER_RE.fullmatch(text, start, end):
            self.literals.append((start, end))
            self._grow(set(text[start:end]), end - start)

    def add_constant(self, other: "_Constant") -> None:
        self.sources.append(other)
        self._grow(other.characters, other.length)

    def _grow(self, characters: set[str], length: int) -> None:
        self.characters |= characters
        self.length = min(self.length + length, _MIN_SECRET_LENGTH)

    def secrecy(self) -> float:
        """Score the value from 0 to 1: higher for diverse characters, lower for prose."""
        if self.length < _MIN_SECRET_LENGTH:
            return 0.0
        num_classes = sum(
            any(map(predicate, self.characters)) for predicate in _CHARACTER_CLASSES
        )
        diversity = min(
            0.1 + 0.2 * num_classes + 0.03 * min(len(self.characters), 16), 1.0
        )
        is_prose = " " in self.characters and not any(map(str.isdigit, self.characters))
        return 0.4 * diversity if is_prose else diversity


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely an identifier, in any case style, is to hold a secret."""
    words = [word.lower() for word in _IDENTIFIER_WORD_RE.findall(name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    ngrams = (*words, *map(str.__add__, words, words[1:]))
    return max(SENSITIVE_WORD_SCORES.get(ngram, 0.0) for ngram in ngrams)


def find_assigned_secrets(text: str, min_score: float = 0.5) -> Iterator[SecretFinding]:
    """Yield the literals of values whose secrecy times name sensitivity is at least `min_score`."""
    if not any(marker in text for marker in ("=", ":", "#define", "</")):
        return
    for name, value in _iter_assignments(text):
        sensitivity = score_name_sensitivity(name)
        score = sensitivity and sensitivity * value.secrecy()
        stack = [value] if score and score >= min_score else []
        while stack:
            constant = stack.pop()
            if not constant.reported:
                constant.reported = True
                stack += constant.sources
                yield from (
                    SecretFinding(*span, score, constant is value)
                    for span in constant.literals
                )


def _iter_assignments(text: str) -> Iterator[tuple[str, _Constant]]:
    """Yield (name, value) pairs in source order; later assignments shadow earlier ones."""
    constants: dict[str, _Constant] = {}
    position = 0
    while assignment := _ASSIGNMENT_RE.search(text, position):
        name = assignment["name"] or assignment["macro"] or assignment["element"]
        value = _Constant()
        position = assignment.end()
        if assignment["operator"] == "+=" and name in constants:
            value.add_constant(constants[name])
        if assignment["element"]:
            _parse_string(text, *assignment.span("content"), value, constants)
        else:
            position = _parse_expression(text, position, value, constants)
        constants[name] = value
        yield name, value


def _parse_expression(
    text: str, position: int, value: _Constant, constants: dict[str, _Constant]
) -> int:
    """Add the concatenated terms starting at `position` to `value` and return the end offset."""
    while term := _TERM_RE.match(text, position):
        position = term.end()
        if term["call"]:
            break
        if term["quote"]:
            _parse_string(text, *term.span("string"), value, constants)
        elif (word := term["bare"].rstrip(".:")) in constants:
            value.add_constant(constants[word])
        elif "$" in word or any(map(str.isdigit, word)):
            # Any other unquoted word is assumed to be prose, a keyword or a name defined elsewhere.
            _parse_string(
                text, term.start(), term.start() + len(word), value, constants
            )
        if not (concat_operator := _CONCAT_OPERATOR_RE.match(text, position)):
            break
        position = concat_operator.end()
    return position


def _parse_string(
    text: str, start: int, end: int, value: _Constant, constants: dict[str, _Constant]
) -> None:
    """Add a string to `value`, resolving interpolated references to known constants."""
    for reference in _INTERPOLATION_RE.finditer(text, start, end):
        if constant := constants.get(reference[reference.lastindex]):
            value.add_literal(text, start, reference.start())
            value.add_constant(constant)
            start = reference.end()
    value.add_literal(text, start, end)
