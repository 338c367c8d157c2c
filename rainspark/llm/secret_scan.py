"""Detect and redact credentials using regex patterns and assignments to sensitive names."""

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from rainspark.llm.assignments import find_assigned_secrets
from rainspark.llm.batches import make_text_udf
from rainspark.llm.steps import text_or_empty

# Maps each kind to its regex and the minimum length of the captured secret.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
            r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
            re.IGNORECASE | re.ASCII,
        ),
        12,
    ),
    "access": (re.compile(r"(?P<secret>AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"(?P<secret>[0-9a-f]{16,})"), 16),
}
SECRET_KINDS = (*SECRET_PATTERNS, "literal", "constant")
REDACTION_MASK = "[REDACTED]"

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "secret_start": pa.int64(),
        "score": pa.float64(),
    }
)


class SecretSpan(NamedTuple):
    """A detected secret, with code point offsets and an exclusive `end`.

    The secret value begins at `secret_start`; anything before it is only the name prefix.
    """

    kind: str
    start: int
    end: int
    secret_start: int
    score: float


def _find_pattern_spans(text: str) -> Iterator[SecretSpan]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match["secret"]) >= min_length:
                yield SecretSpan(kind, *match.span(), match.start("secret"), 1.0)


def find_secret_spans(text: str, min_score: float = 0.5) -> list[SecretSpan]:
    """Return regex matches and any assigned secrets no match covers, sorted by start and kind."""
    spans = sorted(_find_pattern_spans(text), key=lambda span: span.secret_start)
    starts = [span.secret_start for span in spans]
    max_ends = list(accumulate((span.end for span in spans), max, initial=0))
    for start, end, score, is_direct in find_assigned_secrets(text, min_score):
        if max_ends[bisect_right(starts, start)] < end:
            spans.append(
                SecretSpan(
                    "literal" if is_direct else "constant", start, end, start, score
                )
            )
    return sorted(spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind)))


def mask_spans(text: str, spans: list[SecretSpan]) -> str:
    """Replace each contiguous run of secret characters with a single `REDACTION_MASK`."""
    parts, position = [], 0
    for start, end in sorted((span.secret_start, span.end) for span in spans):
        if start > position or not parts:
            parts += [text[position:start], REDACTION_MASK]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def scan_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add or replace `secrets`, an array of the spans found in each text (see `SecretSpan`).

    Each regex in `SECRET_PATTERNS` is matched independently, left to right and without overlap.
    A `literal` is assigned directly to a sensitive name, and a `constant` is assigned indirectly
    through other names; both must score at least `min_score`. Rows are scanned independently,
    and an empty text has no spans.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secret_spans(text, min_score) for text in texts.to_pylist()],
            return_type,
        )

    return_type = pa.list_(_SPAN_TYPE)
    return docs.withColumn("secrets", make_text_udf(scan, return_type)(text_or_empty()))


def redact_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Mask the secret values that `scan_secrets` detects in `text`.

    Name prefixes and texts without secrets are left unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        scanned = (
            (text, find_secret_spans(text, min_score)) for text in texts.to_pylist()
        )
        masked_texts = [
            mask_spans(text, spans) if spans else None for text, spans in scanned
        ]
        return pa.array(masked_texts, pa.string())

    redacted = make_text_udf(redact, pa.string())(text_or_empty())
    return docs.withColumn("text", coalesce(redacted, "text"))
