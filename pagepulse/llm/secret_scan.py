"""Find credentials in texts: keyword search first, patterns only where a keyword stands.

One Aho-Corasick automaton finds every keyword of every kind in a single pass
over a text. Each kind's pattern is then tried only at its keywords' places.
Token formats that carry their own checksum must also pass it.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from zlib import crc32

import ahocorasick
from pyspark.sql import Column
from pyspark.sql import functions as F

from pagepulse.llm.tables import text_function

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _crc_matches(match: re.Match) -> bool:
    """The last six characters are the CRC-32 of the token's random part, in base 62."""
    body, check = match[1][:-6], match[1][-6:]
    value = 0
    for c in check:
        value = value * 62 + BASE62.index(c)
    return value == crc32(body.encode())


#: kind: (keywords in lower case, pattern at the keyword, test of the match)
KINDS: dict[str, tuple[tuple[str, ...], re.Pattern, Callable[[re.Match], bool]]] = {
    "assign": (
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.I | re.A),
        lambda m: len(m[1]) >= 8,
    ),
    "access": (("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    "hex": ((), re.compile(r"[0-9a-f]{32,}"), lambda m: True),
    "forge": (
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
        _crc_matches,
    ),
    "package": (("npm_",), re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), _crc_matches),
    "key_block": (
        ("-----begin ",),
        re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )*PRIVATE KEY-----"),
        lambda m: True,
    ),
}
ORDER = {kind: n for n, kind in enumerate(KINDS)}
_LOWER = {c: c + 32 for c in range(65, 91)}


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, (keywords, _, _) in KINDS.items():
        for word in keywords:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret by start, then by the order of ``KINDS``.

    Matches of one kind don't overlap: the leftmost is taken and the search goes
    on after it, also where the match then fails its test. Runs of hexadecimal
    digits have no keyword and are searched by their pattern alone.
    """
    spans = [(m.start(), m.end(), "hex") for m in KINDS["hex"][1].finditer(text)]
    lower = text.lower()
    if len(lower) != len(text):  # a few letters grow in lower case and would shift the places
        lower = text.translate(_LOWER)
    over = dict.fromkeys(KINDS, 0)
    hits = sorted((end + 1 - length, kind) for end, (kind, length) in _automaton().iter(lower))
    for start, kind in hits:
        _, pattern, test = KINDS[kind]
        if start >= over[kind] and (m := pattern.match(text, start)):
            over[kind] = m.end()
            if test(m):
                spans.append((start, m.end(), kind))
    return sorted(spans, key=lambda s: (s[0], ORDER[s[2]]))


def redact(text: str) -> str:
    """The text with each secret replaced by ``[kind]``; overlapping secrets by one mark."""
    out, at = [], 0
    for start, end, kind in find_secrets(text):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def secret_spans(text: Column) -> Column:
    """An array of (start, end, kind) for each text, in code points; null and empty texts have none."""
    rows = lambda t: [{"start": a, "end": b, "kind": kind} for a, b, kind in find_secrets(t)]
    return text_function(rows, "array<struct<start:long,end:long,kind:string>>")(text)


def redacted(text: Column) -> Column:
    """Each text without its secrets; a null text stays null."""
    return F.when(text.isNotNull(), text_function(redact, "string")(text))


def span_digest(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
