"""Finds credentials in texts.

One Aho-Corasick pass over the A-Z lower-cased text finds keyword hits; regular
expressions run only there, anchored at the hit. A hexadecimal run has no
keyword, so its first four digits serve as one. Access tokens that carry a
checksum of themselves are reported only when it is right.

Kinds: ``assign`` (a named password, token or key set to a value), ``access``
(cloud access key ids), ``hex`` (long hexadecimal runs), ``checked`` (tokens
whose last six characters are the base-62 CRC-32 of their random part).
"""

from __future__ import annotations

import re
import string
import zlib
from itertools import product

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.llm.text import add_columns

KINDS = ("assign", "access", "hex", "checked")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

# the names in either case of A-Z only: ASCII matching keeps other letters from folding to them
PATTERNS = {
    "assign": re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "checked": re.compile(r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
}


def checksum(random_part: str) -> str:
    """Six base-62 digits of the CRC-32 of a token's random part."""
    value, digits = zlib.crc32(random_part.encode()), ""
    for _ in range(6):
        value, k = divmod(value, 62)
        digits = BASE62[k] + digits
    return digits


ACCEPT = {
    "assign": lambda m: len(m[2]) >= 12,
    "access": lambda m: len(m[0]) >= 18,
    "hex": lambda m: len(m[0]) >= 16,
    "checked": lambda m: checksum(m[0][4:34]) == m[0][34:],
}


def keyword_automaton() -> ahocorasick.Automaton:
    words = {"akia": "access"} | dict.fromkeys(NAMES, "assign") | dict.fromkeys(CHECKED_PREFIXES, "checked")
    words |= {"".join(x): "hex" for x in product("0123456789abcdef", repeat=4)}
    found = ahocorasick.Automaton()
    for word, kind in words.items():
        found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


def find_secrets(text: str | None, keywords: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start, then kind; none overlap within a kind.

    A match that is too short or has a wrong checksum is no secret, but the
    search goes on behind it.
    """
    text = text or ""
    lowered = text.encode().lower().decode()  # A-Z only, so positions stay
    hits = sorted((end + 1 - size, kind) for end, (size, kind) in keywords.iter(lowered))
    spans, done = [], dict.fromkeys(KINDS, 0)
    for start, kind in hits:
        if start >= done[kind] and (m := PATTERNS[kind].match(text, start)):
            done[kind] = m.end()
            if ACCEPT[kind](m):
                spans.append((kind, start, m.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str | None:
    """The text with every span, overlapping ones together, replaced by ``mark``."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]]) if spans else text


SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType())])


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets`` (array of spans) and ``redacted_text``. NULL texts hold none and stay NULL."""
    fields = T.StructType([T.StructField("secrets", T.ArrayType(SPAN)), T.StructField("redacted_text", T.StringType())])

    def start():
        keywords = keyword_automaton()

        def scan(texts):
            found = [find_secrets(t, keywords) for t in texts]
            return [[[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found],
                    [redact(t, spans) for t, spans in zip(texts, found)]]
        return scan

    return add_columns(docs, text, fields, start)
