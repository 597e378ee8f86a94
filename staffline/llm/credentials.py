"""Finds secrets in texts: by their form, and by the names they are assigned to.

Fixed patterns catch an assignment to a telling name, access key ids and long
hexadecimal strings. A lexer then reads the lines that assign something, in
source code or configuration, as pairs of a name and a literal. Literals that
are stored under a plain name and later assigned to a telling one are followed
back to where they stand. A literal counts as a secret by how sensitive its
target's name is and how random it looks.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

# Words in a name and how strongly they say that its value is secret.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "credentials": 3, "apikey": 3,
    "token": 2, "auth": 2, "bearer": 2, "signature": 2, "salt": 2, "pin": 1, "key": 1, "private": 2, "access": 1, "api": 1, "client": 1, "session": 1,
}
# A literal is a secret from this sum of its name's words and its bits per character.
SCORE = 5.0
MIN_LENGTH = 6
# Ways to write that a value is to be filled in.
PLACEHOLDER = re.compile(r"[$%{<\[(].*|x+|\*+|\.+|(your|my|change|example|none|null|true|false|todo|dummy|test|redacted)[\w-]*", re.I)

_NAME = r"[\w$][\w$.\-]*"
_LITERAL = r""""(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|`[^`\n]*`"""
# The name before an operator, in reversed text.
_TARGET = re.compile(r"""[ \t]*\]?(?:["']([\w$.\-]*[\w$])["']|([\w$.\-]*[\w$]))""")
_TAG = re.compile(rf"<({_NAME})>([^<>\n]+)</\1>")
_VALUE = re.compile(rf"[ \t]*(?:({_LITERAL})|([^\s,;\"'`(){{}}\[\]<>]+))")
_TYPE_NAME = re.compile(r"[ \t]*[&*]*(?:'\w+[ \t]+)?[A-Za-z_][\w.]*")
_EITHER = re.compile(r"[ \t]*\|")
# Behind a type, what gives the name its value: an equals sign, or a literal at once.
_GIVES = re.compile(rf"[ \t]+(?==(?![=>]))|(?={_LITERAL})")
# Statements whose colon starts a block.
_BLOCK = re.compile(r"[ \t]*(?:if|elif|else|for|while|with|try|except|finally|case|default|class)\b")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def by_form(text: str) -> list[Span]:
    """Matches of the fixed patterns."""
    found = []
    if ":" in text or "=" in text:
        found = [Span(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_LENGTH]
    if "AKIA" in text:
        found += [Span(*m.span(), "access") for m in _ACCESS.finditer(text)]
    return found + [Span(*m.span(), "hex") for m in _HEX.finditer(text)]


def closing_brackets(text: str) -> dict[int, int]:
    """Where each bracket, square or angle, is closed on its line with no equals sign in between."""
    closed, opened = {}, []
    for m in re.finditer(r"[\[\]<>\n=]", text):
        sign = m[0]
        if sign in "[<":
            opened.append(m.start())
        elif sign in "\n=":
            opened.clear()
        elif sign == "]":
            while opened:
                at = opened.pop()
                if text[at] == "[":
                    closed[at] = m.start()
                    break
        elif opened and text[opened[-1]] == "<":
            closed[opened.pop()] = m.start()
    return closed


def _declared_type(text: str, start: int, closed: dict[int, int]) -> tuple[str, int] | None:
    """The type that follows a name and a colon, and where the equals sign or literal behind it stands, if one does."""
    at = start
    while name := _TYPE_NAME.match(text, at):
        at = name.end()
        while at in closed:
            at = closed[at] + 1
        at += text.startswith(("?", "!"), at)
        either = _EITHER.match(text, at)
        if not either:
            gives = _GIVES.match(text, at)
            return (text[start:at], gives.end()) if gives else None
        at = either.end()
    return None


def assignments(text: str) -> Iterator[tuple[str, str, int, int, bool]]:
    """Each assigned name with its value, where the value stands, and whether it is quoted.

    Reads ``name = value``, ``name: value``, ``"name": value``, ``name := value``,
    ``name => value``, ``name: type = value``, ``object["name"] = value`` and
    ``<name>value</name>``. Quoted parts joined by ``+`` are values of the same name.
    """
    back, closed = text[::-1], closing_brackets(text)
    line, declared = 0, (-1, "")  # where the line starts; where the value of a name with a type is assigned, and the name
    for m in re.finditer(r":=|=>|[:=](?![=:])", text):
        if text[m.start() - 1 : m.start()] in ("=", "!", "<", ">"):
            continue
        target = _TARGET.match(back, len(text) - m.start())
        if m.start() == declared[0]:
            name = declared[1]
        elif target:
            name = (target[1] or target[2])[::-1]
        else:
            continue
        if m[0] == ":" and (of_type := _declared_type(text, m.end(), closed)):
            line = max(line, text.rfind("\n", line, m.start()) + 1)
            # In "step: password = ..." the word after the colon is a name itself.
            if not _BLOCK.match(text, line) and sensitivity(of_type[0]) <= sensitivity(name):
                declared = of_type[1], name
                continue
        value = _VALUE.match(text, m.end())
        while value:
            quoted = value[1] is not None
            start, end = value.span(1) if quoted else value.span(2)
            yield name, text[start + quoted : end - quoted], start + quoted, end - quoted, quoted
            more = re.compile(r"[ \t]*\+").match(text, end) if quoted else None
            value = _VALUE.match(text, more.end()) if more else None
    if "</" in text:
        for m in _TAG.finditer(text):
            yield m[1], m[2], *m.span(2), True


def sensitivity(name: str) -> int:
    return sum(SENSITIVE.get(word.lower(), 0) for word in _NAME_WORDS.findall(name))


def bits_per_character(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def by_name(text: str) -> list[Span]:
    """Literals whose target's name and randomness together reach ``SCORE``."""
    if ":" not in text and "=" not in text and "</" not in text:
        return []
    constants: dict[str, tuple[str, int, int]] = {}
    found = []
    for name, value, start, end, quoted in assignments(text):
        followed = not quoted and value in constants
        if followed:
            value, start, end = constants[value]
        if quoted or followed or name not in constants:
            constants[name] = value, start, end
        if len(value) < MIN_LENGTH or any(c.isspace() for c in value) or PLACEHOLDER.fullmatch(value):
            continue
        told = sensitivity(name)
        if told and told + bits_per_character(value) >= SCORE:
            found.append(Span(start, end, "literal"))
    return found


def secrets(text: str) -> list[Span]:
    """All findings in order of place, then kind; a literal that a pattern covers whole is not repeated."""
    found = by_form(text)
    new = {s for s in by_name(text) if not any(b.start <= s.start and s.end <= b.end for b in found)}
    return sorted([*found, *new], key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def _listed(found: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in found)


def scan(text: Column | str) -> Column:
    """A struct for each text: findings per pattern, a digest of those, and all spans as ``kind:start:end``.

    Places count code points, ends exclusive. A null text counts as empty.
    """

    @F.arrow_udf("n_assign BIGINT, n_access BIGINT, n_hex BIGINT, base_sha256 STRING, spans STRING")
    def scanned(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            found = secrets(value.as_py() or "")
            base = [s for s in found if s.kind != "literal"]
            count = Counter(s.kind for s in base)
            digest = hashlib.sha256(_listed(base).encode()).hexdigest()
            rows.append({"n_assign": count["assign"], "n_access": count["access"], "n_hex": count["hex"], "base_sha256": digest, "spans": _listed(found)})
        kinds = [(c, pa.int64()) for c in ("n_assign", "n_access", "n_hex")] + [("base_sha256", pa.string()), ("spans", pa.string())]
        return pa.array(rows, pa.struct(kinds))

    return scanned.asNondeterministic()(text)


def redact(docs: DataFrame, text: str = "text", n_chars: str = "n_chars", mark: str = "[secret]") -> DataFrame:
    """The documents with every finding replaced by ``mark``, and their length in characters brought up to date.

    Nulls stay null. Findings that overlap are replaced together.
    """

    @F.arrow_udf("STRING")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([hide(t.as_py(), mark) for t in texts], pa.string())

    clean = docs.withColumn(text, redacted.asNondeterministic()(text))
    return clean.withColumn(n_chars, F.length(text).cast(docs.schema[n_chars].dataType)) if n_chars in docs.columns else clean


def hide(text: str | None, mark: str) -> str | None:
    out, at = [], 0
    for start, end, _ in secrets(text or ""):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text
