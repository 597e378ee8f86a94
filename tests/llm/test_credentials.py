"""Secret scans over long lines, and the fixed patterns against a plain reading of them. All credentials are made up for the test."""

import random
import re
import time

import pytest

from staffline.llm.credentials import by_form, secrets


def plain(text):
    """What the patterns say, matched by hand from left to right."""
    found, at = [], 0
    value = re.compile(r"[A-Za-z0-9+/_.=-]+")
    while at < len(text):
        name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[at : at + len(n)].lower() == n), None)
        end = at + len(name or "")
        end += text[end : end + 1] in ("'", '"')
        while text[end : end + 1] == " ":
            end += 1
        if name is None or text[end : end + 1] not in (":", "="):
            at += 1
            continue
        end += 1
        while text[end : end + 1] == " ":
            end += 1
        end += text[end : end + 1] in ("'", '"')
        m = value.match(text, end)
        if not m:
            at += 1
            continue
        if len(m[0]) >= 6:
            found.append((at, m.end(), "assign"))
        at = m.end()
    for kind, letters, start, least in (("access", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "AKIA", 20), ("hex", "0123456789abcdef", "", 24)):
        at = 0
        while at < len(text):
            end = at
            if text.startswith(start, at):
                while end < len(text) and text[end] in letters:
                    end += 1
            if end - at >= least:
                found.append((at, end, kind))
            # A run of hexadecimal digits that is too short has no longer one inside.
            at = end if end - at >= least or (end > at and not start) else at + 1
    return sorted(found)


def test_fixed_patterns_match_a_plain_reading():
    rng = random.Random(2)
    parts = ["password", "Passwd", "SECRET", "token", "api_key", "apikey", "'", '"', " ", "  ", ":", "=", "abc", "abcdef123", "a+/_.=-", "AKIA", "ABCDEFGH12345678", "0123456789ab", "é", "\n", "ſecret", "toKen"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert sorted(tuple(s) for s in by_form(text)) == plain(text), text


@pytest.mark.parametrize(
    "text",
    [
        'x = "my' + "a" * 100_000 + '.example"',
        "x = my_" + "-_" * 50_000 + ".y",
        "note: a" + "<br>" * 10_000,
        "note: a" + "<x:a" * 10_000,
        "note: a" + "[" * 20_000,
        "a: b | " * 10_000,
        "password: " + "a." * 50_000,
    ],
    ids=["placeholder", "dashes", "tags", "open tags", "brackets", "choices", "dots"],
)
def test_long_lines_take_no_time(text):
    before = time.perf_counter()
    secrets(text)
    assert time.perf_counter() - before < 1


@pytest.mark.parametrize(
    "declaration",
    [
        'api_secret: str = "{}"',
        'const apiSecret: string = "{}";',
        'api_secret: dict[str, list[int]] = "{}"',
        'api_secret: Map<string, Array<number>> = "{}"',
        'api_secret: ' + "A" * 300 + ' = "{}"',
        'api_secret: ' + " | ".join(f"T{k}" for k in range(30)) + ' = "{}"',
    ],
)
def test_secrets_behind_types_of_any_length(declaration):
    made_up = "q8Zr1kV0pLw3"
    text = declaration.format(made_up)
    assert [text[s.start : s.end] for s in secrets(text) if s.kind == "literal"] == [made_up]
