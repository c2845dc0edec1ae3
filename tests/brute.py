"""Plain-Python versions of the counting rules, used as independent checks.

They scan characters one by one with ``unicodedata`` and share no code or
regular expressions with the library.
"""

from __future__ import annotations

import unicodedata
from collections import Counter


def is_word_char(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return cat.startswith("L") or cat == "Nd" or ch == "_"


def is_ascii_alnum(ch: str) -> bool:
    return ("a" <= ch <= "z") or ("A" <= ch <= "Z") or ("0" <= ch <= "9")


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def tokens(line: str) -> list[str]:
    return strip_cr(line).split(" ")


def token_word(token: str) -> str | None:
    i, n = 0, len(token)
    while i < n:
        if is_ascii_alnum(token[i]):
            j = i
            while j < n and is_ascii_alnum(token[j]):
                j += 1
            before_ok = i == 0 or not is_word_char(token[i - 1])
            after_ok = j == n or not is_word_char(token[j])
            if before_ok and after_ok:
                return token[i:j]
            i = j
        else:
            i += 1
    return None


def word_counts(lines: list[str]) -> Counter:
    c: Counter = Counter()
    for line in lines:
        for t in tokens(line):
            w = token_word(t)
            if w is not None:
                c[w] += 1
    return c


def token_counts(lines: list[str]) -> Counter:
    c: Counter = Counter()
    for line in lines:
        c.update(tokens(line))
    return c


def initial(word: str, alphabet: str = "unicode") -> str:
    first = word[0]
    if alphabet == "ascii":
        return first.upper() if ("a" <= first <= "z" or "A" <= first <= "Z") else "other"
    if first == "ß":
        return "SS"
    return first.upper() if unicodedata.category(first).startswith("L") else "other"


def read_integer(text, bits):
    import re

    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None, text is not None
    v = int(text)
    ok = -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)
    return (v if ok else None), not ok


def read_mention(line):
    """Validate one mention line in plain Python: (row or None)."""
    import re

    f = line.split("\t")
    if len(f) != 16 or f[0] == "":
        return None
    raw = [x if x != "" else None for x in f]
    out = []
    for i, r in enumerate(raw):
        if i in (4, 5, 14, 15):
            out.append(r)
        elif i == 13:
            if r is None:
                out.append(None)
            elif re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", r):
                out.append(float(r))
            else:
                return None
        else:
            v, bad = read_integer(r, 64 if i < 3 else 32)
            if bad:
                return None
            out.append(v)
    return tuple(out)
