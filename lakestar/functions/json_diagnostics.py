"""Explain why a text is not a loadable JSON document.

Spark's ``try_parse_json`` tells us *whether* a file parses, not *where* it breaks.  The load
audit wants the first failing position, so rejected texts (only those - loadable ones are
passed in as NULL) go through this small strict scanner.  It is a per-row helper run inside an
Arrow-batched pandas UDF; all the partitioning and joining around it stays in Spark.

Reasons, first that applies:

* ``empty``          - nothing but JSON white space.
* ``syntax``         - not valid JSON, including text that ends early.
* ``trailing_text``  - a complete value followed by more non-white-space text.
* ``duplicate_key``  - some object repeats a member name.
* ``missing_root``   - anything else that keeps a document from loading (decided by the caller).

Positions are 1-based; lines end at LF and columns count characters.  For a text that ends
early the position is the one just past its last character.
"""

from __future__ import annotations

WHITESPACE = " \t\n\r"
_HEX = set("0123456789abcdefABCDEF")
_ESCAPES = set('"\\/bfnrtu')


class _Fail(Exception):
    def __init__(self, pos: int):
        super().__init__(pos)
        self.pos = pos


class _Scanner:
    """Strict RFC 8259 validator that stops at the first bad offset; nesting may be of any depth."""

    def __init__(self, text: str):
        self.s = text
        self.n = len(text)
        self.duplicate = False

    def skip_ws(self, i: int) -> int:
        s, n = self.s, self.n
        while i < n and s[i] in WHITESPACE:
            i += 1
        return i

    def value(self, i: int) -> int:
        """Offset just past the value that starts at ``i`` (white space before it is allowed)."""
        s, n = self.s, self.n
        open_: list[set[str] | None] = []  # per open container: an object's names so far, None for an array
        while True:
            i = self.skip_ws(i)
            if i < n and s[i] in "{[":
                names = set() if s[i] == "{" else None
                i = self.skip_ws(i + 1)
                if i < n and s[i] == ("]" if names is None else "}"):
                    i += 1
                else:
                    open_.append(names)
                    i = i if names is None else self.name(i, names)
                    continue
            else:
                i = self.scalar(i)
            while open_:
                i = self.skip_ws(i)
                if i < n and s[i] == ",":
                    i = i + 1 if open_[-1] is None else self.name(i + 1, open_[-1])
                    break
                if i >= n or s[i] != ("]" if open_[-1] is None else "}"):
                    raise _Fail(i)
                open_.pop()
                i += 1
            else:
                return i

    def name(self, i: int, seen: set[str]) -> int:
        """Read a member's name and colon."""
        i = self.skip_ws(i)
        if i >= self.n or self.s[i] != '"':
            raise _Fail(i)
        i, raw_key = self.string(i + 1)
        key = _decode_key(raw_key)
        self.duplicate = self.duplicate or key in seen
        seen.add(key)
        i = self.skip_ws(i)
        if i >= self.n or self.s[i] != ":":
            raise _Fail(i)
        return i + 1

    def scalar(self, i: int) -> int:
        if i >= self.n:
            raise _Fail(i)
        c = self.s[i]
        if c == '"':
            return self.string(i + 1)[0]
        if c == "-" or c in "0123456789":
            return self.number(i)
        for word in ("true", "false", "null"):
            if c == word[0]:
                return self.literal(i, word)
        raise _Fail(i)

    def literal(self, i: int, word: str) -> int:
        for k, ch in enumerate(word):
            if i + k >= self.n or self.s[i + k] != ch:
                raise _Fail(i + k)
        return i + len(word)

    def number(self, i: int) -> int:
        s, n = self.s, self.n
        if s[i] == "-":
            i += 1
        if i >= n:
            raise _Fail(i)
        if s[i] == "0":
            i += 1
        elif s[i] in "123456789":
            while i < n and s[i] in "0123456789":
                i += 1
        else:
            raise _Fail(i)
        if i < n and s[i] == ".":
            i += 1
            if i >= n or s[i] not in "0123456789":
                raise _Fail(i)
            while i < n and s[i] in "0123456789":
                i += 1
        if i < n and s[i] in "eE":
            i += 1
            if i < n and s[i] in "+-":
                i += 1
            if i >= n or s[i] not in "0123456789":
                raise _Fail(i)
            while i < n and s[i] in "0123456789":
                i += 1
        return i

    def string(self, i: int) -> tuple[int, str]:
        s, n = self.s, self.n
        start = i
        while True:
            if i >= n:
                raise _Fail(i)
            c = s[i]
            if c == '"':
                return i + 1, s[start:i]
            if c == "\\":
                if i + 1 >= n:
                    raise _Fail(i + 1)
                e = s[i + 1]
                if e not in _ESCAPES:
                    raise _Fail(i + 1)
                if e == "u":
                    for k in range(4):
                        if i + 2 + k >= n or s[i + 2 + k] not in _HEX:
                            raise _Fail(i + 2 + k)
                    i += 6
                else:
                    i += 2
                continue
            if ord(c) < 0x20:
                raise _Fail(i)
            i += 1


def _decode_key(raw: str) -> str:
    if "\\" not in raw:
        return raw
    import json

    return json.loads('"' + raw + '"')


def _line_col(text: str, pos: int) -> tuple[int, int]:
    line = text.count("\n", 0, pos) + 1
    col = pos - (text.rfind("\n", 0, pos) + 1) + 1
    return line, col


def diagnose(text: str | None) -> tuple[str | None, int | None, int | None]:
    """Return ``(reason, line, column)`` for a text, or ``(None, None, None)`` when it is one
    well-formed JSON value without repeated member names (its roots are not checked here)."""
    if text is None:
        return None, None, None
    sc = _Scanner(text)
    start = sc.skip_ws(0)
    if start >= len(text):
        return "empty", None, None
    try:
        end = sc.value(start)
    except _Fail as f:
        return ("syntax", *_line_col(text, f.pos))
    rest = sc.skip_ws(end)
    if rest < len(text):
        return ("trailing_text", *_line_col(text, rest))
    if sc.duplicate:
        return "duplicate_key", None, None
    return None, None, None
