"""Finding credentials in texts by reading assignments.

Three plain patterns catch tokens by their shape. On top of them a small lexer reads names,
literals and operators of source code and configuration files, binds names to literals within
the document, follows constants from name to name and through joined strings, and reports a
literal when the name it ends up under is sensitive and the literal could be a secret. A value
without quotes, as in environment, INI and YAML files, is a literal unless it reads as code.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import read_corpus

#: Kinds of finding, in the order that breaks ties between spans with one start.
KINDS = ("assign", "access", "hex", "literal")
#: Each plain pattern with the group whose length counts and the least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: Parts of names whose values are worth hiding, and how strongly each speaks for a secret.
SENSITIVE_PARTS = {"password": 3, "passwd": 3, "passphrase": 3, "secret": 3, "pwd": 2, "credential": 3, "private_key": 3,
                   "api_key": 3, "apikey": 3, "access_key": 3, "token": 2, "auth": 1, "bearer": 2, "signature": 1, "key": 1}
#: Values that stand for a secret without being one.
PLACEHOLDERS = re.compile(r"(?i)x{3,}|\*{3,}|<.*>|\$\{.*\}|changeme|example|placeholder|none|null|true|false|string|boolean|integer|number|optional|your[_-].*")
#: A literal is reported from this sum of name weight and bits of entropy per character.
LEAST_SCORE = 5.0
LEAST_LENGTH = 6

def _tokens(quotes: str) -> re.Pattern:
    """The tokens of a line in which only these quotes can still open a string."""
    strings = "|".join(rf"{q}(?:[^{q}\\\n]|\\.)*{q}" for q in quotes) or "(?!)"
    return re.compile(rf"""
        (?P<string>{strings})
      | (?P<name>[A-Za-z_][\w.-]*)
      | (?P<bind>:=|=>|[:=](?!=))
      | (?P<plus>\+)
      | (?P<end>[\n;,{{}}()\[\]])
      | (?P<other>[^\s])
    """, re.X | re.A)


QUOTES = "\"'"
TOKENS = {quotes: _tokens(quotes) for quotes in (QUOTES, '"', "'", "")}
#: No binding goes beyond its line, so only lines with a binding sign are read.
BINDING_LINE = re.compile(r"^.*[:=].*$", re.M)
#: The type and the sign that follow a name in ``name: type = value``.
TYPED = re.compile(r""":[ \t]*&?[A-Za-z_][\w.]*(?:\[[^=:\n]*\])?(?:[ \t]*\|[ \t]*[\w.\[\]]+)*(?:[ \t]+=(?!=)|=(?=[ \t]*["']))""", re.A)
#: A value without quotes reaches to the end of its line, where a comment may follow.
BLANKS = re.compile(r"[ \t]*")
UNQUOTED = re.compile(r"""[^\s"'`]*""")
LINE_ENDS = re.compile(r"[ \t]+(?:\#|//|;)|[ \t\r]*$", re.M)
#: In addresses and connection texts the next setting ends a value.
NEXT_SETTING = re.compile(r"[&;?,](?=[A-Za-z_][\w.-]*=)", re.A)
#: Unquoted values that are code: calls, subscripts and names of several parts without digits.
CALLED = re.compile(r"[A-Za-z_][\w.]*([(\[])", re.A)
DOTTED = re.compile(r"_*[A-Za-z]+(?:[._]+[A-Za-z]+)+\W*", re.A)
NO_WORD = re.compile(r"\W*", re.A)

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Matches of the plain patterns, leftmost and non-overlapping within a kind."""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        if kind == "access" and "AKIA" not in text:
            continue
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def bindings(text: str) -> Iterator[tuple[str, list[tuple[str, int, int, str]]]]:
    """(name, parts) for each ``name = part + part ...``; a part is (kind, start, end, value)."""
    for line in BINDING_LINE.finditer(text):
        yield from _line_bindings(text, line.start(), line.end())


class _Unquoted:
    """Reads the unquoted values of one line, each stretch without blanks once, however many signs it holds."""

    def __init__(self, text: str, stop: int):
        self.text, self.stop = text, stop
        self.end, self.last, self.inside = -1, False, -1

    def at(self, at: int) -> tuple[int, int] | None:
        """Where the value after a sign starts and stops, if it is the last thing on its line."""
        start = BLANKS.match(self.text, at, self.stop).end()
        if start >= self.end:
            self.end = UNQUOTED.match(self.text, start, self.stop).end()
            self.last = LINE_ENDS.match(self.text, self.end, self.stop) is not None
        if not self.last or start >= self.end or self.text[start] in "({[<":
            return None
        end = self.end - (self.end - 1 > start and self.text[self.end - 1] in ",;")
        following = NEXT_SETTING.search(self.text, start, end)
        return start, following.start() if following else end

    def resume(self, at: int, end: int) -> int:
        """Where to read on after a value: inside it, as in ``env: NAME=value``, but not inside an inner one."""
        if at < self.inside:
            return end
        self.inside = end
        return at


def _line_bindings(text: str, at: int, stop: int) -> Iterator[tuple[str, list[tuple[str, int, int, str]]]]:
    name, parts, bound, quoted = None, [], False, False
    quotes, unquoted = QUOTES, _Unquoted(text, stop)
    while m := TOKENS[quotes].search(text, at, stop):
        kind, at = m.lastgroup, m.end()
        if kind == "other" and m[0] in quotes:  # no later quote of this kind can open a string either
            quotes = quotes.replace(m[0], "")
        if bound and kind in ("string", "name") and (not parts or parts[-1] is None):
            value = m[0][1:-1] if kind == "string" else m[0]
            parts[-1:] = [(kind, m.start() + (kind == "string"), m.end() - (kind == "string"), value)]
            continue
        if bound and kind == "plus" and parts and parts[-1]:
            parts.append(None)
            continue
        if bound and parts and name:
            yield name, [p for p in parts if p]
        if kind == "bind" and name and not bound:
            if typed := TYPED.match(text, m.start(), stop):
                at = typed.end()
            if value := unquoted.at(at):
                yield name, [("unquoted", *value, text[slice(*value)])]
                name, at = None, unquoted.resume(at, value[1])
            else:
                bound, parts = True, []
            continue
        if m[0] == "]" and quoted and not bound:  # a quoted subscript names what is assigned to it
            continue
        # A quoted name is a key, as in JSON.
        name, quoted = m[0].strip("\"'") if kind in ("name", "string") else None, kind == "string"
        bound, parts = False, []
    if bound and parts and name:
        yield name, [p for p in parts if p]


def name_weight(name: str) -> int:
    plain = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower().replace("-", "_").replace(".", "_")
    return max((w for part, w in SENSITIVE_PARTS.items() if part in plain), default=0)


def entropy(counts: Counter) -> float:
    """Bits per character by the counts of the characters."""
    total = sum(counts.values())
    return -sum(n / total * math.log2(n / total) for n in counts.values())


def reads_as_code(value: str) -> bool:
    """Whether an unquoted value is a call, a subscript or a name of several parts."""
    if called := CALLED.match(value):
        words_end = len(value) - NO_WORD.match(value[::-1]).end()
        if value.find(")" if called[1] == "(" else "]", max(called.end(), words_end)) >= 0:
            return True
    return DOTTED.fullmatch(value) is not None


class Value(NamedTuple):
    """What a name stands for: own literals and the values of other names, which are shared and never copied."""

    parts: tuple[Value | Span, ...]
    counts: Counter
    placeholder: bool


def _joined(parts: list[Value]) -> Value:
    if len(parts) == 1:
        return parts[0]
    counts = Counter()
    for part in parts:
        counts.update(part.counts)
    return Value(tuple(parts), counts, bool(parts) and all(part.placeholder for part in parts))


def literal_spans(text: str, plain: list[Span] | None = None) -> list[Span]:
    """Literals that reach a sensitive name, directly, through other names or as joined pieces.

    ``plain`` are the text's ``base_spans``, if known. Every value is stored and reported once, however
    many names it passes through, so the work follows the length of the text.
    """
    values: dict[str, Value] = {}
    found, unquoted = set(), set()
    reported: dict[int, tuple] = {}  # by identity; the parts stay referenced, so no identity is used twice
    for name, parts in bindings(text):
        pieces = []
        for kind, start, end, value in parts:
            known = [] if kind == "string" else [values[part] for part in value.split("+") if part in values]
            if known:
                pieces += known
            elif kind == "string" or kind == "unquoted" and not reads_as_code(value) and not (value.isalpha() and name_weight(value)):
                pieces.append(Value(((start, end, "literal"),), Counter(value), PLACEHOLDERS.fullmatch(value) is not None))
                if kind == "unquoted":
                    unquoted.add((start, end))
        if not pieces:
            values.pop(name, None)
            continue
        values[name] = whole = _joined(pieces)
        weight = name_weight(name)
        if weight and sum(whole.counts.values()) >= LEAST_LENGTH and not whole.placeholder \
                and not any(c.isspace() for c in whole.counts) and weight + entropy(whole.counts) >= LEAST_SCORE:
            waiting = [whole]
            while waiting:
                value = waiting.pop()
                if id(value.parts) not in reported:
                    reported[id(value.parts)] = value.parts
                    for part in value.parts:
                        waiting.append(part) if isinstance(part, Value) else found.add(part)
    found = {span for span in found if span[0] < span[1]}
    if any(span[:2] in unquoted for span in found):
        # The plain patterns report most unquoted values already.
        plain = base_spans(text) if plain is None else plain
        starts, reach = [a for a, _, _ in plain], [0, *accumulate((b for _, b, _ in plain), max)]
        found = {s for s in found if s[:2] not in unquoted or reach[bisect_right(starts, s[0])] < s[1]}
    return sorted(found)


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``secrets``, an array of (start, end, kind) in code points, end exclusive.

    One row per input row, in whole texts; NULL and empty texts have no secrets, and equal rows get
    equal results. Spans are sorted by start, then by kind as listed in ``KINDS``.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                content = value.as_py() or ""
                plain = base_spans(content)
                spans = sorted(plain + literal_spans(content, plain), key=lambda s: (s[0], KINDS.index(s[2])))
                rows.append([{"start": a, "end": b, "kind": k} for a, b, k in spans])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(rows, pa.list_(span))], names=["key", "secrets"])

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, secrets array<struct<start: bigint, end: bigint, kind: string>>") \
        .withColumnRenamed("key", key)


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind; overlapping spans make one gap."""
    out, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of findings of each plain kind, their digest, and all spans."""
    found = scan_secrets(read_corpus(spark, folder))
    base = F.filter("secrets", lambda s: s["kind"] != "literal")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
