"""Licence statements in texts: notice phrases and SPDX licence expressions.

One Aho-Corasick automaton finds notice phrases on word boundaries, a second
one finds identifier tags.  The expression after a tag is put into postfix
order by a shunting-yard parser and evaluated: ``and`` binds to the strictest
part, ``or`` leaves the reader the most lenient one, ``with`` adds an exception.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.tables import read_table
from tracksmith.session import ship_package

#: Names of licences: counted and located in every text.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices that give a text a label.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
}
TAGS = ("spdx-license-identifier:",)
#: SPDX identifiers as patterns, how strict their licence is (0 lenient to 1 strict), and its label:
#: without one, the label is the identifier less its version.
IDENTIFIERS = (
    (r"agpl-V(-only|-or-later|\+)?", 1.0, "agpl"),
    (r"gpl-V(-only|-or-later|\+)?", 0.9, "gpl"),
    (r"lgpl-V(-only|-or-later|\+)?", 0.6, "lgpl"),
    (r"(mpl|epl|cddl|eupl|cpl|osl|ofl)-V(-no-copyleft-exception)?|ms-pl|ms-rl", 0.5, None),
    (r"(apache|afl|upl|ecl|psf|python|artistic|blueoak|mulanpsl)-V|postgresql|ncsa|zlib|x11|curl|wtfpl", 0.2, None),
    (r"mit(-0|-cmu|-modern-variant)?", 0.1, "mit"),
    (r"0bsd|bsd-V-clause[a-z-]*", 0.1, "bsd"),
    (r"isc", 0.1, "isc"),
    (r"bsl-V", 0.1, "bsl"),
    (r"cc-by(-nc)?-nd-V|cc-by-nc(-sa)?-V", 1.0, None),
    (r"cc-by-sa-V", 0.6, None),
    (r"cc-by-V", 0.3, None),
    (r"(cc0|pddl)-V|unlicense", 0.0, None),
)
_VERSION = r"\d[\d.]*"
UNKNOWN_STRICTNESS = 1.0
EXCEPTION_RELIEF = 0.3
BINDING = {"or": 1, "and": 2, "with": 3}
NAME_EVIDENCE, NOTICE_EVIDENCE, TAG_EVIDENCE = 0.8, 0.9, 1.0

_NOT_WORD = bytes(c for c in range(128) if not (48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122))
_TO_WORDS = bytes.maketrans(_NOT_WORD + bytes(range(65, 91)), b" " * len(_NOT_WORD) + bytes(range(97, 123)))
#: Ends of a line or comment, where an expression ends too.
_ENDS = ("\r", "\n", "*/", "-->")
_TOKEN = re.compile(r"[()\r\n]|\*/|-->|[A-Za-z0-9](?:(?!-->)[A-Za-z0-9.+-])*")


@dataclass(frozen=True)
class Terms:
    """What an expression or a part of it comes to."""

    labels: frozenset[str]
    strictness: float


@lru_cache(maxsize=10_000)
def _identifier(name: str) -> Terms:
    """What an identifier stands for; a name that is none has no label and counts as strict."""
    for pattern, strictness, label in IDENTIFIERS:
        if re.fullmatch(pattern.replace("V", _VERSION), name):
            return Terms(frozenset([label or re.sub(f"-{_VERSION}.*", "", name)]), strictness)
    return Terms(frozenset(), UNKNOWN_STRICTNESS)


def to_postfix(expression: str, start: int = 0) -> list[str] | None:
    """The tokens of the expression from ``start`` on in postfix order; None when it isn't well formed.

    Reading stops at the end of the line or comment, and at the first place where the expression is complete and the
    next word is no operator, so text after an expression does no harm.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand = False
    for token in (m.group(0).lower() for m in _TOKEN.finditer(expression, start)):
        if token in _ENDS:
            break
        if token == "(":
            if operand:
                break
            waiting.append(token)
        elif token == ")":
            if not operand or "(" not in waiting:
                break
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        elif token in BINDING:
            if not operand:
                return None
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand = False
        elif operand:
            break
        else:
            out.append(token)
            operand = True
    if not operand or "(" in waiting:
        return None
    return out + waiting[::-1]


def evaluate(expression: str, start: int = 0) -> Terms | None:
    """Labels and strictness of the licence expression from ``start`` on; None when it isn't well formed."""
    postfix = to_postfix(expression, start)
    if postfix is None:
        return None
    stack: list[tuple[str, Terms]] = []
    for token in postfix:
        if token not in BINDING:
            stack.append((token, _identifier(token)))
            continue
        (_, right), (name, left) = stack.pop(), stack.pop()
        if token == "with":
            terms = Terms(left.labels, max(0.0, left.strictness - EXCEPTION_RELIEF))
        else:
            strictness = (max if token == "and" else min)(left.strictness, right.strictness)
            terms = Terms(left.labels | right.labels, strictness)
        stack.append((name, terms))
    return stack[0][1]


def _automaton(entries: dict[str, tuple]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for key, value in entries.items():
        automaton.add_word(key, value)
    automaton.make_automaton()
    return automaton


class LicenseScanner:
    """Scans one text at a time; each Python worker builds one."""

    def __init__(self):
        self._phrases = _automaton({f" {p} ": (len(p) + 1, label, p in NAMES) for p, label in (NOTICES | NAMES).items()})
        self._tags = _automaton({t: (len(t),) for t in TAGS})

    def scan(self, text: str) -> tuple:
        """(n_words, n_base, first_word, last_word, base_labels, labels, score, strictness)."""
        data = text.encode("utf-8", "surrogatepass")
        words = data.translate(_TO_WORDS).split()
        line = b" ".join([b"", *words, b""]).decode("latin-1")
        base, labels, places, score, strictness = set(), set(), [], 0.0, None
        at = word = 0
        for end, (length, label, named) in self._phrases.iter(line):
            labels.add(label)
            score = max(score, NAME_EVIDENCE if named else NOTICE_EVIDENCE)
            if named:
                start = end - length
                # Longer phrases ending here may start before the last one counted.
                word = word + line.count(" ", at, start) if start >= at else word - line.count(" ", start, at)
                at = start
                base.add(label)
                places.append(word)
        lowered = data.decode("latin-1").lower()
        for end, _ in self._tags.iter(lowered):
            terms = evaluate(lowered, end + 1)
            if terms and terms.labels:
                labels |= terms.labels
                score = TAG_EVIDENCE
                strictness = max(strictness or 0.0, terms.strictness)
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), score, strictness)


_RESULT = [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
           ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("strictness", pa.float64())]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scanner = LicenseScanner()
    for batch in batches:
        rows = [scanner.scan(t.as_py() or "") for t in batch.column(1)]
        columns = list(zip(*rows)) or [()] * len(_RESULT)
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, (_, t) in zip(columns, _RESULT))],
                                         names=["doc_id", *(n for n, _ in _RESULT)])


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence statements of every row of ``docs``.

    ``n_base`` counts the places of the licence names in NAMES, whose first
    and last word positions and labels follow.  ``labels`` adds those of
    notices and licence expressions, ``score`` is the strength of the best
    evidence (0 without any), and ``strictness`` is what the licence
    expressions come to (null without one).  A null text counts as an empty
    one; ids are passed on as they are; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_scan, f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, "
                                  "base_labels string, labels string, score double, strictness double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
