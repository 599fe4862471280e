"""Secrets in texts: known token shapes, and hard-to-guess values next to credential words.

Values that follow a credential word are scored by the guesses an attacker would
need: a dynamic programme cuts the value into words, dates, repeats, keyboard
walks and single characters so that the product of their guesses is smallest. A
value that stays expensive under the best cut is reported; ordinary words after
"password" or "secret" are cheap and are left alone. Words are ranked by how often
the corpus itself uses them; letters that form no such word cost as much as random ones.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import accumulate
from math import inf, log10

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.batches import slices, split_words
from flowlake.session import materialize
from flowlake.sources.tables import read_table

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # a shorter run cannot hold a longer one
CONTEXT = re.compile(
    r"""\b(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api[ _-]?key|auth(?:orization)?|bearer|login)"""
    r"""["']?(?:\s{0,3}[:=]\s{0,3}|\s+is\s+|\s+)["']?(?=[^\s"'<>]{6})""",
    re.IGNORECASE | re.ASCII,
)
VALUE = re.compile(r"""[^\s"'<>]+""")
# Values that people write in prose: links and addresses, and after a bare credential word also compounds.
LINK = re.compile(r"(?:https?://|www\.)[^\s@]+|[\w.+-]+@[\w-]+(?:\.[\w-]+)+", re.IGNORECASE | re.ASCII)
COMPOUND = re.compile(r"[A-Za-z]?[a-z]+(?:[-/][A-Za-z]?[a-z]+)+")
GIVEN = re.compile(r"""(?:[:="']|\bis)\s*\Z""", re.IGNORECASE)
PLAIN = re.compile(r"(?=.*[aeiouy])(?!.*[^aeiouy]{6})[a-z]{1,20}", re.IGNORECASE | re.ASCII)
EDGES = ".,;:!?()[]{}\"'*_«»¿¡“”„…"

#: Passwords and words that guessers try first, most common first.
COMMON = (
    "password", "qwerty", "admin", "welcome", "letmein", "dragon", "monkey", "login", "princess", "master", "sunshine",
    "shadow", "football", "baseball", "superman", "iloveyou", "trustno", "secret", "hello", "summer", "winter", "spring",
    "autumn", "test", "guest", "root", "user", "default", "changeme", "example", "love", "hunter", "pass", "access",
)
RANK = {word: i + 1 for i, word in enumerate(COMMON)}
MOST_WORDS = 100_000  # ranked words that every task holds
LONGEST = 32  # letters of a ranked word
DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
NEXT = {a + b for row in ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}

DATES = 4.6  # days in a century
START = 1.7  # keys to start a walk from
HARD = 12.0


def _alphabet(value: str) -> float:
    size = 26 * any(c.islower() for c in value) + 26 * any(c.isupper() for c in value) + 10 * any(c.isdigit() for c in value)
    return log10(max(size + 33 * any(not c.isalnum() for c in value), 10))  # letters without case alone count as ten


def _cuts(value: str, i: int, single: float, limit: float, ranks: dict[str, int]) -> Iterator[tuple[int, float]]:
    """(end, cost) of the parts that can start at ``i``, as far as they cost less than ``limit``."""
    yield i + 1, single
    for j in range(i + 2, min(i + LONGEST, len(value)) + 1):
        if not value[j - 1].isalpha():
            break
        word = value[i:j].lower()
        if rank := ranks.get(word):
            yield j, log10(rank) + 0.3 * (value[i:j] != word) + 0.3
    if m := DATE.match(value, i):
        yield m.end(), DATES
    # A longer part would reach the limit before it is repeated.
    if m := re.compile(rf"(?s)(.{{1,{int(min(limit / single, len(value)))}}}?)\1+").match(value, i):
        yield m.end(), len(m[1]) * single + log10((m.end() - i) / len(m[1]))
    end = i + 1
    while end < len(value) and START + 0.3 * (end - i) < limit and (value[end - 1] + value[end]).lower() in NEXT:
        end += 1
        if end >= i + 3:
            yield end, START + 0.3 * (end - i)


def guess_cost(value: str, limit: float = inf, ranks: dict[str, int] = RANK) -> float:
    """log10 of the guesses needed for ``value`` under its cheapest segmentation, or ``limit`` if that is less.

    Places in the value are visited cheapest first and only below ``limit``, so
    the work depends on the limit and hardly on the length of the value.
    """
    if not value:
        return 0.0
    single, best, queue = _alphabet(value), {0: 0.0}, [(0.0, 0)]
    while queue:
        cost, i = heappop(queue)
        if i == len(value):
            return cost
        if cost > best[i]:
            continue
        for j, more in _cuts(value, i, single, limit, ranks):
            if cost + more < best.get(j, limit):
                best[j] = cost + more
                heappush(queue, (best[j], j))
    return limit


def credential_values(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of the value after every credential word; of several such words in a row, the last has the value."""
    end = 0
    for m in CONTEXT.finditer(text):
        start = m.end()
        if CONTEXT.match(text, start):
            continue
        if start >= end:
            end = VALUE.match(text, start).end()
        yield start, end


def is_prose(text: str, start: int, value: str, hard: float, ranks: dict[str, int]) -> bool:
    """Whether the ``value`` at ``start`` is a link, an address or a compound, without a part that is a secret itself.

    ``secret decision-making-process`` is prose, while a compound that is given as a value (``password: a-b``) is judged
    like any other.
    """
    if not LINK.fullmatch(value) and (not COMPOUND.fullmatch(value) or GIVEN.search(text, max(0, start - 10), start)):
        return False
    return all(PLAIN.fullmatch(p) or guess_cost(p, hard, ranks) < hard for p in re.split(r"[\W_]+", value))


def rank_words(documents: DataFrame, most: int = MOST_WORDS) -> dict[str, int]:
    """Ranks of at most ``most`` frequent words of the texts, and of the common passwords.

    Values after credential words are not counted, so that a secret which stands
    in many copies of a text does not become a word.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                found = pc.value_counts(split_words(pa.array(map(_without_values, part.column("text").to_pylist()), pa.string()))[0])
                words = pc.utf8_lower(pc.utf8_trim(found.field("values"), characters=EDGES))
                size = pc.utf8_length(words)
                kept = pc.and_(pc.utf8_is_alpha(words), pc.and_(pc.greater(size, 1), pc.less_equal(size, LONGEST)))
                yield pa.record_batch([words, found.field("counts")], names=["word", "n"]).filter(kept)

    counts = materialize(documents.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
    # Counts in steps of a fifth: a few hundred rows, which tell from which count on the words fit.
    step = F.floor(F.log2("n") * 4)
    least, total = None, 0
    for row in counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least")).orderBy(F.desc("step")).collect():
        total += row.words
        if total > most:
            break
        least = row.least
    frequent = counts.where(F.col("n") >= least).collect() if least else []
    return {r.word: i + 1 for i, r in enumerate(sorted(frequent, key=lambda r: (-r.n, r.word)))} | RANK


def _without_values(text: str | None) -> str:
    out, at = [], 0
    for start, end in credential_values(text or ""):
        out.append((text or "")[at:start])
        at = max(at, end)
    return "".join([*out, (text or "")[at:]])


def find_secrets(text: str, hard: float = HARD, ranks: dict[str, int] = RANK) -> list[tuple[int, int, int]]:
    """(start, kind index, end) of every secret, in order; see KINDS. Ends are exclusive.

    ``ranks`` are the words that are easy to guess, from ``rank_words``. A hard
    value that reaches beyond a known token shape is listed beside it.
    """
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted(spans)
    starts, reach, done = [s[0] for s in known], [0, *accumulate((s[2] for s in known), max)], 0
    for start, end in credential_values(text):
        if start < done:  # inside a value that was reported
            continue
        value = text[start:end].rstrip(".,;:!?)]}")
        end = start + len(value)
        inside = reach[bisect_right(starts, start)] >= end
        if len(value) >= 6 and not inside and guess_cost(value, hard, ranks) >= hard and not is_prose(text, start, value, hard, ranks):
            spans.append((start, 3, end))
            done = end
    return sorted(spans)


def _told(spans) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def scan_secrets(documents: DataFrame, hard: float = HARD) -> DataFrame:
    """Counts, digest and places of the secrets in every row's whole text; a null text has none.

    ``spans`` lists kind:start:end in code points, by start. ``base_sha256``
    digests that list without the values found by their guess cost.
    """
    ranks = rank_words(documents)

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                found = [find_secrets(t or "", hard, ranks) for t in part.column("text").to_pylist()]
                counts = [pa.array([sum(s[1] == k for s in row) for row in found], pa.int64()) for k in range(3)]
                base = [sha256(_told(s for s in row if s[1] < 3).encode()).hexdigest() for row in found]
                columns = [part.column("doc_id"), *counts, pa.array(base, pa.string()), pa.array(map(_told, found), pa.string())]
                yield pa.record_batch(columns, names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def redact(text: str, mark: str = "[SECRET]", hard: float = HARD, ranks: dict[str, int] = RANK) -> str:
    """``text`` with every secret replaced; overlapping ones give one mark."""
    out, at = [], 0
    for start, _, end in find_secrets(text, hard, ranks):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with secrets replaced in ``text``, and ``n_chars`` to match; every row stays."""
    names, ranks = documents.columns, rank_words(documents)

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                texts = pa.array([None if t is None else redact(t, ranks=ranks) for t in part.column("text").to_pylist()], pa.string())
                changed = {"text": texts, "n_chars": pc.utf8_length(texts).cast(pa.int64())}
                yield pa.record_batch([changed.get(n, part.column(i)) for i, n in enumerate(names)], names=names)

    return documents.mapInArrow(run, documents.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of ``<folder>/documents.parquet``."""
    return scan_secrets(read_table(spark, folder, "documents"))
