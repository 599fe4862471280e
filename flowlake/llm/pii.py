"""Personal data in texts: addresses, network addresses, card and phone numbers.

Fixed patterns find what is written in the usual way. A character tagger (see
:mod:`flowlake.llm.tagger`) finds the rest, such as ``kim @ mail.example.com`` or a phone
number without its plus sign. It learns from the spans that the patterns find in a bounded
sample of the corpus, each also rewritten in ways that the patterns miss, and from
harmless numbers. Its finds count only if they hold what such data must hold, for example
digits that pass a card's check.

All four kinds hold a digit or an at sign, so the tagger only reads stretches of text
around such characters. A stretch of any length is read in overlapping windows; spans cut
by the edge of one window are joined with those of the next, and of spans that overlap,
those with the greatest total score over the whole text stay.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm import tagger
from flowlake.llm.batches import count_in_texts, raw_bytes, slices
from flowlake.session import checkpoint_dir, run_id
from flowlake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE, MARGIN = 80, 40, 40
SAMPLE = 1000  # labelled windows that the tagger learns from

_HINT = re.compile("[0-9@]")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match never begins inside a run of digits.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def digits_of(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def is_card(text: str) -> bool:
    """12 to 19 digits whose check digit is right (every second one from the right doubled)."""
    digits = [int(c) for c in digits_of(text)[::-1]] if len(text) < 200 else []
    doubled = [sum(divmod(2 * d, 10)) for d in digits[1::2]]
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = re.findall("[0-9]+", text)
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)


def _emails(text: str):
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of what the fixed patterns find, in order; leftmost, without overlap within a kind."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
    # Separators are single, so a match of 38 characters or more has too many digits.
    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() < 38 and is_card(m[0])]
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(spans)


def _is_likely(kind: int, text: str) -> bool:
    """Whether a find of the tagger holds what its kind must hold."""
    if kind == 0:
        return bool(re.fullmatch(r"[^\s@]+ ?@ ?[^\s@]+(?: ?\. ?[^\s@.]+)+", text))
    if kind == 1:
        return _is_ip(text)
    return is_card(text) if kind == 2 else 9 <= len(digits_of(text)) <= 15


def stretches(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Parts of the text around digits and at signs that no known span covers, ``MARGIN`` characters to each side."""
    out, reach, k = [], 0, 0
    for m in _HINT.finditer(text):
        at = m.start()
        while k < len(known) and known[k][0] <= at:
            reach, k = max(reach, known[k][2]), k + 1
        if at < reach:
            continue
        start, end = max(0, at - MARGIN), min(len(text), at + MARGIN + 1)
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out


def _labels(size: int, spans) -> np.ndarray:
    out = np.zeros(size, dtype=np.int64)
    for start, kind, end in spans:
        out[start:end] = 2 * kind + 2
        out[start : start + 1] = 2 * kind + 1
    return out


def rewrite(kind: int, text: str, rng: random.Random) -> str:
    """A known span as people also write it, so that the fixed patterns miss it or find only a part."""
    if kind == 0:
        name, host = text.split("@", 1)
        sign = rng.choice([" @ ", "@ ", " @", "@"])
        return name + rng.choice(["", "é", "ö"] if sign != "@" else ["é", "ö", "ñ"]) + sign + host.replace(".", rng.choice([".", " . "]))
    if kind == 1:
        return text.replace(".", rng.choice(["[.]", "(.)", " . "]))
    digits = digits_of(text)
    if kind == 2:
        return rng.choice([".", "/", "  ", "_"]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    plain = re.sub(r"\A\+[0-9]+[ .-]*", "", text)
    return rng.choice(["", "00" + digits[: max(1, len(digits) - 10)] + " "]) + rng.choice([plain, plain.replace("-", "."), plain.replace("-", " ")]) if len(digits_of(plain)) > 8 else "00" + text[1:]


def harmless(rng: random.Random) -> str:
    """A made-up number or sign that is no personal data: a date, time, price, version, count or handle."""
    n = rng.randint
    return rng.choice(
        [
            f"{n(1900, 2050)}-{n(1, 12):02}-{n(1, 28):02}", f"{n(1, 28)}.{n(1, 12)}.{n(1900, 2050)}", f"{n(0, 23)}:{n(0, 59):02}",
            f"{n(1, 999)},{n(0, 999):03}.{n(0, 99):02}", f"v{n(0, 9)}.{n(0, 30)}.{n(0, 30)}", str(n(0, 10 ** n(1, 12))), f"{n(1900, 2050)}-{n(1900, 2050)}",
            f"@user{n(1, 99)}", f"{n(1, 99)} @ {n(1, 99)}", f"{n(1, 99)} %", f"{rng.getrandbits(128):032x}",
        ]
    )


def examples(windows: list[tuple[str, list[tuple[int, int, int]]]], seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and labels to learn from: each window (text, spans) as it is, rewritten, and with harmless numbers instead."""
    rng, texts, labels = random.Random(seed), [], []

    def add(text: str, spans) -> None:
        texts.append(tagger.symbols_of(text.ljust(WINDOW)[:WINDOW]))
        labels.append(_labels(max(WINDOW, len(text)), spans)[:WINDOW])

    for text, spans in windows:
        add(text, spans)
        for write in (rewrite, lambda kind, old, rng: harmless(rng)):
            out, at, moved = "", 0, []
            for start, kind, end in spans:
                if start < at:
                    continue
                new = write(kind, text[start:end], rng)
                out += text[at:start]
                moved += [(len(out), kind, len(out) + len(new))] if write is rewrite else []
                out, at = out + new, end
            add(out + text[at:], moved)
    return np.stack(texts), np.stack(labels)


def _window_starts(size: int) -> range:
    return range(0, max(1, size - WINDOW + STRIDE), STRIDE)


def choose_spans(found: list[tuple[int, int, int, float, bool, bool]]) -> list[tuple[int, int, int]]:
    """Reconcile (start, kind, end, score, cut at its start, cut at its end) of overlapping windows.

    Pieces of one kind that were cut by a window's edge are joined with the pieces they overlap. Then the spans
    without overlap that have the greatest total score stay.
    """
    whole: list[list] = []
    for start, kind, end, score, head, tail in sorted(found):
        last = next((w for w in reversed(whole[-4:]) if w[1] == kind and start < w[2]), None)
        if last and (head or last[4]):
            last[4] = tail if end >= last[2] else last[4]
            last[2], last[3] = max(last[2], end), max(last[3], score)
        else:
            whole.append([start, kind, end, score, tail])
    whole.sort(key=lambda w: w[2])
    ends, best = [w[2] for w in whole], [(0.0, None, 0)]  # total, span taken last, spans before it
    for k, w in enumerate(whole):
        before = bisect_right(ends, w[0], 0, k)
        total = best[before][0] + w[3]
        best.append((total, k, before) if total > best[k][0] else (best[k][0], None, k))
    out, k = [], len(whole)
    while k:
        _, taken, k = best[k]
        if taken is not None:
            out.append(tuple(whole[taken][:3]))
    return out[::-1]


def tagged_spans(model: tagger.Tagger, texts: list[str], batch: int = 1024) -> list[list[tuple[int, int, int]]]:
    """(start, kind number, end) of the spans that the tagger finds in each text, whatever its length."""
    places = [(k, at) for k, text in enumerate(texts) for at in _window_starts(len(text))]
    found: list[list] = [[] for _ in texts]
    for b in range(0, len(places), batch):
        part = places[b : b + batch]
        symbols = np.stack([tagger.symbols_of(texts[k][at : at + WINDOW].ljust(WINDOW)) for k, at in part])
        labels, margins = tagger.decode(model, symbols)
        for row in np.flatnonzero(labels.any(axis=1)):
            (k, at), own = part[row], labels[row]
            size = min(WINDOW, len(texts[k]) - at)
            kind = np.where(own > 0, (own - 1) // 2, -1)
            fresh = (kind != np.append(-1, kind[:-1])) | (own % 2 == 1)
            heads = np.append(np.flatnonzero(fresh), WINDOW)
            for start, end in zip(heads[:-1], np.minimum(heads[1:], size)):
                if kind[start] >= 0 and start < end:
                    score = float(margins[row, start:end].sum())
                    found[k].append((int(at + start), int(kind[start]), int(at + end), score, start == 0 and at > 0, end == WINDOW and at + end < len(texts[k])))
    return [choose_spans(f) for f in found]


def _found_in_stretches(model: tagger.Tagger, rows: list[dict]) -> list[list[tuple[int, int, int]]]:
    """New spans of each row (``known`` spans, and ``parts`` of its text): likely ones that no known span covers."""
    parts = [(k, p["at"], p["part"]) for k, row in enumerate(rows) for p in row["parts"]]
    out: list[list] = [[] for _ in rows]
    for (k, at, text), spans in zip(parts, tagged_spans(model, [p[2] for p in parts])):
        for start, kind, end in spans:
            own = text[start:end]
            start, end = start + len(own) - len(own.lstrip(" .,;:")), end - len(own) + len(own.rstrip(" .,;:"))
            covered = any(s["start"] <= at + start and at + end <= s["stop"] for s in rows[k]["known"])
            if start < end and not covered and _is_likely(kind, text[start:end]):
                out[k].append((at + start, kind, at + end))
    return out


SPANS = "array<struct<start:bigint,kind:int,stop:bigint>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("stop", pa.int64())]))
_PARTS = pa.list_(pa.struct([("at", pa.int64()), ("part", pa.string())]))
_LESSONS = pa.list_(pa.struct([("text", pa.string()), ("spans", _SPANS)]))


def _listed(spans) -> list[dict]:
    return [{"start": a, "kind": k, "stop": b} for a, k, b in spans]


def _lessons(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """A window around each known span, with all spans that lie in it as a whole."""
    out = []
    for start, _, end in known:
        room = WINDOW - (end - start)
        if room > 0:
            at = max(0, start - start % room)  # spans are met anywhere in a window
            inside = [(a - at, k, b - at) for a, k, b in known if at <= a and b <= at + WINDOW]
            out.append({"text": text[at : at + WINDOW], "spans": _listed(inside)})
    return out


def find_known(documents: DataFrame, path: str) -> DataFrame:
    """Store what the fixed patterns find in every row's whole text under ``path``.

    ``known`` are the spans, ``parts`` the stretches left for the tagger, ``lessons`` labelled windows to learn from.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                bounds, data = raw_bytes(part.column("text"))
                hints = count_in_texts(((data >= 48) & (data <= 57)) | (data == 64), bounds)
                known, parts, lessons = ([[] for _ in hints] for _ in range(3))
                for k in np.flatnonzero(hints):
                    text = part.column("text")[int(k)].as_py()
                    spans = known_spans(text)
                    known[k], lessons[k] = _listed(spans), _lessons(text, spans)
                    parts[k] = [{"at": a, "part": text[a:b]} for a, b in stretches(text, spans)]
                columns = [part.column("doc_id"), pa.array(known, _SPANS), pa.array(parts, _PARTS), pa.array(lessons, _LESSONS)]
                yield pa.record_batch(columns, names=["doc_id", "known", "parts", "lessons"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    ddl = f"doc_id {kind}, known {SPANS}, parts array<struct<at:bigint,part:string>>, lessons array<struct<text:string,spans:{SPANS}>>"
    documents.select("doc_id", "text").mapInArrow(run, ddl).write.parquet(path)
    return documents.sparkSession.read.schema(ddl).parquet(path)


def learn(found: DataFrame, sample: int = SAMPLE) -> tagger.Tagger | None:
    """A tagger trained on ``sample`` different labelled windows at most, drawn by their hash; None if there are none."""
    lessons = found.select(F.inline("lessons")).dropDuplicates(["text"])
    rows = lessons.orderBy(F.xxhash64("text"), "text").limit(sample).collect()
    if not rows:
        return None
    return tagger.train(*examples([(r.text, [(s.start, s.kind, s.stop) for s in r.spans]) for r in rows]), len(KINDS))


def personal_spans(documents: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``known`` and ``added`` spans (``start``, ``kind`` as in KINDS, ``stop``) of every row.

    Positions count code points of the whole text, ends exclusive. A null or empty text has no spans. Where the
    patterns find nothing at all, there is nothing to learn from, and nothing is added.
    """
    found = find_known(documents, f"{checkpoint_dir(documents.sparkSession)}/personal-{run_id()}")
    model = learn(found, sample)

    def run(batches):
        for batch in batches:
            rows = batch.select(["known", "parts"]).to_pylist()
            added = _found_in_stretches(model, rows) if model else [[] for _ in rows]
            columns = [batch.column("doc_id"), batch.column("known"), pa.array(map(_listed, added), _SPANS)]
            yield pa.record_batch(columns, names=["doc_id", "known", "added"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return found.select("doc_id", "known", "parts").mapInArrow(run, f"doc_id {kind}, known {SPANS}, added {SPANS}")


def redact_personal(documents: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``documents`` with a mark like ``[EMAIL]`` in place of personal data in ``text``; every row stays as it is otherwise.

    Rows are matched to their spans by ``doc_id`` and the text itself, so repeated ids do no harm.
    """
    keyed = documents.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("hash")))
    spans = personal_spans(keyed.select(F.col("_row").alias("doc_id"), "text").distinct(), sample)
    marks = F.array_sort(F.concat("known", "added"))
    hits = spans.where(F.size(marks) > 0).select(F.col("doc_id").alias("_row"), marks.alias("_marks"))
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def replace(state, m):
        between = F.substring("text", (state["at"] + 1).cast("int"), (m["start"] - state["at"]).cast("int"))
        more = F.concat(state["out"], between, F.get(names, m["kind"]))
        return F.struct(F.when(m["start"] < state["at"], state["out"]).otherwise(more).alias("out"), F.greatest(state["at"], m["stop"]).alias("at"))

    def finish(state):
        return F.concat(state["out"], F.substring("text", (state["at"] + 1).cast("int"), F.length("text")))

    clean = F.when(F.col("_marks").isNull(), F.col("text")).otherwise(F.aggregate("_marks", start, replace, finish))
    joined = keyed.join(hits, keyed["_row"].eqNullSafe(hits["_row"]), "left").withColumn("text", clean)
    return joined.select(*documents.columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of ``<folder>/documents.parquet``: counts, a digest of the known spans, and all spans."""
    found = personal_spans(read_table(spark, folder, "documents"))

    def told(spans):
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")

    def count(kind: int):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = map(count, range(len(KINDS)))
    return found.select("doc_id", *counts, F.sha2(told(F.col("known")), 256).alias("base_sha256"), told(F.concat("known", "added")).alias("spans"))
