"""Secrets in documents: fixed patterns, and strings that do not compress.

Assignments, access keys and long hexadecimal strings are found by pattern.
Other tokens that stand near a word such as "key" or "bearer" are judged by
novelty: a zstandard compressor is primed with a dictionary of identifiers, and
a token's marginal bytes are what it adds to the compressed text around it.  A
name or a path adds little, a random secret nearly its own length.

The identifier dictionary holds the words that stand around such tokens in most
documents of the corpus, counted by Spark; its size is bounded, as a
compression dictionary's is.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.settings import materialize
from sensorflow.shipping import ship_by_value

ship_by_value(__name__)

PATTERNS = {
    "assign": (re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 1, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
KINDS = [*PATTERNS, "novel"]
SENSITIVE = re.compile(r"auth|bearer|credential|key|passphrase|passw(?:or)?d|private|pwd|secret|signature|token", re.I | re.A)
# Characters after a sensitive word in which a token is looked at, across lines.
REACH = 64
RUN = re.compile(r"[A-Za-z0-9+/_=-]+")
TOKEN = re.compile(r"(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
# Letters alone are a candidate where upper and lower case alternate as in random
# text: on average every second letter, against every fifth or so in joined words.
LETTERS = re.compile(r"[A-Za-z+/_=-]{16,}")
CASE_CHANGE = re.compile(r"[a-z](?=[A-Z])|[A-Z](?=[a-z])")
MIN_CASE_CHANGES = 0.35
# A key goes on over lines, or escaped line ends, with nothing else between.
WRAPPED = re.compile(r"(?:[ \t\r]*\n\s*|\\n)(?=[A-Za-z0-9+/_=-]{16,}[ \t\r]*(?:\n|\\n|\Z))")
AROUND = 200
DICTIONARY_WORDS = 4096
MIN_NOVELTY = 0.8
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
CANDIDATE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("before", pa.string()), ("token", pa.string()), ("after", pa.string())])


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start and then kind."""
    spans = [
        (kind, m.start(), m.end())
        for kind, (pattern, group, least) in PATTERNS.items()
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    ]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def looks_random(run: str) -> bool:
    """Whether a run of token characters is worth measuring."""
    if TOKEN.fullmatch(run):
        return True
    return bool(LETTERS.fullmatch(run)) and len(CASE_CHANGE.findall(run)) >= MIN_CASE_CHANGES * len(run)


def text_around(text: str, start: int, end: int) -> tuple[str, str]:
    """Up to ``AROUND`` characters on each side, without tokens cut in two."""
    low, high = max(0, start - AROUND), min(len(text), end + AROUND)
    if low and RUN.match(text[low - 1]) and (cut := RUN.match(text, low, start)):
        low = cut.end()
    if high < len(text) and RUN.match(text[high]):
        while high > end and RUN.match(text[high - 1]):
            high -= 1
    return text[low:start], text[end:high]


def candidates(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Tokens in a sensitive context outside ``spans``, with the text around.

    The lines of a wrapped key are tokens of their own, and the text around each
    is that around the whole key.
    """
    keys: list[list[tuple[int, int]]] = []
    at = 0
    for word in SENSITIVE.finditer(text):
        at, end, wrapped = max(at, word.start()), word.end() + REACH, None
        while run := RUN.search(text, at, end):
            start, at = run.start(), RUN.match(text, run.start()).end()
            if looks_random(text[start:at]):
                if not wrapped:
                    keys.append([])
                keys[-1].append((start, at))
                wrapped = WRAPPED.match(text, at)
                if wrapped:
                    at = wrapped.end()
                    end = max(end, at + 1)
            else:
                wrapped = None
    # Spans are in order of their starts, so those that start before a token's end
    # overlap it if the furthest of their ends lies behind its start.
    starts, ends = [s for _, s, _ in spans], list(accumulate((e for *_, e in spans), max, initial=0))
    out = []
    for key in keys:
        free = [(start, end) for start, end in key if ends[bisect_left(starts, end)] <= start]
        if free:
            before, after = text_around(text, key[0][0], key[-1][1])
            out += [{"start": s, "end": e, "before": before, "token": text[s:e], "after": after} for s, e in free]
    return out


def novelty(candidate: dict, dictionary: zstandard.ZstdCompressionDict) -> float:
    """Marginal compressed bytes of a token per byte of its length.

    Other copies of the token in the text around it don't make it less secret and
    are taken out first.
    A token longer than the text around it is as novel as its most novel part,
    as even random letters compress a little in bulk.
    """
    press = zstandard.ZstdCompressor(level=9, dict_data=dictionary)
    token = candidate["token"]
    around = [candidate[side].replace(token, "") for side in ("before", "after")]
    alone = len(press.compress("".join(around).encode("utf-8", "replace")))
    last = max(0, len(token) - AROUND)
    parts = (token[at : at + AROUND] for at in (*range(0, last, AROUND), last))
    return max((len(press.compress(p.join(around).encode("utf-8", "replace"))) - alone) / len(p) for p in parts)


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``(kind, start, end)`` by start and
    kind, for every row.  Positions are code points, ends exclusive.  A null
    text is empty; repeated rows stay."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            spans = [pattern_spans(t) for t in texts]
            others = [candidates(t, s) for t, s in zip(texts, spans, strict=True)]
            named = [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans]
            columns = [batch.column("doc_id"), pa.array(named, pa.list_(SPAN)), pa.array(others, pa.list_(CANDIDATE))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "spans", "others"])

    span = "array<struct<kind string, start long, end long>>"
    other = "array<struct<start long, end long, before string, token string, after string>>"
    found = materialize(docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, spans {span}, others {other}"))
    near = found.select("doc_id", F.explode("others").alias("o")).select("doc_id", F.concat_ws(" ", "o.before", "o.after").alias("t"))
    names = near.select("doc_id", F.explode(F.regexp_extract_all("t", F.lit("([A-Za-z_]{4,64})"))).alias("name")).distinct()
    common = names.groupBy("name").count().where("count > 1").orderBy(F.desc("count"), "name").limit(DICTIONARY_WORDS)
    known = " ".join(r.name for r in reversed(common.collect())).encode()

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = zstandard.ZstdCompressionDict(known or b"key token secret", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        for batch in batches:
            spans = batch.column("spans").to_pylist()
            for own, others in zip(spans, batch.column("others").to_pylist(), strict=True):
                own += [{"kind": "novel", "start": o["start"], "end": o["end"]} for o in others if novelty(o, words) >= MIN_NOVELTY]
                own.sort(key=lambda s: (s["start"], KINDS.index(s["kind"])))
            columns = [batch.column("doc_id"), pa.array(spans, pa.list_(SPAN))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "spans"])

    return found.mapInArrow(judge, f"doc_id long, spans {span}")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document, the number of spans of each pattern, a digest of the
    pattern spans and the list of all spans, written ``kind:start:end``."""
    written = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    base = "filter(spans, s -> s.kind != 'novel')"
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    return secret_spans(docs).select(
        "doc_id", *counts[:3], F.sha2(F.expr(written.format(base)), 256).alias("base_sha256"),
        F.expr(written.format("spans")).alias("spans"), counts[3],
    )
