"""Document quality by co-training two classifiers on separate views.

One classifier sees the text (hashed pairs of bytes), the other the page's
metadata: source, language and layout figures.  Both start from the labelled
documents.  In each round both classifiers judge every unlabelled document of the
corpus, and each learns from a choice of those the other one is sure of, spread
over sources and languages.  The views' scores are calibrated and combined on
labelled documents that neither was trained on, and the result scores the whole
corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.settings import materialize
from sensorflow.shipping import ship_by_value

ship_by_value(__name__)

TEXT_FEATURES = 1024
NAME_FEATURES = 64
# Bytes below which a text says little about its quality.
SHORT = 30
# Rows that are turned into doubles at once when a classifier is fitted.
FITTED_ROWS = 1024
# How sure a classifier must be of a document to teach it to the other one.
SURE = 0.95
# Documents of one source, language and label that can be taught at most.
PLACES = 256
CLASSES = ("letter", "capital", "digit", "space", "line", "symbol", "foreign")


class Model(NamedTuple):
    """Weights of both views, each with its bias last, and of their combination."""

    text: np.ndarray
    metadata: np.ndarray
    combine: np.ndarray


def text_features(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed pairs of neighbouring bytes, then
    how much of the text repeats: words seen before, the commonest word, pairs
    of words seen before, and words in capitals."""
    data = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    pairs = (data[:-1] << 8 | data[1:]) * np.uint32(2654435761) >> np.uint32(22)
    shares = np.sqrt(np.bincount(pairs, minlength=TEXT_FEATURES) / (len(pairs) + SHORT))
    words = text.split()
    n, counts = max(len(words), 1), Counter(words)
    again = len(words) - len(counts), max(len(words) - 1, 0) - len(set(zip(words, words[1:], strict=False)))
    capitals = sum(map(bytes.isupper, counts))
    repeats = [again[0] / n, max(counts.values(), default=0) / (n + 5), again[1] / n, capitals / n]
    return np.r_[shares, repeats].astype(np.float32)


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, CLASSES.index("symbol"))
    kinds[128:] = CLASSES.index("foreign")
    for kind, members in (("letter", range(97, 123)), ("capital", range(65, 91)), ("digit", range(48, 58)), ("space", (32, 9)), ("line", (10,))):
        kinds[list(members)] = CLASSES.index(kind)
    return kinds


BYTE_CLASS = _byte_classes()


def metadata_features(text: bytes, source: str | None, lang: str | None) -> np.ndarray:
    """Source and language by hash, and the layout: length, and shares of
    letters, capitals, digits, spaces, line ends, symbols and other characters."""
    out = np.zeros(NAME_FEATURES + len(CLASSES) + 1, dtype=np.float32)
    for kind, name in (("source", source), ("lang", lang)):
        out[zlib.crc32(f"{kind}={name}".encode("utf-8", "replace")) % NAME_FEATURES] += 1
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    out[NAME_FEATURES:-1] = np.sqrt(np.bincount(BYTE_CLASS, counts, len(CLASSES)) / (len(text) + SHORT))
    out[-1] = np.log1p(len(text)) / 10
    return out


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, steps: int = 12, balanced: bool = True
) -> np.ndarray:
    """Logistic regression by Newton's method.  With ``balanced``, both classes
    weigh the same; otherwise the result is calibrated to their shares."""
    weight = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    weight = weight if balanced else np.full(len(labels), 1 / len(labels))
    penalty = np.r_[np.full(features.shape[1], ridge), 1e-9]
    w = np.zeros(features.shape[1] + 1)
    for _ in range(steps):
        slope, curve = penalty * w, np.diag(penalty)
        # A few rows at a time, so that the driver holds the features once.
        for at in range(0, len(features), FITTED_ROWS):
            part = slice(at, at + FITTED_ROWS)
            x = np.c_[features[part], np.ones(len(features[part]))].astype(np.float64)
            p = _chance(x @ w)
            slope += x.T @ (weight[part] * (p - labels[part]))
            curve += (x * (weight[part] * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _logit(features: np.ndarray, w: np.ndarray) -> np.ndarray:
    return features @ w[:-1] + w[-1]


class Examples(NamedTuple):
    """Features of both views, and the documents' labels."""

    text: np.ndarray
    metadata: np.ndarray
    labels: np.ndarray


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000, taught: int = 4000, rounds: int = 2) -> Model | None:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of the id, and in
    each round on at most ``taught`` that the classifiers taught each other.

    A fifth of the labelled documents is kept for combining the views.  ``labels``
    has ``doc_id`` and ``quality`` (1 good, 0 bad); ids with null or contradicting
    labels count as unlabelled.  None if either class is missing.
    """
    clear = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
    clear = clear.where("quality = other and quality in (0, 1)").select("doc_id", "quality")
    order = F.xxhash64("doc_id", F.lit(42))
    known = _examples(docs, clear.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(order).limit(sample))
    # Combining the views needs both classes among every fifth labelled row.
    if not {0, 1} <= set(known.labels[::5]):
        return None
    held = np.arange(len(known.labels)) % 5 == 0
    own = Examples(*(part[~held] for part in known))
    views = [fit_logistic(view, own.labels) for view in own[:2]]
    for _ in range(rounds):
        sure = _sure_documents(docs, clear, views, taught)
        for pupil, teacher in enumerate(("metadata", "text")):
            lesson = _examples(docs, sure.where(F.col("teacher") == teacher).select("doc_id", "quality"))
            views[pupil] = fit_logistic(np.concatenate([own[pupil], lesson[pupil]]), np.concatenate([own.labels, lesson.labels]))
    both = np.stack([_logit(view[held], w) for view, w in zip(known[:2], views, strict=True)], axis=1)
    return Model(*views, fit_logistic(both, known.labels[held], ridge=1e-2, balanced=False))


def _examples(docs: DataFrame, chosen: DataFrame) -> Examples:
    """The features of a bounded choice of documents (``doc_id``, ``quality``)."""

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_views(r) for r in batch.to_pylist()]
            packed = [pa.array([r[i].tobytes() for r in rows], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), *packed], names=["doc_id", "quality", "text", "metadata"]
            )

    picked = _inputs(docs).join(F.broadcast(chosen), "doc_id").withColumn("quality", F.col("quality").cast("int"))
    rows = (
        picked.mapInArrow(features, "doc_id long, quality int, text binary, metadata binary")
        .groupBy("doc_id", "quality").agg(F.min(F.struct("text", "metadata")).alias("f")).orderBy("doc_id")
        .select("quality", "f.*").toArrow()
    )
    widths = len(text_features(b"")), len(metadata_features(b"", None, None))
    views = [np.frombuffer(b"".join(rows.column(n).to_pylist()), np.float32).reshape(-1, w) for n, w in zip(("text", "metadata"), widths, strict=True)]
    return Examples(*views, rows.column("quality").to_numpy())


def _sure_documents(docs: DataFrame, labelled: DataFrame, views: list[np.ndarray], taught: int) -> DataFrame:
    """Unlabelled documents that one view is sure of: ``doc_id``, ``teacher`` and ``quality``.

    All of ``docs`` are judged, and the labelled ones left out afterwards, when there
    are no texts to shuffle.  Of each source, language and label up to ``PLACES``
    are candidates, so a rare kind of document is taught as well as a common one;
    of these, ``taught`` are taken by a hash of the id.
    """

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = [[_chance(_logit(v, w)) for v, w in zip(_views(r), views, strict=True)] for r in batch.to_pylist()]
            columns = [pa.array(c) for c in np.array(chances).reshape(-1, 2).T]
            names = ["doc_id", "source", "lang"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *columns], names=[*names, "text", "metadata"])

    judged = _inputs(docs.where("doc_id is not null")).mapInArrow(judge, "doc_id long, source string, lang string, text double, metadata double")
    chance = F.explode(F.create_map(F.lit("text"), F.col("text"), F.lit("metadata"), F.col("metadata"))).alias("teacher", "chance")
    sure = judged.select("doc_id", "source", "lang", chance).where(F.abs(F.col("chance") - 0.5) >= SURE - 0.5)
    sure = sure.join(labelled, "doc_id", "left_anti")
    number = F.xxhash64("doc_id", F.lit(43))
    kind = ["teacher", (F.col("chance") > 0.5).cast("int").alias("quality"), "source", "lang", F.pmod(number, F.lit(PLACES)).alias("place")]
    first = sure.groupBy(*kind).agg(F.min(F.struct(number.alias("number"), "doc_id")).alias("first"))
    chosen = first.orderBy("first.number", "teacher").limit(taught).select("first.doc_id", "teacher", "quality")
    return materialize(chosen)


def _inputs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), "source", "lang")


def _views(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return text_features(row["text"]), metadata_features(row["text"], row["source"], row["lang"])


def _scores(rows: Iterable[dict], model: Model) -> np.ndarray:
    """Columns: the text view, the metadata view, and both combined."""
    logits = np.array([[_logit(v, w) for v, w in zip(_views(r), model, strict=False)] for r in rows]).reshape(-1, 2)
    return _chance(np.c_[logits, _logit(logits, model.combine)])


def score_quality(docs: DataFrame, model: Model | None, threshold: float = 0.5) -> DataFrame:
    """Per document: ``doc_id``, ``text_score``, ``metadata_score``, ``score``
    (the chance that it is good) and ``keep``.

    A text without a word (or null) scores zero.  Without a model, because a
    class has no labels, every other document scores one.  Repeated rows stay.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [pa.array(c) for c in _judge(batch, model).T]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns], names=["doc_id", "text_score", "metadata_score", "score"]
            )

    scored = _inputs(docs).mapInArrow(score, "doc_id long, text_score double, metadata_score double, score double")
    return scored.withColumn("keep", F.col("score") >= threshold)


def _judge(batch: pa.RecordBatch, model: Model | None) -> np.ndarray:
    names = ["text", "source", "lang"]
    rows = [dict(zip(names, r, strict=True)) for r in zip(*(batch.column(n).to_pylist() for n in names), strict=True)]
    for row in rows:
        row["text"] = row["text"].encode("utf-8", "replace") if isinstance(row["text"], str) else row["text"] or b""
    scores = _scores(rows, model) if model else np.ones((len(rows), 3))
    scores[[not r["text"].strip() for r in rows]] = 0
    return scores


def keep_good(docs: DataFrame, model: Model | None, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents scored below ``threshold``."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                wanted = [part.column(i) for i in places]
                scores = _judge(pa.RecordBatch.from_arrays(wanted, names=["text", "source", "lang"]), model)
                yield part.filter(pa.array(scores[:, 2] >= threshold))

    places = [docs.columns.index(c) for c in ("text", "source", "lang")]
    return docs.mapInArrow(keep, docs.schema)
