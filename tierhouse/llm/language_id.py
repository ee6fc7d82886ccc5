"""Language identification with averaged hashed subword embeddings.

A text's letters are cut into overlapping subwords of three and four bytes that
may include the space before or after a word.  Each subword is hashed to one of
``BUCKETS`` embeddings; the text is the average of its subwords' embeddings, and
a linear softmax over it gives the language.  Embeddings and softmax are trained
together by stochastic gradient descent on a bounded sample of labelled rows.

Part of the sample is kept from training.  On it the softmax temperature is fitted, so
that the score is the chance of being right.  Texts with a score under ``LEAST_SCORE``
are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Label of texts without a letter.
UNDETERMINED = "und"
BUCKETS = 1 << 16
DIMENSIONS = 16
#: Bound of the training sample: so many labelled rows of each language, with their whole texts.
ROWS_PER_LANGUAGE = 1_000
EPOCHS = 6
BATCH_ROWS = 16
LEARNING_RATE = 5.0
CALIBRATION_SHARE = 0.25
#: Texts are rejected when their calibrated score makes a wrong language more likely than a right one.
LEAST_SCORE = 0.5

#: Bytes scored at a time.
_SLICE = 1 << 20
#: Lower-cased ASCII letters and bytes of other scripts stay, all else is a space.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """Per-subword logits (embedding times softmax weights) with their calibration."""

    languages: tuple[str, ...]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """One row of language probabilities for each text."""
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for start, rows, data in _slices(texts):
            buckets, at = _subwords(data)
            if len(buckets):
                row = rows[at]
                firsts = np.flatnonzero(np.diff(row, prepend=-1))
                sums[start + row[firsts]] += np.add.reduceat(self.logits[buckets], firsts, dtype=np.float64)
                counts[start + row[firsts]] += np.diff(firsts, append=len(row))
        return _softmax((sums / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _slices(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts as letters and spaces, a bounded number of bytes at a time.

    Gives the first row, each byte's row counted from it, and the bytes.  Every text
    is followed by a space; a long text continues with an overlap of one subword.
    """
    first, parts, size = 0, [], 0
    for row, text in enumerate(texts):
        data = (text or "").lower().encode("utf-8", "replace").translate(_LETTERS) + b" "
        for at in range(0, max(len(data) - 3, 1), _SLICE):
            if size >= _SLICE:
                yield first, np.repeat(np.arange(len(parts)), [len(p) for p in parts]), _array(parts)
                first, parts, size = row, [], 0
            elif at:
                yield first, np.repeat(np.arange(len(parts)), [len(p) for p in parts]), _array(parts)
                first, parts, size = row, [], 0
            parts.append(data[at : at + _SLICE + 3])
            size += len(parts[-1])
    if parts:
        yield first, np.repeat(np.arange(len(parts)), [len(p) for p in parts]), _array(parts)


def _array(parts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(parts), np.uint8)


def _subwords(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and position (of the second byte) of each subword, in text order."""
    if len(data) < 4:
        data = np.pad(data, (0, 4 - len(data)), constant_values=32)
    wide, inner = data.astype(np.uint32), data != 32
    three = wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D)
    four = three[:-1] * np.uint32(0x27D4EB2F) + wide[3:] * np.uint32(0x165667B1)
    both = np.empty((len(three), 2), np.uint32)
    both[:, 0], both[:-1, 1] = three, four
    used = np.zeros((len(three), 2), bool)
    used[:, 0] = inner[1:-1]
    used[:-1, 1] = inner[1:-2] & inner[2:-1]
    both ^= both >> np.uint32(15)
    both *= np.uint32(0x2C1B3C6D)
    at = np.flatnonzero(used)
    return (both.ravel()[at] >> np.uint32(16)).astype(np.intp), at // 2 + 1


def count_subwords(text: Column) -> Column:
    """Each whole text's subword buckets and how often each occurs, as bytes of two rows of integers."""

    @F.arrow_udf("binary")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for value in batch:
                times = np.zeros(BUCKETS, np.int64)
                for _, _, data in _slices([value.as_py()]):
                    times += np.bincount(_subwords(data)[0], minlength=BUCKETS)
                used = np.flatnonzero(times)
                rows.append(np.stack([used, times[used]]).astype(np.int32).tobytes())
            yield pa.array(rows, pa.binary())

    return count(text)


def labelled_sample(labelled: DataFrame, text: str, label: str, key: str) -> list[tuple[str, bytes]]:
    """A repeatable sample of at most ``ROWS_PER_LANGUAGE`` rows of each label.

    Rows are chosen by a hash of ``key`` and text.  Only labels and subword counts reach
    the driver, for a bounded number of rows of each language.
    """
    usable = labelled.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in labelled.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return []
    order = F.xxhash64(F.col(key), F.col(text), F.lit("sample"))
    share = F.element_at(
        F.create_map(*[F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(1.0, ROWS_PER_LANGUAGE / n))]),
        F.col(label),
    )
    chosen = usable.where((order / F.lit(float(1 << 63)) + 1) / 2 <= share)
    rows = chosen.select(F.col(label), order, count_subwords(F.col(text))).collect()
    kept: dict[str, int] = {}
    sample = []
    for lang, _, buckets in sorted(rows, key=lambda r: (r[1], r[0], r[2])):
        if (n := kept.get(lang, 0)) < ROWS_PER_LANGUAGE:
            kept[lang] = n + 1
            sample.append((lang, buckets))
    return sample


def train(sample: list[tuple[str, bytes]], seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent, then calibrate.

    Without labelled text every language is ``und``.
    """
    languages = tuple(sorted({lang for lang, _ in sample}))
    if not languages:
        return LanguageModel((UNDETERMINED,), np.zeros((BUCKETS, 1)), np.zeros(1), 1.0)
    rng = np.random.default_rng(seed)
    truth = np.array([languages.index(lang) for lang, _ in sample])
    counted = [np.frombuffer(counts, np.int32).reshape(2, -1) for _, counts in sample]
    subwords = [buckets for buckets, _ in counted]
    shares = [(times / max(times.sum(), 1)).astype(np.float32) for _, times in counted]
    order = rng.permutation(len(sample))
    held = order[: int(len(order) * CALIBRATION_SHARE)]
    fitted = order[len(held) :]

    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps = [fitted[i : i + BATCH_ROWS] for i in range(0, len(fitted), BATCH_ROWS)]
    for epoch in range(EPOCHS):
        for k in rng.permutation(len(steps)):
            rows, rate = steps[k], LEARNING_RATE * (1 - epoch / EPOCHS)
            sizes = np.array([len(subwords[r]) for r in rows])
            flat, share = np.concatenate([subwords[r] for r in rows]), np.concatenate([shares[r] for r in rows])[:, None]
            hidden = np.add.reduceat(vectors[flat] * share, np.cumsum(sizes) - sizes)
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(rows)), truth[rows]] -= 1
            back = error @ weights.T
            weights -= rate * hidden.T @ error / len(rows)
            bias -= rate * error.mean(axis=0)
            np.add.at(vectors, flat, (share * np.repeat(-rate * back, sizes, axis=0)).astype(np.float32))

    logits = vectors @ weights
    held = held if len(held) else fitted
    raw = np.array([shares[r] @ logits[subwords[r]] for r in held], np.float64) + bias
    right = np.arange(len(held)), truth[held]
    grid = np.geomspace(0.5, 20, 40)  # sharper scores than trained are never wanted
    loss = [-np.log(_softmax(raw / t)[right] + 1e-12).mean() for t in grid]
    return LanguageModel(languages, logits, bias, float(grid[int(np.argmin(loss))]))


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Learn the languages of a labelled table; rows without text or label are not used."""
    return train(labelled_sample(labelled, text, label, key))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted`` to ``docs``.

    Null texts and texts without a letter get ``und``, score 0, and are not accepted; so do
    all texts if the model knows no language.
    Columns of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for batch in batches:
            chances = own.probabilities(batch.to_pylist())
            best = chances.argmax(axis=1) if len(batch) else np.empty(0, int)
            langs = pa.array([own.languages[i] for i in best], pa.string())
            yield pa.StructArray.from_arrays([langs, pa.array(chances[np.arange(len(best)), best])], ["lang", "score"])

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(model.languages != (UNDETERMINED,))
    found = docs.withColumn("_language", predict(F.col(text))).withColumn("_letters", has_letter)
    return found.withColumns(
        {
            "lang_pred": F.when(F.col("_letters"), F.col("_language.lang")).otherwise(F.lit(UNDETERMINED)),
            "lang_score": F.when(F.col("_letters"), F.col("_language.score")).otherwise(F.lit(0.0)),
            "lang_accepted": F.col("_letters") & (F.col("_language.score") >= F.lit(LEAST_SCORE)),
        }
    ).drop("_language", "_letters")
