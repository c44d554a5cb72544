"""Language identification by a string kernel.

Two texts are alike by the number of n-grams of one to three bytes that both contain (a blended-spectrum
presence kernel), divided by the root of both texts' numbers. Kernel ridge regression, one language against
the rest, is fitted in the space that a few landmark texts span (Nyström's approximation). All of it is
linear in a text's n-grams, so landmarks and coefficients fold into one weight per n-gram and language, and
a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.batches import slices, with_computed

#: Most labelled rows that a model is fitted on, spread evenly over the languages.
TRAINING_ROWS = 4_000
LANDMARKS = 400
#: N-grams told apart; of more, those that most landmarks hold.
FEATURES = 1 << 14
RIDGE = 0.1
UNKNOWN = "und"
#: Texts that make one matrix.
BATCH_ROWS = 512
#: Letters as they are, but A-Z in lower case; all other bytes below 128 read as a space.
FOLD = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_CODES = (1 << 8) + (1 << 16) + (1 << 24)


@dataclass
class Model:
    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def _grams(texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The number of bytes of each text with its two end marks, and the code of the n-gram of each length at each byte."""
    folded = [(t or "").encode().translate(FOLD) for t in texts]
    data = np.frombuffer(b"\0\0".join([*folded, b"\0\0"]), dtype=np.uint8).astype(np.int32)
    one, two, three = data[:-2], data[1:-1], data[2:]
    pair = one << 8 | two
    # A code with an end mark in it belongs to no text.
    codes = [one, np.where(two > 0, pair + (1 << 8), 0), np.where((two > 0) & (three > 0), (pair << 8 | three) + (1 << 8) + (1 << 16), 0)]
    return np.array([len(t) + 2 for t in folded]), [np.where(one > 0, c, 0) for c in codes]


def fit(docs: DataFrame, text: str = "text", language: str = "lang", rows: int = TRAINING_ROWS) -> Model:
    """Learn the languages of up to ``rows`` rows of ``docs``, chosen by a hash of ``doc_id``.

    The rows are spread evenly over the languages; of more languages than rows, the most frequent are learned.

    Rows without an id, text or language are left out. Without any rows the model knows no language.
    """
    known = docs.where(F.col(language).isNotNull() & F.col("doc_id").isNotNull())
    known = known.select("doc_id", F.col(language).cast("string").alias("language"), F.col(text).alias("text"))
    chance = F.xxhash64("doc_id")
    # A frequent language is thinned out before the shuffle, so that no task ranks all of its rows. There are at
    # most as many languages as rows in the sample, which bounds the table of their sizes.
    ids = known.select("doc_id", "language")
    sizes = ids.groupBy("language").count().orderBy(F.desc("count"), "language").limit(rows)
    likely = ids.join(F.broadcast(sizes), "language").where(F.pmod(chance, F.lit(1 << 20)) * F.col("count") < (2 * rows << 20))
    place = F.row_number().over(Window.partitionBy("language").orderBy(chance, "doc_id"))
    chosen = likely.select("doc_id", "language", place.alias("place")).orderBy("place", "language").limit(rows)
    chosen = chosen.groupBy("doc_id", "language").agg(F.min("place").alias("place"))

    def read(pieces: Iterable[pa.RecordBatch]):
        for piece in pieces:
            sets = []
            for value in piece.column("text").to_pylist():
                found = np.unique(np.concatenate(_grams([value])[1]))
                sets.append(found[found > 0].astype("<i4").tobytes())
            yield [pa.array(sets, pa.binary())]

    sample = with_computed(known.where("text is not null").join(F.broadcast(chosen), ["doc_id", "language"]), "text", {"grams": "binary"}, read)
    # Rows that repeat an id are all found, so the bound is set once more.
    sample = sample.drop("text").orderBy("place", "language", "grams").limit(rows).toPandas()
    sets = [np.frombuffer(g, dtype="<i4") for g in sample.grams]
    languages = sorted(sample.language.unique())
    if not languages:
        return Model([], np.empty(0, np.int32), np.empty((0, 0), np.float32), np.empty(0, np.float32))

    held, holders = np.unique(np.concatenate([np.empty(0, np.int32), *sets[:LANDMARKS]]), return_counts=True)
    grams = np.sort(held[np.argsort(-holders, kind="stable")[:FEATURES]])
    present = np.zeros((len(sets), len(grams)), dtype=np.float32)
    for row, found in zip(present, sets):
        row[np.isin(grams, found, assume_unique=True)] = 1
    present /= np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))

    landmarks = present[:LANDMARKS]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    real = values > 1e-6 * max(values.max(), 1e-6)
    basis = vectors[:, real] / np.sqrt(values[real])
    mapped = (present @ landmarks.T) @ basis
    target = (sample.language.to_numpy()[:, None] == np.array(languages)[None, :]).astype(np.float64)
    offset = target.mean(axis=0)
    ridge = mapped.T @ mapped + RIDGE * np.eye(mapped.shape[1])
    coefficients = basis @ np.linalg.solve(ridge, mapped.T @ (target - offset))
    return Model(languages, grams, (landmarks.T @ coefficients).astype(np.float32), offset.astype(np.float32))


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, one of the model's languages, and ``score`` from 0 to 1.

    Whole texts are read. A null text, and one without a letter, has the language "und" and score 0, as has
    every text if the model knows no language. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(pieces: Iterable[pa.RecordBatch]):
        model = shared.value
        column = np.full(_CODES, len(model.grams), dtype=np.uint16)
        column[model.grams] = np.arange(len(model.grams))
        for piece in pieces:
            names, scores = [], []
            texts = piece.column(text).to_pylist()
            for at in range(0, len(texts), BATCH_ROWS):
                lengths, codes = _grams(texts[at : at + BATCH_ROWS])
                present = np.zeros((len(lengths), len(model.grams) + 1), dtype=bool)
                begin = np.repeat(np.arange(len(lengths)) * present.shape[1], lengths)
                for code in codes:
                    present.reshape(-1)[begin + column[code[: len(begin)]]] = True
                found = present[:, :-1].astype(np.float32)
                size = np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))
                results = found @ model.weights / size + model.offset
                best = results.argmax(axis=1)
                names += [model.languages[i] for i in best.tolist()]
                scores.append(np.clip(results[np.arange(len(best)), best], 0, 1))
            yield [pa.array(names, pa.string()), pa.array(np.concatenate(scores).astype(np.float64))]

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    scored = with_computed(docs, text, {"lang_pred": "string", "score": "double"}, score)
    return scored.withColumns({
        "lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(letters, F.col("score")).otherwise(0.0),
    })
