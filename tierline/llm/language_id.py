"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.text import free_name

#: Buckets that n-grams are hashed into.
BUCKETS = 1 << 15
#: N-gram lengths, in characters.
LENGTHS = (1, 2, 3)
#: Characters of a text handled at once, so that memory stays bounded for any text.
PIECE = 1_000_000
#: Expected number of labelled texts of each language that a model is fitted on.
TRAINING_TEXTS = 5_000
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, their log priors and log P(bucket | language) by bucket and language."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


@cache
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> np.ndarray:
    """Occurrences of each n-gram bucket in a whole text; all but letters count as spaces."""
    counts = np.zeros(BUCKETS, np.int64)
    overlap = max(LENGTHS) - 1
    for at in range(0, len(text), PIECE):
        piece = np.frombuffer(text[at : at + PIECE + overlap].lower().encode("utf-32-le"), np.uint32)
        piece = np.where(letters()[piece], piece, 32).astype(np.uint64)
        hashed = np.zeros(len(piece), np.uint64)
        for n in range(1, max(LENGTHS) + 1):
            hashed = hashed[: len(piece) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + piece[n - 1 :] + np.uint64(n)
            if n in LENGTHS:
                # The n-grams that start in the overlap are counted with the next piece.
                own = hashed[:PIECE] * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(49)
                counts += np.bincount(own.astype(np.int64), minlength=BUCKETS)
            if len(piece) <= n:
                break
    return counts


def fit_language_model(
    labelled: DataFrame, id_col: str, text_col: str, lang_col: str, training_texts: int = TRAINING_TEXTS
) -> LanguageModel:
    """Fit a model on about ``training_texts`` texts of each language.

    The sample is chosen by a hash of the id, so it is the same in each run;
    languages with fewer texts use them all.  N-grams are counted in parallel;
    the driver gets one number per language and bucket.
    """
    labelled = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0)))
    size = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("lang")]
    sample = labelled.where(F.pmod(F.xxhash64("id"), size) < training_texts).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                lang = lang.as_py()
                totals[lang] = totals.get(lang, 0) + ngram_counts(text.as_py())
        for lang, counts in totals.items():
            buckets = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(buckets)), "bucket": buckets, "n": counts[buckets]}
            )

    counted = sample.mapInArrow(count, "lang string, bucket long, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.ones((BUCKETS, len(languages)))
    column = {lang: i for i, lang in enumerate(languages)}
    counts[table["bucket"].to_numpy(np.int64), table["lang"].map(column).to_numpy(np.int64)] += table["n"]
    priors = np.array([sizes[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(priors / priors.sum()), np.log(counts / counts.sum(axis=0)))


def score_text(model: LanguageModel, text: str) -> tuple[str, float]:
    """Most likely language of a text and its posterior probability."""
    counts = ngram_counts(text)
    present = np.flatnonzero(counts)
    logs = model.priors + counts[present] @ model.weights[present]
    best = int(np.argmax(logs))
    return model.languages[best], float(1 / np.exp(logs - logs[best]).sum())


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row, from its whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when no language was learned.  Columns of these names are replaced.
    Repeated rows are predicted each by itself; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang string, score double"

    @F.arrow_udf(schema)
    def predict(texts: pa.Array) -> pa.Array:
        learned = shared.value
        found = [
            score_text(learned, text) if learned.languages and text is not None else (UNKNOWN, 0.0)
            for text in (t.as_py() for t in texts)
        ]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            names=["lang", "score"],
        )

    # Else Spark would predict again wherever the result is used, such as in a later filter.
    predict = predict.asNondeterministic()
    spoken = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    found = free_name(docs, "found")
    return docs.withColumn(found, predict(spoken)).select(
        *kept, F.col(f"{found}.lang").alias("lang_pred"), F.col(f"{found}.score").alias("score")
    )


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_language_model(docs.where(~held_out()), "doc_id", "text", "lang")
    return predict_language(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")
