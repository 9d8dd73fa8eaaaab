"""Prepares a training corpus: raw documents in, vocabulary ids of a deduplicated source mix out.

Each stage is a function of (spark, docs, folder); its result is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.language_id import UNKNOWN, fit_language_model, predict_language
from tierline.llm.line_dedup import drop_repeated_lines
from tierline.llm.sentencepiece_codec import encode_documents, read_model
from tierline.llm.simhash_dedup import group_near_duplicates
from tierline.llm.source_mix import mix_sources
from tierline.session import new_workspace

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Least posterior probability of a language; a guess among a few is above it.
LEAST_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in missing language labels."""
    model = fit_language_model(docs, "doc_id", "text", "lang")
    known = predict_language(docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one occurrence of lines that say nearly the same; every document stays, perhaps empty."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with nearly the same wording, keep the one with the smallest id."""
    groups = group_near_duplicates(docs, shingle=3, max_distance=2)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*COLUMNS)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words."""
    mixed = mix_sources(docs, keep=COLUMNS[1:]).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(*COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write each document as vocabulary ids."""
    encoded = encode_documents(docs, read_model("piece_bpe_32k.model"))
    return encoded.select("doc_id", "lang", "source", F.size("piece_ids").alias("n_pieces"), "piece_ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("source mix", mix_to_target_weights),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    workspace = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{workspace}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
