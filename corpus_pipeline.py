"""Clean and tokenise a document collection for language-model training.

The stages run one after another, each on all that the one before kept:

1. toxicity: documents that the lexicon calls toxic go;
2. near duplicates: one document of each group of similar texts stays;
3. benchmark: documents that hold a test item go;
4. secrets: credentials and other random strings in the texts are masked;
5. tokens: the texts become token ids.

All stages but the last return the columns of ``documents``.  ``run`` writes each stage's result
as Parquet below ``spark.checkpoint.dir`` and reads it again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import bpe_codec, decontamination, secret_scan, simhash_dedup, toxicity
from cardwatch.llm.bpe import Vocabulary
from cardwatch.session import materialize


def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary.from_tiktoken(f"{os.environ['TOKENIZER_DIR']}/{name}.tiktoken")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half; NULL and empty texts stay."""
    lexicon = toxicity.learn_lexicon(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score(spark, F.col("text"), lexicon) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, secrets in their texts replaced by a mask and ``n_chars`` counted anew."""
    masked = docs.withColumn("text", secret_scan.masked_text(spark, F.col("text"), _vocabulary("byte_bpe_50k")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Per document its id, token count and ids as packed little-endian unsigned 32-bit integers."""
    tokens = bpe_codec.encode_documents(docs, _vocabulary("byte_bpe_multi_50k"))
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
