"""The corpus operators applied to whole stored tables with production settings.

Each function takes the session and the folder of the Parquet tables.  Vocabulary files come
from the folder in the environment variable TOKENIZER_DIR unless another is given.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import (
    bpe_codec,
    centroid_clusters,
    chat_windows,
    decontamination,
    language_id,
    lexical_search,
    secret_scan,
    sharding,
    simhash_dedup,
    toxicity,
    vector_dedup,
    weighted_fingerprints,
)
from cardwatch.llm import token_counts as counts
from cardwatch.llm.bpe import Vocabulary
from cardwatch.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(id_col: str, parts: int):
    """Which of ``parts`` folds a row belongs to, by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = _table(spark, folder, "documents")
    held_out = _remainder("doc_id", 3) == 1
    model = language_id.train(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def secrets_in_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Secrets of every document: how many of each known form, where, and a digest of those places."""
    vocabulary = Vocabulary.from_tiktoken(f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"), vocabulary)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(of_kind(k) for k in ("assign", "access", "hex")),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; ``held_out`` marks the rest."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    lexicon = toxicity.learn_lexicon(docs, labels.where(_remainder("doc_id", 5) != 0))
    scored = toxicity.score_toxicity(docs, lexicon)
    return scored.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it is longer than 512 tokens."""
    vocabulary = Vocabulary.from_tokenizer_json(f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return counts.token_counts(_table(spark, folder, "documents"), vocabulary)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the decoded bytes."""
    vocabulary = Vocabulary.from_tiktoken(
        f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    )
    tokens = bpe_codec.encode_documents(_table(spark, folder, "documents"), vocabulary)
    return bpe_codec.decode_documents(tokens, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    groups = simhash_dedup.near_duplicates(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the items and how much of them is there."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every embedding at a cosine of 0.9 or more, and the smallest id among those it is tied to."""
    return vector_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What the formatted windows of each conversation hold, read back from them.

    Per conversation: its turns and a digest of them, the learned code points and a digest of the
    learned text, and the length of all windows.
    """
    windows = chat_windows.chat_windows(turns)
    read = windows.select(
        "conv_id",
        F.struct(
            "window",
            chat_windows.new_turns(windows).alias("turns"),
            chat_windows.learned_text(windows).alias("learned"),
            F.length("formatted").cast("long").alias("chars"),
        ).alias("part"),
    )
    parts = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    turn_list = F.flatten(F.transform("parts", lambda p: p["turns"]))
    lines = F.transform("turn_list", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        parts.withColumn("turn_list", turn_list)
        .withColumn("learned", F.array_join(F.transform("parts", lambda p: p["learned"]), ""))
        .select(
            "conv_id",
            F.size("turn_list").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["chars"]).alias("formatted_chars"),
        )
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of eight shards of equal row counts, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("text_md5"),
    )
    return sharding.balanced_shards(docs, "doc_id", "text_md5").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    ranked = lexical_search.search(_table(spark, folder, "benchmark"), _table(spark, folder, "documents"))
    return ranked.select("item_id", "rank", "doc_id", "score")


def compared_fingerprints(texts: DataFrame) -> DataFrame:
    """How alike the fingerprints of texts, of edited versions and of other texts are.

    ``texts`` has ``doc_id`` and three texts: ``text``, ``edited`` and ``next_text``.
    """
    marks = weighted_fingerprints.fingerprints(F.col("text"), F.col("edited"), F.col("next_text"))
    marked = texts.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), marks.alias("marks")
    )
    own, edited, following = (F.col("marks")[i] for i in range(3))
    return marked.select(
        "doc_id", "n_chars", "edited_sha256",
        F.lower(F.hex(own)).alias("fingerprint"), F.lower(F.hex(edited)).alias("edited_fingerprint"),
        weighted_fingerprints.likeness(own, edited).alias("near_edited"),
        weighted_fingerprints.likeness(own, following).alias("near_next"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster and squared distance, how tight the clusters are, and their centroids' digests."""
    assigned, centroids = centroid_clusters.cluster_vectors(_table(spark, folder, "embeddings"))
    assigned = materialize(assigned, "clusters")
    spread = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    of_clusters = spark.createDataFrame(
        [(k, n, sum(spread.values()), digests[k]) for k, n in spread.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(of_clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
