"""The corpus operators applied to the tables of a folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import (
    chat_format,
    decontamination,
    license_scan,
    line_dedup,
    quality_classifier,
    quality_rules,
    secret_scan,
    sentencepiece_codec,
    sharding,
    simhash,
    substring_dedup,
    token_alignment,
    vector_codes,
)
from podium.llm.tables import read_table
from podium.workspace import work_dir


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Per document, how many words lie in passages of test items, which items, and whether that is a contamination."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = decontamination.with_passages(docs, read_table(spark, base, "benchmark"), "found")
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        decontamination.hit_words(F.col("found")).alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("found")).alias("contaminated"),
        "found.first",
        "found.last",
    )


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per document, its lines, how many of them go because an earlier document has them, and a digest of the rest."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return line_dedup.with_deduplicated_lines(docs, "lines").select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.coalesce("lines.text", F.lit("")), 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, base, "documents")).withColumnRenamed("id", "doc_id")


def repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """Per document, how much of it lies in strings of 400 bytes that occur more than once, and a digest of the rest."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return substring_dedup.with_remainders(docs, "rest").select(
        "doc_id", "rest.n_bytes", "rest.n_removed", "rest.n_spans", F.sha2("rest.kept", 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the counts its quality is judged by, and whether it is kept."""
    docs = quality_rules.judged(read_table(spark, base, "documents"))
    return docs.withColumnRenamed("id", "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def vocabulary_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the ids of its pieces, how many there are, and whether decoding them gives the text back."""
    vocabulary = sentencepiece_codec.read_vocabulary(vocabulary_path())
    return sentencepiece_codec.with_ids(spark, vocabulary, read_table(spark, base, "documents"))


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Per document, how a byte-level vocabulary and one of pieces cut its text, and how usual the links between their tokens are."""
    byte_level = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    digest = lambda groups: F.when(groups != "", F.sha2(groups, 256)).otherwise("")
    found = token_alignment.alignments(read_table(spark, base, "documents"), byte_level, vocabulary_path(), kept=digest)
    return found.withColumnsRenamed({"id": "doc_id", "groups": "groups_sha256"})


def compressed_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Per vector, its code of 16 bytes, the error of that, the errors of its label together, and a digest of the codebooks."""
    rows = vector_codes.usable(read_table(spark, base, "embeddings"))
    books = vector_codes.codebooks(rows)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return vector_codes.coded(rows, books).select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


#: Documents that score less are taken for bad ones.
GOOD_SCORE = 0.3


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the chance that its text is a good one. A fifth of the labels is held out to judge the scores by."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality_classifier.trained(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_classifier.score(docs, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def secrets_in_documents(spark: SparkSession, base: str, ledger: str | None = None) -> DataFrame:
    """Per document, how many credentials of each common kind it holds, and where all of them stand.

    Runs that name the same ``ledger`` folder scan only texts that are new to it.
    """
    found = secret_scan.scanned(read_table(spark, base, "documents"), ledger or work_dir(spark, "secret-ledger"))
    kinds = ["assign", "access", "hex"]
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base_spans = F.filter("findings", lambda x: x["kind"].isin(kinds))
    return found.select(F.col("id").alias("doc_id"), *map(count, kinds), F.sha2(listed(base_spans), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the license phrases and notices it holds."""
    found = license_scan.license_notices(read_table(spark, base, "documents"))
    labels = list(license_scan.PHRASES)
    places = F.concat(*(F.col("places")[x] for x in labels))
    phrases = F.array_compact(F.array(*(F.when(F.size(F.col("places")[x]) > 0, x) for x in labels)))
    notices = F.coalesce(F.transform("matches", lambda m: m["label"]), F.array().cast("array<string>"))
    best = F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size(places).cast("bigint").alias("n_base"),
        F.array_min(places).cast("bigint").alias("first_word"),
        F.array_max(places).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(phrases), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(phrases, notices)), ",").alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(best).alias("score"),
    )


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents, each with the one of 64 shards it belongs to."""
    return sharding.placed(read_table(spark, base, "documents"), [f"shard-{i:03}" for i in range(64)])


def formatted_conversations(spark: SparkSession, base: str) -> DataFrame:
    """The turns of all conversations with their speakers' roles, in the format that training reads."""
    turns = chat_format.canonical_turns(read_table(spark, base, "conversations"))
    return turns.select(F.col("conversation").alias("conv_id"), "turn", "place", "role", "rendered")
