"""The corpus operators as jobs over a folder of Parquet tables, each with its production settings.

Every function takes ``(spark, data_dir)`` and returns one row per document, vector, piece or conversation:
ids, counts, scores and digests of what the operator made, so results can be compared without the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm import chat, decontamination, id_files, near_duplicates, neighbours, packing, \
    pieces, repeated_passages, secret_scan, toxicity, whitening
from fieldwork.sources.tables import fresh_dir, materialize, read_table


def _in_fold(doc_id: str, folds: int):
    """Whether a document is in the held-out fold 0 of ``folds``, dealt by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the place and similarity of the best match."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"),
                                      read_table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for measuring the scores."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.where(~_in_fold("doc_id", 5)))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", _in_fold("doc_id", 5).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 or more words that occur elsewhere too."""
    cleaned = repeated_passages.remove_repeated(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed",
                          F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Write every example of all conversations with its whole context, and digest what was written."""
    spark = conversations.sparkSession
    turns = materialize(chat.formatted_turns(conversations), fresh_dir(spark, "chat-turns"))
    examples = chat.prefix_examples(turns)
    written = materialize(chat.example_texts(turns, examples), fresh_dir(spark, "chat-examples"))
    later = materialize(chat.later_turns(turns, examples), fresh_dir(spark, "chat-later-turns"))
    return chat.conversation_digests(written, later)


def written_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document to files, and read each one's place and checksum back."""
    path = fresh_dir(spark, "token-ids")
    id_files.write_ids(read_table(spark, data_dir, "documents"), path)
    return id_files.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 2048 tokens, with the checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and all spans, in code points."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan(docs).drop("text")
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in SentencePiece ids, and the text that they spell, as digests."""
    encoded = pieces.encode_documents(read_table(spark, data_dir, "documents"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return pieces.decode_documents(encoded).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the four main directions of all distinct ones, each scaled to unit variance."""
    whitened = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
