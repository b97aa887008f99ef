"""The corpus jobs: functions of (spark, root), where ``root`` holds one
``<table>.parquet`` per table, each returning a DataFrame over the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.llm import (
    bpe,
    chat,
    language,
    lexical,
    licenses,
    neighbours,
    order_minhash,
    packing,
    sharding,
    simhash,
    spelling,
    token_counts,
    toxicity,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(column: str, folds: int) -> Column:
    """A stable fold number from the key's text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the labelled
    ones; ``held_out`` marks the fifth that the model never saw."""
    docs = table(spark, root, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    model = language.fit_languages(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.predict_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score", "found.evidence")


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts that ``labels`` marks as toxic or ordinary."""
    marks = labels.select(F.col("doc_id").alias("labelled_id"), F.col("toxic").alias("marked_toxic"))
    return docs.join(marks, F.col("doc_id") == F.col("labelled_id"), "inner").select(
        "doc_id", "text", F.col("marked_toxic").alias("toxic")
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labelled ones;
    ``held_out`` marks the quarter whose labels were never used."""
    docs = table(spark, root, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    labels = table(spark, root, "labels").where(fold("doc_id", 4) != 2)
    model = toxicity.fit_toxicity(labelled_documents(docs, labels))
    scored = docs.select("doc_id", "held_out", toxicity.toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash of every document and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's ids and the text that they decode to, as counts and digests."""
    path = bpe.vocabulary_file()
    coded = table(spark, root, "documents").select("doc_id", bpe.round_trip_column("text", path).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        (F.length("ids") / bpe.ID_BYTES).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of all documents, each with a checksum of its ids."""
    packed = packing.pack(table(spark, root, "documents"), bpe.vocabulary_file())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many unigram tokens every document has."""
    path = bpe.vocabulary_file("piece_bpe_32k.model")
    return table(spark, root, "documents").select("doc_id", token_counts.token_count_column("text", path).alias("n_tokens"))


def sharded_documents(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Every document's place in a uniform shuffle over ``shards`` shards of equal row counts."""
    placed = sharding.shuffle_into_shards(table(spark, root, "documents"), shards)
    return placed.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def edit_likeness(rows: DataFrame) -> DataFrame:
    """Fingerprints of documents and of their edited versions, and how alike a document is to
    its edited version and to another document. ``rows`` has ``doc_id``, ``text``,
    ``edited`` and ``other``."""
    own, edited, other = (order_minhash.order_minhash(F.col(c)) for c in ("text", "edited", "other"))
    prints = rows.select("doc_id", "text", "edited", own.alias("own"), edited.alias("changed"), other.alias("next"))
    return prints.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")).cast("binary"), 256).alias("edited_sha256"),
        order_minhash.as_text(F.col("own")).alias("fingerprint"),
        order_minhash.as_text(F.col("changed")).alias("edited_fingerprint"),
        order_minhash.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        order_minhash.likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all conversations and of their learned text, read back from the formatted
    form. ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``."""
    messages = chat.replies_in_order(turns)
    formatted = chat.format_paths(messages, chat.choose_paths(messages))
    read = formatted.select(
        F.col("conv").alias("conv_id"),
        "formatted",
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    written = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(written, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.search(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of all texts that are seven letters or longer and occur twice or more, each
    with the frequent word that it is a variant of."""
    return spelling.group_variants(spelling.count_words(docs))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that every document names or quotes. ``n_base`` and the two places after it
    are about the phrases that name one."""
    found = licenses.scan(table(spark, root, "documents"))
    phrases = F.filter("spans", lambda s: s["phrase"])
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    first = F.transform(phrases, lambda s: s["first"].cast("bigint"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"),
        names(phrases).alias("base_labels"),
        names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical.search(table(spark, root, "documents"), table(spark, root, "benchmark"))
