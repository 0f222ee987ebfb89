"""The text operators applied to a folder of stored tables.

Every query takes ``(spark, base)``, reads whole tables under ``base`` and
derives short digests from the operators' real outputs, so that results are
easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darna.llm import bpe, decontamination, fingerprints, language, language_model, near_duplicates, repeated_text, secrets, token_files, toxicity, url_filter
from darna.session import bound_batches, run_dir

END_OF_TEXT = 2
TOXIC_FROM = 0.7
NEAR_PERCENT = 85
# Host, beginning of the path, verdict.
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{base}/{name}.parquet")


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats passages of the evaluation items, and of which items."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, base, "benchmark"))
    return found.select("doc_id", "leak.n_words", "leak.n_hit", F.size("leak.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "leak.items"), 256).alias("items_sha256"),
                        (F.col("leak.n_hit") > 0).alias("contaminated"))


def token_file_contents(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token-id files, read them back and give each document's place and checksum."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, base, "documents"), path, bpe.tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document with the word-end tokenizer and decode it again."""
    path = bpe.tokenizer_file("word_bpe_49k.json")
    docs = _table(spark, base, "documents").select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.encode(bpe.decode(F.col("ids"), path), "UTF-8"), 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document with a model that learnt from two thirds of the labels."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % 3 == 1
    model = toxicity.train(docs, _table(spark, base, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Compare every document's fingerprint with that of the next, and of itself with half of its text replaced.

    The second half gives way to the beginning of the next document's text.
    """
    docs = _table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumns({"n_chars": F.char_length("text").cast("long"), "fingerprint": fingerprints.fingerprint(F.col("text"))})
    pairs = fingerprints.with_next(docs, "doc_id", {"next_text": "text", "next_fingerprint": "fingerprint"}, tie="text")
    edited = F.expr("concat(left(text, cast(n_chars - n_chars div 2 as int)), left(next_text, cast(n_chars div 2 as int)))")
    pairs = pairs.select("doc_id", "n_chars", "fingerprint", "next_fingerprint", edited.alias("edited"))
    pairs = pairs.select("doc_id", "n_chars", "fingerprint", "next_fingerprint", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
                         fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint"))
    return pairs.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every stored page by its address and those of its aliases."""
    judged = url_filter.judge_urls(_table(spark, base, "pages").select("page_id", "url", "html"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def secret_findings(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document: how many each rule finds, and where all findings are."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secrets.find_secrets(F.col("text"), secrets.train(docs)).alias("found"))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def of_kind(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(of_kind, ("assign", "access", "hex")),
                        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and which document of it stays."""
    found = near_duplicates.near_duplicate_groups(_table(spark, base, "documents").select("doc_id", "text"), NEAR_PERCENT)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_text_removal(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document once text that occurs earlier in the corpus is cut out."""
    docs = repeated_text.remove_repeats(_table(spark, base, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       F.coalesce(F.octet_length("text") - F.octet_length("kept"), F.lit(0)).cast("long").alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every stored page, learnt from the documents' languages."""
    pages = _table(spark, base, "pages").select("page_id", "url", "html")
    return language.identify(pages, _table(spark, base, "documents")).drop("url", "html")


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document with a model that learnt from nine tenths of them."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % 10 == 0
    model = language_model.train(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
