"""Named queries that run each operator with production settings over its full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, expr, lower, lpad

from mailtremor.llm import recipe
from mailtremor.llm.languages import train_language_model
from mailtremor.llm.repeats import remove_repeated_passages
from mailtremor.llm.search import quantize, top_inner_products
from mailtremor.llm.simhash import cluster_near_duplicates
from mailtremor.llm.spot_signatures import cluster_by_signatures
from mailtremor.llm.surrogates import pseudonymize_pii
from mailtremor.llm.tables import read_documents, read_table
from mailtremor.llm.token_files import read_token_files, write_token_files
from mailtremor.llm.warc import build_page_index, read_archives, write_archives
from mailtremor.sources.scratch import new_scratch_path


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, storing duplicates as revisit records, and return an index of the archives."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return build_page_index(read_archives(spark, archive_dir)).drop("url")


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 80% of their spot signatures."""
    return cluster_by_signatures(read_documents(spark, data_dir))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return pseudonymize_pii(documents, recipe.get_surrogate_secret(spark))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, read them back, and return each document's position and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        recipe.get_tokenizer_path(recipe.BYTE_BPE_FILE),
    )
    tokens_df = read_token_files(spark, path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages, holding out a third of the documents from model training."""
    documents = read_documents(spark, data_dir).withColumn(
        "held_out", expr("crc32(string(doc_id)) % 3 = 1")
    )
    model = train_language_model(documents.filter("NOT held_out"))
    predictions_df = documents.select(
        "doc_id", "held_out", model.identify("text").alias("found")
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "to_json(found.shares) AS shares",
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return recipe.encode(read_documents(spark, data_dir), ["doc_id"])


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the training mix samples from each document."""
    return recipe.build_training_mix(read_table(spark, data_dir, "documents")).usage()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th embedding, excluding self-matches."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), 1024)
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, 10)
