"""Pipeline that turns raw documents into the token IDs of a training mix.

Each stage takes the session, the previous stage's output, and the data directory. Every stage but the
last returns the documents schema and drops any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from mailtremor.llm import recipe
from mailtremor.llm.languages import filter_by_language_score, train_language_model
from mailtremor.llm.simhash import drop_near_duplicates
from mailtremor.llm.surrogates import pseudonymize_pii
from mailtremor.llm.tables import read_documents
from mailtremor.sources.scratch import Workspace, materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and relabel all, dropping texts with no letters or no dominant language."""
    return _to_documents_schema(
        filter_by_language_score(docs, train_language_model(docs))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, the one with the smallest `doc_id`. Null and blank texts share a cluster."""
    return _to_documents_schema(drop_near_duplicates(docs))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values, preserving all rows and all other text."""
    return _to_documents_schema(
        pseudonymize_pii(docs, recipe.get_surrogate_secret(spark))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row each time a document is sampled, truncated to the sampled words. Drops texts with no words."""
    return _to_documents_schema(recipe.build_training_mix(docs).passages())


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece IDs verified by decoding. Null text yields no IDs."""
    return recipe.encode(docs, ["doc_id", "lang", "source"])


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii_surrogates", pseudonymise),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    workspace = Workspace(spark)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        workspace.keep_only(docs)
    return docs


def _to_documents_schema(df: DataFrame) -> DataFrame:
    return df.select(
        "doc_id", "text", "lang", "source", length("text").cast("long").alias("n_chars")
    )
