"""Production settings shared by the named queries and the corpus pipeline."""

import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from mailtremor.llm.mixing import MixPlan, mix_sources
from mailtremor.llm.pieces import SentencePieceCodec

log = logging.getLogger(__name__)

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SECRET_CONF_KEY = "spark.mailtremor.surrogates.secret"


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the secret set in `SECRET_CONF_KEY`. Set it for real data: the default allows dictionary attacks."""
    if secret := spark.conf.get(SECRET_CONF_KEY, None):
        return secret
    log.warning(
        "%s is not set, so surrogates are derived from a secret that anyone can know",
        SECRET_CONF_KEY,
    )
    return "for trials only"


def build_training_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, cycling the weights 5, 2, 1 over the sources, with at most 2 epochs each."""
    return mix_sources(documents, (5, 2, 1), total=1.5, max_epochs=2)


def encode(documents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Tokenize `text` with SentencePiece and return `columns` plus `ids`, `n_tokens` and `round_trip`."""
    codec = SentencePieceCodec(
        documents.sparkSession, get_tokenizer_path(PIECE_MODEL_FILE)
    )
    encoded = documents.select(*columns, codec.encode_checked("text").alias("encoded"))
    return encoded.select(
        *columns,
        "encoded.ids",
        expr("bigint(size(encoded.ids)) AS n_tokens"),
        "encoded.round_trip",
    )
