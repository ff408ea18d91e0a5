"""Settings for the preconfigured jobs and the corpus pipeline."""

import warnings

from pyspark.sql import SparkSession

from moorline.llm.encoding import Encoder, resolve_tokenizer_path
from moorline.llm.mixing import MixtureConfig, Weights

END_ID = 2
SEQUENCE_TOKENS = 1024
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 3
MIN_COSINE = 0.95
MIN_QUALITY_SCORE = 0.3

# Vocabulary files, relative to TOKENIZER_DIR.
TRAINING_TOKENIZER = "byte_bpe_50k.json"
STORE_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_SECRET_CONF = "spark.moorline.surrogate.secret"
_FALLBACK_KEY = "trial key, not a secret"

# Curated sources by domain. All other sources default to the web domain.
_CURATED_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "wikis": ("src4", "src5"),
    "forums": ("src6", "src7", "src8", "src9"),
}

MIXTURE = MixtureConfig(
    domains=Weights({"web": 0.55, "books": 0.2, "wikis": 0.15, "forums": 0.1}),
    languages=Weights({"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}, others=0.02),
    domain_of_source={
        source: domain
        for domain, sources in _CURATED_SOURCES.items()
        for source in sources
    },
    corpus_share=0.8,
    max_epochs=2,
)


def create_encoder(name: str = TRAINING_TOKENIZER) -> Encoder:
    return Encoder(resolve_tokenizer_path(name), END_ID)


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's secret key. If unset, warn and use a public fallback so trial runs are reproducible."""
    key = spark.conf.get(SURROGATE_SECRET_CONF, None)
    if not key:
        warnings.warn(
            f"{SURROGATE_SECRET_CONF} is not set, so anyone can trace surrogates back",
            stacklevel=2,
        )
    return (key or _FALLBACK_KEY).encode()
