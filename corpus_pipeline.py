"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``labels`` tables.
Every stage but the last preserves its input columns. Null text is treated as empty and passed through unchanged,
text is never truncated, and empty input produces empty output.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from cartlake.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from cartlake.llm.pii import replace_personal_data
from cartlake.llm.queries import TRAINING_MIX, packing_manifest, train_toxicity_model
from cartlake.llm.tables import workspace
from cartlake.sources.shop import SAMPLE_KEY, read_for_parsing


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop toxic documents. Duplicate rows are kept or dropped together."""
    return train_toxicity_model(spark, docs, sf_dir).drop_toxic(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate group to one row with the smallest id. Rows with a null id are all kept."""
    return drop_near_duplicates(docs, JaccardJoin(width=5, percent=75))


def insert_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates in every row and recompute ``n_chars``.

    The key comes from ``PII_SALT``. It defaults to the public sample key, which lets anyone confirm a guessed value.
    """
    masked_df = replace_personal_data(
        docs, os.environ.get("PII_SALT") or SAMPLE_KEY, spans=None
    )
    return masked_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled rows keep their original id."""
    return TRAINING_MIX.apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, including duplicates, a position in a training sequence."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", keep_one_per_group),
    ("pii", insert_surrogates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_for_parsing(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with workspace(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
