"""Queries that run the corpus operators on a directory of ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, length, lit, sha2, size

from cartlake.llm.class_model import BrownClustering
from cartlake.llm.jaccard_join import JaccardJoin
from cartlake.llm.main_text import extract_main_text
from cartlake.llm.mixing import SourceMixer
from cartlake.llm.packing import VectorBestFit
from cartlake.llm.pii import replace_personal_data
from cartlake.llm.repeats import RepeatFinder
from cartlake.llm.tokens import Vocabulary, tokenize_into_pieces
from cartlake.llm.top_k import ThresholdSearch, quantize
from cartlake.llm.toxicity import ToxicityLearner, ToxicityModel
from cartlake.sources.shop import SAMPLE_KEY, read_for_parsing, read_table

TRAINING_MIX = SourceMixer(weights=(5, 2, 1), volume=1.5, max_copies=2)
TRAINING_VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=0, drops_white_space=True)

_FOLDS = 5
_TOXICITY_FOLD, _LANGUAGE_FOLD = 0, 1
_QUERY_SAMPLE_MODULUS = 50


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its character count."""
    articles = extract_main_text(read_for_parsing(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a class bigram model trained on 80% of the documents."""
    docs = read_for_parsing(spark, data_dir, "documents")
    held_out = _in_fold(_LANGUAGE_FOLD)
    model = BrownClustering().fit(docs.filter(~held_out))
    counts = (
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        *counts,
        "base_score",
        "score",
        "perplexity"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_manifest(read_for_parsing(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the labels."""
    docs = read_for_parsing(spark, data_dir, "documents")
    scored = train_toxicity_model(spark, docs, data_dir).score(
        docs.select("doc_id", "text")
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(_TOXICITY_FOLD).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes, keeping the first occurrence, and return per-document stats."""
    deduped = RepeatFinder(min_length=100).remove(
        read_for_parsing(spark, data_dir, "documents")
    )
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return deduped.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def surrogate_texts(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_KEY
) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with the replaced spans."""
    docs = read_for_parsing(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, secret).withColumn(
        "n_replaced", size("replaced").cast("long")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by inner product for every 50th embedding, quantized to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return ThresholdSearch(k=5).search(
        vectors.filter(col("vec_id") % _QUERY_SAMPLE_MODULUS == 0), vectors
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words each document contributes to the training mix."""
    rates = TRAINING_MIX.rates(read_for_parsing(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return rates.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents with at least 75% Jaccard similarity over 5-word shingles."""
    return JaccardJoin(width=5, percent=75).groups(
        read_for_parsing(spark, data_dir, "documents")
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, excluding the labels in the held-out fold."""
    return ToxicityLearner().fit(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(_TOXICITY_FOLD))
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences, replacing each piece's token ids with a checksum."""
    packer = VectorBestFit(max_tokens=2048)
    pieces = tokenize_into_pieces(docs, TRAINING_VOCABULARY, packer.max_tokens)
    return packer.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _in_fold(fold: int) -> Column:
    """Return a predicate for membership in ``fold``. Documents with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % _FOLDS).eqNullSafe(fold)
