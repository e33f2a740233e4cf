"""Corpus queries with production settings, run against a directory of `<name>.parquet` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad

from salesmart.llm.chat import format_chats
from salesmart.llm.decontamination import contamination_report
from salesmart.llm.expressions import sanitized_text
from salesmart.llm.lm_scoring import score_documents
from salesmart.llm.mixing import MixConfig, plan_mix
from salesmart.llm.near_duplicates import SimHashConfig, near_duplicate_groups
from salesmart.llm.sharding import HashRingConfig, assign_shards, stored_size
from salesmart.llm.token_counts import Tokenization, count_tokens
from salesmart.llm.toxicity.classifier import score_toxicity, train_toxicity
from salesmart.llm.url_filter import ALLOW, BLOCK, Rule, UrlFilter, classify_urls

RING_CONFIG = HashRingConfig(shards=8, balance="rows")
MIX_CONFIG = MixConfig(weights=(5, 2, 1), volume=1.0, max_copies=3)
SIMHASH_CONFIG = SimHashConfig(shingle_words=3, max_distance=2)
URL_FILTER = UrlFilter(
    rules=(
        Rule(ALLOW, "org", "/"),
        Rule(BLOCK, "example.org", "/es/"),
        Rule(BLOCK, "example.org", "/en/1"),
        Rule(ALLOW, "com", "/fr/"),
        Rule(BLOCK, "com", "/de/"),
    )
)
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
LANGUAGE_MODEL_FOLDS = 7
TOXICITY_FOLDS = 4
HELD_OUT_FOLD = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == HELD_OUT_FOLD


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the fold held out to evaluate the classifier."""
    return table(spark, data_dir, "labels").filter(~is_held_out(TOXICITY_FOLDS))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and text checksum."""
    checksum = crc32(sanitized_text()).alias("text_crc32")
    assignments = assign_shards(
        table(spark, data_dir, "documents"),
        RING_CONFIG,
        stored_size().alias("size"),
        checksum,
    )
    balance_mode = lit(RING_CONFIG.balance).alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_mode, "shard", "slot", grown_shard
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    return contamination_report(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan = plan_mix(table(spark, data_dir, "documents"), MIX_CONFIG)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    tokenization = Tokenization.from_file(TOKENIZER_FILE, ignores_spacing=True)
    counts = count_tokens(table(spark, data_dir, "documents"), tokenization)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to similarity to rule-matched URLs."""
    return classify_urls(table(spark, data_dir, "pages"), URL_FILTER)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping partial snapshots of longer conversations."""
    return format_chats(table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under context-tree and unigram models fitted on the training folds."""
    return score_documents(
        table(spark, data_dir, "documents"),
        learn_from=~is_held_out(LANGUAGE_MODEL_FOLDS),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component of near duplicates."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"), SIMHASH_CONFIG)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    docs = table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out(TOXICITY_FOLDS).alias("held_out"), "score", "predicted"
    )
