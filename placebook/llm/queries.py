"""Predefined queries that run the corpus operators on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, length, lit, sha2, struct

from placebook.errors import PlacebookError
from placebook.llm import clustering, packing, quality, search, sharding, token_files
from placebook.llm.byte_pairs import BytePairCodec
from placebook.llm.chat import rotate_perspectives
from placebook.llm.collocations import mine_collocations
from placebook.llm.near_duplicates import near_duplicate_groups
from placebook.llm.rows import text_or_empty
from placebook.llm.shipping import prepare_workers
from placebook.llm.site_rules import SiteRule
from placebook.llm.substrings import build_dedup_report
from placebook.llm.urls import classify_urls
from placebook.llm.word_cache import ID_TYPE
from placebook.scratch import materialize, new_scratch_path

SITE_RULES = [
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
]
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
QUALITY_THRESHOLD = 0.7
STORAGE_TOKENIZER = "byte_bpe_50k.json"
END_OF_STORED_DOCUMENT = 0


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Prepare the executors to run the operators, then read a Parquet table from `data_dir`."""
    prepare_workers(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))


def deduplicate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the paragraphs and passages that appear in an earlier one."""
    report = build_dedup_report(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return report.select("row.doc_id", "*").drop("row")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the reason."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, SITE_RULES).drop("url")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and mask each conversation once per participant."""
    return rotate_perspectives(read(spark, data_dir, "conversations"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, with `slot` as the position in the shard.

    Documents are sharded by id. Duplicate and null ids are salted to avoid skew.
    `grown_shard` is always null: after adding a shard, a document's assignment depends on the sizes
    measured during rebalancing and cannot be derived from its id alone.
    """
    text = text_or_empty().cast("binary")
    records = read(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    salted = sharding.with_salts(materialize(records), "doc_id", ["text_crc32", "size"])
    shard_key = struct("doc_id", "salt")
    store = sharding.ShardMapStore(spark, new_scratch_path(spark, "shard-map"))
    shard_map = store.update(salted, shard_key, col("size"), SHARDS)
    sharded_records = sharding.assign_shards(salted, shard_key, shard_map)
    return sharding.with_positions(sharded_records, "doc_id", "slot").select(
        *records.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(shard_map.version).alias("map_version"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for each id divisible by 100."""
    vectors = search.quantize(
        read(spark, data_dir, "embeddings"), "vec_id", "embedding", 1024
    )
    top_matches = search.top_k(vectors.filter(col("id") % 100 == 0), vectors, k=10)
    return top_matches.withColumnRenamed("id", "vec_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and checksum of each document piece in the packed training sequences."""
    pieces = pack_training_sequences(read(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec(tokenizer_path(BYTE_PAIR_RANKS))
    return codec.round_trip(read(spark, data_dir, "documents")).select(
        "doc_id",
        (length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without the held-out labels."""
    documents = read(spark, data_dir, "documents")
    score = fit_quality_score(documents, read(spark, data_dir, "labels"))
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigrams and trigrams per language by association score."""
    return mine_collocations(read(spark, data_dir, "documents"), per_language=2000)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's location with a checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer_file = tokenizer_path(STORAGE_TOKENIZER)
    documents = read(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, tokenizer_file, END_OF_STORED_DOCUMENT, output_dir
    )
    tokens = token_files.read_token_files(spark, output_dir)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into eight clusters and return assignments, distances and inertia."""
    embeddings = read(spark, data_dir, "embeddings")
    vectors = clustering.quantize_vectors(
        embeddings, "vec_id", "embedding", dimensions=64, scale=1024
    )
    result = clustering.cluster_vectors(vectors, clusters=8, iterations=10, seed=3)
    return result.members.join(broadcast(result.clusters), "cluster").select(
        col("id").alias("vec_id"),
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid_sha256",
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the classifier."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_quality_score(documents: DataFrame, labels: DataFrame) -> Column:
    """Train the classifier, excluding the holdout set, and return a column that scores `text`."""
    network = quality.train_classifier(documents, labels.filter(~is_held_out()))
    return quality.quality_score(col("text"), network)


def pack_training_sequences(documents: DataFrame) -> DataFrame:
    """Pack `documents` into 4,096-token sequences and return the document pieces."""
    return packing.pack_documents(
        documents, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise PlacebookError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)
