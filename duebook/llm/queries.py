"""Queries that run the corpus operators over the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit, monotonically_increasing_id

from duebook.llm import (
    jaccard_join,
    language,
    mixing,
    packing,
    permutation_index,
    recipe,
    repeats,
    sharding,
    spotsigs,
    warc,
)
from duebook.llm.frames import checkpoint_and_release, text_or_empty
from duebook.runtime import new_work_folder
from duebook.sources.inputs import table_path

# Hold out 25% of the documents from training to evaluate language identification.
_HOLDOUT_CONDITION = "crc32(CAST(doc_id AS STRING)) % 4 <=> 2"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the training sequences."""
    docs = _read_table(spark, data_dir, "documents")
    sequences = packing.pack_documents(docs, recipe.VOCABULARY, recipe.PACKING_CONFIG)
    return packing.explode_pieces(sequences).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the ``held_out`` rows."""
    docs = _read_table(spark, data_dir, "documents").withColumn(
        "held_out", expr(_HOLDOUT_CONDITION)
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join.cluster_similar_documents(
        _read_table(spark, data_dir, "documents")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its size and checksum for verification.

    Shards are balanced by byte size. Adding a shard would move every boundary, so
    ``grown_shard`` is always null.
    """
    entries = _read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.stored_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    return sharding.assign_shards(
        entries, recipe.NUM_SHARDS, size=col("size")
    ).selectExpr(
        *entries.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate-substring statistics per document and a digest of the remaining bytes."""
    return repeats.annotate_repeats(
        _read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS BIGINT) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster based on its SpotSigs fingerprint."""
    return spotsigs.cluster_near_duplicates(_read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared directory and return their record metadata."""
    archive_dir = new_work_folder(spark, "archives")
    warc.write_archives(_read_table(spark, data_dir, "pages"), archive_dir)
    index = warc.index_records(warc.read_archives(spark, archive_dir))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mixture samples from each document, and its source's target.

    A checkpointed surrogate key ensures duplicate rows and rows with no ID are reported separately.
    """
    docs = _read_table(spark, data_dir, "documents")
    row_id = monotonically_increasing_id().alias("number")
    doc_sizes = checkpoint_and_release(
        docs.select(row_id, "doc_id", "source", mixing.word_count().alias("size"))
    )
    mix_plan = mixing.plan_mix(doc_sizes, recipe.MIXTURE_CONFIG, col("size"))
    sampled_docs = mixing.emit_copies(mix_plan).withColumn("taken", col("size"))
    return (
        sampled_docs.unionByName(
            mix_plan.withColumn("taken", lit(0)), allowMissingColumns=True
        )
        .groupBy("number", "doc_id", "size", "source_size", "target", "source")
        .agg(F.sum("taken").alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbors by inner product for every 20th embedding."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    index = permutation_index.build_index(embeddings)
    return permutation_index.search(index, embeddings.filter("vec_id % 20 = 0"), k=20)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
