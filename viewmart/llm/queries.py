"""Predefined ``(spark, data_dir)`` entry points that apply each operator to a full table.

``data_dir`` contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as ``<name>.parquet``.
Large values are reduced to digests so that two runs can be compared cheaply. Queries that can be expressed in DuckDB
are followed by the equivalent SQL.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from viewmart.llm import (
    bpe,
    decontamination,
    jaccard,
    nearest,
    ngram_model,
    perplexity,
    quality,
    substrings,
    token_counts,
    warc,
)
from viewmart.llm.runtime import prepare_session
from viewmart.workspace import new_scratch_path

CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare_session(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def _is_held_out(num_folds: int) -> Column:
    """Return a predicate selecting the one in ``num_folds`` documents held out from training."""
    return crc32(col("doc_id").cast("string")) % num_folds == 1


def quality_classifier(spark: SparkSession, data_dir: str) -> quality.Classifier:
    """Train a classifier on the quality labels, holding out a third of the documents."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out(3))
        .selectExpr("doc_id", "quality AS label")
    )
    return quality.train(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out from training."""
    scored_df = quality.classify(
        read_table(spark, data_dir, "documents"), quality_classifier(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out(3).alias("held_out"), "score", "predicted"
    )


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context window."""
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth ID, return the five other embeddings with the highest inner product after quantisation."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", nearest.quantize("embedding").alias("vector")
    )
    queries = vectors.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return nearest.top_inner_products(queries, vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and return word counts and a digest of the remaining words."""
    deduped_df = substrings.remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=13
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING)
           AS run
    FROM words QUALIFY len(run) = 13
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.write(
        *warc.build_page_records(
            read_table(spark, data_dir, "pages"), datetime.now(UTC)
        ),
        archive_dir,
    )
    records = warc.build_record_index(warc.read(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return bpe.round_trip(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item IDs."""
    contamination_df = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        window=13,
        min_percent=5,
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 13) AS size
    FROM benchmark WHERE size > 0
), item_windows AS (
    SELECT item_id, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run FROM items
), windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM texts, (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id::TEXT)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word FROM windows JOIN item_windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on four fifths of the corpus."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(5).alias("held_out")
    )
    model = ngram_model.train(docs.filter("held_out IS NOT TRUE"), order=3)
    scored_df = perplexity.score(docs, model).withColumn(
        "train_tokens", lit(model.tokens).cast("long")
    )
    count_columns = ["n_tokens", "n_known", "train_tokens"]
    return scored_df.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "perplexity"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return jaccard.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 3], ' ')
                                  FOR i IN range(1, greatest(len(words) - 3, sign(len(words))) + 1)]) AS shingles
    FROM texts
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""
