"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns. Every stage accepts null or empty text, null
or duplicate ids, extra columns and empty input; see each stage's docstring for how these are handled.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from viewmart.llm import bpe, decontamination, jaccard, quality, substrings
from viewmart.llm.queries import quality_classifier, read_table
from viewmart.llm.runtime import freeing_shuffles
from viewmart.workspace import delete_materialized, materialize_with_cleanup


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing all non-text columns into a ``rest`` struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("rest")
    )


def _unpack_extra_columns(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        col("rest").withField("text", col("text")).alias("row")
    ).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that the quality classifier rejects. Null text is treated as empty."""
    return _unpack_extra_columns(
        quality.classify(
            _pack_extra_columns(docs), quality_classifier(spark, sf_dir)
        ).filter("predicted = 1")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each group of exact or near duplicates. Rows with a null id or no words are kept."""
    return _unpack_extra_columns(
        jaccard.drop_near_duplicates(
            _pack_extra_columns(docs), shingle_words=5, threshold=0.8
        )
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty as a result.

    ``n_chars`` is recomputed for rows whose text changes. Rows with no words pass through unchanged.
    """
    deduped_df = substrings.remove_duplicate_spans(
        _pack_extra_columns(docs), window=13
    ).filter("n_removed = 0 OR n_removed < n_words")
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_removed") > 0, text_length).otherwise(col("rest.n_chars"))
        deduped_df = deduped_df.withColumn(
            "rest", col("rest").withField("n_chars", n_chars)
        )
    return _unpack_extra_columns(deduped_df)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the words overlap benchmark items. Rows with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=13, min_percent=5
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the token ``ids`` for each row. Null or empty text yields no tokens."""
    return bpe.encode(docs.select("doc_id", "text")).selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is materialized as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with freeing_shuffles(spark):
        for _, stage in STAGES:
            previous_df, docs = docs, materialize_with_cleanup(
                partial(stage, spark, docs, sf_dir)
            )
            delete_materialized(previous_df)
    return docs
