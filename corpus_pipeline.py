"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` with the same
columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, length, lit, when

from cardloom.llm import quality
from cardloom.llm.columns import unpack_row, pack_row
from cardloom.llm.jobs import packed_pieces
from cardloom.llm.near_duplicates import drop_near_duplicates
from cardloom.llm.repeated_lines import WHITESPACE, drop_repeated_lines
from cardloom.llm.text_arrays import limit_arrow_batch_size
from cardloom.sources.tables import read_table, write_table
from cardloom.workspace import resolve_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and resemble those labelled as good.

    Null, empty and very short texts are dropped; very long ones are scored without truncation. The
    score threshold is inclusive. Duplicate rows and rows with a null ID get no special handling.
    """
    trusted_docs = quality.sample_trusted_documents(
        docs, read_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(
        docs, quality.fit_log_ratios(limit_arrow_batch_size(docs), trusted_docs)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that occur in ten or more documents, and update ``n_chars``.

    The first occurrence is kept so that one copy of a heavily duplicated document remains.
    Documents that lose all their words are dropped. Those with no lines removed, including null
    and empty texts, pass through unchanged. Very long texts are not truncated. Duplicate rows
    count as one document, and the result is applied to each of them.
    """
    passthrough_cols = pack_row().withField("text", lit("")).alias("row")
    texts = limit_arrow_batch_size(docs).select("doc_id", "text", passthrough_cols)
    deduped = drop_repeated_lines(texts, min_docs=10)
    is_unchanged = col("n_dropped") == 0
    column_updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            n_chars
        )
    has_words = btrim("text", lit(WHITESPACE)) != ""
    return unpack_row(deduped.filter(is_unchanged | has_words), column_updates)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest ID in each cluster.

    Documents are linked when their five-word shingle similarity is at least 80 percent. Texts
    without words and rows with a null ID are kept. Rows that share an ID are kept or dropped
    together. Very long texts are compared without truncation.
    """
    return drop_near_duplicates(limit_arrow_batch_size(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into training sequences and return the segments with their token IDs.

    A null or empty text yields only the EOS token, and a very long one is split across sequences.
    Ties in length are broken by ID, and duplicate rows are packed once per occurrence.
    """
    return packed_pieces(limit_arrow_batch_size(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as a table under ``out_dir``."""
    folder = resolve_output_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), folder, name)
    return docs
