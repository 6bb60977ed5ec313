"""Jobs that apply the corpus operators to stored tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cardloom.llm import chat, main_text, neighbours, quality, sentence_pieces, warc
from cardloom.llm.near_duplicates import find_near_duplicate_groups
from cardloom.llm.packing import pack_documents
from cardloom.llm.pair_index import PairIndex
from cardloom.llm.pattern_packing import split_documents, assign_pieces_to_sequences
from cardloom.llm.periodic_runs import collapse_runs, most_repeated_run
from cardloom.llm.repeated_lines import drop_repeated_lines
from cardloom.llm.sketching import SimilarityConfig
from cardloom.llm.text_arrays import text_as_bytes
from cardloom.llm.tokenizing import vocabulary_path
from cardloom.sources.tables import read_table
from cardloom.workspace import resolve_output_folder

PACKING_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80 percent of their four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=4))


def boilerplate_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and hash each document's remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = drop_repeated_lines(docs, min_docs=10, keep_first=False)
    digest = sha2(text_as_bytes(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality against the documents that ``labels`` marks as good."""
    docs = read_table(spark, data_dir, "documents")
    trusted_docs = quality.sample_trusted_documents(
        docs, read_table(spark, data_dir, "labels")
    )
    return quality.score_quality(docs, quality.fit_log_ratios(docs, trusted_docs))


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens, with a checksum of each piece's ids."""
    vocab_path = vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    pieces = pack_documents(docs, vocab_path, END_OF_DOCUMENT_ID, match_special=True)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, *pieces.columns[3:])


def document_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document piece in the packed sequences."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def whole_document_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack documents into 4,096-token sequences, splitting only those that are longer."""
    docs = read_table(spark, data_dir, "documents")
    vocab_path = vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    pieces = split_documents(docs, vocab_path, END_OF_DOCUMENT_ID, match_special=True)
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's two tokenizations, and score the aligned pairs by corpus frequency."""

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", groups).otherwise(sha2(groups, 256))

    docs = read_table(spark, data_dir, "documents")
    vocab_a, vocab_b = (
        vocabulary_path(name, tokenizer_dir)
        for name in (PACKING_VOCABULARY, PIECE_VOCABULARY)
    )
    scored = PairIndex.build(
        docs, vocab_a, vocab_b, keep_groups=hash_groups
    ).agreement()
    return scored.withColumn("groups_sha256", col("groups")).drop("groups")


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs and its text with the repetitions collapsed."""
    return collapse_runs(read_table(spark, data_dir, "documents"))


def run_report(docs: DataFrame) -> DataFrame:
    """Report each document's most repeated run, with digests of all runs and the collapsed text."""

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    return (
        collapse_runs(docs)
        .withColumn("strongest", most_repeated_run(col("runs")))
        .select(
            "doc_id",
            size("runs").cast("bigint").alias("n_runs"),
            "strongest.start",
            "strongest.length",
            "strongest.period",
            expr("1000 * strongest.length div strongest.period").alias(
                "exponent_milli"
            ),
            sha2(array_join(transform("runs", format_run), ""), 256).alias(
                "runs_sha256"
            ),
            sha2("text", 256).alias("collapsed_sha256"),
        )
    )


def page_main_text(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit the node model on pages synthesised from crawl text, and extract each page's main text.

    With ``model_dir``, the first run fits and saves the model, and later runs load it. Those runs
    skip the training sample shuffle, and a page yields the same text whichever crawl contains it.
    """
    pages = read_table(spark, data_dir, "pages")
    model = main_text.load_node_model(spark, model_dir) if model_dir else None
    if model is None:
        model = main_text.fit_node_model(main_text.compose_labelled_pages(pages))
        if model_dir:
            main_text.save_node_model(spark, model, model_dir)
    return main_text.extract_main_text(pages, model)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 20, k: int = 20
) -> DataFrame:
    """Index all embeddings, and find neighbours for ids that are multiples of ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % query_every == 0)
    return neighbours.search_index(neighbours.build_index(embeddings), queries, k)


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the SentencePiece vocabulary, decoding it as a round-trip check."""
    model = sentence_pieces.PieceModel.load(
        spark, vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    encoded = sentence_pieces.encode(read_table(spark, data_dir, "documents"), model)
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


def page_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return its inventory."""
    archive_dir = resolve_output_folder(spark, out_dir)
    index = warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.build_archive_inventory(warc.read_records(spark, archive_dir, index))


def conversation_digests(
    turns: DataFrame, turns_per_row: int = chat.TURNS_PER_ROW
) -> DataFrame:
    """Format conversations, and report digests of the turns and loss text parsed back from them.

    Very long conversations are formatted and parsed in chunks. Their text is concatenated only
    for the final hash, since SHA-256 digests of separate chunks cannot be combined.
    """
    formatted = col("formatted")
    chunks = chat.format_in_chunks(turns, turns_per_row=turns_per_row)
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    text_cols = {
        "lines": array_join(lines, ""),
        "learned": chat.extract_span_text(formatted, col("loss_spans")),
    }
    count_cols = {
        "n_turns": size("turns").cast("bigint"),
        "formatted_chars": length(formatted).cast("bigint"),
        "n_attachments": size("attachments").cast("bigint"),
        "attachment_tokens": col("attachment_tokens"),
    }
    parsed = chunks.withColumn("turns", chat.parse_turns(formatted)).withColumns(
        text_cols | count_cols
    )

    is_single_chunk = col("n_chunks") == 1
    sorted_chunks = sort_array(collect_list(struct("chunk", *text_cols)))
    text_aggs = [array_join(sorted_chunks[name], "").alias(name) for name in text_cols]
    count_aggs = [F.sum(name).alias(name) for name in count_cols]
    long_convs = (
        parsed.filter(~is_single_chunk).groupBy("conv_id").agg(*text_aggs, *count_aggs)
    )
    conversations = (
        parsed.filter(is_single_chunk).select(long_convs.columns).union(long_convs)
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        length("learned").cast("bigint").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_attachments",
        "attachment_tokens",
    )
