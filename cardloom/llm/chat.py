"""Format conversations with text, images, audio and documents for training.

A turn is rendered as ``<|im_start|>role\\nbody<|im_end|>\\n``. A visitor processes the turn's typed
parts in order: text is copied, and an attachment emits a placeholder such as ``<|image|>`` along
with its URI and the number of tokens the placeholder expands to. Every special token starts with
``<|``, so text is escaped by inserting a backslash between those two characters, in addition to any
already there. This is reversible and leaves other text unchanged. Only Spark built-ins are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from cardloom.llm.columns import let
from cardloom.operators import joins
from cardloom.operators.ranking import add_row_numbers
from cardloom.workspace import stage

CONTENT_PART_SCHEMA = "type STRING, text STRING, uri STRING, width INT, height INT, duration_ms BIGINT, n_pages INT"
SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, length: BIGINT>>"
ATTACHMENTS_TYPE = (
    "ARRAY<STRUCT<start: BIGINT, type: STRING, uri: STRING, n_tokens: BIGINT>>"
)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
PLACEHOLDER_PATTERN = r"<\|[a-z]+\|>"
BLOCK_CHARS = 4096
TURNS_PER_ROW = 4096
TURN_SORT_COLUMNS = ("unnumbered", "turn", "text", "attachments")


@dataclass(frozen=True)
class TokenCosts:
    """Encoder settings that determine the token count of an attachment."""

    patch_pixels: int = 28
    max_image_side: int = 1344
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visitors(self) -> dict[str, Callable[[Column], Column]]:
        """Return the token-counting function for each attachment type."""
        return {"image": self._image, "audio": self._audio, "document": self._document}

    def _image(self, part: Column) -> Column:
        longest_side = greatest(part["width"], part["height"], lit(self.max_image_side))
        x_patches, y_patches = (
            ceil(
                _positive_or_null(part[side])
                * self.max_image_side
                / longest_side
                / self.patch_pixels
            )
            for side in ("width", "height")
        )
        return x_patches * y_patches

    def _audio(self, part: Column) -> Column:
        return ceil(
            _positive_or_null(part["duration_ms"]) * self.audio_tokens_per_second / 1000
        )

    def _document(self, part: Column) -> Column:
        return ceil(_positive_or_null(part["n_pages"]) * self.tokens_per_page)


def content_part(part_type: str | Column, **fields: Column) -> Column:
    """Build a ``CONTENT_PART_SCHEMA`` struct of the given type; omitted fields are null."""
    fields = {"type": lit(part_type), **fields}
    return struct(
        *(
            fields.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(CONTENT_PART_SCHEMA)
        )
    )


def escape(text: Column) -> Column:
    """Escape ``text`` so that no special token can start inside it."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_conversations(
    turns: DataFrame, costs: TokenCosts = TokenCosts()
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` into one row per conversation.

    The result has ``formatted``, the ``loss_spans`` covering the assistant's text, the ordered
    ``attachments``, and their total ``attachment_tokens``. Offsets are zero-based, in code points.
    Turns are rendered before the single shuffle. If a conversation may be too long for one row,
    use :func:`format_in_chunks`.

    Turns are ordered by number, nulls last, with ties broken by rendered text; duplicate rows are
    kept as repeated turns. A null role, text or list of parts is treated as empty, and a part with
    a null type as text. An attachment of unknown type or size has a null token count. Roles are
    URL-encoded. Rows with a null id form one conversation. Text is never truncated. Other columns
    are ignored, and empty input gives empty output.
    """
    return _concat_turns(_render_turns(turns, costs), "conv_id")


def format_in_chunks(
    turns: DataFrame,
    costs: TokenCosts = TokenCosts(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Like :func:`format_conversations`, but emit one row per ``turns_per_row`` turns.

    ``chunk`` is the zero-based index among a conversation's ``n_chunks`` rows; concatenating them
    in order gives the same text. Chunks are spread across tasks regardless of their turn numbers.
    """
    chunk_counts = turns.groupBy("conv_id").agg(
        ceil(count("*") / turns_per_row).alias("n_chunks")
    )
    long_convs = stage(chunk_counts.filter("n_chunks > 1"))
    group_cols = ("conv_id", "chunk", "n_chunks")
    single_chunk_cols = {"chunk": expr("0L"), "n_chunks": expr("1L")}
    if not long_convs.n_rows:
        return _concat_turns(
            _render_turns(turns, costs).withColumns(single_chunk_cols), *group_cols
        )

    joined = joins.join_lookup(
        turns.select("conv_id", "turn", "role", "parts"), long_convs, ["conv_id"]
    )
    single_chunk = _render_turns(joined.filter("n_chunks IS NULL"), costs).withColumns(
        single_chunk_cols
    )
    multi_chunk = _render_turns(
        joined.filter("n_chunks IS NOT NULL"), costs, "n_chunks"
    )
    numbered = add_row_numbers(multi_chunk, ["conv_id"], TURN_SORT_COLUMNS, "chunk")
    chunked = numbered.withColumn("chunk", expr(f"(chunk - 1) div {turns_per_row}"))
    return _concat_turns(single_chunk.unionByName(chunked), *group_cols)


def _render_turns(turns: DataFrame, costs: TokenCosts, *extra_cols: str) -> DataFrame:
    rendered_cols = inline(array(_render_turn(coalesce("role", lit("")), costs)))
    return turns.select(
        "conv_id",
        *extra_cols,
        isnull("turn").alias("unnumbered"),
        "turn",
        rendered_cols,
    )


def _concat_turns(rendered: DataFrame, *group_cols: str) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*TURN_SORT_COLUMNS)
    cum_length = F.sum(length("text")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = rendered.withColumn("start", cum_length - length("text"))

    def shift_offsets(col_name: str) -> Column:
        return transform(
            col_name, lambda item: item.withField("start", item["start"] + col("start"))
        ).alias(col_name)

    turn = struct("start", "text", shift_offsets("spans"), shift_offsets("attachments"))
    sorted_turns = sort_array(collect_list(turn))
    grouped = with_offsets.groupBy(*group_cols).agg(sorted_turns.alias("turns"))
    attachments = flatten("turns.attachments")
    return grouped.select(
        *group_cols,
        array_join("turns.text", "").alias("formatted"),
        flatten("turns.spans").alias("loss_spans"),
        attachments.alias("attachments"),
        aggregate(
            attachments["n_tokens"],
            lit(0).cast("bigint"),
            lambda acc, x: acc + zeroifnull(x),
        ).alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header, body = turn[0], turn[1]
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        text = array_join(transform(split(body, PLACEHOLDER_PATTERN), unescape), "")
        return struct(role.alias("role"), text.alias("text"))

    turns = array_remove(split(formatted, f"\\Q{TURN_END}\\E"), "")
    return transform(turns, lambda turn: let(split(turn, "\n", 2), parse_turn))


def extract_span_text(formatted: Column, spans: Column) -> Column:
    """Return the concatenated, unescaped text of the spans."""

    # Seeking to a code point is a linear scan, so split long text into blocks first.
    def extract_span(blocks: Column, span: Column) -> Column:
        first_block = floor(span["start"] / BLOCK_CHARS)
        offset = span["start"] % BLOCK_CHARS
        n_blocks = ceil((offset + span["length"]) / BLOCK_CHARS)
        block_text = array_join(
            F.slice(blocks, (first_block + 1).cast("int"), n_blocks.cast("int")), ""
        )
        return unescape(
            substr(block_text, (offset + 1).cast("int"), span["length"].cast("int"))
        )

    all_blocks = regexp_extract_all(formatted, lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), 0)
    texts = let(
        all_blocks,
        lambda blocks: transform(spans, lambda span: extract_span(blocks, span)),
    )
    return array_join(texts, "")


def _render_turn(role: Column, costs: TokenCosts) -> Column:
    """Fold over one turn's parts to build its ``text``, loss ``spans`` and ``attachments``."""

    # Adjacent text parts are buffered in ``pending`` and escaped together; otherwise a special
    # token could be injected by splitting it across two parts.
    def flush(state: Column) -> Column:
        def append_text(text: Column) -> Column:
            span = array(struct(length(state["text"]), length(text))).cast(SPANS_TYPE)
            is_loss_span = (role == "assistant") & (text != "")
            spans = when(is_loss_span, concat(state["spans"], span)).otherwise(
                state["spans"]
            )
            return _render_state(
                concat(state["text"], text), spans, state["attachments"]
            )

        return let(escape(state["pending"]), append_text)

    def visit_part(state: Column, part: Column) -> Column:
        placeholder, n_tokens = lit("<|attachment|>"), lit(None)
        for part_type, count_tokens in costs.visitors().items():
            placeholder = when(part["type"] == part_type, f"<|{part_type}|>").otherwise(
                placeholder
            )
            n_tokens = when(part["type"] == part_type, count_tokens(part)).otherwise(
                n_tokens
            )

        def append_attachment(flushed: Column) -> Column:
            record = struct(
                length(flushed["text"]), part["type"], part["uri"], n_tokens
            )
            attachments = concat(
                flushed["attachments"], array(record).cast(ATTACHMENTS_TYPE)
            )
            return _render_state(
                concat(flushed["text"], placeholder), flushed["spans"], attachments
            )

        buffered = state.withField(
            "pending", concat_ws("", state["pending"], part["text"])
        )
        return when(
            part["type"] != "text", let(flush(state), append_attachment)
        ).otherwise(buffered)

    def close_turn(flushed: Column) -> Column:
        return flushed.withField(
            "text", concat(flushed["text"], lit(TURN_END))
        ).dropFields("pending")

    header = concat(lit(TURN_START), url_encode(role), lit("\n"))
    initial_state = _render_state(
        header, array().cast(SPANS_TYPE), array().cast(ATTACHMENTS_TYPE)
    )
    parts = coalesce("parts", array())
    return aggregate(
        parts, initial_state, visit_part, lambda state: let(flush(state), close_turn)
    )


def _render_state(text: Column, spans: Column, attachments: Column) -> Column:
    return struct(
        text.alias("text"),
        spans.alias("spans"),
        attachments.alias("attachments"),
        lit("").alias("pending"),
    )


def _positive_or_null(size: Column) -> Column:
    return when(size > 0, size.cast("double"))
