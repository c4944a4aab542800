"""Format conversations whose turns contain typed parts: text, images, audio and documents.

A turn is rendered as ``<turn><role>user</role>…</turn>`` followed by a newline. Its parts are
separated by newlines, and each attachment becomes a numbered placeholder such as ``<image 1>``.
Anything in a role or text that resembles one of these tags is escaped with a backslash after its
``<``, and parsing removes one backslash. This module uses only built-in Spark expressions.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    flatten,
    floor,
    format_string,
    greatest,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tickwright.llm.columns import derive_columns, let, null_to_empty, record, total

# Schema of a part. Each kind populates the fields that apply to it and leaves the rest null.
PART_FIELDS = {
    "kind": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
ATTACHMENT_KINDS = ("image", "audio", "document")

_TAG_SUFFIX_PATTERN = rf"\\*+/?(?:turn|role|{'|'.join(ATTACHMENT_KINDS)})"
_TURN_PATTERN = r"(?s)<turn><role>(.*?)</role>(.*?)</turn>\n"
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def part(kind: str, **fields: Column) -> Column:
    """Build a part struct of the given kind, such as ``part("image", uri=…, width=…, height=…)``."""
    values = {"kind": lit(kind), **fields}
    typed_fields = {
        name: values.get(name, lit(None)).cast(dtype)
        for name, dtype in PART_FIELDS.items()
    }
    return record(**typed_fields)


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a ``parts`` column that wraps each turn's plain ``text`` as a single text part."""
    return turns.withColumn("parts", array(part("text", text=null_to_empty("text"))))


def escape(text: Column) -> Column:
    """Escape anything in the text that could be parsed as a template tag."""
    return regexp_replace(text, f"<(?={_TAG_SUFFIX_PATTERN})", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, rf"<\\(?={_TAG_SUFFIX_PATTERN})", "<")


class PartVisitor(ABC):
    """Visitor with one method per part kind. Unknown kinds are treated as text."""

    def visit(self, part: Column) -> Column:
        """Dispatch to the method for this part's kind."""
        return (
            when(part["kind"] == "image", self.image(part))
            .when(part["kind"] == "audio", self.audio(part))
            .when(part["kind"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Return the value for a text part."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Return the value for an image part."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Return the value for an audio part."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Return the value for a paginated document part."""


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Maps a numbered part to its rendered ``text`` and the number of ``tokens`` it expands to.

    An attachment whose size is unknown or not positive counts as one patch, token or page.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return record(
            text=escape(null_to_empty(part["text"])), tokens=lit(0).cast("long")
        )

    def image(self, part: Column) -> Column:
        width_patches = _ceil_at_least_one(part["width"] / self.patch_pixels)
        height_patches = _ceil_at_least_one(part["height"] / self.patch_pixels)
        return _make_placeholder(part, width_patches * height_patches)

    def audio(self, part: Column) -> Column:
        return _make_placeholder(
            part, _ceil_at_least_one(part["seconds"] * self.audio_tokens_per_second)
        )

    def document(self, part: Column) -> Column:
        return _make_placeholder(
            part, _ceil_at_least_one(part["pages"]) * self.tokens_per_page
        )


def format_conversations(
    turns: DataFrame,
    flattener: PartFlattener = PartFlattener(),
    trained_role: str = "assistant",
    turns_per_section: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` into one row per section.

    A ``section`` spans ``turns_per_section`` turn numbers. A typical conversation fits in one. A
    very long one is split across tasks and can be rebuilt by concatenating its sections in order.

    - ``n_turns`` and ``formatted``: the turn count and the rendered text
    - ``loss_spans``: zero-based ``start`` and ``length``, in code points, of each text part from
      ``trained_role``. Tags and placeholders are excluded from the loss.
    - ``attachments``: ``number``, ``kind``, ``uri``, the ``start`` of the placeholder and the
      ``tokens`` it expands to; ``attachment_tokens`` is the sum of those tokens

    Every row is a turn, including duplicates. Null turn numbers sort last, and ties are broken by
    role and then by content. A null role, text or parts array is treated as empty. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. Text is never truncated, and an
    empty input produces no rows.
    """
    group_keys = ("conv_id", "section")
    turn_window = Window.partitionBy(*group_keys).orderBy("turn", "role", "parts")
    preceding_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    n_attachments = size(F.filter("parts", _is_attachment))
    ordered_df = turns.select(
        "conv_id",
        floor(col("turn") / turns_per_section).alias("section"),
        "turn",
        null_to_empty("role").alias("role"),
        coalesce("parts", array()).alias("parts"),
    ).withColumns(
        {
            "position": row_number().over(turn_window),
            "attached_before": coalesce(
                F.sum(n_attachments).over(preceding_window), lit(0)
            ),
            "header": concat(lit("<turn><role>"), escape(col("role")), lit("</role>")),
        }
    )
    rendered_df = derive_columns(
        ordered_df,
        col("parts"),
        _number_attachments,
        lambda parts: transform(
            parts, lambda part: part.withField("flat", flattener.visit(part))
        ),
        _render_turn,
    )

    offset_window = preceding_window.orderBy("position")
    turn_start = coalesce(F.sum(length("text")).over(offset_window), lit(0))
    annotated_df = derive_columns(
        rendered_df.withColumn("body_start", turn_start + length("header")),
        col("parts"),
        _add_part_offsets,
        lambda parts: _build_annotations(parts, col("role") == trained_role),
    )

    sorted_turns = sort_array(
        collect_list(struct("position", "text", "spans", "attachments"))
    )
    attachments = flatten("turns.attachments")
    return (
        annotated_df.groupBy(*group_keys)
        .agg(sorted_turns.alias("turns"))
        .select(
            *group_keys,
            size("turns").cast("long").alias("n_turns"),
            array_join("turns.text", "").alias("formatted"),
            flatten("turns.spans").alias("loss_spans"),
            attachments.alias("attachments"),
            total(attachments["tokens"]).alias("attachment_tokens"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""
    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, text: record(role=unescape(role), text=unescape(text)),
    )


def extract_spans(formatted: Column, spans: Column) -> Column:
    """Extract the unescaped text of each span from a formatted conversation."""

    def extract_span(utf32: Column, span: Column) -> Column:
        code_points = substring(utf32, 4 * span["start"] + 1, 4 * span["length"])
        return unescape(decode(concat(lit(_BYTE_ORDER_MARK), code_points), "UTF-32"))

    # A fixed-width encoding allows random access to a span without scanning the preceding text.
    encoded = encode(formatted, "UTF-32")
    return let(
        encoded, lambda utf32: transform(spans, lambda span: extract_span(utf32, span))
    )


def compute_conversation_digests(sections: DataFrame) -> DataFrame:
    """Compute per-conversation checksums by parsing the formatted text, for auditing an export.

    ``turns_sha256`` covers role, newline, text, newline for each of the ``n_turns`` turns.
    ``loss_sha256`` covers the ``loss_chars`` code points under the loss mask. Partial SHA-256
    digests cannot be merged, so unlike formatting this requires each conversation to fit in one row.
    """
    turns = parse_turns(col("formatted"))
    newline = lit("\n")
    serialized_turns = transform(
        turns, lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    section = record(
        unnumbered=isnull("section"),
        section=col("section"),
        turns=serialized_turns,
        loss=array_join(extract_spans(col("formatted"), col("loss_spans")), ""),
    )
    all_turns = flatten("sections.turns")
    loss_text = array_join("sections.loss", "")
    return (
        sections.groupBy("conv_id")
        .agg(
            sort_array(collect_list(section)).alias("sections"),
            F.sum(length("formatted")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            size(all_turns).cast("long").alias("n_turns"),
            sha2(array_join(all_turns, ""), 256).alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def _is_attachment(part: Column) -> Column:
    return null_to_empty(part["kind"]).isin(*ATTACHMENT_KINDS)


def _ceil_at_least_one(value: Column) -> Column:
    return greatest(ceil(value), lit(1))


def _make_placeholder(part: Column, tokens: Column) -> Column:
    return record(
        text=format_string("<%s %d>", part["kind"], part["number"]), tokens=tokens
    )


def _number_attachments(parts: Column) -> Column:
    """Add ``number``, the running count of attachments in the section, to each part of a turn."""

    def add_number(part: Column, index: Column) -> Column:
        count_in_turn = size(F.filter(F.slice(parts, 1, index + 1), _is_attachment))
        return part.withField("number", col("attached_before") + count_in_turn)

    return array_compact(transform(parts, add_number))


def _render_turn(parts: Column) -> Column:
    body = array_join(parts["flat"]["text"], "\n")
    return record(parts=parts, text=concat("header", body, lit("</turn>\n")))


def _add_part_offsets(parts: Column) -> Column:
    """Add ``start``, the offset within the section's text, to each part of a turn."""

    def add_offset(part: Column, index: Column) -> Column:
        preceding_texts = F.slice(parts, 1, index)["flat"]["text"]
        lengths = transform(preceding_texts, lambda text: length(text) + 1)
        return part.withField("start", col("body_start") + total(lengths))

    return transform(parts, add_offset)


def _build_annotations(parts: Column, is_trained_role: Column) -> Column:
    def build_span(part: Column) -> Column:
        return record(
            start=part["start"], length=length(part["flat"]["text"]).cast("long")
        )

    def build_attachment(part: Column) -> Column:
        fields = {name: part[name] for name in ("number", "kind", "uri", "start")}
        return record(**fields, tokens=part["flat"]["tokens"])

    return record(
        spans=transform(
            F.filter(parts, lambda part: is_trained_role & ~_is_attachment(part)),
            build_span,
        ),
        attachments=transform(F.filter(parts, _is_attachment), build_attachment),
    )
