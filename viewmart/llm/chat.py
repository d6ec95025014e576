"""Reconstruct conversations from event logs and render them for training, using only Spark SQL expressions.

A log has one row per event: ``conv_id``, ``seq`` (its position in the conversation), ``message_id``, ``kind``,
``role`` and ``text``. The event kinds are:

``message``     creates a message with its role and initial text
``delta``       appends streamed text
``edit``        replaces the text
``regenerate``  discards the current text and restarts from the event's text, if any; deltas may follow
``delete``      removes the message until it is edited, regenerated or created again

A turn is rendered as ``<turn><role>ROLE</role>TEXT</turn>`` followed by a newline. Within roles and texts, the ``<`` of
a template tag is escaped as ``&lt;``, and the ``&`` of an existing escape sequence as ``&amp;``. This prevents text
from injecting a turn, leaves all other characters unchanged, and makes parsing lossless.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    inline,
    isnull,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

_OPEN = "<turn><role>"
_MIDDLE = "</role>"
_CLOSE = "</turn>\n"
_RESET_KINDS = ("message", "edit", "regenerate")
# Events with equal sequence numbers apply in this order.
_EVENT_KINDS = (*_RESET_KINDS, "delta", "delete")


def escape(text: Column) -> Column:
    """Escape chat template tags and existing escape sequences in ``text``."""
    return regexp_replace(
        regexp_replace(text, "&(?=amp;|lt;)", "&amp;"), "<(?=/?(turn|role)>)", "&lt;"
    )


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return replace(replace(text, lit("&lt;"), lit("<")), lit("&amp;"), lit("&"))


def _apply_event(message: Column, event: Column) -> Column:
    is_reset = event.kind.isin(*_RESET_KINDS)
    event_text = coalesce(event.text, lit(""))
    text = (
        when(is_reset, event_text)
        .when(event.kind == "delta", concat(message.text, event_text))
        .otherwise(message.text)
    )
    is_deleted = (event.kind == "delete") | (message.deleted & ~is_reset)
    return struct(
        coalesce(event.role, message.role).alias("role"),
        text.alias("text"),
        is_deleted.alias("deleted"),
    )


def fold_messages(events: DataFrame) -> DataFrame:
    """Return each message's final state: ``conv_id``, ``message_id``, its first ``seq``, ``role`` and ``text``.

    Events are sorted by ``seq`` and replayed per message, so a very long conversation is distributed across many
    tasks. Redelivered events are deduplicated, events with an unknown or null kind are ignored, and events with a null
    ``seq`` sort last. Null texts and roles become empty strings; null ids are grouped like any other value. Other
    columns are ignored.
    """
    event = struct(
        isnull("seq").alias("unnumbered"),
        col("seq").cast("long").alias("seq"),
        array_position(lit(list(_EVENT_KINDS)), col("kind")).alias("precedence"),
        *(col(name).cast("string").alias(name) for name in ("kind", "role", "text")),
    )
    message_logs = (
        events.filter(col("kind").isin(*_EVENT_KINDS))
        .groupBy("conv_id", "message_id")
        .agg(sort_array(collect_set(event)).alias("log"))
    )
    initial_state = expr(
        "struct(CAST(NULL AS string) AS role, '' AS text, false AS deleted)"
    )
    messages = message_logs.select(
        "*", inline(array(aggregate("log", initial_state, _apply_event)))
    )
    return messages.filter("NOT deleted").selectExpr(
        "conv_id",
        "message_id",
        "log[0].seq AS seq",
        "coalesce(role, '') AS role",
        "text",
    )


def render(
    messages: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    part_span: int = 1024,
) -> DataFrame:
    """Render the output of :func:`fold_messages`, ordered by ``seq`` and ``message_id``, with a loss mask.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``: the zero-based ``start`` and ``length``, in characters,
    of each message body with a role in ``loss_roles``. A part contains the turns that start within a range of
    ``part_span`` sequence numbers, so row size does not grow with conversation length. Concatenating the parts in
    order gives the full conversation.
    """
    header = concat(lit(_OPEN), escape(col("role")), lit(_MIDDLE))
    turn = struct(
        "seq",
        "message_id",
        header.alias("head"),
        escape(col("text")).alias("body"),
        col("role").isin(*loss_roles).alias("learned"),
    )
    part = expr(f"coalesce(seq DIV {part_span}, {2**63 - 1}L) AS part")
    parts = messages.groupBy("conv_id", part).agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.end + F.length(turn.head)
        length = F.length(turn.body)
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(turn.learned, array_append(acc.spans, span)).otherwise(acc.spans)
        return struct((start + length + len(_CLOSE)).alias("end"), spans.alias("spans"))

    initial_state = expr(
        "struct(0 AS end, CAST(array() AS array<struct<start: int, length: int>>) AS spans)"
    )
    text = array_join(
        transform("turns", lambda turn: concat(turn.head, turn.body, lit(_CLOSE))), ""
    )
    spans = aggregate("turns", initial_state, accumulate_spans, lambda acc: acc.spans)
    return parts.select(
        "conv_id", "part", text.alias("text"), spans.alias("loss_spans")
    )


def format_log(
    events: DataFrame, loss_roles: Sequence[str] = ("assistant",), part_span: int = 1024
) -> DataFrame:
    """Replay an event log and render its final messages. An empty log produces no rows."""
    return render(fold_messages(events), loss_roles, part_span)


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of unescaped (``role``, ``text``) turns."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, _MIDDLE, 1), lit(len(_OPEN) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, _MIDDLE, -1)).alias("text"),
        )

    return transform(array_remove(split(text, _CLOSE), ""), parse_turn)


def extract_masked_texts(text: Column, spans: Column) -> Column:
    """Extract and unescape the text of each span in a loss mask."""
    return transform(
        spans, lambda span: unescape(substr(text, span.start + 1, span["length"]))
    )


def audit(parts: DataFrame) -> DataFrame:
    """Parse rendered parts and compute per-conversation counts and checksums to reconcile against the source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over each turn's role, newline, text, newline), ``loss_chars``
    and ``loss_sha256`` (over all text in the loss mask) and ``formatted_chars``. SQL cannot compute SHA-256
    incrementally, so unlike rendering, this requires each conversation's text to fit in one row.
    """
    turns = parse_turns(col("text"))
    lines = transform(
        turns, lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parsed_part = struct(
        "part",
        lines.alias("lines"),
        extract_masked_texts(col("text"), col("loss_spans")).alias("masked"),
    )
    conversations = parts.groupBy("conv_id").agg(
        sort_array(collect_list(parsed_part)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    return conversations.selectExpr(
        "conv_id",
        "flatten(parts.lines) AS lines",
        "array_join(flatten(parts.masked), '') AS masked",
        "formatted_chars",
    ).selectExpr(
        "conv_id",
        "bigint(size(lines)) AS n_turns",
        "sha2(array_join(lines, ''), 256) AS turns_sha256",
        "bigint(length(masked)) AS loss_chars",
        "sha2(masked, 256) AS loss_sha256",
        "formatted_chars",
    )
