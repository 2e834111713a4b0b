"""Chat transcripts for training: folding event logs into messages and rendering them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.tables import read_table

START, END = "<|im_start|>", "<|im_end|>\n"

# A backslash after "<" keeps a text from holding control strings; one that was there gets another.
_ESCAPE = (r"<(\\*)\|", r"<$1\\|")
_UNESCAPE = (r"<(\\*)\\\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of conversations from their event log.

    ``events`` has conv_id, seq (the order of events), message (the message's place in the
    conversation), kind, role and text.  Kinds: ``message`` sets a message's whole text, ``delta``
    adds to it, ``edit`` replaces it, and ``regenerate`` begins it anew and drops all later ones.
    Returns conv_id, message, role and text, one row per message that remains.

    Null texts count as empty and unknown kinds as ``delta``.  A message has the last role that its
    events name.  Events with equal seq are taken in order of kind, role and text.  Every window
    keeps one value per row, so a very long conversation spills instead of filling the memory.
    """
    latest = [F.desc("seq"), F.desc("kind"), F.desc("role"), F.desc("text")]
    events = events.select("conv_id", "seq", "message", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    before = Window.unboundedPreceding, -1
    later = Window.partitionBy("conv_id").orderBy(*latest).rowsBetween(*before)
    dropped_from = F.min(F.when(F.col("kind") == "regenerate", F.col("message"))).over(later)
    same = Window.partitionBy("conv_id", "message").orderBy(*latest).rowsBetween(*before)
    replaced = F.max(F.col("kind").isin("message", "edit", "regenerate")).over(same)
    events = events.withColumn("dropped_from", dropped_from).where("dropped_from IS NULL OR message < dropped_from")
    events = events.withColumn("replaced", replaced).withColumn("role_seq", F.when(F.col("role").isNotNull(), F.col("seq")))
    order = F.struct("seq", "kind", "role", "text")
    pieces = F.sort_array(F.collect_list(F.when(~F.coalesce("replaced", F.lit(False)), order)))
    return events.groupBy("conv_id", "message").agg(
        F.max_by("role", "role_seq").alias("role"), F.array_join(pieces["text"], "").alias("text")
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, *_ESCAPE)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, *_UNESCAPE)


def render(messages: DataFrame) -> DataFrame:
    """The training text of each message (conv_id, message, role, text): ``rendered``, and the
    span of it under the loss mask, ``loss_start`` and ``loss_length`` in characters, which is an
    assistant's text and empty for all other roles.

    A conversation is its messages' rendered texts in order.  Control strings in texts and roles
    are escaped, so each can be read back.  Null roles and texts count as empty.
    """
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", "<|newline|>")
    text = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    learned = F.coalesce(F.col("role") == "assistant", F.lit(False))
    return messages.select(
        "conv_id",
        "message",
        F.concat(head, text, F.lit(END)).alias("rendered"),
        F.char_length(head).alias("loss_start"),
        F.when(learned, F.char_length(text)).otherwise(0).alias("loss_length"),
    )


def read_back(rendered: DataFrame) -> DataFrame:
    """Role, text and learned text of each rendered message, with its length."""
    body = F.substr("rendered", F.lit(len(START) + 1), F.char_length("rendered") - len(START) - len(END))
    role = F.regexp_replace(F.substring_index(body, "\n", 1), r"<\|newline\|>", "\n")
    text = F.substr(body, F.locate("\n", body) + 1)
    return rendered.select(
        "conv_id",
        "message",
        unescape(role).alias("role"),
        unescape(text).alias("text"),
        unescape(F.substr("rendered", F.col("loss_start") + 1, F.col("loss_length"))).alias("learned"),
        F.char_length("rendered").alias("length"),
    )


SUMMARY = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def summarise(messages: DataFrame) -> DataFrame:
    """Number, digests and lengths of the messages of each conversation, as read back.  The rows of
    a conversation stream through one task in order and are never held together."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for conv_id, role, text, learned, length in zip(*(batch.column(k).to_pylist() for k in range(5))):
                if current is None or current[0] != conv_id:
                    if current:
                        rows.append(finished(current))
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += length
            if rows:
                yield table(rows)
                rows = []
        if current:
            yield table([finished(current)])

    def finished(row: list) -> tuple:
        return row[0], row[1], row[2].hexdigest(), row[3], row[4].hexdigest(), row[5]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in SUMMARY.split(", ")])

    ordered = messages.repartition("conv_id").sortWithinPartitions("conv_id", "message")
    return ordered.select("conv_id", "role", "text", "learned", "length").mapInArrow(digest, SUMMARY)


def message_events(conversations: DataFrame) -> DataFrame:
    """A table of finished messages (conv_id, turn, role, text) as an event log.  Rows are numbered
    by turn, then role and text, so rows that share a turn stay apart."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    rows = conversations.select("conv_id", number.alias("seq"), "role", "text")
    return rows.withColumns({"message": F.col("seq"), "kind": F.lit("message")})


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Render the conversations (conv_id long, turn long, role string, text string) and summarise
    each as read back: conv_id, n_turns, turns_sha256 (role and text of each turn, each followed by
    a line end), loss_chars and loss_sha256 (all text to learn), and formatted_chars.

    Null texts and roles count as empty, rows without a turn come first, repeated rows stay, and
    rows without a conv_id form one conversation.  Further columns are ignored.
    """
    return summarise(read_back(render(fold_events(message_events(conversations)))))


def formatted_conversation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of all rendered conversations of the table ``conversations``."""
    return formatted_conversations(read_table(spark, data_dir, "conversations"))
