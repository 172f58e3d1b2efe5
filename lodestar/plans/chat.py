"""Assistant chat-turn reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.context import table
from lodestar.operators.aggregates import word_count
from lodestar.operators.reshape import conversation_context as _context
from lodestar.operators.reshape import first_by_order
from lodestar.operators.sequences import with_previous


def _turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "chat_turns")


CONVERSATION_CONTEXT_SQL = """
WITH t AS (SELECT * FROM chat_turns
           QUALIFY row_number() OVER (PARTITION BY conv_id, turn ORDER BY sent_at, content NULLS LAST) = 1),
     h AS (SELECT conv_id, turn, role, content,
                  list({'role': role, 'content': content}) OVER (PARTITION BY conv_id ORDER BY turn
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS messages FROM t)
SELECT conv_id, turn, messages FROM h
WHERE role = 'user' AND content IS NOT NULL AND length(trim(content)) > 0
"""


def conversation_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every non-blank user turn, the ordered role/content history up to and including it.

    Turns stored twice keep the earliest-sent copy (then the smallest text).
    """
    turns = first_by_order(_turns(spark, tables_dir), ["conv_id", "turn"],
                           [F.col("sent_at"), F.col("content").asc_nulls_last()])
    return _context(turns, "conv_id", "turn", "role", "content")


CHAT_WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT regexp_extract(lower(piece), '[a-z]+', 0) AS word
  FROM (SELECT unnest(string_split(content, ' ')) AS piece FROM chat_turns WHERE content IS NOT NULL))
WHERE word <> '' GROUP BY word
"""


def chat_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts across all chat texts with a lower-case ASCII letter tokeniser."""
    return word_count(_turns(spark, tables_dir).filter(F.col("content").isNotNull()), "content")


ASSISTANT_REPLY_LATENCY_SQL = """
WITH t AS (SELECT conv_id, turn, min({'s': sent_at, 'r': role}) AS f FROM chat_turns GROUP BY conv_id, turn),
     p AS (SELECT conv_id, f.s AS sent_at, f.r AS role,
                  lag(f.s) OVER (PARTITION BY conv_id ORDER BY turn) AS prev_at,
                  lag(f.r) OVER (PARTITION BY conv_id ORDER BY turn) AS prev_role FROM t)
SELECT conv_id, count(*) AS replies,
       avg(date_diff('microsecond', prev_at, sent_at) / 1e6) AS avg_reply_seconds,
       max(date_diff('microsecond', prev_at, sent_at) / 1e6) AS max_reply_seconds
FROM p WHERE role = 'assistant' AND prev_role = 'user' GROUP BY conv_id
"""

TURN_BUCKET = 256


def assistant_reply_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per conversation: assistant turns that answer a user turn, and the mean and longest wait.

    A reply is an assistant turn whose previous turn (by turn number) is a
    user turn, blank or not; the wait is the time between the two, in
    seconds.  A turn stored twice counts once, as its earliest-sent copy.
    Previous turns come from windows over (conversation, block of turn
    numbers) stitched by a small per-block table, so a very long
    conversation is not sorted in one task.
    """
    first = _turns(spark, tables_dir).groupBy("conv_id", "turn").agg(
        F.min(F.struct("sent_at", "role")).alias("__f"))
    turns = first.select("conv_id", "turn", F.col("__f.sent_at").alias("sent_at"), F.col("__f.role").alias("role"),
                         F.col("__f").alias("__cur"))
    paired = with_previous(turns, "conv_id", [F.col("turn")], "__cur", "__prev",
                           F.floor(F.col("turn") / TURN_BUCKET))
    replies = paired.filter((F.col("role") == "assistant") & (F.col("__prev.role") == "user"))
    wait = F.expr("timestampdiff(MICROSECOND, __prev.sent_at, sent_at)") / F.lit(1e6)
    return replies.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("replies"), F.avg(wait).alias("avg_reply_seconds"),
        F.max(wait).alias("max_reply_seconds"))
