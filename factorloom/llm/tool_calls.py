"""Link, order and validate tool calls in conversation logs, and serialize them as canonical JSON.

The input has one row (conv_id, turn, role, text) per message. For role `tool_call`, the text is
JSON with `id`, `name`, `arguments` (an object or a JSON-encoded object) and optionally `needs`, the
ids of the calls it depends on. For role `tool`, it has the call's `id` and a `content`. All other
roles are plain text. Canonical JSON has sorted keys, no extra whitespace and minimal escaping.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.call_order import CALL, order_calls
from factorloom.llm.json_schema import Schema, first_violation
from factorloom.operators.joins import lookup
from factorloom.operators.ordering import add_row_numbers
from factorloom.workspace import checkpoint

CALL_ROLE, RESULT_ROLE = "tool_call", "tool"

_MAX_TURN = 2**63 - 1
_KEY_BYTES = 96


def link_tool_calls(turns: DataFrame, tool_schemas: Mapping[str, Schema]) -> DataFrame:
    """Link tool calls to their results and validate them against each tool's JSON Schema.

    Returns (conv_id, order, role, problem, message) per message. When sorted by `order` and
    `message`, each call follows the results it depends on and directly precedes its own result.
    Other messages stay in `turn` order, nulls last. Invalid messages are kept, with their first
    validation error in `problem`:

    - for a call: malformed, duplicate_id, unknown_tool, invalid_arguments with the path and the
      violated schema keyword, cycle, unknown_need or no_result;
    - for a result: malformed, no_call or duplicate_result.

    If several calls or results share an id, the earliest is used. Rows with a null `conv_id` are
    dropped, and a null role or text is omitted from the JSON.
    """
    turns = turns.filter(F.isnotnull("conv_id")).select(
        "conv_id", F.coalesce("turn", F.lit(_MAX_TURN)).alias("turn"), "role", "text"
    )
    is_tool_turn = F.col("role").isin(CALL_ROLE, RESULT_ROLE).eqNullSafe(True)
    parsed = checkpoint(_parse_tool_turns(turns.filter(is_tool_turn), tool_schemas))
    linked = parsed.join(_links(parsed).hint("shuffle_hash"), CALL, "left")
    text_turns = turns.filter(~is_tool_turn).withColumn(
        "content", F.col("text").cast("variant")
    )
    messages = linked.withColumn("problem", _validation_error()).unionByName(
        text_turns, allowMissingColumns=True
    )

    sort_key = F.struct(
        F.coalesce("place.turn", "turn").alias("turn"),
        F.coalesce("place.step", F.lit(0)).alias("step"),
        F.col("first_call.turn").alias("call_turn"),
        "call_id",
        F.col("role").eqNullSafe(RESULT_ROLE).alias("is_result"),
        F.col("turn").alias("own_turn"),
    )
    call_id = F.col("call_id").alias("id")
    fields = ("arguments", "content", call_id, "name", "needs", "problem", "role")
    message = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    return messages.select(
        "conv_id", sort_key.alias("order"), "role", "problem", message.alias("message")
    )


def format_chats(
    messages: DataFrame, turns_per_part: int = 256, most_messages: int = 4096
) -> DataFrame:
    """Aggregate linked messages into (conv_id, part, piece, n_messages, n_calls, n_problems, chat).

    `chat` is a JSON array of the ordered, deduplicated messages. Long conversations start a new
    `part` every `turns_per_part` turns, without separating a call from its result. Messages with a
    null turn go into a null part. If many messages share a turn and a part exceeds `most_messages`,
    the part is split further by `piece`.
    """
    entries = messages.selectExpr(
        "conv_id",
        f"nullif(order.turn, {_MAX_TURN}) DIV {turns_per_part} AS part",
        "struct(order, message, role, problem IS NOT NULL AS has_problem) AS entry",
    )
    return (
        _split_large_parts(entries, most_messages)
        .groupBy("conv_id", "part", "piece")
        .agg(F.sort_array(F.collect_set("entry")).alias("entries"))
        .select(
            "conv_id",
            "part",
            "piece",
            F.size("entries").alias("n_messages"),
            F.size(F.filter("entries.role", lambda role: role == CALL_ROLE)).alias(
                "n_calls"
            ),
            F.size(F.array_remove("entries.has_problem", False)).alias("n_problems"),
            F.concat(
                F.lit("["), F.array_join("entries.message", ","), F.lit("]")
            ).alias("chat"),
        )
    )


def _split_large_parts(entries: DataFrame, max_messages: int) -> DataFrame:
    """Add a `piece` column that splits oversized parts. Only those parts need a distributed sort."""
    keyed = entries.withColumn("key", F.struct("conv_id", "part"))
    oversized_keys = checkpoint(
        keyed.groupBy("key").count().filter(F.col("count") > max_messages).select("key")
    )
    if not (key_bytes := oversized_keys.count() * _KEY_BYTES):
        return entries.selectExpr("*", "0L AS piece")
    within_limit, oversized = (
        lookup(keyed, oversized_keys, ["key"], how, table_bytes=key_bytes)
        for how in ("left_anti", "left_semi")
    )
    numbered = add_row_numbers(oversized.distinct(), ["key", "entry"], "position")
    part_starts = numbered.groupBy("key").agg(F.min("position").alias("start"))
    return (
        lookup(numbered, part_starts, ["key"], table_bytes=key_bytes)
        .selectExpr(*entries.columns, f"(position - start) DIV {max_messages} AS piece")
        .union(within_limit.selectExpr(*entries.columns, "0L"))
    )


def _parse_tool_turns(
    turns: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Parse tool calls and results, and validate each call's tool name and arguments."""

    def get_field(name: str, data_type: str) -> Column:
        return F.try_variant_get("json", f"$.{name}", data_type)

    is_call = F.col("role") == CALL_ROLE
    raw_args = get_field("arguments", "variant")
    # A message without an id cannot be linked, so preserve its raw text.
    content = F.when(F.isnull("call_id"), F.col("text").cast("variant"))
    error = F.when(~is_call, None)
    for name, schema in tool_schemas.items():
        violation = first_violation(
            F.coalesce("arguments", F.parse_json(F.lit("{}"))), schema
        )
        error = error.when(
            F.col("name") == name, F.concat(F.lit("invalid_arguments "), violation)
        )
    return (
        turns.withColumn("json", F.try_parse_json("text"))
        .withColumn("call_id", get_field("id", "string"))
        .select(
            *CALL,
            "turn",
            "role",
            F.struct("turn", F.xxhash64("text").alias("digest")).alias("identity"),
            F.when(is_call, get_field("name", "string")).alias("name"),
            F.when(
                is_call, F.coalesce(F.try_parse_json(raw_args.cast("string")), raw_args)
            ).alias("arguments"),
            F.when(is_call, F.array_compact(get_field("needs", "array<string>"))).alias(
                "needs"
            ),
            content.otherwise(get_field("content", "variant")).alias("content"),
        )
        .withColumn("needs", F.sort_array(F.array_distinct("needs")))
        .withColumn("fault", error.otherwise("unknown_tool"))
    )


def _links(parsed: DataFrame) -> DataFrame:
    """Return one row per distinct call id, with its first call, first result and sort position."""
    calls = (
        parsed.filter((F.col("role") == CALL_ROLE) & F.isnotnull("call_id"))
        .groupBy(*CALL)
        .agg(
            F.min("identity").alias("first_call"),
            F.min_by("needs", "identity").alias("needs"),
        )
        .withColumn("turn", F.col("first_call.turn"))
    )
    results = (
        parsed.filter(F.col("role") == RESULT_ROLE)
        .groupBy(*CALL)
        .agg(F.min("identity").alias("first_result"))
    )
    return (
        order_calls(calls)
        .drop("turn", "needs")
        .join(results.hint("shuffle_hash"), CALL, "left")
    )


def _validation_error() -> Column:
    call_error = (
        F.when(F.col("identity") != F.col("first_call"), "duplicate_id")
        .when(F.isnotnull("fault"), F.col("fault"))
        .when(F.col("in_cycle"), "cycle")
        .when(F.col("lacks_need"), "unknown_need")
        .when(F.isnull("first_result"), "no_result")
    )
    result_error = F.when(F.isnull("first_call"), "no_call").when(
        F.col("identity") != F.col("first_result"), "duplicate_result"
    )
    return (
        F.when(F.isnull("call_id"), "malformed")
        .when(F.col("role") == CALL_ROLE, call_error)
        .otherwise(result_error)
    )
