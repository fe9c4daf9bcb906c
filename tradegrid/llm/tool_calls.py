"""Convert tool-use conversations to canonical JSON transcripts using only built-in DataFrame functions.

An assistant turn makes calls with blocks such as
``<tool_call>{"id": "b", "name": "book", "arguments": {...}, "depends_on": ["a"]}</tool_call>`` in its
text. A turn with the role ``tool`` returns a call's result as ``{"id": "b", "content": ...}``. Logs store
both in write order; a transcript puts every result after its call and every call after the results that
it depends on.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    arrays_overlap,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    format_string,
    isnotnull,
    isnull,
    lit,
    parse_json,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from tradegrid.llm.json_schema import Schema, violation_if, has_type, find_violations
from tradegrid.llm.json_text import canonical_object, has_numeric_overflow
from tradegrid.operators.joins import lookup_join
from tradegrid.operators.ranking import rank_in_order
from tradegrid.session import fits_broadcast, materialize, staged_briefly

STEPS_PER_PART = 8192

_TOOL_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_CALL_KEY = ["conv_id", "id"]
_MESSAGE, _CALL, _RESULT = range(3)


def _build_items(
    df: DataFrame, sort_key: Column, kind: int, json: Column, *violations: Column
) -> DataFrame:
    """Build transcript items. Items that share a ``sort_key`` form one step: a message, or a call with its result."""
    return df.select(
        "conv_id",
        sort_key.alias("place"),
        lit(kind).alias("kind"),
        json.alias("json"),
        concat(
            violation_if(isnull("conv_id") | isnull("turn"), "unplaced turn"),
            *violations,
        ).alias("problems"),
    )


def _transcript_sort_key(level: Column | int = 0, position: Column | int = 0) -> Column:
    """Build a key that orders a turn's text first, then its calls by level. ``tie`` breaks ties on the turn number."""
    return struct(
        "turn", lit(level).alias("level"), lit(position).alias("position"), "tie"
    )


def _format_id_error(message: Column | str) -> Column:
    return concat_ws(": ", "id", lit(message))


def _parse_call(call: Column) -> Column:
    arguments, raw_deps = (
        try_variant_get(call, f"$.{name}", "variant")
        for name in ("arguments", "depends_on")
    )
    # Some logs store the arguments as a JSON-encoded string.
    encoded_args = when(has_type(arguments, "string"), arguments.cast("string"))
    decoded_args = when(
        ~has_numeric_overflow(encoded_args), try_parse_json(encoded_args)
    )
    # A scalar depends_on is reported as malformed, but is still used to order the calls.
    deps_array = when(has_type(raw_deps, "array"), raw_deps.try_cast("array<string>"))
    depends_on = coalesce(deps_array, array(raw_deps.try_cast("string")))
    return struct(
        try_variant_get(call, "$.id", "string").alias("id"),
        try_variant_get(call, "$.name", "string").alias("name"),
        to_json(coalesce(decoded_args, arguments, parse_json(lit("{}")))).alias(
            "arguments"
        ),
        sort_array(array_distinct(array_compact(depends_on))).alias("depends_on"),
        (~has_type(raw_deps, "array", "null")).alias("needs_unlisted"),
    )


def _topological_levels(calls: Column) -> Column:
    """Return the 1-based level of each call in a turn using Kahn's algorithm, or null if a cycle blocks the call."""

    def assign_next_level(levels: Column, level: Column) -> Column:
        def assign_ready_calls(pending_ids: Column) -> Column:
            def resolve_level(call: Column, assigned: Column) -> Column:
                return coalesce(
                    assigned,
                    when(~arrays_overlap(call["depends_on"], pending_ids), level),
                )

            return zip_with(calls, levels, resolve_level)

        pending_ids = array_compact(
            zip_with(
                calls,
                levels,
                lambda call, assigned: when(assigned.isNull(), call["id"]),
            )
        )
        made_progress = (level == 1) | array_contains(levels, level - 1)
        # Wrap the pending ids in a single-element array so they are evaluated once rather than once per call.
        return when(
            made_progress, transform(array(pending_ids), assign_ready_calls)[0]
        ).otherwise(levels)

    initial_levels = transform(calls, lambda call: lit(None).cast("int"))
    return aggregate(sequence(lit(1), size(calls)), initial_levels, assign_next_level)


def _extract_calls(turns_df: DataFrame) -> DataFrame:
    """Return one row per call, with its sort key in ``place``. Calls blocked by a cycle sort last in their turn."""
    call_turns_df = turns_df.where(
        (col("role") == "assistant") & col("text").contains("<tool_call>")
    )
    turn_key = "conv_id", "turn", "tie"
    raw_calls_df = call_turns_df.select(
        *turn_key, regexp_extract_all("text", lit(_TOOL_CALL_PATTERN)).alias("source")
    )
    variants = transform("source", lambda text: try_parse_json(text))
    parsed_df = raw_calls_df.withColumn("call", transform(variants, _parse_call))
    entries = posexplode(
        arrays_zip("source", "call", _topological_levels(col("call")).alias("level"))
    )
    exploded_df = parsed_df.select(
        *turn_key, size("source").alias("count"), entries.alias("position", "entry")
    )
    is_cyclic = isnull("entry.level").alias("cyclic")
    sort_key = _transcript_sort_key(
        coalesce("entry.level", col("count") + 1), col("position")
    ).alias("place")
    return exploded_df.select(
        "conv_id", "turn", "entry.source", "entry.call.*", is_cyclic, sort_key
    )


def _validate_arguments(tool_schemas: Mapping[str, Schema]) -> Column:
    violations = when(isnull("name"), array())
    for name, schema in tool_schemas.items():
        violations = violations.when(
            col("name") == name, find_violations(col("arguments"), schema)
        )
    return transform(
        violations.otherwise(array(lit("unknown tool"))),
        lambda message: _format_id_error(message),
    )


def _build_call_items(
    calls_df: DataFrame, result_stats_df: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    source, role = col("source"), lit("tool_call")
    is_malformed = isnull("id") | isnull("name") | has_numeric_overflow(source)
    fields = {name: col(name) for name in ("id", "name", "arguments", "depends_on")}
    call_json = canonical_object(try_parse_json(source), role=role, **fields)
    joined_df = calls_df.join(result_stats_df.hint("shuffle_hash"), _CALL_KEY, "left")
    return _build_items(
        joined_df.withColumn("arguments", try_parse_json("arguments")),
        col("place"),
        _CALL,
        when(is_malformed, canonical_object(role=role, content=source)).otherwise(
            call_json
        ),
        violation_if(is_malformed, "malformed call"),
        violation_if(col("needs_unlisted"), _format_id_error("malformed depends_on")),
        violation_if(~is_malformed & isnull("answers"), _format_id_error("no result")),
        violation_if(col("answers") > 1, _format_id_error("several results")),
        violation_if(col("cyclic"), _format_id_error("circular dependency")),
        _validate_arguments(tool_schemas),
    )


def _build_result_items(
    results_df: DataFrame, result_stats_df: DataFrame, first_calls_df: DataFrame
) -> DataFrame:
    """Build result items. A call's first result takes the call's sort key; all others keep their logged position."""
    text = col("text")
    payload = when(~has_numeric_overflow(text), try_parse_json(text))
    content = coalesce(
        try_variant_get(payload, "$.content", "variant"), text.cast("variant")
    )
    name = coalesce("first.name", try_variant_get(payload, "$.name", "string"))
    return _build_items(
        results_df.join(
            result_stats_df.join(first_calls_df, _CALL_KEY).hint("shuffle_hash"),
            _CALL_KEY,
            "left",
        ),
        when(
            _transcript_sort_key() == col("first_answer"), col("first.place")
        ).otherwise(_transcript_sort_key()),
        _RESULT,
        canonical_object(
            payload, role=col("role"), id=col("id"), name=name, content=content
        ),
        violation_if(has_numeric_overflow(text), _format_id_error("malformed result")),
        violation_if(isnull("first"), _format_id_error("result without call")),
        violation_if(
            col("turn") < col("first.place.turn"),
            _format_id_error("result before call"),
        ),
    )


def _find_link_errors(
    calls_df: DataFrame, first_calls_df: DataFrame
) -> list[DataFrame]:
    """Return error items with null JSON for duplicate call ids and for dependencies on missing or later-turn calls."""
    null_json = lit(None).cast("string")
    duplicates_df = first_calls_df.where(
        isnotnull("id") & (col("uses") > 1)
    ).withColumn("turn", col("first.place.turn"))
    deps_df = calls_df.select(
        "conv_id", "turn", "id", "place", explode("depends_on").alias("needed")
    )
    first_turns_df = first_calls_df.select(
        "conv_id", col("id").alias("needed"), col("first.place.turn").alias("made")
    )
    joined_df = deps_df.join(
        first_turns_df.hint("shuffle_hash"), ["conv_id", "needed"], "left"
    )
    unmet_deps_df = joined_df.where(isnull("made") | (col("made") > col("turn")))
    return [
        _build_items(
            duplicates_df,
            col("first.place"),
            _MESSAGE,
            null_json,
            array(_format_id_error("id used again")),
        ),
        _build_items(
            unmet_deps_df,
            col("place"),
            _MESSAGE,
            null_json,
            array(_format_id_error(format_string("needs %s", "needed"))),
        ),
    ]


def _build_message_items(turns_df: DataFrame) -> DataFrame:
    text = coalesce("text", lit(""))
    has_calls = col("role").eqNullSafe("assistant") & text.contains("<tool_call>")
    content = when(
        has_calls, btrim(regexp_replace(text, _TOOL_CALL_PATTERN, ""), lit(" \t\r\n"))
    ).otherwise(text)
    messages_df = turns_df.where(
        ~col("role").eqNullSafe("tool") & (~has_calls | (content != ""))
    )
    json = canonical_object(role=col("role"), content=content)
    return _build_items(
        messages_df,
        _transcript_sort_key(),
        _MESSAGE,
        json,
        violation_if(isnull("role"), "turn without role"),
    )


def _assign_parts(items_df: DataFrame, steps_per_part: int) -> DataFrame:
    """Add a ``part`` column. Steps are ranked only in conversations long enough to span multiple parts."""
    # Wrap conv_id in a struct to make the join key null-safe.
    items_df = items_df.withColumn("chat", struct("conv_id"))
    conv_key = ["chat"]
    long_convs_df = materialize(
        items_df.groupBy(*conv_key).count().where(col("count") > steps_per_part)
    )
    if long_convs_df.isEmpty():
        return items_df.withColumn("part", lit(0).cast("long"))
    with_counts_df = lookup_join(
        items_df.select(*conv_key, "place"),
        long_convs_df,
        conv_key,
        col("place"),
        fits_broadcast(long_convs_df),
    )
    steps_df = (
        with_counts_df.dropna(subset="count")
        .select(*conv_key, col("place").alias("step"))
        .distinct()
    )
    ranked_df = rank_in_order(steps_df, conv_key, ["step"], "number")
    parts_df = materialize(
        ranked_df.selectExpr(
            *conv_key, "step AS place", f"(number - 1) div {steps_per_part} AS part"
        )
    )
    return items_df.join(parts_df, [*conv_key, "place"], "left").fillna({"part": 0})


def _assemble_transcripts(items_df: DataFrame) -> DataFrame:
    sort_columns = "place.turn", "place.level", "kind", "place.position", "place.tie"
    sorted_items = sort_array(collect_list(struct(*sort_columns, "json")))
    parts_df = items_df.groupBy("conv_id", "part").agg(
        concat(lit("["), array_join(sorted_items["json"], ","), lit("]")).alias(
            "transcript"
        ),
        count_if(col("kind") == _CALL).alias("n_calls"),
        count_if(col("kind") == _RESULT).alias("n_results"),
        sort_array(array_distinct(flatten(collect_list("problems")))).alias("problems"),
    )
    return parts_df.withColumn("valid", size("problems") == 0)


def link_tool_calls(
    turns_df: DataFrame,
    tool_schemas: Mapping[str, Schema],
    steps_per_part: int = STEPS_PER_PART,
) -> DataFrame:
    """Build transcripts from ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``), given each tool's JSON Schema.

    Returns one row per ``conv_id`` and ``part`` with a ``transcript`` (a canonical JSON array of messages, calls and
    results, where calls and results keep all their fields), ``n_calls``, ``n_results``, the validation ``problems``,
    and ``valid``, which is true if there are none. Invalid calls and results are reported, never dropped.

    Conversations are split, in transcript order, every ``steps_per_part`` steps. A call and its result are one step,
    so they stay in the same part. Links are validated across the whole conversation, so splitting never causes a
    validation error. A single turn is read whole, using memory proportional to its length, and stays in one part.

    Rows are deduplicated, and distinct rows with the same turn number are ordered by a hash. Null text is treated as
    empty. A null role, turn or conversation id is reported in ``problems`` and stays null in the result. Other
    columns are ignored, and empty input produces an empty result.
    """
    columns = (
        "conv_id",
        col("turn").cast("long"),
        col("role").cast("string"),
        col("text").cast("string"),
    )
    deduped_df = (
        turns_df.select(*columns).distinct().withColumn("tie", xxhash64("role", "text"))
    )
    with staged_briefly(deduped_df) as staged_df, staged_briefly(
        _extract_calls(staged_df)
    ) as calls_df:
        result_id = try_variant_get(try_parse_json("text"), "$.id", "string")
        results_df = staged_df.where(col("role") == "tool").withColumn("id", result_id)
        result_stats_df = results_df.groupBy(*_CALL_KEY).agg(
            count("*").alias("answers"),
            F.min(_transcript_sort_key()).alias("first_answer"),
        )
        first_calls_df = calls_df.groupBy(*_CALL_KEY).agg(
            F.min(struct("place", "name")).alias("first"), count("*").alias("uses")
        )
        item_dfs = [
            _build_message_items(staged_df),
            _build_call_items(calls_df, result_stats_df, tool_schemas),
            _build_result_items(results_df, result_stats_df, first_calls_df),
            *_find_link_errors(calls_df, first_calls_df),
        ]
        items_df = materialize(reduce(DataFrame.unionByName, item_dfs))
    return _assemble_transcripts(_assign_parts(items_df, steps_per_part))
