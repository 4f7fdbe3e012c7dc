"""Chat logs with tool calls as canonical JSON transcripts, in SQL expressions alone.

A log has one row per message: ``conv_id``, ``turn``, ``role``, ``text``, the ``tool_calls`` that the message makes,
and for a tool's result the ``tool_call_id`` that it answers. Results are logged as they arrive, and calls are listed in
any order. Training needs each call after the results that it depends on, and each result right after its call.

A message is shuffled once, to its transcript, and a result once more, to meet its call. Only conversations that may not
fit one transcript are also stored and numbered, in slices, to divide them into parts.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    floor,
    forall,
    get,
    greatest,
    inline,
    isnull,
    left,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerlake.functions.documents import parse_strict_variant
from ledgerlake.functions.rows import explode_variants, alias_columns, build_struct
from ledgerlake.llm.corpus import MAX_LONG
from ledgerlake.llm.json_schema import Schema, find_violations
from ledgerlake.operators.running import count_before, with_running_aggregates
from ledgerlake.workspace import ScratchTable, materialize

TOOL_CALL_SCHEMA = (
    "struct<id string, name string, arguments string, depends_on array<string>>"
)
ROLES = ("system", "user", "assistant", "tool")

# A line of a transcript is placed by its message, its wave of that message's calls, and its step within the wave.
# Results of the same call are told apart by where they were logged.
_SORT_COLUMNS = ("turn", "tie", "wave", "step", "logged_turn", "logged_tie")
_CALLING, _REMARK, _FIRST_RESULT = range(3)
_UNORDERED = 2**31 - 1


def _build_issue_array(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(holds, name) for name, holds in conditions.items()))
    )


def _to_canonical_json(**members: Column) -> Column:
    """A JSON object with the non-null members in alphabetical order. A variant's own members are stored that way."""
    return to_json(
        build_struct(**dict(sorted(members.items()))), {"ignoreNullFields": "true"}
    )


def _normalize_tool_calls(messages: DataFrame) -> Column:
    """The calls with their fields taken by name; ``depends_on`` may be absent."""
    fields = messages.schema["tool_calls"].dataType.elementType.names

    def conform(call: Column) -> Column:
        needs = (
            coalesce(array_compact(call.depends_on), array())
            if "depends_on" in fields
            else array()
        )
        return struct(
            call["id"], call["name"], call.arguments, sort_array(array_distinct(needs))
        ).cast(TOOL_CALL_SCHEMA)

    return coalesce(transform(array_compact("tool_calls"), conform), array())


def _compute_dependency_waves(calls: Column) -> Column:
    """For each call of a message, the length of the longest chain of its other calls that must come first.

    This is Kahn's topological sort: each wave releases the calls whose needs earlier waves have met. Calls in or
    behind a cycle are never released.
    """

    def release(waves: Column, wave: Column) -> Column:
        def is_met(need: Column) -> Column:
            position = array_position(calls["id"], need).cast("int")
            return (position == 0) | (get(waves, position - 1) < wave)

        def released(call: Column, own: Column) -> Column:
            return when(
                (own == _UNORDERED) & forall(call.depends_on, is_met), wave
            ).otherwise(own)

        is_moving = (wave == 0) | array_contains(waves, wave - 1)
        return when(is_moving, zip_with(calls, waves, released)).otherwise(waves)

    numbers = transform(calls, lambda _, index: index)
    return aggregate(numbers, transform(calls, lambda _: lit(_UNORDERED)), release)


def _validate_calls(tools: Mapping[str, Schema]) -> Column:
    """Each of ``calls`` with its wave, its canonical JSON and what is wrong with it."""

    def check(call: Column, index: Column) -> Column:
        arguments = col("arguments")[index]
        wave = col("waves")[index]
        faults = when(arguments.isNull(), array(lit("malformed_arguments")))
        for name, schema in tools.items():
            path = lit(f"invalid_arguments {name} $")
            faults = faults.when(
                call["name"] == name, find_violations(arguments, schema, path)
            )
        json = _to_canonical_json(
            id=call["id"],
            name=call["name"],
            arguments=arguments,
            raw_arguments=when(arguments.isNull(), call.arguments),
            depends_on=when(size(call.depends_on) > 0, call.depends_on),
        )
        flaws = _build_issue_array(
            missing_call_id=call["id"].isNull(), dependency_cycle=wave == _UNORDERED
        )
        issues = concat(flaws, faults.otherwise(array(lit("unknown_tool"))))
        needs = call.depends_on
        return build_struct(
            id=call["id"],
            tool=call["name"],
            needs=needs,
            wave=wave,
            index=index,
            json=json,
            issues=issues,
        )

    return transform("calls", check)


def _log(messages: DataFrame) -> DataFrame:
    """The messages in fixed types, each with a hash of its content that breaks a ``tie`` of turns."""
    content = ("role", "text", "tool_call_id")
    rows = messages.select(
        struct("conv_id").alias("conversation"),
        coalesce(col("turn").cast("long"), lit(MAX_LONG)).alias("turn"),
        *(col(name).cast("string") for name in content),
        _normalize_tool_calls(messages).alias("calls"),
    )
    return rows.withColumn(
        "tie", xxhash64(*content, *map(isnull, content), to_json("calls"))
    )


def _find_long_conversations(log: DataFrame, max_messages: int) -> DataFrame:
    """Those that would have more than ``max_messages`` lines if no row were a repeat and each call were a wave."""
    lines = greatest(
        size("calls") + col("tool_call_id").isNotNull().cast("int"), lit(1)
    )
    lengths = log.groupBy("conversation").agg(F.sum(lines).alias("lines"))
    return lengths.filter(col("lines") > max_messages).select("conversation")


def _extract_call_references(log: DataFrame) -> DataFrame:
    """A row for each use of a ``tool_call_id``: as a ``call``, as a call's ``need``, or by a ``result``."""

    def mention(identifier: Column, **given: Column) -> Column:
        return build_struct(
            tool_call_id=identifier,
            **dict.fromkeys(("call", "need", "result"), lit(None)) | given,
        )

    def of_call(call: Column, index: Column) -> Column:
        place = build_struct(
            turn=col("turn"),
            tie=col("tie"),
            wave=col("waves")[index],
            index=index,
            tool=call["name"],
        )
        needs = transform(call.depends_on, lambda need: mention(need, need=place))
        return concat(array(mention(call["id"], call=place)), needs)

    answer = mention(col("tool_call_id"), result=xxhash64("turn", "tie"))
    ordered = log.select(
        "*", explode_variants([{"waves": _compute_dependency_waves(col("calls"))}])
    )
    uses = inline(concat(flatten(transform("calls", of_call)), array(answer)))
    return ordered.select("conversation", uses).filter(col("tool_call_id").isNotNull())


def _aggregate_call_references(log: DataFrame) -> DataFrame:
    """Per conversation and ``tool_call_id``: its first ``call``, the first call to ``need`` it, and its faults.

    All are taken from least and greatest values, which repeated rows do not change.
    """
    return (
        _extract_call_references(log)
        .groupBy("conversation", "tool_call_id")
        .agg(
            F.min("call").alias("call"),
            F.min("need").alias("need"),
            (F.min("call") != F.max("call")).alias("duplicate_call_id"),
            F.min("result").isNull().alias("missing_result"),
            (F.min("result") != F.max("result")).alias("duplicate_result"),
        )
    )


def _build_line_columns(
    place: Column, step: Column, issues: Column, **content: Column
) -> dict[str, Column]:
    return {
        "turn": place.turn,
        "tie": place.tie,
        "wave": place.wave,
        "step": step,
        "issues": issues,
        **content,
    }


def _check_roles() -> Column:
    return _build_issue_array(
        unknown_role=~coalesce(col("role").isin(*ROLES), lit(False)),
        orphan_result=(col("role") == "tool") & col("tool_call_id").isNull(),
    )


def _build_message_lines(log: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Each message that is no result, once per wave of its calls. Its text goes with the first wave."""
    is_result = col("tool_call_id").isNotNull()
    has_calls = size("calls") > 0
    # A generator keeps the optimizer from copying these expressions into the lambda that reads them.
    arguments = transform("calls", lambda call: parse_strict_variant(call.arguments))
    prepared = explode_variants(
        [{"waves": _compute_dependency_waves(col("calls")), "arguments": arguments}]
    )
    checked = (
        log.filter(~is_result | has_calls)
        .select("*", prepared)
        .withColumn("calls", _validate_calls(tools))
    )
    waves = when(has_calls, sort_array(array_distinct("calls.wave"))).otherwise(
        array(lit(0))
    )
    split = checked.select("*", posexplode(waves).alias("number", "wave"))
    parts = split.withColumn(
        "calls", F.filter("calls", lambda call: call.wave == col("wave"))
    )

    text = coalesce(when((col("number") == 0) & ~is_result, col("text")), lit(""))
    plain = _to_canonical_json(role=col("role"), content=text)
    calls = concat(lit(',"tool_calls":['), array_join("calls.json", ","), lit("]}"))
    json = when(has_calls, concat(left(plain, length(plain) - 1), calls)).otherwise(
        plain
    )
    issues = concat(_check_roles(), flatten("calls.issues"))
    line = _build_line_columns(
        struct("turn", "tie", "wave"),
        lit(_CALLING),
        issues,
        json=json,
        calls=size("calls"),
    )
    return parts.select("conversation", *alias_columns(line))


def _build_result_lines(log: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Each result, moved behind the wave that holds its call. One without a call stays where it was logged."""
    results = log.filter(col("tool_call_id").isNotNull())
    # The side that is hashed has one short row per identifier, so no key makes it large.
    linked = results.join(
        identifiers.hint("shuffle_hash"), ["conversation", "tool_call_id"]
    )
    call = col("call")
    turn = col("turn")
    tie = col("tie")
    place = coalesce(
        call,
        build_struct(turn=turn, tie=tie, wave=lit(0), index=lit(0), tool=call.tool),
    )
    issues = concat(_check_roles(), _build_issue_array(orphan_result=call.isNull()))
    text = coalesce("text", lit(""))
    json = _to_canonical_json(
        role=col("role"), name=call.tool, tool_call_id=col("tool_call_id"), content=text
    )
    line = _build_line_columns(
        place,
        _FIRST_RESULT + place["index"],
        issues,
        json=json,
        logged_turn=turn,
        logged_tie=tie,
    )
    return linked.select("conversation", *alias_columns(line))


def _build_issue_lines(identifiers: DataFrame) -> DataFrame:
    """Lines without JSON that report, right behind a call, what is wrong with its links."""
    call, need = col("call"), col("need")
    about_call = _build_issue_array(
        **{
            name: col(name)
            for name in ("duplicate_call_id", "missing_result", "duplicate_result")
        }
    )
    is_later = (call.turn > need.turn) | (
        (call.turn == need.turn) & (call.tie > need.tie)
    )
    about_need = _build_issue_array(
        unknown_dependency=call.isNull(), forward_dependency=is_later
    )
    both = explode_variants(
        [
            _build_line_columns(call, lit(_REMARK), about_call),
            _build_line_columns(need, lit(_REMARK), about_need),
        ]
    )
    return identifiers.select("conversation", both).filter(
        col("turn").isNotNull() & (size("issues") > 0)
    )


def _build_transcript_lines(
    log: DataFrame, identifiers: DataFrame, tools: Mapping[str, Schema]
) -> DataFrame:
    lines = _build_result_lines(log, identifiers)
    for more in (_build_message_lines(log, tools), _build_issue_lines(identifiers)):
        lines = lines.unionByName(more, allowMissingColumns=True)
    return lines


def _split_into_parts(lines: DataFrame, max_messages: int) -> DataFrame:
    """The distinct lines, each with its ``part``. A remark belongs to the part of the message before it."""
    is_message = col("json").isNotNull()
    distinct = materialize(lines.distinct(), "lines")
    numbered = with_running_aggregates(
        distinct,
        ["conversation"],
        _SORT_COLUMNS,
        {"position": count_before(is_message)},
    )
    part = floor((col("position") - (~is_message).cast("int")) / max_messages)
    return numbered.select(*lines.columns, part.alias("part"))


def _assemble_transcripts(lines: DataFrame) -> DataFrame:
    message = when(col("json").isNotNull(), struct(*_SORT_COLUMNS, "json", "calls"))
    parts = lines.groupBy("conversation", "part").agg(
        sort_array(array_distinct(flatten(collect_set("issues")))).alias("issues"),
        sort_array(collect_set(message)).alias("lines"),
    )
    calls = aggregate(
        array_compact("lines.calls"),
        lit(0).cast("long"),
        lambda total, more: total + more,
    )
    return parts.select(
        "conversation.conv_id",
        "part",
        size("lines").cast("long").alias("n_messages"),
        calls.alias("n_calls"),
        "issues",
        (size("issues") == 0).alias("is_valid"),
        concat(lit('{"messages":['), array_join("lines.json", ","), lit("]}")).alias(
            "json"
        ),
    )


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Schema], *, max_messages: int = 4096
) -> DataFrame:
    """Per conversation: ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``issues``, ``is_valid`` and ``json``.

    ``tool_calls`` is an array of ``TOOL_CALL``, and ``tools`` gives each tool's JSON Schema for its arguments. Messages
    keep the order of their turns. If calls of one message depend on one another, it is split into waves of independent
    calls, each followed by its results in the order of the calls. The JSON has sorted members and no spaces, in the
    arguments too. A conversation of more than ``max_messages`` messages goes on in further parts, counted from 0.

    Nothing is dropped for being wrong; ``issues`` names it. A call can have ``malformed_arguments`` (kept as
    ``raw_arguments``), ``invalid_arguments``, an ``unknown_tool``, a ``missing_call_id`` or ``duplicate_call_id``
    (results follow the first call), a ``missing_result`` or ``duplicate_result``, an ``unknown_dependency``, a
    ``forward_dependency`` on a later turn, or a ``dependency_cycle`` (such calls form the last wave). A message can
    have an ``unknown_role``, null included, or be an ``orphan_result``.

    Repeated rows count once, and a null text is an empty one. Null turns come last, and different messages with the
    same turn are ordered by a hash of their content. Rows without a ``conv_id`` form one conversation. Other columns
    are ignored, and an empty table gives no rows.
    """
    if max_messages < 1:
        raise ValueError("max_messages must be positive")
    log = _log(messages)
    identifiers = materialize(_aggregate_call_references(log), "identifiers")
    long = ScratchTable(
        _find_long_conversations(log, max_messages),
        "long-conversations",
        count=count("*"),
    )

    def lines_of(how: str) -> DataFrame:
        return _build_transcript_lines(
            *(rows.join(long.rows, "conversation", how) for rows in (log, identifiers)),
            tools,
        )

    lines = lines_of("left_anti").withColumn("part", lit(0).cast("long"))
    if long["count"]:
        lines = lines.unionByName(
            _split_into_parts(lines_of("left_semi"), max_messages)
        )
    return _assemble_transcripts(lines)
