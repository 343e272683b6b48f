"""Training texts of conversations with tool calls: calls linked to results, checked, ordered and written as JSON."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HALF_CHARACTER = re.compile("[\ud800-\udfff]")
REFERENCE = re.compile(r"\$\{([^}]+)\}")
KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None)}


def value_faults(name: str, value: object, schema: dict) -> list[str]:
    """How a value breaks its schema: ``type`` (one or a list), ``enum``, ``properties``, ``required`` and ``items``."""
    if isinstance(value, str) and REFERENCE.fullmatch(value):  # filled in by another call
        return []
    kinds = schema.get("type", [])
    kinds = [KINDS.get(k, object) for k in ([kinds] if isinstance(kinds, str) else kinds)]
    if kinds and not any(k is object or isinstance(value, k) and (k is bool or not isinstance(value, bool)) for k in kinds):
        return [f"{name} has another type"]
    faults = []
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        faults.append(f"{name} is not an allowed value")
    if isinstance(value, dict):
        faults += member_faults(value, schema, f"{name}.", "properties" in schema)
    if isinstance(value, list) and isinstance(schema.get("items"), dict):
        faults += [x for i, item in enumerate(value) for x in value_faults(f"{name}[{i}]", item, schema["items"])]
    return faults


def member_faults(value: dict, schema: dict, within: str = "", closed: bool = True) -> list[str]:
    """Faults of an object's members; unknown ones are faults if it is ``closed``."""
    known = schema.get("properties", {})
    faults = [f"{within}{key} is missing" for key in schema.get("required", []) if key not in value]
    for key, given in value.items():
        if key in known:
            faults += value_faults(within + key, given, known[key])
        elif closed:
            faults.append(f"{within}{key} is unknown")
    return faults


def number(text: str) -> float:
    value = float(text)
    if math.isinf(value):
        raise OverflowError
    return value


def no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def argument_faults(name: str, arguments: str | None, schemas: dict[str, dict]) -> tuple[object, list[str]]:
    """The parsed arguments, and how they break the tool's schema.  Arguments that can't be read stay a text."""
    try:
        value = json.loads(arguments or "", parse_float=number, parse_constant=no_number)
        canonical(value)
        return checked_arguments(name, value, schemas)
    except OverflowError:
        return arguments, ["arguments hold a number that is too large"]
    except ValueError:
        return arguments, ["arguments are not JSON"]
    except RecursionError:
        return arguments, ["arguments are nested too deeply"]


def checked_arguments(name: str, value: object, schemas: dict[str, dict]) -> tuple[object, list[str]]:
    if name not in schemas:
        return value, ["unknown tool"]
    if not isinstance(value, dict):
        return value, ["arguments are not an object"]
    return value, sorted(map(writable, member_faults(value, schemas[name])))


def call_order(calls: list[dict]) -> tuple[list[int], bool]:
    """Places of a message's calls, each after those whose results its arguments name; False if they go in circles,
    and then in the order given."""
    place = {c["id"]: i for i, c in reversed([*enumerate(calls)])}
    needs = {i: sorted({place[r] for r in REFERENCE.findall(c["arguments"] or "") if r in place}) for i, c in enumerate(calls)}
    sorter = TopologicalSorter(needs)
    try:
        sorter.prepare()
    except CycleError:
        return [*range(len(calls))], False
    order = []
    while sorter.is_active():
        ready = sorted(sorter.get_ready())
        order += ready
        sorter.done(*ready)
    return order, True


def writable(text: str) -> str:
    """A text with halves of characters, which cut texts end in, written as escapes."""
    return HALF_CHARACTER.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces, so that equal values give equal texts."""
    return writable(json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":")))


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """``conv_id``, ``turn``, ``json``, ``n_calls``, ``n_linked`` and ``faults`` for every message but linked results.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``calls`` (id, name and arguments of each) and
    ``call_id`` (the call that a message of role ``tool`` answers).  A call is joined with its result by conversation
    and identifier, so a conversation may be of any length; only one message's calls meet in one row.  A result must
    come after its call; the first such one counts, and every other stays a message of its own with a fault.
    Read by turn, the rows are in topological order: within a message each call follows those it refers to.

    Null texts are written as null.  Repeated messages of one turn stay apart if they differ and join if they are
    equal.  An empty table gives an empty result.
    """
    message = messages.select("conv_id", "turn", "role", "text", "calls", "call_id").distinct()
    asked = message.where(F.size("calls") > 0).select("conv_id", F.col("turn").alias("asked"), F.explode("calls.id").alias("call_id")).distinct()
    given = message.where("role = 'tool' and call_id is not null").select("conv_id", "call_id", F.col("turn").alias("answered"), F.col("text").alias("result"))
    first = F.min(F.struct("answered", "result"))
    linked = asked.join(given, ["conv_id", "call_id"]).where("answered > asked").groupBy("conv_id", "call_id", "asked").agg(first.alias("answer"))

    used = linked.select("conv_id", "call_id", F.col("answer.answered").alias("turn"), F.col("answer.result").alias("text")).distinct()
    same = [F.col(f"m.{c}").eqNullSafe(F.col(f"u.{c}")) for c in ("conv_id", "call_id", "turn", "text")]
    rest = message.alias("m").join(used.alias("u"), same[0] & same[1] & same[2] & same[3] & (F.col("m.role") == "tool"), "left_anti")
    by_turn = linked.groupBy("conv_id", F.col("asked").alias("turn")).agg(F.map_from_entries(F.collect_list(F.struct("call_id", "answer.result"))).alias("results"))
    rows = rest.join(by_turn, ["conv_id", "turn"], "left").select("conv_id", "turn", "role", "text", "calls", "results")
    schema = rows.select("conv_id", "turn", F.lit("").alias("json"), F.lit(0).alias("n_calls"), F.lit(0).alias("n_linked"), F.array().cast("array<string>").alias("faults")).schema

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [])
            for row in batch.select(["role", "text", "calls", "results"]).to_pylist():
                calls, results = row["calls"] or [], dict(row["results"] or [])
                order, sortable = call_order(calls)
                faults = [] if sortable else ["calls refer to each other in a circle"]
                if row["role"] == "tool":
                    faults.append("result without an open call")
                told = []
                for i in order:
                    call = calls[i]
                    value, wrong = argument_faults(call["name"], call["arguments"], schemas)
                    faults += [f"{call['id']}: {x}" for x in wrong]
                    if call["id"] not in results:
                        faults.append(f"{call['id']}: no result")
                    told.append({"id": call["id"], "name": call["name"], "arguments": value, "result": results.get(call["id"])})
                content = {"role": row["role"], "content": row["text"]} | ({"calls": told} if told else {})
                for column, value in zip(out, (canonical(content), len(calls), sum(c["id"] in results for c in calls), faults)):
                    column.append(value)
            kinds = (pa.string(), pa.int32(), pa.int32(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), *(pa.array(c, k) for c, k in zip(out, kinds))], names=schema.names)

    return rows.mapInArrow(write, schema)
