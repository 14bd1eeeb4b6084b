"""Record validation: a declared contract, by default that of bookings, applied to every extracted feed element.

:func:`annotate` parses each element once and evaluates every contract check in
one projection, next to the normalised values the checks produce. Everything
else in this module selects from that annotated frame:

* :func:`decisions` - valid or not, with the failed checks in contract order;
* :func:`accepted` - valid records in normalised form, contract fields only;
* :func:`quarantined` - rejected elements unchanged, with origin and reasons;
* :func:`counts` - elements, valid and rejected per feed date;
* the per-check views used to inspect one rule at a time.

No rule looks at another element, so the outcome of an element never depends on
its neighbours, their order or repetition, and the whole step is a narrow map
with no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfeed import schema as S
from starfeed.functions import json_values as J
from starfeed.functions.frames import keep_where, keep_where_not, spread_for_cpu
from starfeed.functions import rules as R

ORIGIN_COLUMNS = ("object_key", "element_pos", "feed_date", "source_platform",
                  "source_restaurant")


# The check that reports each rule's failures at the top level of a record, in the order of reasons.
# Amounts are reported by theirs at any depth, and all that fails inside an object by check_nested.
_CHECKS = {"text": "check_string", "uuid": "check_uuid", "whole_number": "check_int_range",
           "email": "check_email", "timestamp": "check_timestamp", "flag": "check_boolean",
           "amount": "check_decimal", "object": "check_nested"}
_FLAGS = {"text": "string_ok", "uuid": "uuid_ok", "whole_number": "party_ok", "email": "email_ok",
          "timestamp": "timestamp_ok", "flag": "boolean_ok", "amount": "decimal_ok", "object": "nested_ok"}
_TAKEN = {*ORIGIN_COLUMNS, *_FLAGS.values(), "body", "is_record", "missing", "required_ok", "reasons", "valid"}


def _all(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for i, c in enumerate(conditions):
        out = out & c if i else c
    return out


def _names_where(pairs: list[tuple[str, Column]]) -> Column:
    """The names whose condition holds; the list is only put together where there are any."""
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]))
    return F.when(reduce(or_, [cond for _, cond in pairs]), names).otherwise(F.array().cast("array<string>"))


@dataclass(frozen=True)
class _Node:
    """A declared field with its place in the record and the column that holds its value."""

    field: S.Field
    path: str
    column: str
    inner: tuple[_Node, ...]

    def with_inner(self) -> list[_Node]:
        return [self, *(n for child in self.inner for n in child.with_inner())]


def _nodes(contract: tuple[S.Field, ...]) -> tuple[_Node, ...]:
    """The contract's fields; a value's column is named as its field, or by its path where that
    name occurs twice or is taken."""
    def names(fields):
        return [n for f in fields for n in (f.name.lower(), *names(f.fields))]

    count = Counter(names(contract))

    def place(fields, above):
        if len({f.name.lower() for f in fields}) < len(fields):
            raise ValueError(f"a field is declared twice: {[f.name for f in fields]}")
        return tuple(
            _Node(f, ".".join([*above, f.name]),
                  f.name if count[f.name.lower()] == 1 and f.name.lower() not in _TAKEN
                  else "/" + "/".join([*above, f.name]),
                  place(f.fields, [*above, f.name])) for f in fields)

    return place(contract, [])


def _shape(nodes: tuple[_Node, ...], leaf: str) -> str:
    """The type that reads these fields as ``leaf``; as text, with the fields of their objects."""
    return "struct<" + ", ".join(
        f"`{n.field.name}`: {_shape(n.inner, leaf) if n.inner and leaf == 'string' else leaf}" for n in nodes) + ">"


def annotate(extracted: DataFrame, contract: tuple[S.Field, ...] = S.BOOKING_CONTRACT) -> DataFrame:
    """Evaluate every check of ``contract`` on every element of ``extracted``.

    ``extracted`` has the origin columns and ``body``. The result adds
    ``is_record`` (a JSON object with no repeated key), one ``*_ok`` flag per
    check, the normalised values, ``missing``, ``reasons`` and ``valid``.

    The work is laid out as a few thin projections - parse, pick fields, read
    their types and texts, apply the rules, combine - so that every variant
    lookup happens once per element.
    """
    top = _nodes(contract)
    nodes = [n for t in top for n in t.with_inner()]
    by_rule = {rule: [n for n in nodes if n.field.rule == rule] for rule in S.RULES}
    origin = [c for c in ORIGIN_COLUMNS if c in extracted.columns]
    body = F.col("body")
    parsed = spread_for_cpu(extracted).select(
        *origin, "body", F.when(J.starts_as_object(body), J.parse(body)).alias("_v"))

    v = F.col("_v")
    picked = parsed.select(*origin, "body", v.isNotNull().alias("is_record"),
                           J.fields(v, _shape(top, "variant")).alias("_f"), J.fields(v, _shape(top, "string")).alias("_r"))
    # The fields of an object are picked from its own value, one level at a time.
    inside = [n for n in nodes if n.inner]
    held = {"": "_f"} | {n.path: f"_f_{n.column}" for n in inside}
    for n in inside:
        above = F.col(held[n.path.rpartition(".")[0]])[n.field.name]
        picked = picked.withColumn(held[n.path], J.fields(above, _shape(n.inner, "variant")))

    def rendered(node: _Node) -> Column:
        """The field's value as text: strings unquoted, numbers as Spark prints them."""
        text = F.col("_r")
        for name in node.path.split("."):
            text = text[name]
        return text

    def part(prefix: str, node: _Node) -> Column:
        return F.col(f"{prefix}_{node.column}")

    def read_as(node: _Node, data_type: str, wanted: Column) -> Column:
        """The field's value as another type, where its kind is ``wanted``: failed casts are slow."""
        return F.when(wanted, J.as_type(part("f", node), data_type))

    picked = picked.select(
        *origin, "body", "is_record", "_r",
        *[F.col(held[n.path.rpartition(".")[0]])[n.field.name].alias(f"f_{n.column}") for n in nodes])
    kinds = picked.select("*", *[J.kind(part("f", n)).alias(f"k_{n.column}") for n in nodes])
    typed = kinds.select(
        *origin, "body", "is_record", *[part("k", n) for n in nodes],
        *[rendered(n).alias(f"r_{n.column}") for n in nodes if n.field.rule not in ("object", "flag")],
        *[read_as(n, "decimal(38,18)", R.is_number(part("k", n))).alias(f"n_{n.column}")
          for n in by_rule["whole_number"]],
        *[read_as(n, "boolean", part("k", n) == F.lit("BOOLEAN")).alias(f"b_{n.column}")
          for n in by_rule["whole_number"] + by_rule["flag"]],
        *[read_as(n, "decimal(38,6)", R.is_number(part("k", n))).alias(f"n_{n.column}")
          for n in by_rule["timestamp"]])
    amounts = by_rule["amount"]
    if amounts:
        # Amounts that a variant holds as doubles are read once more, as the text they were sent as.
        inexact = F.array_contains(F.array(*[part("k", n).isin(*R.INEXACT_KINDS) for n in amounts]), True)
        names = tuple(dict.fromkeys(re.escape(n.field.name) for n in amounts))
        typed = typed.withColumn("_sent", F.when(inexact, J.parse(J.with_quoted_numbers(body, names))))

    def text(node: _Node) -> Column:
        """The field's value when it was sent as a JSON string."""
        return F.when(part("k", node) == F.lit("STRING"), part("r", node))

    def value(node: _Node) -> Column:
        kind = part("k", node)
        match node.field.rule:
            case "uuid":
                return R.canonical_uuid(text(node))
            case "whole_number":
                return R.in_range(R.whole_number(text(node), kind, part("n", node), part("b", node)),
                                  node.field.low, node.field.high)
            case "email":
                return R.normalised_email(text(node))
            case "timestamp":
                return R.timestamp_value(text(node), R.epoch_value(text(node), kind, part("n", node)))
            case "flag":
                return F.when(kind == F.lit("BOOLEAN"), part("b", node))
            case "object":
                return F.when(kind.startswith("OBJECT"), F.lit(True))
            case _:
                return text(node)

    def left_empty(node: _Node) -> Column:
        """Whether the field has no value and needs none."""
        kind, field = part("k", node), node.field
        null = F.coalesce(kind == F.lit("VOID"), F.lit(False))
        return (null if field.nullable or field.optional else F.lit(False)) | (
            kind.isNull() if field.optional else F.lit(False))

    missing = _names_where([
        (n.field.name, (part("k", n).isNull() | (part("k", n) == F.lit("VOID"))) & ~left_empty(n)) for n in top])
    may_be_empty = [n for n in nodes if n.field.nullable or n.field.optional]
    ruled = typed.select(
        *origin, "body", "is_record", missing.alias("missing"),
        *[left_empty(n).alias(f"empty_{n.column}") for n in may_be_empty],
        *[value(n).alias(n.column) for n in nodes if n.field.rule != "amount"],
        *[R.decimal_numeral(text(n), part("k", n), part("r", n), J.rendered(J.field(F.col("_sent"), n.path)))
          .alias(f"numeral_{n.column}") for n in amounts])
    plain = R.with_plain_decimals(ruled, {f"numeral_{n.column}": n.column for n in amounts})

    def passes(node: _Node, rule: str | None = None) -> Column:
        """Whether the field and all in it are as declared; with ``rule``, only what that rule is for."""
        own = [F.col(f"numeral_{node.column}" if node.field.rule == "amount" else node.column).isNotNull()]
        within = [passes(n, rule) for n in node.inner if rule is None or _has(n, rule)]
        ok = _all((own if rule in (None, node.field.rule) else []) + within)
        return ok | part("empty", node) if node in may_be_empty else ok

    flags = {rule: _all([passes(n) for n in top if n.field.rule == rule]) for rule in _FLAGS}
    flags["amount"] = _all([passes(n, "amount") for n in top if _has(n, "amount")])
    flagged = plain.select(
        "*", (F.size("missing") == 0).alias("required_ok"),
        *[flags[rule].alias(name) for rule, name in _FLAGS.items()],
    ).drop(*[f"numeral_{n.column}" for n in amounts], *[f"empty_{n.column}" for n in may_be_empty])

    reasons = F.when(~F.col("is_record"), F.array(F.lit(S.NOT_AN_OBJECT))).otherwise(
        _names_where([("check_required", ~F.col("required_ok")),
                      *[(_CHECKS[rule], ~F.col(flag)) for rule, flag in _FLAGS.items()]]))
    return (flagged.withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0))


def _has(node: _Node, rule: str) -> bool:
    return any(n.field.rule == rule for n in node.with_inner())


def decisions(annotated: DataFrame) -> DataFrame:
    return annotated.select("object_key", "element_pos", "feed_date", "valid", "reasons")


def staged_record_columns(contract: tuple[S.Field, ...] = S.BOOKING_CONTRACT) -> list[Column]:
    """The normalised record as the stage holds it, from a frame annotated by ``contract``."""
    def staged(node: _Node) -> Column:
        column = F.col(node.column)
        if node.field.rule == "object":
            record = F.struct(*[staged(n) for n in node.inner])
            column = F.when(column, record) if node.field.nullable or node.field.optional else record
        return column.alias(node.field.name)

    return [staged(n) for n in _nodes(contract)]


def accepted(annotated: DataFrame, keep: tuple[str, ...] = (),
             contract: tuple[S.Field, ...] = S.BOOKING_CONTRACT) -> DataFrame:
    """Valid records in normalised form: origin columns, then the staged record
    (plus any ``keep`` columns of the annotated frame, such as the raw body)."""
    return keep_where(annotated, "valid").select(
        *ORIGIN_COLUMNS, *staged_record_columns(contract), *keep)


def quarantined(annotated: DataFrame) -> DataFrame:
    """Rejected elements exactly as sent, with origin and reasons."""
    return keep_where_not(annotated, "valid").select(*ORIGIN_COLUMNS, "body", "reasons")


def counts(annotated: DataFrame) -> DataFrame:
    """Elements, valid and rejected records per feed date."""
    return (annotated.groupBy("feed_date")
            .agg(F.count(F.lit(1)).alias("elements"),
                 F.count_if(F.col("valid")).alias("valid"),
                 F.count_if(~F.col("valid")).alias("rejected")))


# --- one rule at a time, over the elements that are records -------------------

def _records(annotated: DataFrame) -> DataFrame:
    return keep_where(annotated, "is_record")


def required_view(annotated: DataFrame) -> DataFrame:
    return _records(annotated).select("object_key", "element_pos", "missing",
                                      F.col("required_ok").alias("ok"))


def string_view(annotated: DataFrame) -> DataFrame:
    return _records(annotated).select("object_key", "element_pos",
                                      F.col("string_ok").alias("ok"))


def uuid_view(annotated: DataFrame) -> DataFrame:
    return _records(annotated).select("object_key", "element_pos",
                                      F.col("uuid_ok").alias("ok"), "reservation_id")


def int_range_view(annotated: DataFrame) -> DataFrame:
    return _records(annotated).select("object_key", "element_pos",
                                      F.col("party_ok").alias("ok"), "party_size")


def email_view(annotated: DataFrame) -> DataFrame:
    return _records(annotated).select("object_key", "element_pos",
                                      F.col("email_ok").alias("ok"), "customer_email")


def timestamp_view(annotated: DataFrame) -> DataFrame:
    return _records(annotated).select("object_key", "element_pos",
                                      F.col("timestamp_ok").alias("ok"), *S.TIMESTAMP_FIELDS)


def decimal_view(annotated: DataFrame) -> DataFrame:
    return _records(annotated).select("object_key", "element_pos",
                                      F.col("decimal_ok").alias("ok"), *S.AMOUNT_FIELDS)


def nested_view(annotated: DataFrame) -> DataFrame:
    return _records(annotated).select("object_key", "element_pos",
                                      F.col("nested_ok").alias("ok"))
