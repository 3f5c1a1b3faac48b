"""Convert prompt, instruction and message layouts to canonical turns using only DataFrame expressions.

A record's *fingerprint* is a hash of its nested field paths, such as ``messages[].role``. It selects a ``Layout``,
which declares the role and text fields. Only the paths that a layout reads are hashed when matching against it, so
extra fields are ignored. If several layouts match, as in a union of datasets, the one with the lowest fraction of null
required fields is selected, with ties broken by declaration order.

Canonical turns are an ``array<struct<role, text>>`` without nulls.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    from_json,
    is_variant_null,
    isnull,
    lit,
    map_entries,
    nullif,
    sha2,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

from modelkeel.errors import ModelkeelError
from modelkeel.functions.columns import nested_literal, evaluate_once
from modelkeel.llm.frames import let, with_isolated_columns
from modelkeel.operators.ordering import add_row_numbers


class UnknownLayoutError(ModelkeelError):
    """Raised when no layout matches a table's schema."""


@dataclass(frozen=True)
class FixedRoleSource:
    """Builds one turn with a fixed role by concatenating the non-empty ``fields``, separated by a blank line."""

    role: str
    fields: tuple[str, ...]
    skip_if_empty: bool = False

    @property
    def paths(self) -> tuple[str, ...]:
        return self.fields

    def turns(self, record: Column, present_paths: frozenset[str]) -> Column:
        parts = [
            nullif(record[name].cast("string"), lit(""))
            for name in self.fields
            if name in present_paths
        ]
        turns = array(_build_turn(lit(self.role), concat_ws("\n\n", *parts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.skip_if_empty
            else turns
        )


@dataclass(frozen=True)
class MessageListSource:
    """Builds one turn per element of the array field ``name``, mapping roles through ``aliases``.

    If ``part`` is set, the text is an array and that field of its elements is concatenated. If ``mixed`` is also set,
    the text may be a plain string instead, which is only possible in JSON input. If ``order`` is set, turns are sorted
    by that numeric field (nulls last), then by role and text.
    """

    name: str
    role: str
    text: str
    part: str | None = None
    order: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)
    mixed: bool = False

    @property
    def paths(self) -> tuple[str, ...]:
        text_path = self.text if self.mixed or not self.part else None
        part_path = f"{self.text}[].{self.part}" if self.part else None
        return tuple(
            f"{self.name}[].{subpath}"
            for subpath in (self.role, text_path, part_path, self.order)
            if subpath
        )

    def turns(self, record: Column, present_paths: frozenset[str]) -> Column:
        if self.order:
            turns = sort_array(transform(record[self.name], self._numbered))["turn"]
        else:
            turns = transform(record[self.name], self._converted)
        return coalesce(turns, array())

    def _converted(self, message: Column) -> Column:
        role = message[self.role].cast("string")
        if self.aliases:
            role = coalesce(
                nested_literal(dict(self.aliases), "map<string, string>")[role], role
            )
        return _build_turn(role, self._text_of(message[self.text]))

    def _text_of(self, content: Column) -> Column:
        if self.mixed:
            parts = try_variant_get(
                content, "$", f"array<struct<`{self.part}`: string>>"
            )
            return coalesce(array_join(parts[self.part], ""), content.cast("string"))
        return (
            array_join(content[self.part], "") if self.part else content.cast("string")
        )

    def _numbered(self, message: Column) -> Column:
        number = message[self.order].try_cast("bigint")
        return struct(
            number.isNull().alias("last"),
            number.alias("number"),
            self._converted(message).alias("turn"),
        )


@dataclass(frozen=True)
class Layout:
    """A chat format that concatenates the turns from ``sources`` in order. Records may omit any ``optional`` path."""

    name: str
    sources: tuple[FixedRoleSource | MessageListSource, ...]
    optional: tuple[str, ...] = ("system",)

    @property
    def paths(self) -> frozenset[str]:
        return frozenset(path for source in self.sources for path in source.paths)

    def fingerprints(self) -> list[str]:
        optional_subsets = (
            subset
            for size in range(len(self.optional) + 1)
            for subset in combinations(self.optional, size)
        )
        return [
            schema_fingerprint(self.paths.difference(omitted))
            for omitted in optional_subsets
        ]

    def null_share(self, is_null: Callable[[str], Column]) -> Column:
        """Return the fraction of required top-level fields that are null in a record."""
        names = _top_level_fields(self.paths.difference(self.optional))
        return sum((is_null(name).cast("int") for name in names), lit(0)) / max(
            len(names), 1
        )

    def turns(self, record: Column, present_paths: frozenset[str]) -> Column:
        return concat(*(source.turns(record, present_paths) for source in self.sources))


_SYSTEM_SOURCE = FixedRoleSource("system", ("system",), skip_if_empty=True)

# Common layouts of public fine-tuning datasets. Message lists come first because they carry more information than a
# prompt field in the same record.
LAYOUTS = (
    Layout(
        "mixed-messages",
        (
            _SYSTEM_SOURCE,
            MessageListSource("messages", "role", "content", part="text", mixed=True),
        ),
    ),
    Layout(
        "messages", (_SYSTEM_SOURCE, MessageListSource("messages", "role", "content"))
    ),
    Layout(
        "message-parts",
        (_SYSTEM_SOURCE, MessageListSource("messages", "role", "content", part="text")),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_SOURCE,
            MessageListSource(
                "conversations",
                "from",
                "value",
                aliases={"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    Layout(
        "numbered-turns",
        (_SYSTEM_SOURCE, MessageListSource("turns", "role", "text", order="turn")),
    ),
    Layout(
        "prompt-response",
        (
            _SYSTEM_SOURCE,
            FixedRoleSource("user", ("prompt",)),
            FixedRoleSource("assistant", ("response",)),
        ),
    ),
    Layout(
        "prompt-completion",
        (
            _SYSTEM_SOURCE,
            FixedRoleSource("user", ("prompt",)),
            FixedRoleSource("assistant", ("completion",)),
        ),
    ),
    Layout(
        "question-answer",
        (
            _SYSTEM_SOURCE,
            FixedRoleSource("user", ("question",)),
            FixedRoleSource("assistant", ("answer",)),
        ),
    ),
    Layout(
        "instruction-output",
        (
            _SYSTEM_SOURCE,
            FixedRoleSource("user", ("instruction", "input")),
            FixedRoleSource("assistant", ("output",)),
        ),
        optional=("system", "input"),
    ),
    Layout(
        "instruction-response",
        (
            _SYSTEM_SOURCE,
            FixedRoleSource("user", ("instruction", "context")),
            FixedRoleSource("assistant", ("response",)),
        ),
        optional=("system", "context"),
    ),
)


def schema_fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def collect_turns(df: DataFrame, key: str, max_turns: int | None = None) -> DataFrame:
    """Group ``turn``, ``role`` and ``text`` rows by ``key`` and collect them into a ``turns`` array.

    A conversation is one training example, so it becomes one row by default. With ``max_turns`` it is split into chunks
    of up to that many turns, indexed from 0 in ``part``, so that no task processes all of a very large conversation.
    Concatenating the formatted chunks yields the formatted conversation. Duplicate rows are preserved, and rows with a
    null key form one conversation.
    """
    fields = ["turn", "role", "text"]
    df, keys = df.select(key, *fields), [key]
    if max_turns:
        tiebreakers = [coalesce(name, lit("")) for name in ("role", "text")]
        order = [col("turn").try_cast("bigint").asc_nulls_last(), *tiebreakers]
        df = add_row_numbers(df, keys, order, "part").withColumn(
            "part", expr(f"(part - 1) DIV {max_turns}")
        )
        keys = [key, "part"]
    return df.groupBy(*keys).agg(collect_list(struct(*fields)).alias("turns"))


def turns_from_columns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add ``layout`` and canonical ``turns`` columns. Raise ``UnknownLayoutError`` if no layout matches the schema.

    A null role or text becomes an empty string, and a null array yields no turns. Rows are converted independently.
    Existing columns pass through unless an output column has the same name.
    """
    paths = frozenset(_schema_paths(records.schema))
    candidates = [
        layout
        for layout in layouts
        if schema_fingerprint(paths & layout.paths) in layout.fingerprints()
    ]
    if not candidates:
        raise UnknownLayoutError(
            f"no layout reads the fields {', '.join(sorted(paths))}"
        )
    selected_layout = _pick_least_null(
        {layout.name: layout.null_share(isnull) for layout in candidates}
    )

    def build_turns(layout: Layout) -> Column:
        present_paths = paths & layout.paths
        return when(
            selected_layout == layout.name,
            layout.turns(struct(*_top_level_fields(present_paths)), present_paths),
        )

    return records.withColumns(
        {"turns": coalesce(*map(build_turns, candidates)), "layout": selected_layout}
    )


def turns_from_json(
    records: DataFrame, column: str, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Like ``turns_from_columns``, but for a column of JSON strings whose layout may differ per row.

    Records that are null, malformed or match no layout are retained with null ``layout`` and ``turns``.
    """
    depth = max(path.count("[]") for layout in layouts for path in layout.paths)

    def matches(layout: Layout, paths: Column) -> Column:
        present_paths = array_intersect(
            nested_literal(sorted(layout.paths), "array<string>"), paths
        )
        return sha2(array_join(sort_array(present_paths), "\n"), 256).isin(
            layout.fingerprints()
        )

    def detect_layout(record: Column) -> Column:
        def is_null(name: str) -> Column:
            return is_variant_null(try_variant_get(record, f"$['{name}']", "variant"))

        def select_layout(paths: Column) -> Column:
            return _pick_least_null(
                {
                    layout.name: when(
                        matches(layout, paths), layout.null_share(is_null)
                    )
                    for layout in layouts
                }
            )

        return let(_json_paths(record, depth), select_layout)

    def build_turns(layout: Layout) -> Column:
        record = from_json(column, _schema_from_paths(layout.paths))
        return when(
            col("_layout") == layout.name,
            let(record, lambda parsed: layout.turns(parsed, layout.paths)),
        )

    selected_layout = let(try_parse_json(column), detect_layout)
    output_columns = {
        "turns": coalesce(*map(build_turns, layouts)),
        "layout": col("_layout"),
    }

    def add_output_columns(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_layout", evaluate_once(selected_layout))
            .withColumns(output_columns)
            .drop("_layout")
        )

    return with_isolated_columns(records, [column], add_output_columns)


def _pick_least_null(null_fractions: Mapping[str, Column]) -> Column:
    """Return the first layout name with the lowest null fraction, ignoring layouts whose fraction is null."""
    candidates = [
        struct(
            fraction.alias("share"), lit(index).alias("place"), lit(name).alias("name")
        )
        for index, (name, fraction) in enumerate(null_fractions.items())
    ]
    return array_min(
        F.filter(array(*candidates), lambda candidate: candidate["share"].isNotNull())
    )["name"]


def _top_level_fields(paths: Iterable[str]) -> list[str]:
    return sorted({path.partition("[]")[0] for path in paths})


def _build_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _schema_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    if isinstance(data_type, StructType):
        for child in data_type:
            yield from _schema_paths(
                child.dataType, f"{prefix}.{child.name}" if prefix else child.name
            )
    elif isinstance(data_type, ArrayType):
        yield from _schema_paths(data_type.elementType, f"{prefix}[]")
    else:
        yield prefix


def _json_paths(record: Column, depth: int) -> Column:
    """Return the field paths of a parsed JSON object, recursing into arrays up to ``depth`` levels deep."""

    def get_entry_paths(entry: Column) -> Column:
        elements = try_variant_get(entry["value"], "$", "array<variant>")
        subpaths = (
            flatten(transform(elements, lambda x: _json_paths(x, depth - 1)))
            if depth
            else array()
        )
        nested_paths = transform(
            array_distinct(subpaths),
            lambda path: concat(entry["key"], lit("[]."), path),
        )
        return when(elements.isNull(), array(entry["key"])).otherwise(nested_paths)

    fields = map_entries(try_variant_get(record, "$", "map<string, variant>"))
    return coalesce(flatten(transform(fields, get_entry_paths)), array())


def _schema_from_paths(paths: Iterable[str]) -> StructType:
    """Build a schema that reads ``paths`` as strings. Fields that may be a string or an array are typed as variant."""
    subpaths_by_field: dict[str, list[str]] = {}
    for name, _, subpath in (path.partition("[].") for path in sorted(paths)):
        subpaths_by_field.setdefault(name, []).append(subpath)
    schema = StructType()
    for name, subpaths in subpaths_by_field.items():
        if all(subpaths):
            schema.add(name, ArrayType(_schema_from_paths(subpaths)))
        else:
            schema.add(name, VariantType() if any(subpaths) else StringType())
    return schema
