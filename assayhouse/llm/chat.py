"""Turning chat data of mixed layouts into training text, in built-in expressions alone.

A JSON record's *fingerprint* is a hash of its nested field paths. It selects one of the declared
layouts, which says where the record keeps its turns. A template then marks the turns, escapes its
own control strings inside them, and notes which bytes the model is to be trained on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayhouse.functions.times import floor_div
from assayhouse.llm.expressions import let
from assayhouse.operators.ordered import ordered_groups
from assayhouse.operators.skew import find_hot_keys
from assayhouse.sources.scratch import materialize

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class FixedRoleTurn:
    """One turn of a fixed role. Its text joins the fields, and it is left out if all are null."""

    role: str
    fields: tuple[str, ...]

    @property
    def paths(self) -> set[str]:
        return set(self.fields)

    def turns(self, record: Column) -> Column:
        parts = [_string_at(record, path) for path in self.fields]
        text = F.concat_ws("\n\n", *(F.when(part != "", part) for part in parts))
        turn = F.array(_turn(F.lit(self.role), text))
        return F.when(F.coalesce(*parts).isNotNull(), turn).otherwise(
            F.array().cast(_TURNS_SCHEMA)
        )


@dataclass(frozen=True)
class MessageTurns:
    """A turn per element of the array ``within``, or else one from the record itself.

    ``roles`` translates the names that the layout has for the speakers. With a ``piece_field``, a
    text may also be an array of pieces. Those that have this field are joined; others, such as
    images, add no text.
    """

    role_field: str
    text_field: str
    within: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)
    piece_field: str | None = None

    @property
    def paths(self) -> set[str]:
        prefix = f"{self.within}[]." if self.within else ""
        pieces = [f"{self.text_field}[].{self.piece_field}"] if self.piece_field else []
        return {prefix + path for path in (self.role_field, self.text_field, *pieces)}

    def turns(self, record: Column) -> Column:
        def turn(message: Column) -> Column:
            role = _string_at(message, self.role_field)
            renamed = [
                F.when(role == theirs, ours) for theirs, ours in self.roles.items()
            ]
            return _turn(F.coalesce(*renamed, role), self._text(message))

        if not self.within:
            return F.array(turn(record))
        return F.transform(
            F.try_variant_get(record, f"$.{self.within}", "array<variant>"), turn
        )

    def _text(self, message: Column) -> Column:
        plain = _string_at(message, self.text_field)
        if not self.piece_field:
            return plain
        pieces = F.try_variant_get(message, f"$.{self.text_field}", "array<variant>")
        texts = F.transform(pieces, lambda piece: _string_at(piece, self.piece_field))
        return F.coalesce(F.array_join(texts, "\n\n"), plain)


@dataclass(frozen=True)
class Layout:
    """A record has this layout if it has the paths of all parts, but for ``optional`` ones."""

    name: str
    parts: tuple[FixedRoleTurn | MessageTurns, ...]
    optional: tuple[str, ...] = ()

    def path_sets(self) -> Iterator[frozenset[str]]:
        paths = frozenset().union(*(part.paths for part in self.parts))
        for missing in range(len(self.optional) + 1):
            yield from map(paths.difference, combinations(self.optional, missing))


def _single_turn_layout(name: str, asked: tuple[str, ...], answered: str) -> Layout:
    parts = (
        FixedRoleTurn("system", ("system",)),
        FixedRoleTurn("user", asked),
        FixedRoleTurn("assistant", (answered,)),
    )
    return Layout(name, parts, optional=("system", *asked[1:]))


def _multi_turn_layout(name: str, messages: MessageTurns, *optional: str) -> Layout:
    return Layout(
        name,
        (FixedRoleTurn("system", ("system",)), messages),
        optional=("system", *optional),
    )


# The field names and speaker names of widespread layouts of chat data.
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
LAYOUTS = (
    _single_turn_layout("prompt_completion", ("prompt",), "completion"),
    _single_turn_layout("prompt_response", ("prompt",), "response"),
    _single_turn_layout("question_answer", ("question", "context"), "answer"),
    _single_turn_layout("instruction_output", ("instruction", "input"), "output"),
    _single_turn_layout("instruction_response", ("instruction", "context"), "response"),
    _multi_turn_layout(
        "messages", MessageTurns("role", "content", "messages", _ROLE_ALIASES)
    ),
    _multi_turn_layout(
        "message_pieces",
        MessageTurns("role", "content", "messages", _ROLE_ALIASES, piece_field="text"),
        "messages[].content",
    ),
    _multi_turn_layout(
        "authored_messages",
        MessageTurns("author.role", "content.text", "messages", _ROLE_ALIASES),
    ),
    _multi_turn_layout(
        "from_value", MessageTurns("from", "value", "conversations", _ROLE_ALIASES)
    ),
    Layout("single_turn", (MessageTurns("role", "text"),)),
    Layout("single_message", (MessageTurns("role", "content", roles=_ROLE_ALIASES),)),
)


@dataclass(frozen=True)
class Template:
    """A turn is written as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Each marker holds one of the ``controls``, which never appear inside a role or text: a
    backslash is put after their first character there, and a real backslash is doubled.
    """

    turn_start: str
    role_end: str
    turn_end: str
    controls: tuple[str, ...]

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for marker in (self.turn_start, self.role_end, self.turn_end):
            if not any(control in marker for control in self.controls):
                raise ValueError(
                    f"{marker!r} holds no control string, so a text could forge it"
                )

    def escape(self, text: Column) -> Column:
        heads = "|".join(
            f"{re.escape(each[0])}(?={re.escape(each[1:])})" for each in self.controls
        )
        return F.regexp_replace(text, rf"\\|{heads}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


ROLE_TAGS = Template(
    "<|", "|>\n", "</s>\n", ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
)
CHATML = Template("<|im_start|>", "<|im_sep|>", "<|im_end|>\n", ("<|", "|>"))


def canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """One row per turn of each JSON ``record``, which is one ``part`` of conversation ``conv_id``.

    Returns ``conv_id``, ``part``, the ``layout``, the turn's ``place`` in its record, ``role`` and
    ``text``. A null role or text is empty. Fields that no layout names do not affect the choice.
    A record that is null, broken or of no known layout gives one row whose ``layout`` is null.
    """
    declared = [
        (paths, layout.name) for layout in layouts for paths in layout.path_sets()
    ]
    if len(dict(declared)) < len(declared):
        raise ValueError("two layouts have the same fields")
    known = sorted(frozenset().union(*dict(declared)))
    listings = {"\n".join(sorted(paths)): name for paths, name in declared}
    by_fingerprint = F.create_map(
        *chain(
            *(
                (F.xxhash64(F.lit(listing)), F.lit(name))
                for listing, name in listings.items()
            )
        )
    )
    depth = max(path.count(".") + path.count("[]") for path in known) + 1

    def convert(record: Column) -> Column:
        def apply(name: Column) -> Column:
            turns = (
                F.when(
                    name == each.name,
                    F.concat(*(part.turns(record) for part in each.parts)),
                )
                for each in layouts
            )
            return F.struct(name.alias("layout"), F.coalesce(*turns).alias("turns"))

        paths = F.array_intersect(field_paths(record, depth), F.lit(known))
        fingerprint = F.xxhash64(F.array_join(F.sort_array(paths), "\n"))
        return let(F.try_element_at(by_fingerprint, fingerprint), apply)

    converted = F.inline(F.transform(F.array(F.try_parse_json("record")), convert))
    return (
        records.select("conv_id", "part", converted)
        .select(
            "conv_id",
            "part",
            "layout",
            F.posexplode_outer("turns").alias("place", "turn"),
        )
        .select("conv_id", "part", "layout", "place", "turn.*")
    )


def turn_records(conversations: DataFrame) -> DataFrame:
    """A table with one row per ``turn``, as records for ``canonical_turns``."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    return conversations.select(
        "conv_id", F.col("turn").alias("part"), record.alias("record")
    )


def format_chats(
    records: DataFrame,
    template: Template = ROLE_TAGS,
    layouts: Sequence[Layout] = LAYOUTS,
    segment_bytes: int = 8 << 20,
) -> DataFrame:
    """Training examples, by ``conv_id``, from the records that ``canonical_turns`` takes.

    Returns the ``formatted`` text, ``loss_spans`` with the half-open UTF-8 byte range of each
    assistant text in it, and ``n_unmapped``, the number of records that fit no layout. A
    conversation is one row with ``segment`` 0, unless it is longer than ``segment_bytes``. It then
    goes on in further segments, which are cut between turns and lose nothing.

    Parts are in ascending order with nulls last; ties go by role and text, and repeated rows all
    count. Records without a ``conv_id`` form one conversation.
    """
    size = F.coalesce(F.octet_length(F.concat("head", "body", "tail")), F.lit(0))
    order = F.struct(
        F.isnull("part"), "part", "place", "role", template.unescape(F.col("body"))
    )

    def rendered(some: DataFrame) -> DataFrame:
        return render_turns(canonical_turns(some, layouts), template)

    hot = find_hot_keys(records, ["conv_id"])
    so_far = (
        Window.partitionBy("conv_id")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    usual = rendered(records.filter(~hot.test) if hot else records)
    examples = _assemble_segments(
        usual.withColumn("end", F.sum(size).over(so_far)), segment_bytes
    )
    if not hot:
        return examples
    # A conversation too long for one task is measured in ranges that hand their lengths on.
    keys = {"conversation": F.struct("conv_id"), "order": order}
    endless = materialize(rendered(records.filter(hot.test)).withColumns(keys))
    measured = ordered_groups(endless, ["conversation"], ["order"]).with_running_sums(
        end=size
    )
    return examples.unionByName(_assemble_segments(measured.rows, segment_bytes))


def render_turns(turns: DataFrame, template: Template = ROLE_TAGS) -> DataFrame:
    """Write each canonical turn as ``head``, ``body`` and ``tail``, without any shuffle.

    ``in_loss`` says whether the model is trained on the body.
    """
    role = template.escape(F.col("role"))
    return turns.withColumns(
        {
            "head": F.concat(
                F.lit(template.turn_start), role, F.lit(template.role_end)
            ),
            "body": template.escape(F.col("text")),
            "tail": F.lit(template.turn_end),
            "in_loss": F.col("role") == "assistant",
        }
    ).drop("text")


def parse_turns(formatted: Column, template: Template = ROLE_TAGS) -> Column:
    """The (role, text) turns that a formatted text was made from."""

    def turn(piece: Column) -> Column:
        unmarked = F.substr(piece, F.lit(len(template.turn_start) + 1))
        return let(
            F.split(unmarked, re.escape(template.role_end), 2),
            lambda halves: _turn(
                template.unescape(halves[0]), template.unescape(halves[1])
            ),
        )

    pieces = F.split(formatted, re.escape(template.turn_end))
    return F.transform(F.array_remove(pieces, ""), turn)


def loss_texts(
    formatted: Column, loss_spans: Column, template: Template = ROLE_TAGS
) -> Column:
    """The text under each span of the loss mask, unescaped."""

    def under(encoded: Column, span: Column) -> Column:
        start = span.start.cast("int")
        end = span.end.cast("int")
        return template.unescape(
            F.substring(encoded, start + 1, end - start).cast("string")
        )

    return let(
        formatted.cast("binary"),
        lambda encoded: F.transform(loss_spans, lambda span: under(encoded, span)),
    )


def field_paths(record: Column, depth: int) -> Column:
    """The distinct paths, such as ``messages[].role``, of the leaves within ``depth`` steps."""

    def node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def children(parent: Column) -> Column:
        """Null for a leaf."""
        fields = F.map_entries(
            F.try_variant_get(parent.value, "$", "map<string, variant>")
        )
        elements = F.try_variant_get(parent.value, "$", "array<variant>")
        return F.coalesce(
            F.transform(
                fields, lambda it: node(F.concat_ws(".", parent.path, it.key), it.value)
            ),
            F.transform(
                elements, lambda it: node(F.concat_ws("", parent.path, F.lit("[]")), it)
            ),
        )

    def descend(nodes: Column, _: Column) -> Column:
        return F.flatten(
            F.transform(nodes, lambda each: F.coalesce(children(each), F.array(each)))
        )

    root = F.array(node(F.lit(None).cast("string"), record))
    reached = F.aggregate(F.lit(list(range(depth))), root, descend)
    return F.array_distinct(
        F.filter(reached, lambda each: children(each).isNull()).path
    )


def _assemble_segments(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Join rendered turns into segments, given the byte at which each one ``end``s."""
    piece = F.concat("head", "body", "tail")
    start = F.col("end") - F.coalesce(F.octet_length(piece), F.lit(0))
    body_start = start + F.octet_length("head")
    body = F.struct(body_start.alias("start"), F.octet_length("body").alias("size"))
    pieces = F.sort_array(F.collect_list(F.struct("end", piece.alias("piece"))))
    segments = turns.groupBy(
        "conv_id", floor_div(start, segment_bytes).alias("segment")
    ).agg(
        F.array_join(pieces.piece, "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("in_loss"), body))).alias(
            "loss_spans"
        ),
        F.count_if(F.isnull("layout")).alias("n_unmapped"),
        F.min(start).alias("offset"),
    )

    def span(body: Column) -> Column:
        first = body.start - F.col("offset")
        return F.struct(first.alias("start"), (first + body.size).alias("end"))

    return segments.withColumn("loss_spans", F.transform("loss_spans", span)).drop(
        "offset"
    )


def _string_at(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )
