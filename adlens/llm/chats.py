"""Chat records of different layouts, turned into one training format.

A record is JSON.  Its schema fingerprint, a hash of its nested field paths, selects the declarative
mapping that says where the turns are.  The turns are then written between marks that no text can
forge, with the spans on which a model is trained.  All of it is Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"


@dataclass(frozen=True)
class Layout:
    """Where a record of this shape keeps its turns.

    Either ``turns`` lists ``(role, path)`` in order, or ``each`` names the path of an array and ``role`` and ``text``
    the paths in it.  These paths make the fingerprint of the shape.
    """

    turns: tuple[tuple[str, str], ...] = ()
    each: str = ""
    role: str = ""
    text: str = ""

    def paths(self) -> tuple[tuple[str, str], ...]:
        """The nested field paths that a record of this shape has, as ``(array, path in it)``."""
        return ((self.each, self.role), (self.each, self.text)) if self.each else tuple(("", path) for _, path in self.turns)


LAYOUTS = (
    Layout((("user", "$.prompt"), ("assistant", "$.response"))),
    Layout((("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout((("system", "$.system"), ("user", "$.prompt"), ("assistant", "$.response"))),
    Layout((("user", "$.instruction"), ("assistant", "$.output"))),
    Layout((("system", "$.system"), ("user", "$.instruction"), ("assistant", "$.output"))),
    Layout(each="$.messages", role="$.role", text="$.content"),
    Layout(each="$.conversations", role="$.from", text="$.value"),
)


def _items(record: Column, path: str) -> Column:
    return F.try_variant_get(record, path, "array<variant>")


def _has(record: Column, array: str, path: str) -> Column:
    """Whether a record has a field, if only in one item of an array; an empty array has all of them."""
    if array:
        items = _items(record, array)
        return (F.size(items) == 0) | F.exists(items, lambda x: _has(x, "", path))
    return F.try_variant_get(record, path, "variant").isNotNull()


def fingerprint(record: Column, layouts: tuple[Layout, ...]) -> Column:
    """A hash of those field paths of a variant that any layout uses; further fields do not change it."""
    known = sorted({p for at in layouts for p in at.paths()})
    return F.xxhash64(F.concat_ws("\n", *(F.when(_has(record, *p), F.lit("".join(p))) for p in known)))


def _shape(layout: Layout) -> Column:
    return F.xxhash64(F.lit("\n".join("".join(p) for p in sorted(layout.paths()))))


def _text(record: Column, path: str) -> Column:
    """A text, or the texts of a list of parts one after another."""
    parts = _items(record, path)
    told = F.transform(parts, lambda p: F.coalesce(F.try_variant_get(p, "$.text", "string"), F.when(F.schema_of_variant(p) == "STRING", F.try_variant_get(p, "$", "string"))))
    return F.when(parts.isNotNull(), F.array_join(told, "")).otherwise(F.variant_get(record, path, "string"))


def _turns(record: Column, layout: Layout) -> Column:
    def turn(role: Column, text: Column) -> Column:
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    if layout.each:
        return F.transform(_items(record, layout.each), lambda x: turn(F.variant_get(x, layout.role, "string"), _text(x, layout.text)))
    return F.array(*(turn(F.lit(role), _text(record, path)) for role, path in layout.turns))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``turns``, an array of ``role, text``, to ``conv_id, record``; null where no layout fits."""
    parsed = records.select("conv_id", F.from_json("record", "variant", {"maxStringLen": str(2 ** 31 - 1)}).alias("record"))
    parsed = parsed.withColumn("shape", fingerprint(F.col("record"), layouts))
    choice = reduce(lambda none, at: F.when(F.col("shape") == _shape(at), _turns(F.col("record"), at)).otherwise(none), layouts, F.lit(None))
    return parsed.select("conv_id", choice.alias("turns"))


def escaped(body: Column) -> Column:
    """A text in which every mark, escaped or not, has one more backslash."""
    return F.regexp_replace(body, r"<(\\*)(/?turn>)", r"<\\$1$2")


def unescaped(body: Column) -> Column:
    return F.regexp_replace(body, r"<\\(\\*)(/?turn>)", "<$1$2")


def _one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS, trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Write every record as one text: ``conv_id, formatted, loss_spans``.

    A turn is ``<turn>role``, a line feed, its text and ``</turn>``.  ``loss_spans`` has ``start`` (from 0) and
    ``length``, in characters of ``formatted``, of each text whose role is in ``trained``.  A missing or null role or
    text is empty.  Fields that no layout uses are ignored.  A text in parts is joined; parts without text add nothing.
    A record of an unknown layout, a broken one or null gives null in both columns; repeated records are formatted as
    often as they occur.
    """
    body = F.transform("turns", lambda t: F.struct(
        escaped(_one_line(t["role"])).alias("role"), escaped(t["text"]).alias("text"), t["role"].isin(*trained).alias("trained")))
    written = canonical_turns(records, layouts).withColumn("body", body)
    formatted = F.array_join(F.transform("body", lambda t: F.concat(F.lit(OPEN), t["role"], F.lit("\n"), t["text"], F.lit(CLOSE))), "")
    before, after = len(OPEN) + 1, len(CLOSE)
    spans = F.expr(f"""aggregate(body, struct(0 AS at, cast(array() AS array<struct<start: int, length: int>>) AS spans),
        (s, t) -> struct(s.at + {before + after} + length(t.role) + length(t.text) AS at,
                         IF(t.trained, array_append(s.spans, struct(s.at + {before} + length(t.role) AS start, length(t.text) AS length)), s.spans) AS spans),
        s -> s.spans)""")
    return written.select("conv_id", formatted.alias("formatted"), spans.alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns and the trained text of ``format_chats`` output: ``conv_id, formatted, turns, loss_text``."""
    cut = F.filter(F.split("formatted", CLOSE), lambda x: x != "")

    def turn(x: Column) -> Column:
        name = unescaped(F.substring_index(x, "\n", 1))
        name = F.replace(F.replace(F.substr(name, F.lit(len(OPEN) + 1)), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(name.alias("role"), unescaped(F.substr(x, F.instr(x, F.lit("\n")) + 1)).alias("text"))

    loss = F.array_join(F.transform("loss_spans", lambda s: unescaped(F.substr(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    return formatted.select("conv_id", "formatted", F.transform(cut, turn).alias("turns"), loss.alias("loss_text"))
