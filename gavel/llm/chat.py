"""Bring chat records of any known layout into one training format.

Records arrive as JSON in the layouts of their makers. The nested field paths of
a record are hashed into a fingerprint, and the fingerprint selects a declarative
mapping to canonical turns (role, text). Turns are then written with markers, and
marker-like strings inside texts are broken up by a backslash that reading removes.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


@dataclass(frozen=True)
class Layout:
    """How one record layout maps to turns.

    Either ``fields`` lists (role, field) pairs in the order of the turns, or
    ``items`` names an array whose elements hold a role and a text field.
    Fields in ``optional`` may be absent. ``roles`` renames roles.
    """

    name: str
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()
    items: str = ""
    role: str = ""
    text: str = ""
    roles: tuple[tuple[str, str], ...] = ()

    def path_sets(self) -> list[list[str]]:
        """Sorted field paths of every form the layout can take."""
        if self.items:
            return [sorted([self.items, f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"])]
        needed = [f for _, f in self.fields if f not in self.optional]
        return [
            sorted([*needed, *some])
            for n in range(len(self.optional) + 1)
            for some in combinations(self.optional, n)
        ]


LAYOUTS = (
    Layout("messages", items="messages", role="role", text="content"),
    Layout(
        "conversations", items="conversations", role="from", text="value",
        roles=(("human", "user"), ("gpt", "assistant")),
    ),
    Layout(
        "prompt_response", optional=("system",),
        fields=(("system", "system"), ("user", "prompt"), ("assistant", "response")),
    ),
    Layout(
        "prompt_completion", optional=("system",),
        fields=(("system", "system"), ("user", "prompt"), ("assistant", "completion")),
    ),
    Layout(
        "instruction", optional=("system", "input"),
        fields=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
    ),
)


def _fingerprint(paths: list[str]) -> int:
    return zlib.crc32("\n".join(paths).encode())


def _below(items: str):
    return lambda key: F.concat(F.lit(f"{items}[]."), key)


def record_fingerprint(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the sorted field paths of a JSON record; null if it is no JSON object.

    Paths that no layout uses, such as ids and scores, do not count.
    """
    known = {p for l in layouts for paths in l.path_sets() for p in paths}
    top = F.json_object_keys(record)
    paths = top
    for items in sorted({l.items for l in layouts if l.items}):
        elements = F.from_json(F.get_json_object(record, f"$.{items}"), "array<map<string,string>>")
        keys = F.flatten(F.transform(elements, F.map_keys))
        nested = F.transform(keys, _below(items))
        paths = F.concat(paths, F.coalesce(nested, F.array().cast("array<string>")))
    used = F.filter(F.array_distinct(paths), lambda p: p.isin(*sorted(known)))
    return F.crc32(F.array_join(F.array_sort(used), "\n").cast("binary"))


def _turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text"))


def _turns(layout: Layout, parsed: Column) -> Column:
    if layout.items:
        def one(item: Column) -> Column:
            role = item[layout.role]
            for old, new in layout.roles:
                role = F.when(item[layout.role] == old, F.lit(new)).otherwise(role)
            return _turn(role, item[layout.text])

        return F.transform(parsed[layout.items], one)
    made = F.array(*[
        F.when(parsed[f].isNotNull() | F.lit(f not in layout.optional), _turn(F.lit(r), parsed[f]))
        for r, f in layout.fields
    ])
    return F.filter(made, lambda t: t.isNotNull())


def canonical_turns(df: DataFrame, record: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns``, an array of (role, text), from JSON in ``record``.

    Null texts and roles become empty; absent optional fields give no turn.
    Records that are null, malformed or of an unknown layout keep their row with
    null in both columns. Existing columns of these names are replaced.
    """
    schema = ", ".join(
        [f"`{f}` string" for f in sorted({f for l in layouts for _, f in l.fields})]
        + [f"`{l.items}` array<struct<`{l.role}`: string, `{l.text}`: string>>" for l in layouts if l.items]
    )
    parsed, seen = F.from_json(F.col(record), schema), record_fingerprint(F.col(record), layouts)
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        fits = seen.isin(*[_fingerprint(p) for p in layout.path_sets()])
        name = F.when(fits, F.lit(layout.name)).otherwise(name)
        turns = F.when(fits, _turns(layout, parsed)).otherwise(turns)
    return df.withColumns({"layout": name, "turns": turns})


#: Places where a marker of a common chat template would start: a backslash goes in.
_INSIDE = r"\\|(?<=<)(?=\||/?s>|</?SYS>>)|(?<=\[)(?=/?INST\])"


def escape(text: Column) -> Column:
    """The text with backslashes doubled and marker-like strings broken up."""
    return F.regexp_replace(text, _INSIDE, r"\\$0")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _role_line(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _read_role(line: Column) -> Column:
    return unescape(F.replace(F.replace(line, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def format_turns(df: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` from ``turns``.

    The spans (start, stop) count code points of ``formatted`` and hold exactly
    the texts of ``learned_role``. Null turns give null in both columns, no turns
    an empty text without spans.
    """
    parts = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(START), _role_line(t["role"]), F.lit("\n")).alias("head"),
            escape(t["text"]).alias("body"),
            (t["role"] == learned_role).alias("learned"),
        ),
    )
    spans = "array<struct<start:int,stop:int>>"

    def add(at: Column, part: Column) -> Column:
        start = at["pos"] + F.char_length(part["head"])
        stop = start + F.char_length(part["body"])
        span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        more = F.when(part["learned"], span).otherwise(F.array().cast(spans))
        return F.struct(
            (stop + len(END)).alias("pos"), F.concat(at["spans"], more.cast(spans)).alias("spans")
        )

    begin = F.struct(F.lit(0).alias("pos"), F.array().cast(spans).alias("spans"))
    text = F.array_join(F.transform("parts_", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return (
        df.withColumn("parts_", parts)
        .withColumn("formatted", text)
        .withColumn("loss_spans", F.aggregate("parts_", begin, add, lambda at: at["spans"]))
        .drop("parts_")
    )


def read_turns(formatted: Column) -> Column:
    """The turns written in a formatted text, as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")

    def one(piece: Column) -> Column:
        line = F.substring_index(piece, "\n", 1)
        body = F.substr(piece, F.char_length(line) + 2)
        return _turn(_read_role(F.substr(line, F.lit(len(START) + 1))), unescape(body))

    return F.transform(pieces, one)


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    under = lambda s: unescape(F.substr(formatted, s["start"] + 1, s["stop"] - s["start"]))
    return F.array_join(F.transform(spans, under), "")
