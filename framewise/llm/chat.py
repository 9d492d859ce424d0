"""Chat formatting: records in many layouts become turns, and turns become training text.

The names of the nested fields that a record fills are hashed.  This fingerprint
selects a declarative mapping from the record's layout to turns of role and text.
The template marks turns, and escapes any control string inside a text so that it
can be read back.  All work is done with DataFrame functions.
"""

from __future__ import annotations

from itertools import chain, combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role: string, text: string>>"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
ASSISTANT = "assistant"
#: Control strings: this template's markers, and those that common chat models react to.
CONTROL = r"(\||/?s>|/?INST\])"


class Layout(NamedTuple):
    """A known record layout.

    Either ``items`` names a list of turns with their ``role`` and ``text`` fields,
    or ``fields`` gives a role for each of several text fields, in order.
    Fields in ``optional`` may be missing.
    """

    items: str | None = None
    role: str = "role"
    text: str = "content"
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()

    def paths(self) -> list[str]:
        """Nested paths of the fields that the layout uses."""
        own = [name for _, name in self.fields]
        return own + ([f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"] if self.items else [])


LAYOUTS = (
    Layout(items="messages"),
    Layout(items="turns", text="text"),
    Layout(items="conversations", role="from", text="value"),
    Layout(fields=(("system", "system"), ("user", "prompt"), (ASSISTANT, "response")), optional=("system",)),
    Layout(fields=(("system", "system"), ("user", "question"), (ASSISTANT, "answer")), optional=("system",)),
    Layout(fields=(("user", "prompt"), (ASSISTANT, "completion"))),
    Layout(fields=(("user", "instruction"), ("user", "input"), (ASSISTANT, "output")), optional=("input",)),
)
#: Other names for the roles.
ROLE_NAMES = {"human": "user", "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}


def _hash(paths: list[str]) -> Column:
    return F.xxhash64(F.lit(",".join(sorted(paths))))


def _schema_paths(schema: T.StructType) -> dict[str, str]:
    """Nested path of each field, with the column that holds it."""
    out = {}
    for f in schema.fields:
        inner = f.dataType.elementType if isinstance(f.dataType, T.ArrayType) else None
        if isinstance(inner, T.StructType):
            out |= {f"{f.name}[].{sub.name}": f.name for sub in inner.fields}
        else:
            out[f.name] = f.name
    return out


def fingerprint(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the nested paths that a record fills, among those that any layout knows."""
    known = set(chain.from_iterable(layout.paths() for layout in layouts))
    filled = [F.when(F.col(f"`{column}`").isNotNull(), F.lit(path))
              for path, column in sorted(_schema_paths(records.schema).items()) if path in known]
    return F.xxhash64(F.array_join(F.array_compact(F.array(*filled)), ",")) if filled else F.xxhash64(F.lit(""))


def _listed_turns(layout: Layout) -> Column:
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return F.transform(F.col(f"`{layout.items}`"), lambda t: F.struct(
        F.coalesce(names[t[layout.role]], t[layout.role], F.lit("")).alias("role"),
        F.coalesce(t[layout.text], F.lit("")).alias("text")))


def to_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Turns of role and text for each record; null if its layout is unknown.

    Null texts and roles become empty, other names of roles their usual ones.
    """
    present, mark, out = set(_schema_paths(records.schema)), fingerprint(records, layouts), []
    for layout in layouts:
        for n in range(len(layout.optional) + 1):
            for missing in combinations(layout.optional, n):
                paths = [p for p in layout.paths() if p not in missing]
                if not set(paths) <= present:
                    continue
                turns = _listed_turns(layout) if layout.items else F.array(*[
                    F.struct(F.lit(role).alias("role"), F.col(f"`{name}`").cast("string").alias("text"))
                    for role, name in layout.fields if name not in missing])
                out.append(F.when(mark == _hash(paths), turns.cast(TURNS)))
    return F.coalesce(*out) if out else F.lit(None).cast(TURNS)


def escape(text: Column) -> Column:
    r"""Put a backslash into control strings: ``<|`` becomes ``<\|``, and ``<\|`` becomes ``<\\|``."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def to_segments(turns: Column) -> Column:
    """Segments of ``text`` and ``trained`` whose texts, joined, are the formatted chat.

    ``trained`` is the loss mask: true for what an assistant says, without markers.
    """
    part = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        part(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)), F.lit(False)),
        part(escape(t["text"]), t["role"] == ASSISTANT),
        part(F.lit(END), F.lit(False)))))


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The records with ``segments`` and ``formatted``; both are null for unknown layouts."""
    done = records.withColumn("segments", to_segments(to_turns(records, layouts)))
    return done.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, with role and text as they were."""
    turns = F.split(formatted, TURN.replace("|", r"\|"))
    return F.transform(F.slice(turns, 2, F.size(turns)), lambda t: F.struct(
        unescape(F.substring_index(t, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text")))


def gather_conversations(rows: DataFrame) -> DataFrame:
    """One record per conversation from rows of conv_id, turn, role and text, in the order of turns.

    Rows with the same turn follow each other by role and text; repeated rows stay.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """One row per conversation, read back from its formatted text: turns, digests, and what the loss covers."""
    chats = format_chats(gather_conversations(rows))
    turns = read_turns(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.filter("segments", lambda s: s["trained"])
    loss = F.array_join(F.transform(trained, lambda s: unescape(s["text"])), "")
    return chats.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
