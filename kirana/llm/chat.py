"""Bring chat data of many layouts into one training format.

Chat data comes as prompt and completion, as instruction and output, as lists of messages,
or as one row per turn.  The layout of each record is recognised by its fingerprint: the
hash of those nested field paths that any known layout uses.  The fingerprint selects a
declared mapping to canonical turns, which are a role and a text.  Unknown layouts give a
record without turns and a null layout.  Fields with text that the mapping does not read are
named beside the turns, so that no text is lost unseen.

Turns are written as

    <|im_start|>role
    text<|im_end|>

A control string inside a text must not end a turn.  So every ``<|`` in a text gets a
backslash between its two characters, and one more if there are some already.  Taking
one away restores the text exactly.  In roles, line breaks are written as ``%0A``.

The loss mask covers what the assistant says and nothing else, as spans of characters
within each turn.  Null roles and texts count as empty; repeated rows are kept, in the
order of turn, role and text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


@dataclass(frozen=True)
class Layout:
    """Field paths that mark a layout, and how its turns are read.

    ``turns`` pairs a role with the fields whose texts make up its turn; a role that starts
    with ``$`` is itself a field.  Empty texts are left out where a turn has several.
    ``listed`` names a list of messages that follow these turns, with the fields of role and
    text.  A turn that the messages repeat, as they often do with the prompt, is written once.
    """

    name: str
    paths: tuple[str, ...]
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    listed: tuple[str, str, str] | None = None


SYSTEM = ("system", ("$.system",))
PROMPT = (("user", ("$.prompt",)), ("assistant", ("$.completion",)))
INSTRUCTION = (("user", ("$.instruction",)), ("assistant", ("$.output",)))
WITH_INPUT = (("user", ("$.instruction", "$.input")), ("assistant", ("$.output",)))
MESSAGES = ("$.messages[0].content", "$.messages[0].role")
CONVERSATIONS = ("$.conversations[0].from", "$.conversations[0].value")

PLAIN_LAYOUTS = (
    Layout("prompt", ("$.completion", "$.prompt"), turns=PROMPT),
    Layout("instruction", ("$.instruction", "$.output"), turns=INSTRUCTION),
    Layout("instruction with input", ("$.input", "$.instruction", "$.output"), turns=WITH_INPUT),
    Layout("messages", MESSAGES, listed=("$.messages", "role", "content")),
    Layout("messages with prompt", (*MESSAGES, "$.prompt"), turns=PROMPT[:1], listed=("$.messages", "role", "content")),
    Layout("conversations", CONVERSATIONS, listed=("$.conversations", "from", "value")),
)

#: One row per turn, and all others with or without a system text of their own.
LAYOUTS = (
    Layout("turn", ("$.role", "$.text"), turns=(("$.role", ("$.text",)),)),
    *PLAIN_LAYOUTS,
    *(Layout(f"{plain.name}, system", (*plain.paths, "$.system"), (SYSTEM, *plain.turns), plain.listed)
      for plain in PLAIN_LAYOUTS),
)

#: Names that layouts use for the two usual speakers.
ROLES = {"human": "user", "gpt": "assistant"}


def fingerprint(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the known field paths that a variant record has, in alphabetical order."""
    known = sorted({path for layout in layouts for path in layout.paths})
    return F.xxhash64(F.concat_ws("|", *[
        F.when(F.variant_get(record, path, "variant").isNotNull(), path) for path in known]))


def turns_of(record: Column, layout: Layout) -> Column:
    """Canonical turns of a record whose layout is known."""
    read = lambda path: F.coalesce(F.variant_get(record, path, "string"), F.lit(""))
    filled = lambda path: F.nullif(read(path), F.lit(""))
    turns = F.array(*[turn(read(role) if role.startswith("$") else F.lit(role), F.concat_ws("\n\n", *map(filled, texts)))
                      for role, texts in layout.turns])
    if not layout.listed:
        return turns
    path, role, text = layout.listed
    said = F.transform(F.variant_get(record, path, f"array<struct<`{role}`:string,`{text}`:string>>"),
                       lambda m: turn(renamed(F.coalesce(m[role], F.lit(""))), F.coalesce(m[text], F.lit(""))))
    return F.concat(F.array_except(turns, said), said) if layout.turns else said


def unread_fields(record: Column, layout: Layout | None) -> Column:
    """Names of a record's own fields that hold text which the layout does not read."""
    read = {path.removeprefix("$.").split("[")[0] for path in layout.paths} if layout else set()
    fields = F.map_entries(F.try_variant_get(record, "$", "map<string,variant>"))
    texts = F.filter(fields, lambda f: (F.schema_of_variant(f["value"]) == "STRING") & ~f["key"].isin(*read))
    return F.coalesce(F.array_sort(F.transform(texts, lambda f: f["key"])), F.array().cast("array<string>"))


def turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def renamed(role: Column) -> Column:
    for old, new in ROLES.items():
        role = F.when(role == old, new).otherwise(role)
    return role


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout``, ``turns`` (role, text) and ``unread`` (names of fields) to rows with a variant column."""
    mark = fingerprint(F.col(record), layouts)
    unread = unread_fields(F.col(record), None)
    name, turns = F.lit(None).cast("string"), F.array().cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        is_this = F.col("_mark") == F.xxhash64(F.lit("|".join(sorted(layout.paths))))
        name = F.when(is_this, layout.name).otherwise(name)
        turns = F.when(is_this, turns_of(F.col(record), layout)).otherwise(turns)
        unread = F.when(is_this, unread_fields(F.col(record), layout)).otherwise(unread)
    marked = records.withColumn("_mark", mark)
    return marked.withColumns({"layout": name, "turns": turns, "unread": unread}).drop("_mark")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_turns(chats: DataFrame) -> DataFrame:
    """Add ``formatted`` and its loss mask to rows with an array ``turns``.

    ``loss`` has a span for each assistant turn: the turn's number from 0, the first
    character after its opening mark from 0, and the length.
    """
    role = lambda t: F.replace(F.replace(escape(t["role"]), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    written = F.transform("turns", lambda t: F.concat(F.lit(START), role(t), F.lit("\n"), escape(t["text"]), F.lit(END)))
    spans = F.transform("turns", lambda t, i: F.struct(
        i.alias("turn"), (F.length(role(t)) + 1).alias("start"), F.length(escape(t["text"])).alias("length"),
        (t["role"] == "assistant").alias("counts")))
    return chats.withColumns({"formatted": F.array_join(written, ""), "loss": F.filter(spans, lambda s: s["counts"])})


def read_turns(formatted: Column) -> Column:
    """Turns read back from formatted text."""
    bodies = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)

    def read(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        text = F.substring(body, F.length(role) + 2, F.length(body) - F.length(role) - 1 - len(END))
        return turn(unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))),
                    unescape(text))

    return F.transform(bodies, read)


def read_loss(formatted: Column, loss: Column) -> Column:
    """Texts under the loss mask, read back from formatted text."""
    bodies = F.split(formatted, r"<\|im_start\|>")
    return F.transform(loss, lambda s: unescape(
        F.substring(F.element_at(bodies, s["turn"] + 2), s["start"] + 1, s["length"])))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text); one row per conv_id."""
    records = rows.select("conv_id", F.col("turn").alias("place"),
                          F.expr("to_variant_object(struct(role, text))").alias("record"))
    said = canonical_turns(records).select("conv_id", F.inline(F.transform(
        "turns", lambda t: F.struct(F.col("place").alias("place"), t["role"].alias("role"), t["text"].alias("text")))))
    chats = said.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    return format_turns(chats.withColumn("turns", F.transform("turns", lambda t: turn(t["role"], t["text"]))))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the formatted text."""
    chats = format_conversations(rows).select("conv_id", "formatted", "loss")
    # Each part is read once, before the columns that use it.
    back = chats.select("conv_id", F.length("formatted").alias("formatted_chars"),
                        read_turns(F.col("formatted")).alias("turns"),
                        F.array_join(read_loss(F.col("formatted"), F.col("loss")), "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.col("formatted_chars").cast("long").alias("formatted_chars"))
