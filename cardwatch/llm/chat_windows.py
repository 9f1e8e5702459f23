r"""Conversations formatted as training texts of bounded length.

Prefix sums of the turns' tokens cut each conversation between turns into windows that fit a
token budget.  Every window begins with the conversation's system turn and repeats some of the
turns before it as history.  A loss mask marks what is learned: the texts of the assistant's
turns, each in the one window where the turn is new.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Where a text has one of
``CONTROL``'s strings itself, a backslash breaks it after its first character; where it has a
broken one, another backslash is added.  ``unescaped`` takes one away again, so every text can be
read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings of common chat templates after their first character.
CONTROL = r"\|im_(?:start|sep|end)\|>|/?s>|/?INST\]|</?SYS>>"
TURN_TOKENS = 4  # the markers and the role

BUDGET = 2048
HISTORY = 256

KEY = ("known_id", "no_id")  # an id that may be NULL, for grouping and joining
BLOCK_TURNS = 1024
STRETCHES = 16  # in a part of a conversation, at least


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def estimated_tokens(text: Column) -> Column:
    """A quarter of the text's bytes, the usual size of a token."""
    return F.ceil(F.octet_length(text) / 4)


def _with_prefix_sums(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns with the tokens before them (``starts``), those up to their end, and the first turn (``opening``).

    A conversation may be very long, so sums run over blocks of turns and then over the blocks' totals.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    turns = turns.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("known_id"),
        F.col(id_col).isNull().alias("no_id"),
        F.coalesce(F.floor(F.col(turn_col) / BLOCK_TURNS), F.lit(-(2**62))).alias("block"),
        F.col(turn_col).alias("turn"),
        role.alias("role"),
        text.alias("text"),
        (estimated_tokens(text) + TURN_TOKENS).alias("tokens"),
    )
    earlier = Window.partitionBy(*KEY).orderBy("block")
    blocks = (
        turns.groupBy(*KEY, "block")
        .agg(F.sum("tokens").alias("total"), F.min(F.struct("turn", "role", "text", "tokens")).alias("opening"))
        .withColumn("before", F.coalesce(F.sum("total").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("opening", F.first("opening").over(earlier))
        .drop("total")
    )
    in_block = Window.partitionBy(*KEY, "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    ends = F.col("before") + F.sum("tokens").over(in_block)
    return turns.join(blocks, [*KEY, "block"]).withColumn("ends", ends).withColumn("starts", F.col("ends") - F.col("tokens"))


def chat_windows(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    budget: int = BUDGET, history: int = HISTORY, learned_role: str = "assistant",
) -> DataFrame:
    """One row per window of each conversation.

    Columns: the conversation's id; ``window``, which ascends within it; ``formatted``, the text;
    ``repeated``, how many turns at its start were new in an earlier window; and ``loss``, an array
    of ``start`` and ``end`` (code points, end exclusive) of the texts to learn.

    A window holds at most ``budget`` tokens by ``estimated_tokens``, system turn and history
    included, unless a single turn is longer; turns are never cut, and such a long one gets no
    history.  History takes up to ``history`` tokens.  The system turn is the first turn if its role is ``system``.

    Turns are ordered by turn number, ties by role and text; repeated rows are repeated turns.
    NULL roles and texts are written as empty, NULL turn numbers come first and a NULL id is an id
    of its own.  Other columns are ignored, so their names cannot clash.
    """
    turns = _with_prefix_sums(turns, id_col, turn_col, role_col, text_col)
    head = F.concat(F.lit(START), escaped(F.col("role")), F.lit(SEPARATOR))
    body = escaped(F.col("text"))
    written = F.struct(
        F.concat(head, body, F.lit(END)).alias("turn"),
        F.length(head).alias("skip"),
        F.when(F.col("role") == learned_role, F.length(body)).alias("learned"),
    )
    system = F.when(F.col("opening.role") == "system", F.struct(
        F.concat(F.lit(START), F.lit("system"), F.lit(SEPARATOR), escaped(F.col("opening.text")), F.lit(END)).alias("turn"),
        F.lit(0).alias("skip"),
        F.lit(None).cast("int").alias("learned"),
    ))

    # A window takes the turns whose prefix sums end in the same stretch.  Its first turn may reach
    # in from the stretch before; where that breaks the budget, the turn gets a window of its own.
    system_tokens = F.when(F.col("opening.role") == "system", F.col("opening.tokens")).otherwise(0)
    room = F.greatest(F.lit(budget - history) - system_tokens, F.lit(1))
    length = F.greatest(F.floor(room * 3 / 4), F.lit(1))
    placed = turns.select(
        *KEY, "id", "starts", "ends", room.alias("room"), written.alias("written"), system.alias("system"),
        ((F.col("starts") == 0) & (F.col("role") == "system")).alias("is_system"),
        F.floor((F.col("ends") - 1) / length).alias("stretch"),
        length.alias("length"),
        (STRETCHES + F.ceil((room + history) / length)).alias("stretches"),
    )
    # A part of a conversation is a run of stretches, long enough for its end to hold all that the
    # next part may repeat.  Those turns go there too.
    own = F.floor(F.col("stretch") / F.col("stretches"))
    border = (own + 1) * F.col("stretches") * F.col("length")
    parts = F.when(F.col("starts") >= border - history - F.col("room"), F.array(own, own + 1)).otherwise(F.array(own))
    placed = placed.withColumn("part", F.explode(parts)).withColumn("visits", F.col("part") != own)
    within = Window.partitionBy(*KEY, "part", "visits", "stretch").orderBy("starts")
    before = Window.partitionBy(*KEY, "part").orderBy("starts").rangeBetween(-history, -1)
    placed = (
        placed.withColumn("from", F.first("starts").over(within))
        .withColumn("last", F.last("ends").over(within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("alone", (F.col("last") - F.col("from") > F.col("room")) & (F.col("starts") == F.col("from")))
        .withColumn("window", F.col("stretch") * 2 + F.when(F.col("alone"), 0).otherwise(1))
        .withColumn("history", F.collect_list(F.when(~F.col("is_system"), F.col("written"))).over(before))
        .withColumn("history", F.when(F.col("ends") - F.col("starts") <= F.col("room"), F.col("history")).otherwise(F.array()))
        .where(~F.col("visits"))
        .withColumnRenamed("starts", "at")
    )

    turn = F.struct("at", "written", "history", "system", "is_system")
    windows = placed.groupBy(*KEY, "part", "id", "window").agg(F.sort_array(F.collect_list(turn)).alias("new"))
    first = F.col("new")[0]
    system = F.when(first["is_system"] | first["system"].isNull(), F.array()).otherwise(F.array(first["system"]))
    unlearned = F.transform(
        F.concat(system, first["history"]), lambda t: t.withField("learned", F.lit(None).cast("int"))
    )
    windows = windows.withColumn("before", unlearned).withColumn(
        "all", F.concat("before", F.transform("new", lambda t: t["written"]))
    )
    spans = F.aggregate(
        "all",
        F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda done, t: F.struct(
            (done["length"] + F.length(t["turn"])).alias("length"),
            F.when(
                t["learned"].isNotNull(),
                F.concat(
                    done["spans"],
                    F.array(F.struct(
                        (done["length"] + t["skip"]).alias("start"),
                        (done["length"] + t["skip"] + t["learned"]).alias("end"),
                    )),
                ),
            ).otherwise(done["spans"]).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return windows.select(
        F.col("id").alias(id_col),
        "window",
        F.array_join(F.transform("all", lambda t: t["turn"]), "").alias("formatted"),
        F.size("before").alias("repeated"),
        spans.alias("loss"),
    )


def new_turns(windows: DataFrame) -> Column:
    """Column expression: role and text of each turn that is new in a window, read back from it."""
    turns = F.filter(F.split("formatted", r"<\|im_end\|>"), lambda t: t != "")
    fresh = F.slice(turns, F.col("repeated") + 1, F.size(turns))
    start = len(START)

    def parts(turn: Column) -> Column:
        cut = F.locate(SEPARATOR, turn)
        return F.struct(
            unescaped(F.substring(turn, F.lit(start + 1), cut - start - 1)).alias("role"),
            unescaped(F.substring(turn, cut + len(SEPARATOR), F.length(turn))).alias("text"),
        )

    return F.transform(fresh, parts)


def learned_text(windows: DataFrame) -> Column:
    """Column expression: all text under a window's loss mask, read back from it."""
    texts = F.transform(
        "loss", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))
    )
    return F.array_join(texts, "")
