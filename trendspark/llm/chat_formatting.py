"""Conversations as budgeted training windows, with a loss mask over the assistant's new turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A turn is ``<|role|>``, a line break, the text and the end mark.
END = "<|end|>\n"
#: What follows ``<`` or ``[`` in the control strings of this and other chat templates.
CONTROL_TAILS = r"(\||/?s>|/?INST\])"
#: Characters that count as a token when windows are planned.
CHARS_PER_TOKEN = 4


def escape(text: Column) -> Column:
    """Text without control strings: each gets a backslash after its first character, besides those it has."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAILS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAILS, "$1$2$3")


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Cut conversations (``conv_id, turn, role, text``) into windows of whole turns.

    Running sums of the turns' tokens, estimated from their length, decide
    where windows begin: each takes the turns that start within the next half
    of ``budget``, so a window exceeds the budget only for a turn that takes
    more than the other half.  Every window repeats a leading system turn and
    the last turns before it that fit into ``history`` tokens.

    Returns ``conv_id, window`` (from 0), ``text``, ``repeated`` (number of
    leading turns that an earlier window has) and ``loss``: start and end, in
    characters, of each assistant text that is new in the window.

    Turns are ordered by number, null last, then by role and text; rows that
    repeat a turn stay.  Null roles and texts count as empty.  Roles must not
    hold ``|>``.  Further columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "raw")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("raw"))
    head = F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"))
    rows = rows.select("conv_id", "turn", "role", "raw", F.char_length(head).alias("head"),
                       F.concat(head, escape(F.col("raw")), F.lit(END)).alias("piece"))
    rows = rows.withColumn("tokens", F.ceil(F.char_length("piece") / CHARS_PER_TOKEN))
    rows = rows.withColumns({"place": F.row_number().over(order), "reach": F.sum("tokens").over(so_far)})
    rows = rows.withColumn("slot", F.floor((F.col("reach") - F.col("tokens")) / (budget // 2)))
    rows = rows.withColumn("opens", (F.col("slot") != F.lag("slot").over(order)).cast("int"))
    rows = rows.withColumn("own", F.coalesce(F.sum("opens").over(so_far), F.lit(0)).cast("int")).drop("raw", "turn")
    rows = rows.withColumns({"last": F.max("own").over(Window.partitionBy("conv_id")),
                             "end": F.max("reach").over(Window.partitionBy("conv_id", "own"))})

    def at(window: Column, again: Column) -> Column:
        return F.struct(window.cast("int").alias("window"), again.alias("again"))

    leads = (F.col("place") == 1) & (F.col("role") == "system")
    near = (F.col("own") < F.col("last")) & (F.col("end") - F.col("reach") + F.col("tokens") <= history)
    windows = (F.when(leads, F.transform(F.sequence(F.lit(0), F.col("last")), lambda k: at(k, k > 0)))
               .when(near, F.array(at(F.col("own"), F.lit(False)), at(F.col("own") + 1, F.lit(True))))
               .otherwise(F.array(at(F.col("own"), F.lit(False)))))
    placed = rows.withColumn("at", F.explode(windows)).select("conv_id", "at.window", "at.again", "place", "role", "head", "piece")
    before = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("piece")).over(before), F.lit(0)) + F.col("head")
    stop = start - F.col("head") + F.char_length("piece") - len(END)
    target = F.when((F.col("role") == "assistant") & ~F.col("again"), F.struct(
        start.cast("int").alias("start"), stop.cast("int").alias("end")))
    return (placed.withColumn("target", target).groupBy("conv_id", "window")
            .agg(F.sort_array(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
                 F.count_if("again").cast("int").alias("repeated"), F.sort_array(F.collect_list("target")).alias("loss"))
            .select("conv_id", "window", F.array_join("pieces.piece", "").alias("text"), "repeated", "loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """What formatted windows hold: ``turns`` (role and text of each new turn) and ``targets`` (texts under the loss)."""
    pattern = r"(?s)^<\|(.*?)\|>\n(.*)$"
    pieces = F.split("text", END.replace("|", r"\|"))  # the last piece is empty
    new = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated"))
    turns = F.transform(new, lambda p: F.struct(F.regexp_extract(p, pattern, 1).alias("role"),
                                                unescape(F.regexp_extract(p, pattern, 2)).alias("text")))
    targets = F.transform("loss", lambda x: unescape(F.substr(F.col("text"), x["start"] + 1, x["end"] - x["start"])))
    return windows.select("conv_id", "window", turns.alias("turns"), targets.alias("targets"), F.char_length("text").alias("chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read the result back, and return counts and digests per conversation."""
    found = read_back(format_windows(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = F.sort_array(F.collect_list(F.struct("window", lines.alias("lines"), F.array_join("targets", "").alias("loss"))))
    joined = found.groupBy("conv_id").agg(parts.alias("parts"), F.sum(F.size("turns")).cast("long").alias("n_turns"),
                                          F.sum("chars").cast("long").alias("formatted_chars"))
    loss = F.array_join("parts.loss", "")
    return joined.select("conv_id", "n_turns", F.sha2(F.array_join("parts.lines", "").cast("binary"), 256).alias("turns_sha256"),
                         F.char_length(loss).cast("long").alias("loss_chars"),
                         F.sha2(loss.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
