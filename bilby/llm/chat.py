"""Chat conversations formatted as training windows within a token budget.

Prefix sums of the turns' tokens cut a conversation between turns, but not between a question and
its answers if they fit the budget. Each window opens with the system turn and as much limited
history from the window before it as there is room for, both outside the loss mask, so that
every answer is a target once. All steps are built-in SQL functions; a conversation is
sorted and cut as a stream of rows, and only a window's turns are gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bilby.llm.expressions import let

START, END = "<|im_start|>", "<|im_end|>"
# Tokens of a window, and how many of them may repeat earlier turns.
BUDGET = 2_048
HISTORY = 256
PIECE = 1_000


def escape(text: Column) -> Column:
    r"""A text without control strings: ``<|`` becomes ``<\|``, and ``<\|`` gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def count_tokens(role: Column, text: Column) -> Column:
    """An estimate: a token for every four bytes of the formatted turn, its marks included."""
    marks = len(f"{START}\n{END}\n")
    return F.ceil((F.octet_length(_escape_role(role)) + F.octet_length(escape(text)) + marks) / 4)


def _windows_of(sizes: Column, limit: Column, history: int) -> Column:
    """The window of each part, by filling one after the other. All but the first leave room for history,
    unless a single part needs it."""
    def add(state: Column, size: Column) -> Column:
        room = F.when(state["window"] == 0, limit).otherwise(limit - history)
        fits = (state["used"] == 0) | (state["used"] + size <= room)
        window = F.when(fits, state["window"]).otherwise(state["window"] + 1)
        return F.struct((F.when(fits, state["used"]).otherwise(0) + size).alias("used"), window.alias("window"),
                        F.array_append(state["found"], window).alias("found"))

    def add_some(state: Column, start: Column) -> Column:
        # An array is copied whenever it grows, so a long conversation gets its result piece by piece.
        piece = F.aggregate(F.slice(sizes, start, PIECE), F.struct(state["used"], state["window"], none.alias("found")), add)
        return let(piece, lambda p: F.struct(p["used"], p["window"], F.concat(state["found"], p["found"]).alias("found")))

    none, zero = F.array().cast("array<long>"), F.lit(0).cast("long")
    return F.aggregate(F.sequence(F.lit(1), F.size(sizes), F.lit(PIECE)),
                       F.struct(zero.alias("used"), zero.alias("window"), none.alias("found")), add_some)["found"]


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: str | None = None) -> DataFrame:
    """Windows of ``conv_id, turn, role, text`` rows: ``conv_id``, ``window`` (from 0), ``formatted``,
    ``loss`` (start and length of the targets within ``formatted``, in characters) and
    ``n_repeated`` (turns at its start that earlier windows have too).

    The column ``tokens`` has the tokens of each formatted turn; without it they are estimated.
    Null texts and roles count as empty; rows of equal turn are ordered by role and text. A
    window exceeds the budget only by a single turn that is longer itself.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                        (F.col(tokens) if tokens else F.lit(None)).cast("long").alias("tokens"))
    rows = rows.withColumn("tokens", F.coalesce("tokens", count_tokens(F.col("role"), F.col("text"))))
    rows = rows.withColumn("n", F.row_number().over(order))
    opening = (F.col("n") == 1) & (F.col("role") == "system")
    rows = rows.withColumn("system", F.first(F.when(opening, F.col("text"))).over(so_far))
    rows = rows.withColumn("kept", F.coalesce(F.first(F.when(opening, F.col("tokens"))).over(so_far), F.lit(0)))
    rows = rows.withColumn("tokens", F.when(opening, F.lit(0)).otherwise(F.col("tokens")))
    rows = rows.withColumn("end", F.sum("tokens").over(so_far))
    limit = F.lit(budget) - F.col("kept")
    # A question and the answers up to the next one stay together, or else at least the first answer.
    asks = F.col("role") != "assistant"
    rows = rows.withColumn("part", F.sum(asks.cast("int")).over(so_far))
    first = F.coalesce(~asks & F.lag(asks).over(order) & (F.col("tokens") + F.lag("tokens").over(order) <= limit), F.lit(False))
    whole = F.sum("tokens").over(Window.partitionBy("conv_id", "part")) <= limit
    rows = rows.withColumn("starts", asks | ~(whole | first)).withColumn("part", F.sum(F.col("starts").cast("int")).over(so_far))
    # Only the parts' sizes are gathered to be dealt to windows.
    sizes = rows.groupBy("conv_id", "part").agg(F.sum("tokens").alias("size"), F.first("kept").alias("kept")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("part", "size"))).alias("parts"), F.max("kept").alias("kept"))
    placed = sizes.select(F.col("conv_id").alias("of"), F.explode(F.arrays_zip(
        F.col("parts.part").alias("part"), _windows_of(F.col("parts.size"), limit, history).alias("window"))).alias("at"))
    placed = placed.select("of", F.col("at.part").alias("at"), "at.window")
    rows = rows.join(placed, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at"))).drop("of", "at")
    rows = rows.withColumn("last", F.max("end").over(Window.partitionBy("conv_id", "window")))
    following = F.sum("tokens").over(Window.partitionBy("conv_id").orderBy("window").rangeBetween(1, 1))
    rows = rows.withColumn("free", F.least(F.lit(history), limit - following))
    repeats = F.coalesce(F.col("last") - F.col("end") + F.col("tokens") <= F.col("free"), F.lit(False)) & ~opening
    placed = rows.withColumn("again", F.explode(F.when(repeats, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    windows = (placed.groupBy("conv_id", (F.col("window") + F.col("again")).alias("window"))
               .agg(F.array_sort(F.collect_list(F.struct("n", F.col("again").alias("again"), "role", "text"))).alias("turns"),
                    F.first("system").alias("system"), F.min("again").alias("again"))
               .filter("again = 0"))  # else only the history of a window that does not exist
    system = F.struct(F.lit(0).alias("n"), F.lit(1).alias("again"), F.lit("system").alias("role"), F.col("system").alias("text"))
    windows = windows.withColumn("turns", F.when((F.col("window") > 0) & F.col("system").isNotNull(),
                                                 F.concat(F.array(system), "turns")).otherwise(F.col("turns")))
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"),
        ((t["again"] == 0) & (t["role"] == "assistant")).alias("target")))

    def lay_out(p: Column) -> Column:
        size = lambda x: F.length(x["head"]) + F.length(x["body"]) + len(END) + 1
        spans = F.transform(p, lambda x, i: F.struct(
            (F.aggregate(F.slice(p, 1, i), F.lit(0), lambda total, y: total + size(y)) + F.length(x["head"])).alias("start"),
            F.length(x["body"]).alias("length"), x["target"].alias("target")))
        return F.struct(
            F.array_join(F.transform(p, lambda x: F.concat(x["head"], x["body"], F.lit(END + "\n"))), "").alias("formatted"),
            F.transform(F.filter(spans, lambda s: s["target"]), lambda s: F.struct(s["start"], s["length"])).alias("loss"))
    repeated = F.size(F.filter("turns", lambda t: t["again"] == 1))
    return (windows.select("conv_id", "window", repeated.alias("n_repeated"), let(parts, lay_out).alias("out"))
            .select("conv_id", "window", "out.formatted", "out.loss", "n_repeated"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Each window's own turns, parsed from ``formatted``, and its ``targets``, cut out by the loss mask."""
    own = F.filter(F.split("formatted", r"<\|im_start\|>"), lambda t, i: i > F.col("n_repeated"))
    turns = F.transform(own, lambda t: F.struct(
        _unescape_role(F.substring_index(t, "\n", 1)).alias("role"),
        let(F.locate("\n", t), lambda at: unescape(F.substr(t, at + 1, F.length(t) - at - len(END) - 1))).alias("text")))
    targets = F.transform("loss", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"])))
    return windows.withColumns({"turns": turns, "targets": targets})


def conversation_digests(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Per conversation, read back from its windows: numbers and digests of turns and targets.

    A digest covers a conversation as one string, so one row must hold its text.
    """
    read = read_windows(format_windows(turns, budget, history))
    line = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read.select("conv_id", F.struct("window", line.alias("turns"), F.array_join("targets", "").alias("loss")).alias("part"),
                       F.size("turns").alias("n"), F.length("formatted").alias("chars"))
    joined = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                         F.array_sort(F.collect_list("part")).alias("parts"))
    loss = F.array_join("parts.loss", "")
    return joined.select("conv_id", "n_turns", F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
                         F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
