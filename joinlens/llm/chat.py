r"""Format conversations for training as budgeted windows of whole turns.

A window reads ``<|im_start|>role\ntext<|im_end|>\n`` for each of its turns.  Running sums
of turn tokens decide which turns share a window: it takes turns for as long as they
fit, and none is cut.  Every window after the first repeats the system turn and a
limited history, and only assistant turns shown for the first time count towards the loss.

Control strings inside texts are escaped by a backslash after the ``<``, and roles
are URL-encoded, so that :func:`read_windows` gives back every turn exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# Scripts written without spaces between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
# What a token is taken to be: a character of these scripts, up to eight other letters or digits in a row, or any other visible character.
# Plain letters and digits stand first because they are the quickest to match.
TOKEN = rf"[0-9A-Za-z]{{1,8}}|[{UNSPACED}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]{{1,8}}|[^\p{{L}}\p{{M}}\p{{N}}\s]"
# Tokens that a turn's marks take.
MARK_TOKENS = 5
# Turns are summed in blocks of this many turn numbers, so that one endless conversation is summed by many tasks.
BLOCK_TURNS = 256
# Windows are chosen in pieces of a conversation of about this many windows, which bounds what a task gathers.
PIECE_WINDOWS = 32


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _placed_turns(turns: DataFrame, text_tokens: Column) -> DataFrame:
    """Turns with their number ``place`` and the tokens ``before`` them in the conversation."""
    counted = F.coalesce(text_tokens, F.regexp_count(F.coalesce("text", F.lit("")), F.lit(TOKEN)))
    rows = turns.select(
        "conv_id",
        F.floor(F.coalesce(F.col("turn"), F.lit(-1)) / BLOCK_TURNS).alias("block"),
        F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        (counted.cast("long") + MARK_TOKENS).alias("tokens"),
    )
    sums = rows.groupBy("conv_id", "block").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("turns"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        "conv_id",
        "block",
        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("block_tokens"),
        F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("block_turns"),
    )
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("before", F.sum("tokens").over(inside) - F.col("tokens"))
        .withColumn("place", F.count("*").over(inside) - 1)
        .join(sums, ["conv_id", "block"])
        .select(
            "conv_id", "role", "text", "tokens",
            (F.col("before") + F.col("block_tokens")).alias("before"), (F.col("place") + F.col("block_turns")).alias("place"),
        )
    )


def _spans(placed: DataFrame, systems: DataFrame, budget: int, history: int) -> DataFrame:
    """``(conv_id, piece, window, stop, next, next_opens, room)``: turns ``window`` to ``stop - 1`` share a window.

    The turns of window ``next`` start after ``next_opens`` tokens and leave ``room`` tokens for repeated ones.
    """
    system = F.coalesce("system_tokens", F.lit(0))
    turns = F.array_sort(F.collect_list(F.struct("place", "before", "tokens")))
    pieces = placed.groupBy("conv_id", "piece").agg(turns.alias("turns")).join(systems.drop("system_text"), "conv_id", "left")

    def taken(open_: Column, turn: Column) -> Column:
        own = F.when((turn["place"] == 0) & (system > 0), F.lit(0)).otherwise(turn["tokens"])
        full = (open_["own"] > 0) & (open_["own"] + own > F.lit(budget) - system - open_["reserved"])
        repeatable = F.when(open_["latest"] <= history, history).otherwise(0)
        closed = F.struct(open_["window"].alias("window"), turn["place"].alias("stop"), open_["opens"].alias("opens"), open_["own"].alias("own"))
        return F.struct(
            F.when(full, turn["place"]).otherwise(open_["window"]).alias("window"),
            F.when(full, turn["before"]).otherwise(open_["opens"]).alias("opens"),
            F.when(full, own).otherwise(open_["own"] + own).alias("own"),
            F.when(full, repeatable).otherwise(open_["reserved"]).alias("reserved"),
            turn["tokens"].alias("latest"),
            F.when(full, F.concat(open_["closed"], F.array(closed))).otherwise(open_["closed"]).alias("closed"),
        )

    begin = F.struct(
        F.col("turns")[0]["place"].alias("window"),
        F.col("turns")[0]["before"].alias("opens"),
        F.lit(0).cast("long").alias("own"),
        F.when(F.col("turns")[0]["place"] == 0, 0).otherwise(history).alias("reserved"),
        F.lit(0).cast("long").alias("latest"),
        F.array().cast("array<struct<window:long,stop:long,opens:long,own:long>>").alias("closed"),
    )
    stop = F.element_at("turns", -1)["place"] + 1
    last = lambda a: F.struct(a["window"].alias("window"), stop.alias("stop"), a["opens"].alias("opens"), a["own"].alias("own"))
    spans = F.aggregate("turns", begin, taken, lambda a: F.concat(a["closed"], F.array(last(a))))
    following = Window.partitionBy("conv_id").orderBy("window")
    room = F.greatest(F.least(F.lit(history), F.lit(budget) - system - F.col("own")), F.lit(0))
    return pieces.select("conv_id", "piece", "system_tokens", F.inline(spans)).select(
        "conv_id", "piece", "window", "stop",
        F.lead("window").over(following).alias("next"), F.lead("opens").over(following).alias("next_opens"),
        F.lead(room).over(following).alias("room"),
    )


def training_windows(turns: DataFrame, budget: int = 2048, history: int = 256, text_tokens: Column | None = None) -> DataFrame:
    """``(conv_id, window, text, n_repeated, loss)`` for conversations in rows ``(conv_id, turn, role, text)``.

    ``window`` is the number of its first new turn.  ``loss`` lists ``(start, length)`` in code
    points of ``text``.  The first ``n_repeated`` turns of a window are repeated: the system turn,
    and the last turns of the window before whose tokens sum to ``history`` at most.  A window
    exceeds ``budget`` tokens only if a single turn and the system turn do; a long turn shortens
    the history in front of it.  ``text_tokens`` counts the tokens of each text, for example by the tokenizer of
    the model to train; without it, or where it is null, they are estimated.  Turns are taken by
    number, then role, then text, so repeated rows stay and nulls come first; null roles and texts are empty.
    """
    placed = _placed_turns(turns, F.lit(None).cast("long") if text_tokens is None else text_tokens)
    placed = placed.withColumn("piece", F.floor(F.col("before") / (budget * PIECE_WINDOWS)))
    is_system = (F.col("place") == 0) & (F.col("role") == "system")
    first = placed.where(is_system).select("conv_id", F.col("text").alias("system_text"), F.col("tokens").alias("system_tokens"))
    windows = _spans(placed, first, budget, history)
    owned = placed.join(windows, ["conv_id", "piece"]).where("place >= window AND place < stop")
    recent = (F.col("before") >= F.col("next_opens") - F.col("room")) & ~is_system
    shown = owned.select(
        "conv_id", "place", "role", "text",
        F.explode(
            F.when(recent, F.array(_shown("window", False), _shown("next", True))).otherwise(F.array(_shown("window", False)))
        ).alias("in"),
    ).select("conv_id", "in.window", "in.repeated", "place", "role", "text")
    systems = windows.where("window > 0").join(first, "conv_id").select(
        "conv_id", "window", F.lit(True).alias("repeated"), F.lit(0).cast("long").alias("place"), F.lit("system").alias("role"),
        F.col("system_text").alias("text"),
    )
    head = F.concat(F.lit(OPEN), F.url_encode("role"), F.lit("\n"))
    turn = F.struct(
        "place", "repeated", F.length(head).alias("head"), F.length(escape(F.col("text"))).alias("body"),
        (~F.col("repeated") & (F.col("role") == "assistant")).alias("learned"),
        F.concat(head, escape(F.col("text")), F.lit(CLOSE)).alias("text"),
    )
    gathered = shown.unionByName(systems).groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    ends = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss")),
        lambda a, t: F.struct(
            (a["at"] + F.length(t["text"])).alias("at"),
            F.when(t["learned"], F.concat(a["loss"], F.array(F.struct((a["at"] + t["head"]).alias("start"), t["body"].alias("length")))))
            .otherwise(a["loss"]).alias("loss"),
        ),
        lambda a: a["loss"],
    )
    return gathered.select(
        "conv_id",
        "window",
        F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("text"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        ends.alias("loss"),
    )


def _shown(window: str, repeated: bool) -> Column:
    return F.struct(F.col(window).alias("window"), F.lit(repeated).alias("repeated"))


def read_windows(windows: DataFrame) -> DataFrame:
    """``windows`` with ``turns``, their first-shown turns as ``(role, text)``, and ``learned``, the texts under the loss mask."""
    parts = F.split(F.expr("substring(text, 1 + length('<|im_start|>'))"), r"<\|im_start\|>")
    own = F.slice(parts, F.col("n_repeated") + 1, F.greatest(F.size(parts) - F.col("n_repeated"), F.lit(0)))
    turns = F.transform(
        own,
        lambda p: F.struct(
            F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
            unescape(F.substr(p, F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - len(CLOSE))).alias("text"),
        ),
    )
    learned = F.transform("loss", lambda s: unescape(F.substr(F.col("text"), s["start"] + 1, s["length"])))
    return windows.select("*", turns.alias("turns"), learned.alias("learned"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` into training windows, read them back, and sum up each conversation.

    The digests cover a whole conversation, so its text is gathered in one cell.
    """
    read = read_windows(training_windows(turns)).select(
        "conv_id",
        F.struct(
            "window",
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
            F.array_join("learned", "").alias("learned"),
        ).alias("part"),
        F.size("turns").cast("long").alias("n_turns"),
        F.length("text").cast("long").alias("n_chars"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), F.sum("n_chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts")
    )
    joined = lambda field: F.array_join(F.transform("parts", lambda p: p[field]), "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(joined("turns"), 256).alias("turns_sha256"),
        F.length(joined("learned")).cast("long").alias("loss_chars"),
        F.sha2(joined("learned"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
