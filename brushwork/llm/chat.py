"""Chat formatting: conversations as training texts of bounded length, with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What marks a turn: begin, role, text, end.
BEGIN, MIDDLE, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that common chat templates read as control, after their first character.
ANGLED, SQUARE = r"(?=\||/?s>|</?SYS>>)", r"(?=/?INST\])"
#: Tokens that a turn's marks count for.
MARK_TOKENS = 4


def escape(text: Column) -> Column:
    """Disarm control strings in a text; null counts as empty.

    A backslash goes after their first character. Where backslashes stand there
    already, one is added, so that removing one always restores the text.
    """
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)" + ANGLED, r"<$1\\")
    return F.regexp_replace(text, r"\[(\\*)" + SQUARE, r"[$1\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    text = F.regexp_replace(text, r"<\\(\\*)" + ANGLED, "<$1")
    return F.regexp_replace(text, r"\[\\(\\*)" + SQUARE, "[$1")


def estimated_tokens(text: Column) -> Column:
    """At least one token per word and per four bytes, so that texts without spaces count by their length."""
    return F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.ceil(F.octet_length(text) / 4))


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 256, tokens: str | None = None) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as texts of whole turns, one row per window.

    A turn's tokens are those of its text, which the column named by `tokens`
    may hold and which are estimated where it is null, plus its marks. Prefix sums cut each
    conversation into spans of new turns; a turn longer than a quarter of the
    budget has a span of its own, and only such a turn can exceed the budget.
    Each window opens with the conversation's system turn, if its first turn
    is one, and up to `history` tokens of the turns before the span. A long
    system turn leaves less room for new turns, so spans are shorter there; if
    it leaves none, each window has one new turn and exceeds the budget. Those
    repeated turns are outside the loss mask, so each assistant text is a
    target once.

    Returns conv_id, window (its first new turn's position), text, repeated
    (how many turns at its start are repeats), new_turns and targets: the code
    point ranges of `text` under the loss mask. Null roles and texts count as
    empty; turns of equal number go by role and text.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "body")
    so_far, first = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(Window.unboundedPreceding, 0)
    rows = turns.select(
        "conv_id",
        "turn",
        escape(F.col("role")).alias("role"),
        escape(F.col("text")).alias("body"),
        (F.col(tokens) if tokens else F.lit(None)).cast("long").alias("counted"),
    )
    rows = rows.withColumn("tokens", (F.coalesce("counted", estimated_tokens(F.col("body"))) + MARK_TOKENS).cast("long")).withColumn(
        "piece", F.concat(F.lit(BEGIN), "role", F.lit(MIDDLE), "body", F.lit(END))
    )
    is_system = F.col("role") == "system"
    rows = rows.select("*", F.first(F.when(is_system, F.col("tokens")).otherwise(0)).over(first).alias("system_tokens"))
    room = budget - history - F.greatest("system_tokens", F.lit(budget // 4))
    longest = F.greatest(F.least(F.lit(budget // 4), F.floor(room / 2)), F.lit(1))
    stride = F.greatest(room - longest, F.lit(1))
    rows = rows.select(
        "*",
        F.row_number().over(in_order).alias("position"),
        F.coalesce(F.sum("tokens").over(so_far), F.lit(0)).alias("tokens_before"),
        F.coalesce(F.sum(F.length("piece").cast("long")).over(so_far), F.lit(0)).alias("chars_before"),
        F.sum((F.col("tokens") > longest).cast("int")).over(first).alias("long_turns"),
        F.first(F.when(is_system, F.col("piece"))).over(first).alias("system"),
    )
    rows = rows.withColumn("span", F.struct("long_turns", F.col("tokens") > longest, F.floor(F.col("tokens_before") / stride)))
    recent = Window.partitionBy("conv_id").orderBy("tokens_before").rangeBetween(-history, -1)
    retained = (F.col("position") == 1) & F.col("system").isNotNull()
    rows = rows.withColumn("recent", F.collect_list(F.when(~retained, F.col("piece"))).over(recent))

    new = F.struct("position", "role", "body", "piece", "chars_before", "recent", "system")
    spans = rows.groupBy("conv_id", "span").agg(F.array_sort(F.collect_list(new)).alias("new"))
    head = F.col("new")[0]
    system = F.when((head["position"] > 1) & head["system"].isNotNull(), F.array(head["system"])).otherwise(F.array().cast("array<string>"))
    spans = spans.withColumn("again", F.concat(system, head["recent"])).withColumn("opening", F.array_join("again", ""))
    offset = F.length("opening") - head["chars_before"] + len(BEGIN) + len(MIDDLE)

    def target(turn: Column) -> Column:
        start = offset + turn["chars_before"] + F.length(turn["role"])
        return F.struct(start.alias("start"), (start + F.length(turn["body"])).alias("end"))

    return spans.select(
        "conv_id",
        head["position"].alias("window"),
        F.concat("opening", F.array_join(F.transform("new", lambda t: t["piece"]), "")).alias("text"),
        F.size("again").alias("repeated"),
        F.size("new").alias("new_turns"),
        F.transform(F.filter("new", lambda t: t["role"] == "assistant"), target).alias("targets"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Digest each conversation as its formatted windows hold it.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed
    of each turn), loss_chars and loss_sha256 (all text under the loss mask)
    and formatted_chars. A digest needs its conversation's text in one row.
    """
    turns = F.slice(F.split("text", BEGIN.replace("|", r"\|")), F.col("repeated") + 2, F.col("new_turns"))

    def plain(turn: Column) -> Column:
        role = F.substring_index(turn, MIDDLE, 1)
        body = F.substring_index(F.substring_index(turn, MIDDLE, -1), END, 1)
        return F.concat(unescape(role), F.lit("\n"), unescape(body), F.lit("\n"))

    def masked(span: Column) -> Column:
        return unescape(F.substring(F.col("text"), (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")))

    parts = windows.select(
        "conv_id",
        F.struct(
            "window",
            F.array_join(F.transform(turns, plain), "").alias("turns"),
            F.array_join(F.transform("targets", masked), "").alias("loss"),
        ).alias("part"),
        F.size(turns).cast("long").alias("n"),
        F.length("text").cast("long").alias("chars"),
    )
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"))
    text = {k: F.array_join(F.transform("parts", lambda p: p[k]), "") for k in ("turns", "loss")}
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(text["turns"], 256).alias("turns_sha256"),
        F.length(text["loss"]).cast("long").alias("loss_chars"),
        F.sha2(text["loss"], 256).alias("loss_sha256"),
        "formatted_chars",
    )
