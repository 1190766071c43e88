"""Formatting conversations as training windows of a limited number of tokens.

Running sums of turn lengths cut a conversation between turns.  Each window repeats the
system turn and the last few turns before it as context; the loss mask leaves these out,
so every assistant text is learned once.  A turn is written as

    <|im_start|>ROLE
    TEXT<|im_end|>

Strings in a text that a chat template gives a meaning to, such as ``<|im_end|>``,
``</s>`` or ``[INST]``, get a backslash behind their first character; those that have
backslashes there get one more.  So no text can pose as a turn, and all read back as
they were.

All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.io import new_run_dir

WINDOW_TOKENS = 2048
#: Tokens of earlier turns that a window repeats at most.
HISTORY_TOKENS = 384
#: Tokens of a turn's own marks, for a vocabulary that doesn't know them.
TURN_TOKENS = 16

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character of <|, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_ROLE_CODES = (("%", "%25"), ("\n", "%0A"), ("<", "%3C"))
_TURN = "struct<position:int,role:string,text:string>"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2")


def _escape_role(role: Column) -> Column:
    for char, code in _ROLE_CODES:
        role = F.replace(role, F.lit(char), F.lit(code))
    return role


def _unescape_role(role: Column) -> Column:
    for char, code in reversed(_ROLE_CODES):
        role = F.replace(role, F.lit(code), F.lit(char))
    return role


def estimate_tokens(text: Column) -> Column:
    """Rather too many tokens than too few, for any byte-level vocabulary of common size.

    A token for every two ASCII letters or digits that were started, for each other
    mark and each run of white space but single spaces, and for each further byte of a
    character beyond ASCII.
    """
    pieces = F.regexp_count(text, F.lit(r"[A-Za-z]{1,2}|[0-9]{1,2}|[^\sA-Za-z0-9]|[\t-\r]|\s{2,16}"))
    return pieces + F.octet_length(text) - F.length(text)


def place_turns(conversations: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """Turns with their window and the context that a window starting with them repeats.

    A grid of three quarters of a window's room is laid over the running sum.  Turns within
    a cell share a window; one that reaches into the next cell joins them if it fits for
    certain and has a window of its own otherwise.
    """
    turns = conversations.select(
        F.col("conv_id").cast("bigint"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = turns.withColumn("position", F.row_number().over(in_order))
    system = (F.col("position") == 1) & (F.col("role") == "system")
    tokens = F.lit(TURN_TOKENS) + estimate_tokens(F.col("text"))
    turns = turns.withColumn("is_system", system).withColumn("tokens", F.when(system, 0).otherwise(tokens))
    turn = F.struct("position", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.withColumns(
        {
            "until": F.sum("tokens").over(so_far),
            "system": F.first(F.when(system, turn)).over(so_far),
            "system_tokens": F.first(F.when(system, tokens).otherwise(0)).over(so_far),
        }
    )
    room = F.greatest(F.lit(window_tokens - history_tokens) - F.col("system_tokens"), F.lit(4))
    turns = turns.withColumn("before", F.col("until") - F.col("tokens")).withColumn("room", room).withColumn("grid", F.floor(F.col("room") * 3 / 4))
    cell, last_cell = F.floor(F.col("before") / F.col("grid")), F.floor(F.greatest(F.col("until") - 1, F.col("before")) / F.col("grid"))
    alone = (cell != last_cell) & (F.col("tokens") > F.col("room") - F.col("grid"))
    recent = Window.partitionBy("conv_id").orderBy("before").rangeBetween(-history_tokens, -1)
    history = F.collect_list(F.when(~F.col("is_system"), turn)).over(recent)
    return turns.select("conv_id", "position", turn.alias("turn"), "system", history.alias("history"), (2 * cell + alone.cast("int")).alias("window"))


def format_conversations(conversations: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """Training windows of all ``conversations`` (conv_id, turn, role, text).

    One row per window: conv_id, window (ascending within a conversation), text, n_context
    (turns at its start that only repeat) and loss, the character spans of text to learn.
    Turns go by turn, then role and text; null roles and texts are empty; repeated rows are
    turns of their own.  A turn that is longer than a window is kept whole.
    """
    placed = place_turns(conversations, window_tokens, history_tokens)
    windows = placed.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list("turn")).alias("new"), F.min_by("history", "position").alias("history"), F.first("system").alias("system")
    )
    repeats_system = F.col("system").isNotNull() & (F.col("new")[0]["position"] > 1)
    context = F.concat(F.when(repeats_system, F.array("system")).otherwise(F.expr(f"cast(array() as array<{_TURN}>)")), F.array_sort("history"))
    windows = windows.select("conv_id", "window", "new", context.alias("context"))
    spans = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    start = F.struct(F.lit("").alias("text"), spans.alias("loss"))
    first_new = F.col("new")[0]["position"]

    def write(state: Column, turn: Column) -> Column:
        head = F.concat(state["text"], F.lit(OPEN), _escape_role(turn["role"]), F.lit("\n"))
        body = escape_text(turn["text"])
        span = F.struct(F.length(head).alias("start"), (F.length(head) + F.length(body)).alias("end"))
        learned = (turn["role"] == "assistant") & (turn["position"] >= first_new)
        loss = F.when(learned, F.concat(state["loss"], F.array(span))).otherwise(state["loss"])
        return F.struct(F.concat(head, body, F.lit(CLOSE)).alias("text"), loss.alias("loss"))

    written = F.aggregate(F.concat("context", "new"), start, write)
    return windows.select("conv_id", "window", F.size("context").alias("n_context"), written.alias("out")).select("conv_id", "window", "out.text", "n_context", "out.loss")


def read_windows(windows: DataFrame) -> DataFrame:
    """What formatted windows hold: conv_id, window, turns (role, text) without the repeated ones, and learned texts."""
    parts = F.split("text", r"<\|im_end\|>\n", -1)
    new = F.slice(parts, F.col("n_context") + 1, F.size(parts) - 1 - F.col("n_context"))

    def parse(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part))
        return F.struct(_unescape_role(F.substring(role, len(OPEN) + 1, F.length(role))).alias("role"), unescape_text(text).alias("text"))

    learned = F.transform("loss", lambda span: unescape_text(F.substring(F.col("text"), span["start"] + 1, span["end"] - span["start"])))
    return windows.select("conv_id", "window", F.transform(new, parse).alias("turns"), learned.alias("learned"), F.length("text").alias("chars"))


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Format ``conversations``, write the windows under the shared folder, and digest what they read back as.

    Per conversation: conv_id, n_turns, turns_sha256, loss_chars, loss_sha256 and
    formatted_chars.  A digest needs a conversation's texts in one row; the windows don't.
    """
    folder = f"{new_run_dir(conversations.sparkSession, 'chat')}/windows"
    format_conversations(conversations).write.mode("errorifexists").parquet(folder)
    read = read_windows(conversations.sparkSession.read.parquet(folder))
    turns = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    parts = read.select("conv_id", F.struct("window", turns.alias("turns"), F.array_join("learned", "").alias("learned")).alias("part"), F.size("turns").alias("n"), "chars")
    whole = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    joined = lambda name: F.array_join(F.col(f"parts.{name}"), "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(joined("turns"), 256).alias("turns_sha256"),
        F.length(joined("learned")).cast("bigint").alias("loss_chars"),
        F.sha2(joined("learned"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
