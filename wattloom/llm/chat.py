r"""Formats conversations as training windows of a bounded number of tokens, in SQL functions only.

An assistant's turn is written ``<s>assistant\ntext</s>``, and any other as
``<s>role\n[INST]text[/INST]</s>``. Where a text or role has one of these four control strings
itself, it gets a backslash after the opening bracket, and one more if it has some there already.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns. Each span's window
opens with the system turn and repeats the last turns before the span, and its loss mask covers
only the assistant texts of the span itself, so that each is a target exactly once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.columns import integer_divide
from wattloom.llm.frames import hint_shuffle_hash, let
from wattloom.operators.ordering import SeriesOrder, position, running_max, running_sum

BEGIN = "<s>"
END = "</s>"
PROMPT = "[INST]"
END_PROMPT = "[/INST]"
SYSTEM, ASSISTANT = "system", "assistant"
# The four control strings, the role and its line break.
TURN_OVERHEAD_TOKENS = 6
# A conversation is gathered in sections of this many turns, and a section begins a new span.
SECTION_TURNS = 512

_TURN_ORDER_COLUMNS = ["unnumbered", "number", "role", "opening", "checksum"]
_ASSISTANT_PREFIX = f"{BEGIN}{ASSISTANT}\n"
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:/?s>|/?INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]){_CONTROL_TOKEN_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_TOKEN_LOOKAHEAD}", "$1")


def estimate_tokens(text: Column) -> Column:
    """One token for up to four letters, and one for every other visible character."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\S"))


def format_conversations(
    turns: DataFrame,
    budget: int = 1024,
    history_turns: int = 2,
    history_tokens: int = 256,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """From rows of ``conv_id``, ``turn``, ``role`` and ``text``, one row for each window.

    A window has its ``text`` and ``n_tokens``, the ``loss_mask`` as spans of code points from 0,
    the ``first_turn`` of its span, counted from 0, and ``n_repeated``, the turns shown before that.
    History is limited by both arguments and by the budget. No turn is cut: one that is too long
    stands alone with the system turn, marked ``over_budget``. The system turn is the conversation's
    first, if that has the role ``system``.

    A null role or text is empty. Rows without a turn come last, and rows with the same turn go by
    role, by how their texts begin, and by a checksum. Repeated rows are all turns. Rows without a
    ``conv_id`` are left out.
    """
    if not 0 <= history_turns <= SECTION_TURNS:
        raise ValueError(f"history_turns must be from 0 to {SECTION_TURNS}")
    rows = _render_turns(turns, count_tokens)
    index = F.col("turn.index")
    reached = [
        integer_divide(index + ahead, SECTION_TURNS) for ahead in (0, history_turns)
    ]
    is_history = index < F.col("section") * SECTION_TURNS
    sections = (
        _with_prefix_sums(rows)
        .withColumn("section", F.explode(F.array_distinct(F.array(*reached))))
        .groupBy("conv_id", "section")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.count_if(is_history).cast("int").alias("n_history"),
            F.bool_or("has_system").alias("has_system"),
        )
        .where(F.size("turns") > F.col("n_history"))
    )
    earliest = F.min(F.struct(*_TURN_ORDER_COLUMNS, "written", "n_tokens")).alias(
        "system"
    )
    systems = rows.where(F.col("role") == SYSTEM).groupBy("conv_id").agg(earliest)

    spans = _compute_window_spans(budget, history_turns, history_tokens)
    return (
        sections.join(hint_shuffle_hash(systems), "conv_id", "left")
        .withColumn("system", F.when(F.col("has_system"), F.col("system")))
        .select("conv_id", F.inline(F.transform(spans, _build_window)))
        .withColumn("over_budget", F.col("n_tokens") > budget)
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Undo the formatting: add each window's own ``turns`` and the ``targets`` under its mask."""

    def turn(written: Column) -> Column:
        halves = F.split(F.substr(written, F.lit(len(BEGIN) + 1)), rf"\n\Q{PROMPT}\E")
        prompt = F.substring_index(F.get(halves, 1), END_PROMPT, 1)
        role = F.when(prompt.isNull(), ASSISTANT).otherwise(halves[0])
        text = F.coalesce(prompt, F.substr(written, F.lit(len(_ASSISTANT_PREFIX) + 1)))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def own(parts: Column) -> Column:
        return F.slice(
            parts, F.col("n_repeated") + 1, F.size(parts) - F.col("n_repeated") - 1
        )

    def target(span: Column) -> Column:
        return unescape(F.substr("text", span.start + 1, span.length))

    turns = F.transform(let(F.split("text", END), own), turn)
    return windows.withColumns(
        {"turns": turns, "targets": F.transform("loss_mask", target)}
    )


def _render_turns(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Each turn in the template, with its tokens and the short columns that order it."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    prompt = F.format_string(
        f"{BEGIN}%s\n{PROMPT}%s{END_PROMPT}{END}", escape(role), escape(text)
    )
    answer = F.format_string(f"{_ASSISTANT_PREFIX}%s{END}", escape(text))
    return turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").isNull().cast("int").alias("unnumbered"),
        F.coalesce("turn", F.lit(0)).alias("number"),
        role.alias("role"),
        F.substring(text, 1, 64).alias("opening"),
        F.crc32(text).alias("checksum"),
        F.when(role == ASSISTANT, answer).otherwise(prompt).alias("written"),
        (count_tokens(text) + TURN_OVERHEAD_TOKENS).alias("n_tokens"),
    )


def _with_prefix_sums(rows: DataFrame) -> DataFrame:
    """Each ``turn`` with the tokens and characters of its conversation up to it."""
    sums = {
        "place": position(),
        "tokens_through": running_sum("n_tokens"),
        "chars_through": running_sum(F.length("written")),
    }
    is_system = (F.col("place") == 1) & (F.col("role") == SYSTEM)
    opening = {"has_system": running_max(is_system)}
    summed = SeriesOrder(rows, ["conv_id"], _TURN_ORDER_COLUMNS).scan_in_steps(
        rows, sums, opening
    )
    # The system turn is charged to every window, and so not to the span that it begins.
    own_tokens = F.when(is_system, 0).otherwise(F.col("n_tokens"))
    turn = F.struct(
        (F.col("place") - 1).alias("index"),
        (F.col("tokens_through") - own_tokens).alias("tokens_before"),
        "tokens_through",
        (F.col("chars_through") - F.length("written")).alias("chars_before"),
        "chars_through",
        is_system.alias("is_system"),
        (F.col("role") == ASSISTANT).alias("is_answer"),
        "written",
    )
    return summed.select("conv_id", "has_system", turn.alias("turn"))


def _compute_window_spans(
    budget: int, history_turns: int, history_tokens: int
) -> Column:
    """For each window of a section, the first turn shown, and the first and last of its own."""
    turns = F.col("turns")
    room = budget - F.coalesce("system.n_tokens", F.lit(0))

    def tokens(first: Column, last: Column) -> Column:
        return turns[last].tokens_through - turns[first].tokens_before

    def span(shown: Column, first: Column, last: Column) -> Column:
        return F.array(
            F.struct(shown.alias("shown"), first.alias("first"), last.alias("last"))
        )

    def place(spans: Column, turn: Column) -> Column:
        def is_affordable(start: Column) -> Column:
            history = turns[turn].tokens_before - turns[start].tokens_before
            return (history <= history_tokens) & (tokens(start, turn) <= room)

        current = F.try_element_at(spans, F.lit(-1))
        is_blank = turns[turn].tokens_before == turns[current.shown].tokens_before
        longer = span(current.shown, current["first"], turn)
        earliest = F.greatest(turn - history_turns, F.lit(0))
        starts = F.filter(F.sequence(earliest, turn), is_affordable)
        return F.when(
            is_blank | (tokens(current.shown, turn) <= room),
            F.concat(F.slice(spans, 1, F.size(spans) - 1), longer),
        ).otherwise(
            F.concat(spans, span(F.least(F.array_min(starts), turn), turn, turn))
        )

    none = F.array().cast("array<struct<shown: int, first: int, last: int>>")
    return F.aggregate(F.sequence("n_history", F.size(turns) - 1), none, place)


def _build_window(span: Column) -> Column:
    turns = F.col("turns")
    opening = turns[span.shown]
    first = span["first"]
    last = span["last"]
    system = F.coalesce(F.when(~opening.is_system, F.col("system.written")), F.lit(""))
    shown = F.slice(turns, span.shown + 1, last - span.shown + 1)

    def target(turn: Column) -> Column:
        start = (
            F.length(system)
            + turn.chars_before
            - opening.chars_before
            + len(_ASSISTANT_PREFIX)
        )
        length = turn.chars_through - turn.chars_before - len(_ASSISTANT_PREFIX + END)
        return F.struct(
            start.cast("int").alias("start"), length.cast("int").alias("length")
        )

    answers = F.filter(
        F.slice(turns, first + 1, last - first + 1), lambda turn: turn.is_answer
    )
    n_tokens = turns[last].tokens_through - opening.tokens_before
    return F.struct(
        turns[first]["index"].alias("first_turn"),
        (first - span.shown + (system != "").cast("int")).alias("n_repeated"),
        F.concat(system, F.array_join(shown.written, "")).alias("text"),
        F.transform(answers, target).alias("loss_mask"),
        (n_tokens + F.coalesce("system.n_tokens", F.lit(0))).alias("n_tokens"),
    )
