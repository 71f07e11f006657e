r"""Chat logs to training text and back, with DataFrame functions only.

A log holds events: messages, streamed deltas, edits and regenerations. They are
folded into final messages and rendered as

    [INST]user
    How are you?[/INST]
    <s>assistant
    Fine.</s>

where `<s>...</s>` marks the turns that a model learns from. Control strings inside
roles and texts are broken up by a backslash after their first character, and
backslashes are doubled, so no text can imitate a turn and reading gives it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.sources.tables import read_table

CONTROL = r"([<\[])(?=/?(?:s>|INST\]))"
TURN = r"(?s)(?:<s>.*?</s>|\[INST\].*?\[/INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def escape_role(role: Column) -> Column:
    """As `escape`, in one line: a line break becomes a backslash and an n."""
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"))


def fold_events(events: DataFrame) -> DataFrame:
    """Turn an event log into the final messages of each conversation.

    Takes `conv_id`, `seq`, `message_id`, `event`, `role`, `text`. A `message`
    opens a message; a `delta` adds to the text of the message with its id, an
    `edit` replaces it, and a `regenerate` drops what was generated and starts
    again. Events count in the order of `seq`, and ties in that of their contents.
    Ids can be used again: later events belong to the message opened last, and a
    repeated `message` row is a message of its own.

    Returns `conv_id`, `seq` (of the opening), `role`, `text`. Null texts and roles
    are empty, a null `event` is a `message`, null conversations and ids are values
    of their own. Events before any `message` make one without a role unless they have it.
    """
    kinds = F.coalesce("event", F.lit("message"))
    rank = F.expr("case event when 'message' then 0 when 'regenerate' then 1 when 'edit' then 2 else 3 end")
    log = (events.select("conv_id", "seq", "message_id", kinds.alias("event"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
           .withColumn("rank", rank)
           .withColumn("opened", F.expr("sum(int(rank = 0)) over (partition by conv_id, message_id order by seq, rank, role, text rows unbounded preceding)")))
    steps = F.array_sort(F.collect_list(F.struct("seq", "rank", "role", "text")))
    starts = F.transform("steps", lambda s: s["rank"] < 3)
    last = F.size("steps") - F.array_position(F.reverse(starts), True) + 1
    kept = F.when(F.array_contains(starts, True), F.slice("steps", last, F.size("steps"))).otherwise(F.col("steps"))
    return (log.groupBy("conv_id", "message_id", "opened").agg(steps.alias("steps"))
            .select("conv_id", F.col("steps")[0]["seq"].alias("seq"), F.array_max(F.transform("steps", lambda s: s["role"])).alias("role"),
                    F.array_join(F.transform(kept, lambda s: s["text"]), "").alias("text")))


def render(messages: DataFrame, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Write each conversation as one training text: `conv_id`, `formatted`."""
    turn = F.struct("seq", "role", "text")
    marked = F.transform(F.array_sort(F.collect_list(turn)), lambda m: F.when(
        m["role"].isin(*learned), F.concat(F.lit("<s>"), escape_role(m["role"]), F.lit("\n"), escape(m["text"]), F.lit("</s>\n")))
        .otherwise(F.concat(F.lit("[INST]"), escape_role(m["role"]), F.lit("\n"), escape(m["text"]), F.lit("[/INST]\n"))))
    return messages.groupBy("conv_id").agg(F.array_join(marked, "").alias("formatted"))


def read_back(formatted: Column) -> Column:
    """The turns of a training text: an array of `role`, `text` and `learned`."""
    def turn(t: Column) -> Column:
        learned = t.startswith("<s>")
        body = F.when(learned, t.substr(F.lit(4), F.length(t) - 7)).otherwise(t.substr(F.lit(7), F.length(t) - 13))
        role = F.substring_index(body, "\n", 1)
        return F.struct(unescape_role(role).alias("role"), unescape(body.substr(F.length(role) + 2, F.length(body))).alias("text"), learned.alias("learned"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), turn)


def table_events(conversations: DataFrame) -> DataFrame:
    """A table of finished turns (`conv_id`, `turn`, `role`, `text`) as an event log."""
    return conversations.select("conv_id", F.col("turn").alias("seq"), F.col("turn").alias("message_id"), F.lit("message").alias("event"), "role", "text")


def format_digest(conversations: DataFrame) -> DataFrame:
    """Format conversations and return, read back from the output, counts and digests of each."""
    turns = render(fold_events(table_events(conversations))).select("conv_id", "formatted", read_back(F.col("formatted")).alias("turns"))
    heard = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["text"]), "")
    return (turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(heard, 256).alias("turns_sha256"), learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", "n_turns", "turns_sha256", F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars"))


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """The `conversations` table of a data folder, formatted and read back."""
    return format_digest(read_table(spark, root, "conversations"))
