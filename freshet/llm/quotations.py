"""Builds threaded dialogues from messages that quote each other, using only Spark SQL.

Input rows have `conv_id`, `turn`, `role` and `text`, where `turn` is the message's sequence number
in its conversation. Long conversations are processed in blocks of turns, so no task or row holds
one in full. Each quoted passage joins only to its first author, so repeated passages cause no join
explosion. Reply links are computed on hashes, and the message text is shuffled only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode_outer,
    expr,
    first,
    flatten,
    floor,
    format_string,
    get,
    greatest,
    lag,
    last,
    length,
    lit,
    lower,
    nvl,
    regexp_extract,
    regexp_replace,
    replace,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from freshet.functions.numbers import floor_quotient
from freshet.operators.joins import skew_join
from freshet.session import materialize

BLOCK_TURNS = 512
# Quoted passages with fewer alphanumeric characters, such as "yes", cannot identify their source.
MIN_PASSAGE_CHARS = 8
# Format string that renders a message from its role and text.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_MARKS = r"^[ \t]*+(>[> \t]*+)"
_ATTRIBUTION = r"(?i)\b(?:wrote|writes|said|schrieb|écrit|escribió)\h?:\s*$"
_SENTENCE_END = r"[.!?](?=\s)|[。！？]|\n\h*+\r?\n"
_MESSAGE_KEYS = ["conversation", "message"]


def find_reply_links(
    messages: DataFrame,
    block_turns: int = BLOCK_TURNS,
    min_chars: int = MIN_PASSAGE_CHARS,
) -> DataFrame:
    """Return the `conv_id`, `turn` and parent turn (`reply_to`) of each distinct message.

    The parent is the earlier message in the conversation that first wrote the quoted text. Lines
    and sentences are compared on alphanumeric characters only, so rewrapping has no effect. The
    outermost quote level with a matching source is used and returned as `quote_level`. Within that
    level, the source of the most text is chosen, with ties going to the latest. A message without
    a matching quote replies to the previous message.
    """
    links = _link_messages(_parse_messages(messages, block_turns), min_chars)
    reply_to = col("parent.turn").alias("reply_to")
    return links.select("conversation.conv_id", "message.turn", reply_to, "quote_level")


def build_threaded_dialogues(
    messages: DataFrame,
    block_turns: int = BLOCK_TURNS,
    min_chars: int = MIN_PASSAGE_CHARS,
    template: str = CHAT_TEMPLATE,
) -> DataFrame:
    """Split conversations into threads in which each message follows its parent.

    Replies are resolved as in `find_reply_links`. The earliest reply to a message continues its
    thread, and each later reply starts a new one. Each row has `conv_id`, `thread` (the thread's
    first turn), `part` (one per `block_turns` turns), `messages` with quotes and "... wrote:" lines
    removed, and `text` rendered with `template`. Fenced code is never treated as a quote.

    Duplicate rows count as one message. Distinct messages with the same turn are ordered by hash,
    and null turns sort first. If they make a part oversized, it is split into rows of about
    `block_turns` messages, numbered by `piece`, which is otherwise 0. Null `conv_id`s form one
    conversation. Null text is treated as empty, and a null role is rendered as "unknown".
    """
    parsed = _parse_messages(messages, block_turns)
    threaded = _assign_threads(materialize(_link_messages(parsed, min_chars)))
    texts = parsed.select(
        *_MESSAGE_KEYS, "block", "role", _strip_quoted_lines(col("lines")).alias("text")
    )
    fields = ("thread", "parent", "quote_level", "role", "text")
    entry = struct(
        "message.turn",
        "role",
        "text",
        col("parent.turn").alias("reply_to"),
        "quote_level",
    )
    sorted_entries = sort_array(
        collect_list(struct("message", entry.alias("entry")))
    ).entry
    dialogues = (
        texts.unionByName(threaded, allowMissingColumns=True)
        .repartition("conversation", "block")
        .groupBy("block", *_MESSAGE_KEYS)
        .agg(*(first(name, ignorenulls=True).alias(name) for name in fields))
        .groupBy("conversation", "block", "thread")
        .agg(sorted_entries.alias("messages"))
    )
    rendered = transform(
        "messages",
        lambda m: format_string(template, nvl(m.role, lit("unknown")), m.text),
    )
    return dialogues.select(
        "conversation.conv_id",
        col("thread.turn").alias("thread"),
        "block.*",
        "messages",
        array_join(rendered, "").alias("text"),
    )


def parse_quote_lines(text: Column) -> Column:
    """Split `text` into lines, each with its quote `level` and its `body` without quote markers."""

    def parse_line(line: Column, in_code: Column) -> Column:
        prefix = when(~in_code, regexp_extract(line, _QUOTE_MARKS, 0)).otherwise("")
        level = length(prefix) - length(replace(prefix, lit(">")))
        return struct(
            level.alias("level"), substr(line, length(prefix) + 1).alias("body")
        )

    # Prepend a newline so that a code fence on the first line splits the text like any other.
    sections = split(concat(lit("\n"), text), r"\n(?=```)")
    lines = transform(
        sections,
        lambda part, i: transform(
            split(part, "\n"), lambda line: parse_line(line, i % 2 == 1)
        ),
    )
    return F.filter(flatten(lines), lambda _, i: i > 0)


def _parse_messages(messages: DataFrame, block_turns: int) -> DataFrame:
    """Parse each message into `lines` and wrap its keys in structs for null-safe comparison."""
    turn = col("turn").cast("bigint")
    text = coalesce("text", lit(""))
    keyed = messages.select(
        struct("conv_id").alias("conversation"),
        struct(turn.alias("turn"), xxhash64("role", text).alias("content")).alias(
            "message"
        ),
        floor_quotient(greatest(turn, lit(0)), block_turns).alias("part"),
        "role",
        "text",
    )
    block = struct("part", "piece").alias("block")
    lines = parse_quote_lines(text).alias("lines")
    return _split_into_chunks(keyed, block_turns).select(
        *_MESSAGE_KEYS, block, "role", lines
    )


def _split_into_chunks(keyed: DataFrame, chunk_size: int) -> DataFrame:
    """Split each part into ordered chunks of about `chunk_size` messages, numbered by `piece`.

    A message's rank is estimated from its hash and the number of messages in earlier turns, so no
    task has to sort a skewed turn shared by many messages.
    """
    part_keys = ["conversation", "part"]
    if keyed.groupBy(*part_keys).count().filter(col("count") > chunk_size).isEmpty():
        return keyed.withColumn("piece", lit(0).cast("bigint"))
    with_slot = keyed.withColumn("slot", struct("message.turn"))
    slot_keys = [*part_keys, "slot"]
    counts = with_slot.groupBy(*slot_keys).agg(
        count_distinct("message.content").alias("peers")
    )
    offset = F.sum("peers").over(Window.partitionBy(*part_keys).orderBy("slot")) - col(
        "peers"
    )
    with_counts = skew_join(
        with_slot, materialize(counts.withColumn("earlier", offset)), slot_keys
    )
    hash_fraction = shiftright("message.content", 32) / 2**32 + 0.5
    rank = col("earlier") + floor(hash_fraction * col("peers"))
    return with_counts.withColumn("piece", floor_quotient(rank, chunk_size))


def _strip_quoted_lines(lines: Column) -> Column:
    def is_attribution(line: Column, i: Column) -> Column:
        next_line = get(lines, i + 1)
        quote_after_blank = (get(lines, i + 2).level > 0) & ~next_line.body.rlike(r"\S")
        precedes_quote = nvl((next_line.level > 0) | quote_after_blank, lit(False))
        return precedes_quote & line.body.rlike(_ATTRIBUTION)

    unquoted = F.filter(
        lines, lambda line, i: (line.level == 0) & ~is_attribution(line, i)
    )
    collapsed = regexp_replace(array_join(unquoted.body, "\n"), r"\n{3,}", "\n\n")
    trimmed = btrim(collapsed, lit("\r\n"))
    return when(array_max(lines.level) > 0, trimmed).otherwise(
        array_join(lines.body, "\n")
    )


def _extract_passages(parsed: DataFrame, min_chars: int) -> DataFrame:
    """Return the hash and size of each distinct sentence and line per message and quote `level`."""
    level = col("level")
    bodies = transform(
        "lines", lambda line: when(line.level == level, line.body).otherwise("")
    )
    passages = concat("bodies", split(array_join("bodies", "\n"), _SENTENCE_END))
    normalized = transform(
        passages, lambda p: regexp_replace(lower(p), r"[^\pL\pN]+", "")
    )
    return (
        parsed.withColumn("level", explode_outer(array_distinct("lines.level")))
        .select(*_MESSAGE_KEYS, level, bodies.alias("bodies"))
        .withColumn("normal", explode_outer(array_distinct(normalized)))
        .withColumns({"passage": xxhash64("normal"), "size": length("normal")})
        .filter(col("size") >= min_chars)
        .select(*_MESSAGE_KEYS, level, "passage", "size")
    )


def _find_quoted_sources(parsed: DataFrame, min_chars: int) -> DataFrame:
    """Return the best `source` and `quote_level` for each message that quotes an earlier one."""
    passages = _extract_passages(parsed, min_chars)
    originals = (
        passages.filter("level = 0")
        .groupBy("conversation", "passage")
        .agg(F.min("message").alias("source"), count("*").alias("authors"))
    )
    # Down-weight passages written in several messages, such as signatures: they are weak evidence.
    evidence = F.sum(expr("size div authors"))
    rank_key = struct(
        -col("level"), "evidence", "source", col("level").alias("quote_level")
    )
    return (
        skew_join(passages.filter("level > 0"), originals, ["conversation", "passage"])
        .filter(col("source") < col("message"))
        .groupBy(*_MESSAGE_KEYS, "level", "source")
        .agg(evidence.alias("evidence"))
        .groupBy(*_MESSAGE_KEYS)
        .agg(F.max(rank_key).alias("vote"))
        .select(*_MESSAGE_KEYS, "vote.source", "vote.quote_level")
    )


def _link_messages(parsed: DataFrame, min_chars: int) -> DataFrame:
    """Return each distinct message with its `parent` and its in-block predecessor, `before`."""
    keys = parsed.select(*_MESSAGE_KEYS, "block").distinct()
    block_window = Window.partitionBy("conversation", "block").orderBy("message")
    prev_block_last = lag(F.max("message")).over(
        Window.partitionBy("conversation").orderBy("block")
    )
    blocks = keys.groupBy("conversation", "block").agg(prev_block_last.alias("carried"))
    with_previous = keys.withColumn("before", lag("message").over(block_window))
    return (
        with_previous.join(blocks, ["conversation", "block"])
        .join(_find_quoted_sources(parsed, min_chars), _MESSAGE_KEYS, "left")
        .withColumn("parent", coalesce("source", "before", "carried"))
        .drop("source", "carried")
    )


def _assign_threads(links: DataFrame) -> DataFrame:
    """Label each message in `links` with `thread`, the first message of its thread.

    Consecutive messages that continue each other are grouped into runs in a single pass. Chains of
    runs are then resolved by pointer jumping, which halves every chain in each iteration.
    """
    first_replies = links.filter("parent IS NOT NULL").groupBy("conversation", "parent")
    first_replies = first_replies.agg(
        F.min("message").alias("message")
    ).withColumnRenamed("parent", "continues")
    is_run_start = ~coalesce(col("continues") == col("before"), lit(False))
    block_window = Window.partitionBy("conversation", "block").orderBy("message")
    run_id = last(when(is_run_start, col("message")), ignorenulls=True).over(
        block_window
    )
    runs = materialize(
        links.join(first_replies, _MESSAGE_KEYS, "left").withColumn("run", run_id)
    )

    targets = runs.select("conversation", "message", "run").toDF(
        "conversation", "continues", "up"
    )
    pointers = runs.filter("message = run").join(targets, ["conversation", "continues"])
    pointers = materialize(
        pointers.select("conversation", "run", "up", lit(True).alias("moved"))
    )
    while not pointers.filter("moved").isEmpty():
        next_hops = pointers.select("conversation", "run", "up").toDF(
            "conversation", "up", "further"
        )
        joined = pointers.join(next_hops, ["conversation", "up"], "left")
        updates = {"up": coalesce("further", "up"), "moved": col("further").isNotNull()}
        pointers = materialize(joined.withColumns(updates).drop("further"))
    thread = coalesce("up", "run").alias("thread")
    threaded = runs.join(pointers, ["conversation", "run"], "left")
    return threaded.select(*_MESSAGE_KEYS, "block", thread, "parent", "quote_level")
