"""Test quote-based reply linking on handwritten and random conversations. All data is synthetic."""

import random
import textwrap

import pytest

from freshet.llm.quotations import find_reply_links, build_threaded_dialogues
from tests.llm.corpus import random_text, uses_python_udf, with_clashing_columns

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

CODE_BLOCK = "```\n>>> print('Shall we meet on Monday')\n```"
DISCUSSION = [
    (1, 0, "ann", "Shall we meet on Monday? The small room is free\nall afternoon."),
    (1, 1, "bob", "ann wrote:\n> Shall we meet on Monday?\n\nMonday suits me well."),
    (1, 2, "cy", "Who brings the slides?"),
    (
        1,
        3,
        "ann",
        ">> The small room is free all afternoon.\n> MONDAY suits\n> me, well\nGood.",
    ),
    (1, 4, "bob", "> A message that was deleted.\n > > Who brings the slides?\nI do."),
    (
        1,
        5,
        "cy",
        "> Written in another conversation.\n> Said only later on.\n> I do.\nHm.",
    ),
    (1, 6, "ann", f"Said only later on.\n{CODE_BLOCK}"),
    (2, 0, "dee", "Written in another conversation."),
]


def test_links_quotes_to_source_messages(spark):
    links_df = find_reply_links(spark.createDataFrame(DISCUSSION, MESSAGE_SCHEMA))
    assert not uses_python_udf(links_df)
    assert links_df.orderBy("conv_id", "turn").collect() == [
        (1, 0, None, None),
        (1, 1, 0, 1),
        (1, 2, 1, None),
        (1, 3, 1, 1),
        (1, 4, 2, 2),
        (1, 5, 4, None),
        (1, 6, 5, None),
        (2, 0, None, None),
    ]


def test_dialogues_follow_reply_links_and_strip_quotes(spark):
    dialogues_df = build_threaded_dialogues(
        spark.createDataFrame(DISCUSSION, MESSAGE_SCHEMA), template="%s: %s|"
    )
    assert dialogues_df.select("conv_id", "thread", "text").orderBy(
        "conv_id", "thread"
    ).collect() == [
        (
            1,
            0,
            f"ann: {DISCUSSION[0][3]}|bob: Monday suits me well.|cy: Who brings the slides?|"
            f"bob: I do.|cy: Hm.|ann: Said only later on.\n{CODE_BLOCK}|",
        ),
        (1, 3, "ann: Good.|"),
        (2, 0, "dee: Written in another conversation.|"),
    ]


@pytest.mark.parametrize("block_turns", [512, 4])
def test_reconstructs_random_reply_tree(spark, block_turns):
    rng = random.Random(1)
    turns = sorted(random.Random(2).sample(range(200), 120))
    bodies = {turn: f"{random_text(turn, 12)}.\nKind regards to all." for turn in turns}
    raw_texts = {turns[0]: bodies[turns[0]]}
    parents = {turns[0]: None}
    threads = [[turns[0]]]
    for i, turn in enumerate(turns[1:], start=1):
        parents[turn] = rng.choice(turns[max(i - 3, 0) : i])
        quoted_text = "\n".join(raw_texts[parents[turn]].splitlines()[-6:])
        raw_texts[turn] = f"{textwrap.indent(quoted_text, '> ')}\n{bodies[turn]}"
        parent_thread = next(
            (thread for thread in threads if thread[-1] == parents[turn]), None
        )
        parent_thread.append(turn) if parent_thread else threads.append([turn])

    messages_df = spark.createDataFrame(
        [(7, turn, "user", raw_texts[turn]) for turn in turns], MESSAGE_SCHEMA
    )
    rows = (
        build_threaded_dialogues(messages_df, block_turns)
        .orderBy("thread", "part")
        .collect()
    )
    assert max(len(row.messages) for row in rows) <= block_turns
    assert [
        (row.thread, m.turn, m.reply_to, m.text) for row in rows for m in row.messages
    ] == [
        (thread[0], turn, parents[turn], bodies[turn])
        for thread in threads
        for turn in thread
    ]


def test_messages_with_duplicate_turns_are_split_into_bounded_rows(spark):
    rows = [(None, (None, 0, 1)[n % 3], "user", random_text(n, 5)) for n in range(400)]
    messages_df = spark.createDataFrame(rows * 2, MESSAGE_SCHEMA)
    [unsplit_row] = build_threaded_dialogues(messages_df, 400).collect()
    split_rows = build_threaded_dialogues(messages_df, 100).orderBy("piece").collect()
    assert [(row.part, row.piece) for row in split_rows] == [(0, n) for n in range(4)]
    assert max(len(row.messages) for row in split_rows) < 130
    assert [
        message for row in split_rows for message in row.messages
    ] == unsplit_row.messages


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(random_text(n, 10) for n in range(20_000))
    rows = [
        (1, 0, "user", "hello"),
        (1, 0, "user", "hello"),
        (1, None, "system", "first"),
        (1, 1, None, None),
        (2, 5, "a", "tie"),
        (2, 5, "b", "tie"),
        (None, -3, "user", long_text),
        (None, 0, "user", ""),
        (None, 2**62, "user", textwrap.indent(long_text, ">")),
    ]
    messages_df = with_clashing_columns(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    dialogues_df = build_threaded_dialogues(messages_df, template="%s:%s|").orderBy(
        "conv_id", "thread"
    )
    *texts, tied_text = (row.text for row in dialogues_df.collect())
    assert texts == [
        f"user:{long_text}|user:|",
        "user:|",
        "system:first|user:hello|unknown:|",
    ]
    assert sorted(tied_text.split("|")) == ["", "a:tie", "b:tie"]
    assert build_threaded_dialogues(messages_df.limit(0)).collect() == []
