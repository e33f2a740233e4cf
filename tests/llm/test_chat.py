import random

import pytest

from salesmart.llm.chat import ChatTemplate, format_chats, maximal_conversations
from tests.helpers import LARGE_DATA_CONF, settings, values
from tests.llm.corpus import make_df_from_ddl, with_conflicting_columns

# All chat turns in this module are synthetic.
PLAIN_TEMPLATE = ChatTemplate(header="{role}:", footer=";", turns_per_part=3)


def turns(spark, rows):
    return make_df_from_ddl(
        spark, "conv_id long, turn long, role string, text string", rows
    )


@pytest.mark.parametrize(("size", "conditions"), [(1000, {}), (2, LARGE_DATA_CONF)])
def test_removes_duplicate_and_prefix_conversations(spark, size, conditions):
    rng = random.Random(1)
    turn_choices = [("user", "a"), ("assistant", "a"), ("user", None), (None, "user")]
    chats = [
        (("system", "hello"), *rng.choices(turn_choices, k=rng.randint(0, 4)))
        for _ in range(400)
    ]
    rows = [
        (n, n + 2 * index, *turn)
        for n, chat in enumerate(chats)
        for index, turn in enumerate(chat)
    ]

    with settings(spark, conditions):
        actual = values(
            maximal_conversations(turns(spark, rng.sample(rows, len(rows))), size)
        )

    prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    maximal_ids = sorted(chats.index(chat) for chat in set(chats) - prefixes)
    part_offsets = [
        (n, start) for n in maximal_ids for start in range(0, len(chats[n]), size)
    ]
    assert actual == [
        (n, start // size, list(chats[n][start : start + size]))
        for n, start in part_offsets
    ]


def test_deduplicates_snapshots_and_renders_chat_with_loss_spans(spark):
    chat = [
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "Bye"),
        ("assistant", "Ciao"),
    ]
    rows = [
        (length, index, *turn)
        for length in (2, 4)
        for index, turn in enumerate(chat[:length])
    ]

    (row,) = format_chats(turns(spark, rows)).collect()

    assert (row.conv_id, row.part, row.n_turns) == (4, 0, 4)
    assert row.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "Hello<|im_end|>\n",
        "Ciao<|im_end|>\n",
    ]


def test_handles_edge_cases_and_splits_long_conversations(spark):
    rows = [
        *[(1, 0, "user", "a")] * 2,
        (1, None, "user", "last"),
        (1, 1, None, None),
        (1, 2, "user", ""),
        (None, 0, "user", "x" * 200_000),
        *(
            (conv_id, 0, "user", text)
            for conv_id, text in [(2, "tie"), (2, "draw"), (3, "draw"), (3, "tie")]
        ),
    ]

    *rendered, tied = values(
        format_chats(with_conflicting_columns(turns(spark, rows)), PLAIN_TEMPLATE),
        "conv_id",
        "part",
        "text",
    )

    assert rendered == [
        (None, 0, f"user:{'x' * 200_000};"),
        (1, 0, "user:a;unknown:;user:;"),
        (1, 1, "user:last;"),
    ]
    assert tied in [(2, 0, "user:tie;user:draw;"), (2, 0, "user:draw;user:tie;")]


def test_handles_empty_input(spark):
    assert format_chats(turns(spark, [])).isEmpty()
