"""All messages and authors in these tests are synthetic."""

import random
import textwrap

import pytest

from ledgerloom.llm.quotes import parse_message
from ledgerloom.llm.threads import thread_conversations
from tests.llm.samples import to_multiset, generate_prose
from tests.support import get_final_plan

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def quote_text(text: str) -> str:
    return textwrap.indent(text, "> ", lambda line: True)


@pytest.fixture(params=[{}, {"task_messages": 1}], ids=["within tasks", "across tasks"])
def bounds(request) -> dict:
    return request.param


def collect_threads(
    spark, rows: list[tuple], *columns: str, **bounds: int
) -> list[tuple]:
    threads_df = thread_conversations(
        spark.createDataFrame(rows, MESSAGE_SCHEMA), **bounds
    ).orderBy("conv_id", "position")
    return list(map(tuple, threads_df.select(*columns).collect()))


@pytest.mark.parametrize(
    ("text", "own", "levels"),
    [
        ("  untouched \n\n\n3 > 2\n", "  untouched \n\n\n3 > 2\n", {0}),
        ("On Monday, Sam wrote:\n\n> hi\n\nHello", "Hello", {0, 1}),
        (
            "> Kim wrote:\r\n>> deep\r\n > > > deeper\r\n> shallow\r\nmine\r\n",
            "mine",
            {0, 1, 2, 3},
        ),
        ("> one\nYes.\n> two\nNo.", "Yes.\n\nNo.", {0, 1}),
        ("As I wrote:\nnothing quoted", "As I wrote:\nnothing quoted", {0}),
        ("```python\n>>> 1 + 1\n```\n> gone", "```python\n>>> 1 + 1\n```", {0, 1}),
        ("> only a quote", "", {1}),
        ("", "", set()),
    ],
)
def test_parse_message_separates_quoted_and_unquoted_text(text, own, levels):
    unquoted_text, passages = parse_message(text)
    assert (unquoted_text, set(passages)) == (own, levels)


def test_replies_are_threaded_under_quoted_messages(spark, bounds):
    question = "Which build failed last night? I cannot find its log anywhere."
    rewrapped = quote_text(textwrap.fill(question.upper(), 18))
    texts = [
        question,
        f"Ana wrote:\n{quote_text(question)}\n\nThe nightly one.\nThanks.",
        f"{rewrapped}\nLogs moved to the archive.\nThanks.",
        f"{quote_text(quote_text(question))}\n> The nightly one.\n> Thanks.\nIt passes now.",
        "Good to hear.",
        "> Logs moved to the archive.\nWhere is that?",
        "> A line that nobody here wrote.\nAsk the admin.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows.append((2, 0, "user", "A line that nobody here wrote."))
    assert collect_threads(
        spark,
        rows,
        "position",
        "turn",
        "reply_to",
        "depth",
        "quoted_turns",
        "text",
        **bounds,
    ) == [
        (0, 0, None, 0, [], question),
        (1, 1, 0, 1, [0], "The nightly one.\nThanks."),
        (2, 3, 1, 2, [1, 0], "It passes now."),
        (3, 4, 3, 3, [], "Good to hear."),
        (4, 2, 0, 1, [0], "Logs moved to the archive.\nThanks."),
        (5, 5, 2, 2, [2], "Where is that?"),
        (6, 6, 5, 3, [], "Ask the admin."),
        (0, 0, None, 0, [], "A line that nobody here wrote."),
    ]


def test_large_random_trees_are_ordered_depth_first(spark, bounds):
    """The input is skewed: one conversation has most rows, all messages share a sign-off, and many reply to the root."""
    rng, rows, expected = random.Random(0), [], []
    for conv_id, size in enumerate([900, 1, 2, 40]):
        bodies = [f"{generate_prose(turn, 12)}\nKind regards." for turn in range(size)]
        parents = [None] + [
            rng.choice([0, turn - 1, rng.randrange(turn)]) for turn in range(1, size)
        ]
        for turn, parent in enumerate(parents):
            rows.append(
                (
                    conv_id,
                    turn,
                    "user",
                    (
                        bodies[turn]
                        if parent is None
                        else f"{quote_text(bodies[parent])}\n{bodies[turn]}"
                    ),
                )
            )
        stack, position = [(0, 0)], 0
        while stack:
            turn, depth = stack.pop()
            expected.append(
                (conv_id, position, turn, parents[turn], depth, bodies[turn])
            )
            stack += [
                (child, depth + 1)
                for child in reversed(range(size))
                if parents[child] == turn
            ]
            position += 1
    rng.shuffle(rows)
    columns = "conv_id", "position", "turn", "reply_to", "depth", "text"
    assert collect_threads(spark, rows, *columns, **bounds) == expected


def test_handles_edge_case_rows(spark, bounds):
    long_text = generate_prose(0, 50_000)
    rows = [
        (None, 1, None, "> no id\nanswer"),
        (None, None, "user", "no id"),
        (1, 0, "user", long_text),
        (1, 0, "user", long_text),
        (1, 1, "assistant", None),
        (1, 1, "user", quote_text(long_text)),
    ]
    messages_df = spark.createDataFrame(rows, MESSAGE_SCHEMA).selectExpr(
        "*", "1 AS message", "2 AS position", "3 AS digest"
    )
    assert to_multiset(
        thread_conversations(messages_df, **bounds).select(
            "conv_id", "position", "role", "text", "depth"
        )
    ) == to_multiset(
        [
            (None, 0, "user", "no id", 0),
            (None, 1, None, "answer", 1),
            (1, 0, "user", long_text, 0),
            (1, 1, "assistant", "", 1),
            (1, 2, "user", "", 1),
        ]
    )


def test_empty_table(spark):
    assert collect_threads(spark, [], "text") == []


def test_results_are_independent_of_task_limits_and_batch_size(spark, configure):
    """Use few distinct lines to force ties between quote sources, plus null and duplicate IDs, turns and rows."""
    rng = random.Random(1)
    lines = ["Yes.", "No!!", "Yes. No!!", "Maybe so.", "", "Kim wrote:", "```"]

    def generate_text() -> str:
        return "\n".join(
            ">" * rng.choice([0, 0, 1, 1, 2, 3]) + line
            for line in rng.choices(lines, k=5)
        )

    conv_ids = [None, *range(40)]
    turns = [None, *range(8)]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice(turns),
            rng.choice(["user", None]),
            generate_text(),
        )
        for _ in range(400)
    ]
    rows += rows[:50]
    cross_task_rows = collect_threads(spark, rows, "*", task_bytes=0)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert collect_threads(spark, rows, "*") == cross_task_rows
    assert len(cross_task_rows) == len(set(rows)) and any(
        len(row[-1]) > 1 for row in cross_task_rows
    )


def test_short_conversations_are_shuffled_once(spark):
    messages_df = spark.range(600).selectExpr(
        "string(id % 100) AS conv_id",
        "timestamp_seconds(id) AS turn",
        "'user' AS role",
        "'> Hi\\nHi' AS text",
    )
    threads_df = thread_conversations(messages_df)
    plan = get_final_plan(threads_df)
    assert (plan.count("Exchange "), plan.count("Sort ")) == (1, 1)
    assert (
        threads_df.filter(
            "depth = position AND reply_to = turn - INTERVAL 100 SECONDS"
        ).count()
        == 500
    )
