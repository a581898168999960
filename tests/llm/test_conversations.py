"""Formatting and repair of conversations. All chat turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundlens.llm import chat, repair

MARK = st.sampled_from(["[INST]", "[/INST]", "</s>", "<s>", "<<SYS>>", "<</SYS>>", "[ROLE]", "[/ROLE]", "\\", "[", "<", "/", "s>", "a "])
CONTENT = st.lists(MARK, max_size=8).map("".join)


@pytest.fixture
def chats(spark):
    """Builds a table from (conv_id, turn, role, text) with columns that carry names of results."""
    def build(rows):
        return spark.createDataFrame([(*r, "x", 1) for r in rows],
                                     "conv_id bigint, turn bigint, role string, text string, digest string, place int").repartition(3)

    return build


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "to[ROLE]ol"]) | CONTENT, CONTENT), max_size=4))
def test_any_turns_can_be_read_back(turns):
    written = [chat.format_turn(*turn) for turn in turns]
    text = "".join(formatted for formatted, _ in written)
    assert [turn[:2] for turn in chat.parse(text)] == turns


def test_texts_without_control_strings_stay_as_they_are():
    assert chat.format_turn("user", r"a\b [x] <y>")[0] == r"[INST]a\b [x] <y>[/INST]"
    assert chat.parse("[INST]a</s>") is None and chat.parse("stray") is None and chat.parse("<s>") is None


def test_formatted_conversations_tell_their_turns(chats):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "</s>yes"),
            (1, 2, "assistant", "</s>yes"), (1, 3, "assistant", None), (2, None, None, "é"), (2, 5, "tool", "x" * 50_000),
            (None, 1, "assistant", "lost"), (2**60 + 1, 0, "assistant", "")]
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(chats(rows))).collect()}
    assert set(found) == {1, 2, None, 2**60 + 1}
    for conv_id, result in found.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert result.n_turns == len(turns)
        assert result.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (result.loss_chars, result.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_a_long_conversation_goes_on_in_further_pieces(chats):
    rows = [(1, i, "assistant" if i % 2 else "user", f"{i} " * 100_000) for i in range(12)]
    formatted = chat.format_conversations(chats(rows))
    pieces = formatted.collect()
    assert len(pieces) > 1 and [p.piece for p in pieces] == list(range(len(pieces)))
    assert chat.read_back(formatted).first().n_turns == 12
    masked = [p.formatted[a:b] for p in pieces for a, b in zip(p.loss_starts, p.loss_ends)]
    assert masked == [text for _, _, role, text in rows if role == "assistant"]


def least_edits(symbols):
    """Tries edits in order of cost until whole conversations come out, and returns the first by name."""
    heap, limit, found = [(0, "", 0, "")], None, []
    while heap:
        cost, edits, row, roles = heapq.heappop(heap)
        if limit is not None and cost > limit:
            break
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if row == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            limit = cost
            found.append(edits)
        for role in "ua":
            heapq.heappush(heap, (cost + 2, edits + "I", row, roles + role))
        if row < len(symbols):
            heapq.heappush(heap, (cost + 3, edits + "D", row + 1, roles))
            if symbols[row] != repair.GOES:
                initial, truncated = repair.SYMBOLS[symbols[row]]
                heapq.heappush(heap, (cost + truncated, edits + "K", row + 1, roles + (initial or "?")))
                for role in "ua":
                    heapq.heappush(heap, (cost + truncated + 2, edits + "R", row + 1, roles + role))
    return limit, min(found)


def test_block_tables_find_the_first_of_the_cheapest_edits():
    draw = random.Random(3)
    for _ in range(500):
        symbols = bytes(draw.randrange(repair.GOES + 1) for _ in range(draw.randrange(8)))
        assert repair.cheapest_edits(symbols) == least_edits(symbols)


def test_faults_and_repair_of_whole_conversations(chats):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello"), (1, 1, "assistant", "Hello"), (1, 4, "assistant", " \t"),
            (2, 0, "assistant", "Yes!"), (2, None, "other", "No. \n"), (3, 7, None, None), (4, 0, "user", "Hi."),
            (4, 1, "user", "Hi.")]
    repaired = repair.repair_conversations(chats(rows))
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_summaries(repaired).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    # gaps, blank, duplicate, truncated, illegal, cost, audit, digest
    assert found == {
        1: (2, 1, 1, 1, 2, 7, "KKDD", digest("user:Hi.\nassistant:Hello")),
        2: (0, 0, 0, 0, 1, 2, "RK", digest("user:No. \n\nassistant:Yes!")),
        3: (0, 1, 0, 0, 0, 3, "D", digest("")),
        4: (0, 0, 1, 0, 1, 5, "KDI", digest("user:Hi.\nassistant:")),
    }
    assert repaired.where("edit = 'D'").where("text is not null").count() == 0


def test_empty_tables_give_empty_results(chats, spark):
    empty = chats([(1, 0, "user", "a")]).where("conv_id = 2")
    assert chat.read_back(chat.format_conversations(empty)).count() == 0
    assert repair.repair_summaries(repair.repair_conversations(empty)).count() == 0
